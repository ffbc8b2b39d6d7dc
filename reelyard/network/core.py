"""Computes the k-core of the collaboration graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.network.teams import (
    MAX_SMALL_TEAM_SIZE,
    find_repeat_collaborators,
    split_teams_by_size,
    generate_teammate_pairs,
)
from reelyard.operators.aggregates import count_by, sum_by
from reelyard.operators.contraction import symmetrize_edges
from reelyard.operators.joins import lookup_join, semi_join
from reelyard.operators.memberships import set_fingerprint, find_shared_items
from reelyard.operators.unions import union_all
from reelyard.storage.scratch import Scratch, materialize, store

# Above this many people, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_PEOPLE = 500_000

# Rewrite the full degree table once this fraction of people have pending degree decrements.
MAX_PENDING_FRACTION = 0.05


def collaboration_core(
    crew: DataFrame, min_links: int = 5, small_team: int = MAX_SMALL_TEAM_SIZE
) -> DataFrame:
    """Return the k-core: the largest subgraph where everyone has at least `min_links` neighbours.

    Includes each member's exact number of distinct collaborators, within the core and overall.
    People below the minimum degree are removed iteratively until none remain. Members of a large
    team are always in the core, so only small-team edges can be removed. `small_team` affects
    performance only, not the result.
    """
    if min_links < 1:
        raise ValueError(f"min_links must be at least 1, not {min_links}")
    teams = split_teams_by_size(crew, max(small_team, min_links))
    edges = store(generate_teammate_pairs(teams.small).distinct())
    core = _peel_to_k_core(
        _compute_degrees(edges.rows, teams.large), edges.rows, min_links
    )
    edges.discard()
    return core.select("nconst", "core_links", "all_links")


def _peel_to_k_core(degrees: DataFrame, edges: DataFrame, min_links: int) -> DataFrame:
    """Iteratively remove people below `min_links` and return the rest with their `core_links`.

    After the first few iterations, each removes only a few people. To avoid rewriting the degree
    table every time, degree decrements are accumulated separately and applied in batches.
    """
    row_count = F.count("*")
    current_degree = F.col("core_links") - F.col("lost")
    remaining = store(
        degrees.withColumn("core_links", F.col("all_links")), size=row_count
    )
    below_min = remaining.rows.filter(F.col("core_links") < min_links)
    to_remove = store(below_min.select("nconst"), size=row_count)
    pending = None
    while to_remove.figures["size"]:
        removed_edges = lookup_join(
            symmetrize_edges(edges),
            _broadcast_if_small(to_remove).toDF("b"),
            "b",
            "left_semi",
        )
        decrements = removed_edges.select("a", F.lit(1), F.lit(1)).toDF(
            "nconst", "lost", "just_lost"
        )
        stale_tables = [to_remove]
        if pending:
            decrements = decrements.union(
                pending.rows.withColumn("just_lost", F.lit(0))
            )
            stale_tables.append(pending)
        pending = store(
            sum_by(decrements, ["nconst"], ["lost", "just_lost"]), size=row_count
        )
        with_pending = remaining.rows.join(
            _broadcast_if_small(pending), "nconst", "left"
        )
        is_newly_below_min = (current_degree < min_links) & (
            current_degree + F.col("just_lost") >= min_links
        )
        to_remove = store(
            with_pending.filter(is_newly_below_min).select("nconst"), size=row_count
        )
        max_pending = min(
            remaining.figures["size"] * MAX_PENDING_FRACTION, MAX_BROADCAST_PEOPLE / 2
        )
        if pending.figures["size"] > max_pending or not to_remove.figures["size"]:
            updated = with_pending.fillna({"lost": 0}).filter(
                current_degree >= min_links
            )
            updated = updated.withColumn("core_links", current_degree).select(
                *remaining.rows.columns
            )
            stale_tables += [remaining, pending]
            remaining = store(updated, size=row_count)
            pending = None
        for table in stale_tables:
            table.discard()
    to_remove.discard()
    return remaining.rows


def _broadcast_if_small(table: Scratch) -> DataFrame:
    is_small = table.figures["size"] <= MAX_BROADCAST_PEOPLE
    return F.broadcast(table.rows) if is_small else table.rows


def _compute_degrees(edges: DataFrame, large_team_credits: DataFrame) -> DataFrame:
    """Compute each person's degree (`all_links`) from small-team edges and large-team credits.

    People with the same set of large-team titles form a cohort (the `circle` column) and share the
    same neighbours through those titles. Neighbours are counted once per cohort, so large teams
    are never expanded into pairs. A small-team edge adds to the degree unless its endpoints also
    share a large-team title.
    """
    cohorts = materialize(
        large_team_credits.groupBy("nconst").agg(
            set_fingerprint("tconst").alias("circle")
        )
    )
    cohort_counts = materialize(
        count_by(
            lookup_join(large_team_credits, cohorts, "nconst"),
            ["circle", "tconst", "crowd"],
            "people",
        )
    )
    cohort_edges = lookup_join(edges, cohorts.toDF("a", "circle"), "a")
    cohort_edges = materialize(
        lookup_join(cohort_edges, cohorts.toDF("b", "other"), "b")
    )
    cohort_titles = cohort_counts.select("circle", "tconst")
    overlapping_cohorts = find_shared_items(
        cohort_edges.select("circle", "other").distinct(),
        cohort_titles,
        cohort_titles.withColumnRenamed("circle", "other"),
        "tconst",
    )

    def emit_degree_deltas(df: DataFrame, delta: int) -> DataFrame:
        return df.select(F.explode(F.array("a", "b")), F.lit(delta)).toDF(
            "nconst", "all_links"
        )

    partial_degrees = [
        lookup_join(
            cohorts, _count_large_team_neighbours(cohort_counts), "circle"
        ).drop("circle"),
        emit_degree_deltas(edges, 1),
        emit_degree_deltas(
            semi_join(cohort_edges, overlapping_cohorts, ["circle", "other"]), -1
        ),
    ]
    return sum_by(union_all(partial_degrees), ["nconst"], ["all_links"])


def _count_large_team_neighbours(cohort_counts: DataFrame) -> DataFrame:
    """Count each cohort's distinct large-team neighbours from its per-title member counts.

    Each title contributes its team members outside the cohort. This counts another cohort once per
    shared title, so the overcount is subtracted, using only the pairs that share multiple titles.
    """
    raw_degrees = cohort_counts.groupBy("circle", "people").agg(
        (F.sum(F.col("crowd") - F.col("people")) + F.col("people") - 1).alias(
            "all_links"
        )
    )
    cohort_titles = cohort_counts.select("circle", "tconst")
    pairs = materialize(
        find_repeat_collaborators(cohort_titles, cohort_titles)
        .filter("a < b")
        .distinct()
    )
    shared_titles = find_shared_items(
        pairs,
        cohort_titles.toDF("a", "tconst"),
        cohort_titles.toDF("b", "tconst"),
        "tconst",
    )
    shared_counts = symmetrize_edges(count_by(shared_titles, ["a", "b"], "shared"))
    corrections = lookup_join(
        shared_counts, raw_degrees.withColumnRenamed("circle", "b"), "b"
    ).select("a", (1 - F.col("shared")) * F.col("people"))
    return sum_by(
        raw_degrees.drop("people").union(corrections), ["circle"], ["all_links"]
    )

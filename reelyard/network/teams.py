"""Split titles by team size, so that all pairs are enumerated only where that is cheap."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.lists import or_empty, pooled
from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join
from reelyard.plans.credits import ROLE_LISTS, distinct_credits
from reelyard.storage.scratch import materialize

# Enumerating all pairs in a team of at most this size yields fewer than 16 pairs per credit.
MAX_SMALL_TEAM_SIZE = 32


class Teams(NamedTuple):
    """Titles split by team size (`crowd`), the number of distinct people credited.

    `small` has one row per title, with its distinct `directors` and `writers`. `large` has the
    `distinct_credits` of the remaining titles, with an added `crowd` column.
    """

    small: DataFrame
    large: DataFrame


def split_teams_by_size(
    crew_df: DataFrame, max_small_size: int = MAX_SMALL_TEAM_SIZE
) -> Teams:
    """Merge each title's rows and split by team size. Small single-row titles (most) skip explode."""
    needs_merge = (F.count("*") > 1) | (
        F.max(F.size(pooled(*ROLE_LISTS))) > max_small_size
    )
    titles_to_merge_df = materialize(
        crew_df.groupBy("tconst")
        .agg(needs_merge.alias("needs_pooling"))
        .filter("needs_pooling")
    )
    single_row_df = lookup_join(
        crew_df, titles_to_merge_df, "tconst", "left_anti"
    ).select(
        "tconst", *(F.array_distinct(or_empty(name)).alias(name) for name in ROLE_LISTS)
    )
    credits_df = distinct_credits(
        lookup_join(crew_df, titles_to_merge_df, "tconst", "left_semi")
    )
    credits_df = materialize(
        lookup_join(credits_df, count_by(credits_df, ["tconst"], "crowd"), "tconst")
    )
    is_large = F.col("crowd") > max_small_size
    merged_df = (
        credits_df.filter(~is_large)
        .groupBy("tconst")
        .agg(
            F.collect_list(F.when(F.col("directed"), F.col("nconst"))).alias(
                "directors"
            ),
            F.collect_list(F.when(F.col("wrote"), F.col("nconst"))).alias("writers"),
        )
    )
    return Teams(single_row_df.unionByName(merged_df), credits_df.filter(is_large))


def generate_teammate_pairs(small_teams_df: DataFrame) -> DataFrame:
    """Return one row for each pair of people in each small team, with `a` < `b`."""
    return (
        small_teams_df.select(F.array_union(*ROLE_LISTS).alias("people"))
        .withColumn("a", F.explode("people"))
        .select("a", F.explode("people").alias("b"))
        .filter(F.col("a") < F.col("b"))
    )


def find_repeat_collaborators(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Find pairs of different people, `a` from `left_df` and `b` from `right_df`, sharing 2+ titles.

    Both inputs hold distinct (ID, `tconst`) rows; the output may contain duplicates. This avoids
    enumerating all pairs in a team. Two people and two shared titles form a 4-cycle, which is found
    from its highest-degree node by following two edges to lower-degree nodes (Chiba and Nishizeki,
    1985). The cost per credit is therefore bounded by the smaller of its person and title degrees.
    """
    tagged_left_df = left_df.select("*", F.lit(True), F.lit(False)).toDF(
        "id", "tconst", "is_a", "is_b"
    )
    credits_df = materialize(
        tagged_left_df.union(right_df.select("*", F.lit(False), F.lit(True)))
        .groupBy("id", "tconst")
        .agg(F.bool_or("is_a").alias("is_a"), F.bool_or("is_b").alias("is_b"))
    )
    with_degrees_df = lookup_join(
        credits_df, count_by(credits_df, ["id"], "titles").filter("titles > 1"), "id"
    )
    with_degrees_df = lookup_join(
        with_degrees_df,
        count_by(credits_df, ["tconst"], "people").filter("people > 1"),
        "tconst",
    )
    credits_df = materialize(with_degrees_df)
    title_has_higher_degree = F.col("people") >= F.col("titles")

    def build_wedges(
        first_hop_df: DataFrame, join_key: str, *rank_cols: str
    ) -> DataFrame:
        second_hop_df = credits_df.select(join_key, F.struct("*").alias("next"))
        is_lower_rank = F.struct(*(f"next.{name}" for name in rank_cols)) < F.struct(
            *rank_cols
        )
        return lookup_join(first_hop_df, second_hop_df, join_key).filter(is_lower_rank)

    title_wedges_df = build_wedges(
        credits_df.filter(title_has_higher_degree), "id", "people", "tconst"
    )
    title_wedges_df = title_wedges_df.withColumn(
        "both", F.array("tconst", "next.tconst")
    )
    side_dfs = (
        title_wedges_df.filter(f"is_{side} AND next.is_{side}").select(
            "both", F.col("id").alias(side)
        )
        for side in ("a", "b")
    )
    pairs_from_titles_df = (
        lookup_join(*side_dfs, "both").filter(F.col("a") != F.col("b")).select("a", "b")
    )

    def build_ordered_pair(a_prefix: str, b_prefix: str) -> Column:
        pair = F.struct(
            F.col(f"{a_prefix}id").alias("a"), F.col(f"{b_prefix}id").alias("b")
        )
        return F.when(F.col(f"{a_prefix}is_a") & F.col(f"{b_prefix}is_b"), pair)

    pairs_from_people_df = build_wedges(
        credits_df.filter(~title_has_higher_degree), "tconst", "titles", "id"
    ).select(
        F.inline(
            F.array_compact(
                F.array(
                    build_ordered_pair("", "next."), build_ordered_pair("next.", "")
                )
            )
        )
    )
    repeat_pairs_df = count_by(pairs_from_people_df, ["a", "b"], "shared").filter(
        "shared > 1"
    )
    return pairs_from_titles_df.union(repeat_pairs_df.drop("shared"))

"""Pairs of frequent collaborators.

Both jobs are exact. Pairs within small teams are enumerated directly. People who share no
small-team title become candidates only if they share two large-team titles that pass a prefix
filter; their remaining shared titles are then looked up. Pairs within large teams are enumerated
only if a single shared title can meet the threshold. `small_team` affects only performance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.network.teams import (
    MAX_SMALL_TEAM_SIZE,
    find_repeat_collaborators,
    split_teams_by_size,
    generate_teammate_pairs,
)
from reelyard.operators.aggregates import count_by, sum_by
from reelyard.operators.contraction import canonicalize_edges
from reelyard.operators.joins import lookup_join, semi_join
from reelyard.operators.memberships import find_shared_items
from reelyard.operators.ranking import top_k_per_group
from reelyard.plans.credits import ROLE_LISTS
from reelyard.plans.ratings import deduplicate_ratings
from reelyard.storage.scratch import materialize

PAIR_KEYS = ["director_id", "writer_id"]
PAIR_SUM_COLUMNS = ("title_count", "rated_count", "rating_sum")

# Tolerance so that floating-point error does not exclude a value exactly on an integer bound.
EPSILON = 1e-9


def director_writer_pairs(
    crew: DataFrame,
    ratings: DataFrame,
    min_titles: int = 3,
    small_team: int = MAX_SMALL_TEAM_SIZE,
) -> DataFrame:
    """Find director-writer pairs who share at least `min_titles` titles in those roles.

    Self-pairs are excluded. `rating` is the unweighted mean over the shared titles that are rated.
    """
    teams = split_teams_by_size(crew, small_team)
    directors_df = teams.large.filter("directed").withColumnRenamed(
        "nconst", "director_id"
    )
    writers_df = teams.large.filter("wrote").withColumnRenamed("nconst", "writer_id")

    def select_pair_metrics(df: DataFrame) -> DataFrame:
        rating = F.col("average_rating")
        metrics = F.lit(1), rating.isNotNull().cast("int"), rating
        return df.select(*PAIR_KEYS, *metrics).toDF(*PAIR_KEYS, *PAIR_SUM_COLUMNS)

    def filter_to_prefix(credits_df: DataFrame, person_col: str) -> DataFrame:
        # A qualifying pair's two smallest shared titles cannot be in either person's suffix (their
        # `min_titles - 2` titles with the largest teams), so the suffix is safe to drop.
        suffix_length = max(min_titles - 2, 0)
        suffix_df = top_k_per_group(
            credits_df, [person_col], [F.desc("crowd"), "tconst"], suffix_length
        )
        return lookup_join(
            credits_df.select(person_col, "tconst"),
            suffix_df,
            [person_col, "tconst"],
            "left_anti",
        )

    small_pairs_df = select_pair_metrics(
        lookup_join(teams.small, deduplicate_ratings(ratings), "tconst", "left")
        .withColumn("director_id", F.explode("directors"))
        .withColumn("writer_id", F.explode("writers"))
    )
    prefix_dfs = filter_to_prefix(directors_df, "director_id"), filter_to_prefix(
        writers_df, "writer_id"
    )
    large_candidates_df = (
        find_repeat_collaborators(*prefix_dfs).toDF(*PAIR_KEYS)
        if min_titles > 1
        else lookup_join(*prefix_dfs, "tconst")
    )
    pairs_df = small_pairs_df.unionByName(
        large_candidates_df.select(*PAIR_KEYS), allowMissingColumns=True
    )
    totals_df = sum_by(
        pairs_df.filter(F.col("director_id") != F.col("writer_id")),
        PAIR_KEYS,
        PAIR_SUM_COLUMNS,
    )
    candidates_df = materialize(
        lookup_join(
            totals_df,
            count_by(directors_df, ["director_id"], "large_titles"),
            "director_id",
            "left",
        )
        .fillna(0)
        .filter(F.col("title_count") + F.col("large_titles") >= min_titles)
        .drop("large_titles")
    )
    title_set_dfs = directors_df.select("director_id", "tconst"), writers_df.select(
        "writer_id", "tconst"
    )
    shared_large_df = find_shared_items(
        candidates_df.select(*PAIR_KEYS), *title_set_dfs, "tconst"
    )
    large_ratings_df = deduplicate_ratings(semi_join(ratings, teams.large, "tconst"))
    large_pairs_df = select_pair_metrics(
        lookup_join(shared_large_df, large_ratings_df, "tconst", "left")
    )
    return (
        sum_by(candidates_df.unionByName(large_pairs_df), PAIR_KEYS, PAIR_SUM_COLUMNS)
        .filter(F.col("title_count") >= min_titles)
        .select(
            *PAIR_KEYS,
            "title_count",
            F.try_divide("rating_sum", "rated_count").alias("rating"),
        )
    )


def similar_filmographies(
    crew: DataFrame,
    min_titles: int = 5,
    min_similarity: float = 0.5,
    small_team: int = MAX_SMALL_TEAM_SIZE,
) -> DataFrame:
    """Find all pairs of people whose title sets have Jaccard `similarity` >= `min_similarity`.

    Only people with at least `min_titles` titles are considered.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    teams = split_teams_by_size(crew, small_team)
    small_credits_df = teams.small.select(
        F.explode(F.array_union(*ROLE_LISTS)).alias("nconst")
    )
    sizes_df = materialize(
        small_credits_df.unionByName(
            teams.large.select("nconst", "crowd"), allowMissingColumns=True
        )
        .groupBy("nconst")
        .agg(F.count("*").alias("size"), F.count("crowd").alias("large"))
        .filter(F.col("size") >= min_titles)
    )
    large_candidates_df = _prefix_filter_candidates(
        lookup_join(teams.large, sizes_df, "nconst"), min_titles, min_similarity
    )
    small_pairs_df = generate_teammate_pairs(teams.small).withColumn(
        "shared_titles", F.lit(1)
    )
    pairs_df = sum_by(
        small_pairs_df.union(large_candidates_df.select("*", F.lit(0))),
        ["a", "b"],
        ["shared_titles"],
    )
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df, sizes_df.toDF(side, f"size_{side}", f"large_{side}"), side
        )

    overlap = F.col("shared_titles")
    size_sum = F.col("both_sizes")
    max_overlap = overlap + F.least("large_a", "large_b")
    pair_cols = ["a", "b", "both_sizes"]
    candidates_df = materialize(
        pairs_df.withColumn("both_sizes", F.col("size_a") + F.col("size_b"))
        .filter(max_overlap / (size_sum - max_overlap) >= min_similarity)
        .select(*pair_cols, overlap)
    )
    title_set_dfs = (
        teams.large.select(F.col("nconst").alias(side), "tconst") for side in ("a", "b")
    )
    large_pairs_df = find_shared_items(
        candidates_df.select(*pair_cols), *title_set_dfs, "tconst"
    ).select(*pair_cols, F.lit(1))
    return (
        sum_by(candidates_df.union(large_pairs_df), pair_cols, ["shared_titles"])
        .select("a", "b", overlap, overlap / (size_sum - overlap))
        .toDF("nconst_a", "nconst_b", "shared_titles", "similarity")
        .filter(F.col("similarity") >= min_similarity)
    )


def _prefix_filter_candidates(
    credits_df: DataFrame, min_titles: int, min_similarity: float
) -> DataFrame:
    """Return pairs (`a`, `b`) that could reach `min_similarity` through the given credits alone.

    With each title set ordered by team size (`crowd`), a similar pair's first two shared titles
    must fall in a prefix of both sets, and in a shorter prefix of the smaller set.
    """
    # `remaining` counts a person's titles with this team size or larger: the maximum overlap if this
    # is a pair's first shared title. Grouping by team size first avoids sorting all of a prolific
    # person's titles in one task.
    remaining = F.sum(F.count("*")).over(
        Window.partitionBy("nconst").orderBy(F.desc("crowd"))
    )
    remaining_df = credits_df.groupBy("nconst", "crowd").agg(
        remaining.alias("remaining")
    )
    ranked_df = lookup_join(credits_df, remaining_df, ["nconst", "crowd"])

    smaller_set_ratio = 2 * min_similarity / (1 + min_similarity)
    needs_two_titles = min_titles * smaller_set_ratio > 1 + EPSILON

    def select_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        in_prefix = (
            F.col("remaining") + int(needs_two_titles)
            >= F.col("size") * min_overlap_ratio - EPSILON
        )
        return ranked_df.filter(in_prefix).select(F.col("nconst").alias(side), "tconst")

    prefix_dfs = select_prefix("a", smaller_set_ratio), select_prefix(
        "b", min_similarity
    )
    pairs_df = (
        find_repeat_collaborators(*prefix_dfs)
        if needs_two_titles
        else lookup_join(*prefix_dfs, "tconst").filter("a != b")
    )
    return canonicalize_edges(pairs_df.select("a", "b"))

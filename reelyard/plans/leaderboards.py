"""Director and writer leaderboards by rating and title count.

Names are joined after aggregation, when there is one row per person, but before the top-k limit:
they break ties, and people dropped for a missing name must not count towards the limit.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.defaults import CREW_PERIODS, MIN_VOTES, RATING_THRESHOLD
from reelyard.functions.scores import score_desc, is_highly_rated
from reelyard.functions.years import Period, in_periods
from reelyard.operators.aggregates import (
    count_distinct_by,
    group_mean,
    filter_min_support,
    sum_by,
)
from reelyard.operators.joins import lookup_join
from reelyard.operators.numbering import add_row_numbers
from reelyard.operators.ranking import top_k, top_k_per_group
from reelyard.plans.credits import (
    attach_names,
    get_display_names,
    mentions,
    period_crew,
)
from reelyard.plans.ratings import deduplicate_ratings, plain_rating, rating_totals
from reelyard.plans.titles import explode_genres


def director_ratings(
    totals: DataFrame,
    crew: DataFrame,
    people: DataFrame,
    min_titles: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute each named director's `entries` and unweighted `rating` from `rating_totals` output.

    Co-directors each get full credit, and duplicate rows and array elements are counted. `per`
    lists additional grouping columns from `totals`.
    """
    means = _director_means(totals, crew, min_titles, per)
    return attach_names(means, people).select(
        *per, "nconst", "name", "entries", "rating"
    )


def director_mean_ratings(
    people: DataFrame, ratings: DataFrame, crew: DataFrame, min_titles: int = 3
) -> DataFrame:
    """Compute the overall mean rating of named directors with at least `min_titles` rated titles."""
    return director_ratings(rating_totals(ratings), crew, people, min_titles)


def top_directors(
    people: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    rating_above: float = RATING_THRESHOLD,
    min_votes: int = MIN_VOTES,
    min_titles: int = 3,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` directors by mean rating over at least `min_titles` highly rated titles.

    Returns `rank`, `name` and `rating` in rank order, with ties broken by name. Other titles are
    excluded from the mean. Directors with no `people` record or no name are dropped; directors
    who share a name are ranked separately.
    """
    highly_rated = rating_totals(
        ratings.filter(is_highly_rated(rating_above, min_votes))
    )
    means = _director_means(highly_rated, crew, min_titles)
    candidates = attach_names(means, people, first=k).select("name", "rating")
    return top_k(candidates, [score_desc("rating"), "name"], k)


def top_directors_by_threshold(
    people: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    rating_bounds: Sequence[float] = (7.5, 8.0, RATING_THRESHOLD),
    vote_bounds: Sequence[int] = (1_000, MIN_VOTES, 100_000),
    min_titles: int = 3,
    k: int = 10,
) -> DataFrame:
    """Compute `top_directors` for every `rating_above` and `min_votes` combination in one pass.

    This shows how sensitive the ranking is to the choice of thresholds.
    """
    threshold_pairs = (
        F.struct(
            F.lit(float(rating)).alias("rating_above"), F.lit(votes).alias("min_votes")
        )
        for rating, votes in product(set(rating_bounds), set(vote_bounds))
    )
    threshold_cols = ["rating_above", "min_votes"]
    highly_rated = (
        ratings.filter(is_highly_rated(min(rating_bounds), min(vote_bounds)))
        .select("*", F.inline(F.array(*threshold_pairs)))
        .filter(is_highly_rated(*map(F.col, threshold_cols)))
    )
    totals = rating_totals(highly_rated, per=threshold_cols)
    candidates = director_ratings(totals, crew, people, min_titles, per=threshold_cols)
    ranked = top_k_per_group(
        candidates, threshold_cols, [score_desc("rating"), "name"], k
    )
    return ranked.select(*threshold_cols, "rank", "name", "rating")


def person_title_counts(people: DataFrame, crew: DataFrame) -> DataFrame:
    """Count the distinct titles directed or written by each person in `people`.

    Missing names default to an empty string.
    """
    return attach_names(_title_counts(crew), people, default="")


def prolific_crew(
    titles: DataFrame,
    people: DataFrame,
    crew: DataFrame,
    periods: Sequence[Period] = CREW_PERIODS,
    k: int | None = 10,
) -> DataFrame:
    """Return the `k` people who directed or wrote the most distinct titles released in `periods`.

    Returns `rank`, `name` and `title_count` in rank order, with ties broken by name. IDs with no
    `people` record are dropped, but missing names default to an empty string. `k=None` returns
    the full ranking.
    """
    counts = _title_counts(period_crew(crew, titles, periods))
    candidates = attach_names(counts, people, default="", first=k).select(
        "name", "title_count"
    )
    order_by = [F.desc("title_count"), "name"]
    return (
        add_row_numbers(candidates, order_by, "rank")
        if k is None
        else top_k(candidates, order_by, k)
    )


def prolific_crew_by_period(
    titles: DataFrame,
    people: DataFrame,
    crew: DataFrame,
    periods: Sequence[Period] = CREW_PERIODS,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` people per period by title count, with their previous period's count.

    IDs with no `people` record are dropped.
    """
    period_flags = (F.bool_or(in_periods("start_year", [period])) for period in periods)
    title_periods = (
        titles.filter(in_periods("start_year", periods))
        .groupBy("tconst")
        .agg(F.array(*period_flags).cast("array<boolean>").alias("released_in"))
    )
    credits = (
        mentions(lookup_join(crew, title_periods, "tconst"))
        .select(
            "nconst",
            "tconst",
            F.posexplode("released_in").alias("period", "is_released"),
        )
        .filter("is_released")
    )
    period_index = F.col("period")
    previous_window = (
        Window.partitionBy("nconst").orderBy(period_index).rangeBetween(-1, -1)
    )
    previous_count = F.when(
        period_index > 0,
        F.coalesce(F.sum("title_count").over(previous_window), F.lit(0)),
    )
    candidates = (
        count_distinct_by(credits, ["nconst", "period"], "tconst", "title_count")
        .withColumn("previous_count", previous_count)
        .join(get_display_names(people, default=""), "nconst")
    )
    ranked = top_k_per_group(
        candidates, ["period"], [F.desc("title_count"), "name", "nconst"], k
    )
    period_start = (
        F.lit([start for start, _ in periods])
        .cast("array<int>")[period_index]
        .alias("period_start")
    )
    return ranked.select(
        period_start, "rank", "nconst", "name", "title_count", "previous_count"
    )


def top_crew_by_genre(
    titles: DataFrame,
    people: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    rating_above: float = RATING_THRESHOLD,
    min_votes: int = MIN_VOTES,
    min_titles: int = 3,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` named people per genre and role by mean rating of highly rated titles.

    Unlike in `top_directors`, ratings are deduplicated and a title counts once per person and role.
    """
    # Deduplication keeps the row with the most votes, so it is safe to filter before the shuffle.
    highly_rated = deduplicate_ratings(
        ratings.filter(F.col("num_votes") >= min_votes)
    ).filter(is_highly_rated(rating_above, min_votes))
    rated_titles = (
        explode_genres(lookup_join(titles, highly_rated, "tconst"))
        .groupBy("tconst", "average_rating")
        .agg(F.collect_set("genre").alias("genres"))
    )
    group_keys = ["genre", "role", "nconst"]
    credits = explode_genres(
        mentions(lookup_join(crew, rated_titles, "tconst"))
    ).distinct()
    means = filter_min_support(
        group_mean(credits, group_keys, "average_rating"), min_titles
    )
    candidates = means.join(get_display_names(people), "nconst")
    ranked = top_k_per_group(
        candidates, ["genre", "role"], [score_desc("mean"), "name", "nconst"], k
    )
    return ranked.select(
        "genre",
        "role",
        "rank",
        "nconst",
        "name",
        F.col("entries").alias("title_count"),
        F.col("mean").alias("rating"),
    )


def _director_means(
    totals: DataFrame, crew: DataFrame, min_titles: int, per: Sequence[str] = ()
) -> DataFrame:
    title_totals = lookup_join(crew.select("tconst", "directors"), totals, "tconst")
    director_credits = title_totals.withColumn("nconst", F.explode("directors"))
    sums = filter_min_support(
        sum_by(director_credits, [*per, "nconst"], ["entries", "rating_sum"]),
        min_titles,
    )
    return sums.withColumn("rating", plain_rating())


def _title_counts(crew: DataFrame) -> DataFrame:
    return count_distinct_by(mentions(crew), ["nconst"], "tconst", "title_count")

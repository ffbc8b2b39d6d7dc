"""Genre growth, rating and co-occurrence analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.defaults import (
    BASE_PERIOD,
    FILM_AND_SERIES_TYPES,
    FROM_YEAR,
    TARGET_PERIOD,
    UNTIL_YEAR,
)
from reelyard.functions.scores import score_desc
from reelyard.functions.years import Period
from reelyard.operators.aggregates import (
    count_by,
    filter_min_support,
    period_delta,
    sum_by,
)
from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import collect_ranked, top_k, top_k_per_group
from reelyard.plans.ratings import (
    TOTAL_COLUMNS,
    plain_rating,
    rating_totals,
    weighted_rating,
)
from reelyard.plans.titles import (
    bucket_by_decade,
    filter_title_types,
    explode_genres,
    get_title_years_and_genres,
)
from reelyard.storage.scratch import store


def genre_growth(
    titles: DataFrame,
    base: Period = BASE_PERIOD,
    target: Period = TARGET_PERIOD,
    title_types: Sequence[str] = FILM_AND_SERIES_TYPES,
    k: int = 5,
) -> DataFrame:
    """Return the top `k` genres by title count growth from the base to the target period.

    Returns `rank`, `genre` and `growth` in rank order, with ties broken by genre name. Duplicate
    rows and duplicate genre elements are counted, and growth can be zero or negative.
    """
    title_genres = explode_genres(filter_title_types(titles, title_types))
    growth = period_delta(title_genres, ["genre"], "start_year", base, target).select(
        "genre", "growth"
    )
    return top_k(growth, [F.desc("growth"), "genre"], k)


def genre_period_counts(
    titles: DataFrame,
    base: Period = BASE_PERIOD,
    target: Period = TARGET_PERIOD,
    title_types: Sequence[str] = FILM_AND_SERIES_TYPES,
) -> DataFrame:
    """Return the counts used by `genre_growth` and the growth rate, per title type and genre."""
    title_genres = explode_genres(filter_title_types(titles, title_types))
    counts = period_delta(
        title_genres, ["title_type", "genre"], "start_year", base, target
    )
    return counts.withColumn("growth_rate", F.try_divide("growth", "base_count"))


def genre_decade_ratings(
    titles: DataFrame,
    ratings: DataFrame,
    from_year: int = FROM_YEAR,
    until_year: int = UNTIL_YEAR,
    width: int = 10,
    min_titles: int = 5,
) -> DataFrame:
    """Compute vote-weighted and unweighted mean ratings per genre and decade, for all title types.

    `entries` counts each combination of title row, matching rating row and genre element, so
    duplicates multiply the count. A genre needs at least `min_titles` entries in the decade,
    including entries with no votes.
    """
    bucketed_titles = bucket_by_decade(titles, from_year, until_year, width)
    rated_titles = lookup_join(bucketed_titles, rating_totals(ratings), "tconst")
    totals = sum_by(explode_genres(rated_titles), ["decade", "genre"], TOTAL_COLUMNS)
    return filter_min_support(totals, min_titles).select(
        "decade",
        "genre",
        "entries",
        "total_votes",
        weighted_rating().alias("rating"),
        plain_rating().alias("plain_rating"),
    )


def top_genres_by_decade(
    titles: DataFrame,
    ratings: DataFrame,
    from_year: int = FROM_YEAR,
    until_year: int = UNTIL_YEAR,
    width: int = 10,
    min_titles: int = 5,
    k: int = 3,
) -> DataFrame:
    """Return the top `k` genres per decade by vote-weighted rating (see `genre_decade_ratings`)."""
    genre_ratings = genre_decade_ratings(
        titles, ratings, from_year, until_year, width, min_titles
    )
    return rank_genres(genre_ratings, k)


def rank_genres(genre_ratings: DataFrame, k: int) -> DataFrame:
    """Return `decade`, `rank`, `genre` and `rating` for the top `k` genres per decade.

    Genres with no votes rank last.
    """
    ranked = top_k_per_group(
        genre_ratings, ["decade"], [score_desc("rating"), "genre"], k
    )
    return ranked.select("decade", "rank", "genre", "rating")


def genre_lists(ranked_genres: DataFrame) -> DataFrame:
    """Collect `top_genres_by_decade` into one row per decade, with `genres` in rank order.

    Rows are sorted by ascending decade.
    """
    decade_lists = collect_ranked(
        ranked_genres, ["decade"], ["genre", "rating"], "genres"
    )
    # The year range bounds the row count, so sort in a single partition. A distributed sort with
    # range sampling would only add two stages.
    return decade_lists.coalesce(1).sortWithinPartitions("decade")


def genre_pairs(titles: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and `lift` (observed over expected) for each genre pair.

    Titles are pre-aggregated by genre combination, so pairs are generated once per combination
    rather than once per title. Duplicates do not affect the result.
    """
    combinations = store(
        count_by(
            get_title_years_and_genres(titles.filter(F.size("genres") > 0)),
            ["genres"],
            "title_count",
        ),
        titles=F.sum("title_count"),
    )
    genre_counts = sum_by(explode_genres(combinations.rows), ["genre"], ["title_count"])
    pairs = combinations.rows.select(
        "*", F.posexplode("genres").alias("place", "genre_a")
    ).select(
        "*",
        F.explode(F.slice("genres", F.col("place") + 2, F.size("genres"))).alias(
            "genre_b"
        ),
    )
    expected_count = (
        F.col("count_a").cast("double")
        * F.col("count_b")
        / combinations.figures["titles"]
    )
    lift = (F.col("title_count") / expected_count).alias("lift")
    return (
        sum_by(pairs, ["genre_a", "genre_b"], ["title_count"])
        .join(genre_counts.toDF("genre_a", "count_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "count_b"), "genre_b")
        .select("genre_a", "genre_b", "title_count", lift)
    )

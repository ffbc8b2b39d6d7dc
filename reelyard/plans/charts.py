"""Title rankings. All but `ranked_ratings` use one rating per title, from `deduplicate_ratings`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.defaults import FILM_AND_SERIES_TYPES
from reelyard.functions.scores import score_desc, weighted_score
from reelyard.functions.years import year_bucket
from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.numbering import add_row_numbers, add_running_total
from reelyard.operators.ranking import top_k_per_group
from reelyard.plans.ratings import deduplicate_ratings
from reelyard.plans.titles import filter_title_types, explode_genres
from reelyard.sources.schemas import RATINGS
from reelyard.storage.scratch import materialize


def chart_order() -> list[Column]:
    """Return the chart sort order: rating descending, votes descending, then ID ascending."""
    return [F.desc("average_rating"), F.desc("num_votes"), F.asc("tconst")]


def ranked_ratings(ratings: DataFrame) -> DataFrame:
    """Return all ratings in chart order with a `position`. Equal ratings share a `rating_rank`."""
    histogram = count_by(ratings, ["average_rating"], "rows")
    histogram = add_running_total(
        histogram, [F.desc("average_rating")], "rows", "rows_above"
    )
    ranks = histogram.select(
        "average_rating", (F.col("rows_above") + 1).alias("rating_rank")
    )
    ranked = lookup_join(ratings, materialize(ranks), "average_rating")
    return add_row_numbers(
        ranked.select("rating_rank", *RATINGS.columns), chart_order(), "position"
    )


def top_titles_by_genre_year(
    titles: DataFrame, ratings: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` rated titles per genre and year, ranked by `chart_order`."""
    dated_titles = titles.filter(F.col("start_year").isNotNull()).select(
        "tconst", "start_year", "genres"
    )
    candidates = lookup_join(
        explode_genres(dated_titles).distinct(), deduplicate_ratings(ratings), "tconst"
    )
    ranked = top_k_per_group(candidates, ["start_year", "genre"], chart_order(), k)
    return ranked.select("start_year", "genre", "rank", *RATINGS.columns)


def weighted_title_chart(
    titles: DataFrame,
    ratings: DataFrame,
    prior_votes: int = 10_000,
    title_types: Sequence[str] = FILM_AND_SERIES_TYPES,
    k: int = 100,
) -> DataFrame:
    """Return the top `k` titles per type by Bayesian average, which discounts low vote counts.

    The score is the title's rating after adding `prior_votes` votes at the mean of all titles.
    """
    deduped_ratings = deduplicate_ratings(ratings)
    global_mean = deduped_ratings.agg(F.avg("average_rating")).scalar()
    score = F.try_divide(
        weighted_score() + prior_votes * global_mean,
        F.col("num_votes") + float(prior_votes),
    )
    candidates = (
        filter_title_types(titles, title_types)
        .groupBy("tconst", "title_type")
        .agg(F.min("primary_title").alias("primary_title"))
        .join(deduped_ratings, "tconst")
        .withColumn("score", score)
    )
    return top_k_per_group(
        candidates, ["title_type"], [score_desc("score"), "tconst"], k
    ).select(
        "title_type",
        "rank",
        "tconst",
        "primary_title",
        "average_rating",
        "num_votes",
        "score",
    )


def title_standing(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each rated title with its cohort of the same type and decade.

    Returns the fraction of the cohort rated lower and the cohort median. Both are exact and are
    computed from a histogram of ratings, so the titles themselves are never sorted.
    """
    cohort_keys = ["title_type", "decade"]
    title_cohorts = titles.select(
        "tconst", "title_type", year_bucket("start_year").alias("decade")
    )
    title_cohorts = title_cohorts.filter(
        F.col("title_type").isNotNull() & F.col("decade").isNotNull()
    )
    rated_titles = materialize(
        lookup_join(
            title_cohorts.distinct(), deduplicate_ratings(ratings), "tconst"
        ).select("tconst", *cohort_keys, F.col("average_rating").alias("rating"))
    )
    bin_keys = [*cohort_keys, "rating"]
    histogram = add_running_total(
        count_by(rated_titles, bin_keys, "peers"), bin_keys, "peers", "before"
    )
    cohort_totals = histogram.groupBy(*cohort_keys).agg(
        F.min("before").alias("before_cohort"), F.sum("peers").alias("peer_count")
    )
    histogram = lookup_join(histogram, cohort_totals, cohort_keys)
    count_below = F.col("before") - F.col("before_cohort")
    cohort_size = F.col("peer_count")
    median_bins = histogram.filter(
        cohort_size.between(2 * count_below, 2 * (count_below + F.col("peers")))
    )
    medians = median_bins.groupBy(*cohort_keys).agg(
        F.avg("rating").alias("peer_median")
    )
    bin_stats = lookup_join(histogram, medians, cohort_keys).select(
        *bin_keys,
        "peer_count",
        (count_below / cohort_size).alias("share_below"),
        "peer_median",
    )
    return lookup_join(rated_titles, materialize(bin_stats), bin_keys).select(
        "tconst", *bin_stats.columns
    )

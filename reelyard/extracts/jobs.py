"""Extract jobs that run on the stored tables in `data_dir`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.defaults import (
    BASE_PERIOD,
    CREW_PERIODS,
    FILM_AND_SERIES_TYPES,
    FROM_YEAR,
    TARGET_PERIOD,
    UNTIL_YEAR,
)
from reelyard.functions.fields import split_list, to_double, to_int
from reelyard.functions.scores import score_desc, is_highly_rated, weighted_score
from reelyard.functions.years import (
    Period,
    in_periods,
    in_year_range,
    period_weight,
    year_bucket,
)
from reelyard.operators.aggregates import (
    count_by,
    count_distinct_by,
    group_mean,
    filter_min_support,
    period_delta,
    sum_by,
)
from reelyard.operators.joins import lookup_join, semi_join
from reelyard.operators.ranking import top_k, top_k_per_group
from reelyard.plans import genres, leaderboards
from reelyard.plans.credits import (
    attach_names,
    fill_null_role_lists,
    mentions,
    period_crew,
    person_titles,
)
from reelyard.plans.ratings import (
    TOTAL_COLUMNS,
    deduplicate_ratings,
    rating_totals,
    weighted_rating,
)
from reelyard.plans.titles import bucket_by_decade, filter_title_types, explode_genres
from reelyard.sources.catalog import Catalog
from reelyard.sources.parsing import extract_raw_fields
from reelyard.sources.schemas import CREW, RATINGS, TITLES

TITLE_OUTLINE = ("tconst", "title_type", "start_year", "genres")


def title_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split title lines into raw string fields, with null for absent fields and null sentinels."""
    return extract_raw_fields(Catalog(spark, data_dir).lines(TITLES), TITLES)


def crew_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the director and writer arrays from every crew line, including invalid lines."""
    fields_df = extract_raw_fields(Catalog(spark, data_dir).lines(CREW), CREW)
    return fields_df.withColumns(
        {name: split_list(F.col(name)) for name in ("directors", "writers")}
    )


def rating_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating line's raw text and parsed numbers, which are null if malformed."""
    return extract_raw_fields(Catalog(spark, data_dir).lines(RATINGS), RATINGS).select(
        "line_id",
        F.col("average_rating").alias("rating_text"),
        to_double(F.col("average_rating")).alias("average_rating"),
        F.col("num_votes").alias("votes_text"),
        to_int(F.col("num_votes")).alias("num_votes"),
    )


def usable_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with a non-null year and genre list, as required by the genre analyses."""
    return _load_title_attributes(spark, data_dir).filter(
        F.isnotnull("start_year") & F.isnotnull("genres")
    )


def films_and_series(
    spark: SparkSession,
    data_dir: str,
    title_types: Sequence[str] = FILM_AND_SERIES_TYPES,
) -> DataFrame:
    """Return titles of the types included in the genre growth analysis."""
    return filter_title_types(_load_title_attributes(spark, data_dir), title_types)


def studied_titles(
    spark: SparkSession,
    data_dir: str,
    from_year: int = FROM_YEAR,
    until_year: int = UNTIL_YEAR,
) -> DataFrame:
    """Return titles in the year range covered by the decade rankings."""
    return _load_title_attributes(spark, data_dir).filter(
        in_year_range("start_year", from_year, until_year)
    )


def period_titles(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = CREW_PERIODS
) -> DataFrame:
    """Return titles in the periods used to count titles per person."""
    return _load_title_attributes(spark, data_dir).filter(
        in_periods("start_year", periods)
    )


def title_decades(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Return every title with its release decade."""
    return _load_title_attributes(spark, data_dir).withColumn(
        "decade", year_bucket("start_year", width)
    )


def genre_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode titles into one row per genre list element."""
    return explode_genres(_load_title_attributes(spark, data_dir))


def growth_weights(
    spark: SparkSession,
    data_dir: str,
    base: Period = BASE_PERIOD,
    target: Period = TARGET_PERIOD,
) -> DataFrame:
    """Return each film and series with its contribution to genre growth: -1, 0 or 1."""
    weight = period_weight("start_year", base, target)
    return films_and_series(spark, data_dir).withColumn("weight", weight)


def growth_by_genre(
    spark: SparkSession,
    data_dir: str,
    base: Period = BASE_PERIOD,
    target: Period = TARGET_PERIOD,
) -> DataFrame:
    """Return each genre's base and target period counts and the growth between them."""
    title_genres_df = explode_genres(films_and_series(spark, data_dir))
    return period_delta(title_genres_df, ["genre"], "start_year", base, target)


def established_genres(
    spark: SparkSession, data_dir: str, min_titles: int = 5
) -> DataFrame:
    """Return the genres per decade that meet the minimum support before joining ratings."""
    title_genres_df = explode_genres(bucket_by_decade(Catalog(spark, data_dir).titles))
    return filter_min_support(
        count_by(title_genres_df, ["decade", "genre"], "entries"), min_titles
    )


def acclaimed_ratings(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    """Return ratings that pass both the rating and vote count thresholds."""
    return Catalog(spark, data_dir).ratings.filter(is_highly_rated(**thresholds))


def rating_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its contribution to a vote-weighted mean."""
    return Catalog(spark, data_dir).ratings.withColumn(
        "weighted_score", weighted_score()
    )


def most_voted_titles(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top `k` titles by votes, which most influence vote-weighted ratings."""
    return top_k(
        deduplicate_ratings(Catalog(spark, data_dir).ratings),
        [F.desc("num_votes"), "tconst"],
        k,
    )


def film_and_series_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of films and series."""
    return semi_join(
        Catalog(spark, data_dir).ratings, films_and_series(spark, data_dir), "tconst"
    )


def title_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated titles in the analysis year range with their decade and rating totals."""
    catalog = Catalog(spark, data_dir)
    return lookup_join(
        bucket_by_decade(catalog.titles), rating_totals(catalog.ratings), "tconst"
    )


def type_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote-weighted rating per title type and decade.

    As in `genre_decade_ratings`, duplicates are kept: each title row is counted once for every
    rating row with the same id.
    """
    totals_df = rating_totals(Catalog(spark, data_dir).ratings)
    rated_df = lookup_join(title_decades(spark, data_dir), totals_df, "tconst")
    return sum_by(rated_df, ["title_type", "decade"], TOTAL_COLUMNS).select(
        "title_type",
        "decade",
        "entries",
        "total_votes",
        weighted_rating().alias("rating"),
    )


def genre_rating_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating per decade, sorted by genre and decade."""
    return _load_genre_ratings(spark, data_dir).orderBy("genre", "decade")


def best_decades_by_genre(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the `k` highest-rated decades for each genre."""
    order_by = [score_desc("rating"), "decade"]
    return top_k_per_group(_load_genre_ratings(spark, data_dir), ["genre"], order_by, k)


def genre_lists_by_decade(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row per decade, in ascending order, with an array of its top genres."""
    catalog = Catalog(spark, data_dir)
    return genres.genre_lists(
        genres.top_genres_by_decade(catalog.titles, catalog.ratings, **options)
    )


def person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and name of every person record."""
    return Catalog(spark, data_dir).people.select(
        "nconst", F.col("primary_name").alias("name")
    )


def complete_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crew records with null role arrays replaced by empty arrays."""
    return fill_null_role_lists(Catalog(spark, data_dir).crew)


def crew_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per director or writer credit, including duplicates."""
    return mentions(Catalog(spark, data_dir).crew)


def film_and_series_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crew records of films and series."""
    return semi_join(
        Catalog(spark, data_dir).crew, films_and_series(spark, data_dir), "tconst"
    )


def rated_director_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's distinct rated titles, using each title's most-voted rating."""
    catalog = Catalog(spark, data_dir)
    return person_titles(
        lookup_join(catalog.crew, deduplicate_ratings(catalog.ratings), "tconst"),
        ["directors"],
    )


def director_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's mean rating over distinct titles, including unnamed directors."""
    mean_ratings_df = group_mean(
        rated_director_credits(spark, data_dir), ["nconst"], "average_rating"
    )
    return mean_ratings_df.withColumnRenamed("mean", "rating")


def director_candidates(
    spark: SparkSession, data_dir: str, min_titles: int = 3
) -> DataFrame:
    """Return all named directors eligible for the leaderboard based on highly rated titles."""
    catalog = Catalog(spark, data_dir)
    totals_df = rating_totals(acclaimed_ratings(spark, data_dir))
    return leaderboards.director_ratings(
        totals_df, catalog.crew, catalog.people, min_titles
    )


def best_directors_overall(
    spark: SparkSession, data_dir: str, min_titles: int = 3, k: int = 10
) -> DataFrame:
    """Return the top `k` directors by mean rating over all their distinct rated titles."""
    mean_ratings_df = filter_min_support(director_averages(spark, data_dir), min_titles)
    named_df = attach_names(mean_ratings_df, Catalog(spark, data_dir).people)
    return top_k(named_df, [score_desc("rating"), "name", "nconst"], k)


def period_title_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count distinct titles per person id in the crew periods, including ids not in `people`."""
    catalog = Catalog(spark, data_dir)
    credits_df = mentions(period_crew(catalog.crew, catalog.titles, **options))
    return count_distinct_by(credits_df, ["nconst"], "tconst", "title_count")


def prolific_candidates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return everyone in `people` who is eligible for the prolific crew leaderboard."""
    counts_df = period_title_counts(spark, data_dir, **options)
    return attach_names(counts_df, Catalog(spark, data_dir).people, default="")


def _load_title_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).titles.select(*TITLE_OUTLINE)


def _load_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    genre_ratings_df = genres.genre_decade_ratings(catalog.titles, catalog.ratings)
    return genre_ratings_df.select("genre", "decade", "rating")

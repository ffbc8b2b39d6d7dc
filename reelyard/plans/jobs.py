"""Batch job entry points that run analyses on the tables in `data_dir`.

`options` are forwarded to the analysis function of the same name. Jobs that persist a table write
it under `output_dir`, which defaults to a new directory in the shared scratch location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.unions import union_all
from reelyard.plans import (
    audits,
    careers,
    charts,
    credits,
    cube,
    estimates,
    feed,
    genres,
    leaderboards,
    ratings,
    repairs,
    report,
    trends,
)
from reelyard.sources.catalog import Catalog
from reelyard.sources.export import FORMATS, export_result, read_export
from reelyard.sources.lines import restore_delivery
from reelyard.storage.folders import write_table
from reelyard.storage.scratch import new_scratch_path


def catalog_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the four main analyses on the archived raw input, quarantining invalid lines."""
    output_dir = output_dir or new_scratch_path(spark, "catalog_report")
    input_dir = f"{output_dir}/delivery"
    restore_delivery(spark, Catalog(spark, data_dir).all_lines(), input_dir)
    return report.run_report(spark, input_dir, output_dir, strict=False)


def genre_growth(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the genres whose film and series count grew most between two periods."""
    return genres.genre_growth(Catalog(spark, data_dir).titles, **options)


def top_genres_by_decade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Return the top genres per decade by vote-weighted rating, and write one list per decade."""
    output_dir = output_dir or new_scratch_path(spark, "top_genres_by_decade")
    catalog = Catalog(spark, data_dir)
    ranked = genres.top_genres_by_decade(catalog.titles, catalog.ratings, **options)
    decade_lists = write_table(genres.genre_lists(ranked), f"{output_dir}/genre_lists")
    exploded = decade_lists.select(
        "decade", F.posexplode("genres").alias("place", "entry")
    )
    return exploded.select("decade", (F.col("place") + 1).alias("rank"), "entry.*")


def top_directors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top directors by the mean rating of their highly rated titles."""
    catalog = Catalog(spark, data_dir)
    return leaderboards.top_directors(
        catalog.people, catalog.ratings, catalog.crew, **options
    )


def prolific_crew(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the people who directed or wrote the most titles in the selected periods."""
    catalog = Catalog(spark, data_dir)
    return leaderboards.prolific_crew(
        catalog.titles, catalog.people, catalog.crew, **options
    )


def export_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full `prolific_crew` ranking in every format and read each export back."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    ranking = prolific_crew(spark, data_dir, k=None)
    export_result(ranking, output_dir)
    exports = {
        fmt: read_export(spark, output_dir, fmt, ranking.schema) for fmt in FORMATS
    }
    return union_all(
        df.select(F.lit(fmt).alias("format"), "*") for fmt, df in exports.items()
    )


def genre_period_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count titles per genre in two periods, separately for films and series."""
    return genres.genre_period_counts(Catalog(spark, data_dir).titles, **options)


def genre_decade_ratings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute ratings, entry counts and vote totals per genre and decade."""
    catalog = Catalog(spark, data_dir)
    return genres.genre_decade_ratings(catalog.titles, catalog.ratings, **options)


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each genre pair."""
    return genres.genre_pairs(Catalog(spark, data_dir).titles)


def genre_trends_by_year(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each genre's title count and share per year."""
    return trends.genre_trends_by_year(Catalog(spark, data_dir).titles, **options)


def forecast_genre_output(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast each genre's yearly title count from its linear trend."""
    return trends.forecast_genre_output(Catalog(spark, data_dir).titles, **options)


def series_running_by_year(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count running, started and ended series per genre and year."""
    return trends.series_running_by_year(Catalog(spark, data_dir).titles, **options)


def rated_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write titles joined with their ratings, partitioned by decade."""
    output_dir = output_dir or new_scratch_path(spark, "rated_titles")
    catalog = Catalog(spark, data_dir)
    # Rebalancing writes each small partition as one file and splits large ones across tasks.
    df = ratings.rated_titles(catalog.titles, catalog.ratings).hint(
        "rebalance", "decade"
    )
    return write_table(df, f"{output_dir}/rated_titles", partition_by=["decade"])


def eligible_ratings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return ratings for titles that have genres and a start year in the selected range."""
    catalog = Catalog(spark, data_dir)
    return ratings.eligible_ratings(catalog.ratings, catalog.titles, **options)


def period_crew(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return crew records for titles released in the selected periods."""
    catalog = Catalog(spark, data_dir)
    return credits.period_crew(catalog.crew, catalog.titles, **options)


def acclaimed_director_credits(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return each highly rated title paired with each of its directors."""
    catalog = Catalog(spark, data_dir)
    return credits.acclaimed_director_credits(catalog.ratings, catalog.crew, **options)


def distinct_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one credit per person and title, with the person's roles on that title."""
    output_dir = output_dir or new_scratch_path(spark, "distinct_credits")
    df = credits.distinct_credits(Catalog(spark, data_dir).crew)
    return write_table(df, f"{output_dir}/credits")


def title_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each title enriched with its rating and its director and writer names."""
    output_dir = output_dir or new_scratch_path(spark, "title_details")
    catalog = Catalog(spark, data_dir)
    df = credits.title_details(
        catalog.titles, catalog.ratings, catalog.crew, catalog.people
    )
    return write_table(df, f"{output_dir}/title_details")


def director_mean_ratings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each named director's mean rating across all their rated titles."""
    catalog = Catalog(spark, data_dir)
    return leaderboards.director_mean_ratings(
        catalog.people, catalog.ratings, catalog.crew, **options
    )


def top_directors_by_threshold(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute the director leaderboard for each combination of rating and vote thresholds."""
    catalog = Catalog(spark, data_dir)
    return leaderboards.top_directors_by_threshold(
        catalog.people, catalog.ratings, catalog.crew, **options
    )


def person_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct titles directed or written by each person in the people table."""
    catalog = Catalog(spark, data_dir)
    return leaderboards.person_title_counts(catalog.people, catalog.crew)


def prolific_crew_by_period(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the most prolific people per period, with their previous period's title count."""
    catalog = Catalog(spark, data_dir)
    return leaderboards.prolific_crew_by_period(
        catalog.titles, catalog.people, catalog.crew, **options
    )


def top_crew_by_genre(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top directors and top writers of highly rated titles per genre."""
    catalog = Catalog(spark, data_dir)
    return leaderboards.top_crew_by_genre(
        catalog.titles, catalog.people, catalog.ratings, catalog.crew, **options
    )


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each director's and writer's title count, active years, rating and main genre."""
    catalog = Catalog(spark, data_dir)
    return careers.career_summary(catalog.titles, catalog.ratings, catalog.crew)


def person_best_titles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each director's and writer's top-rated titles as an ordered list."""
    catalog = Catalog(spark, data_dir)
    return careers.person_best_titles(catalog.ratings, catalog.crew, **options)


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directed title with its director's statistics from prior years."""
    catalog = Catalog(spark, data_dir)
    return careers.director_track_record(catalog.titles, catalog.ratings, catalog.crew)


def ranked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with a global rank."""
    return charts.ranked_ratings(Catalog(spark, data_dir).ratings)


def top_titles_by_genre_year(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the top-rated titles per genre and year."""
    catalog = Catalog(spark, data_dir)
    return charts.top_titles_by_genre_year(catalog.titles, catalog.ratings, **options)


def weighted_title_chart(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top films and series, down-weighting ratings with few votes."""
    catalog = Catalog(spark, data_dir)
    return charts.weighted_title_chart(catalog.titles, catalog.ratings, **options)


def title_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rated title's relative rank within its title type and decade."""
    catalog = Catalog(spark, data_dir)
    return charts.title_standing(catalog.titles, catalog.ratings)


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title counts and ratings by type, decade and genre, with all subtotals."""
    catalog = Catalog(spark, data_dir)
    return cube.catalog_cube(catalog.titles, catalog.ratings)


def rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each title's rating history as versions with validity intervals (SCD Type 2)."""
    output_dir = output_dir or new_scratch_path(spark, "rating_history")
    df = feed.rating_history(Catalog(spark, data_dir).rating_updates)
    return write_table(df, f"{output_dir}/rating_history")


def trending_titles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the titles that gained the most votes in each week."""
    return feed.trending_titles(Catalog(spark, data_dir).rating_updates, **options)


def top_directors_by_month(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute month-end snapshots of the director leaderboard."""
    catalog = Catalog(spark, data_dir)
    return feed.top_directors_by_month(
        catalog.people, catalog.ratings, catalog.crew, catalog.rating_updates, **options
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each table, distinguishing exact duplicates from conflicting rows."""
    return audits.key_audit(Catalog(spark, data_dir).all_records())


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title and person foreign keys with no matching record."""
    catalog = Catalog(spark, data_dir)
    return audits.reference_audit(
        catalog.titles, catalog.ratings, catalog.crew, catalog.people
    )


def id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for IDs that fail to match only because of case or surrounding spaces."""
    catalog = Catalog(spark, data_dir)
    return repairs.id_repairs(
        catalog.titles, catalog.ratings, catalog.crew, catalog.people
    )


def genre_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants that split a genre's results to the most common spelling."""
    return repairs.genre_spellings(Catalog(spark, data_dir).titles)


def plausibility_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find records with implausible values, such as a credit before the person's birth."""
    catalog = Catalog(spark, data_dir)
    return repairs.plausibility_audit(
        catalog.titles, catalog.ratings, catalog.crew, catalog.people, **options
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and value range for every catalog column."""
    return audits.column_profile(Catalog(spark, data_dir).all_records())


def approx_crew_by_genre_decade(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the distinct crew count per genre, by decade and overall."""
    catalog = Catalog(spark, data_dir)
    return estimates.approx_crew_by_genre_decade(
        catalog.titles, catalog.crew, **options
    )


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote count quantiles per genre and decade."""
    catalog = Catalog(spark, data_dir)
    return estimates.approx_vote_quantiles(catalog.titles, catalog.ratings)


def approx_busiest_crew(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find heavy hitters: person IDs that account for a large share of all credits."""
    return estimates.approx_busiest_crew(Catalog(spark, data_dir).crew, **options)

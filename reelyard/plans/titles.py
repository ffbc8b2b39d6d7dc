"""Transformations of the titles table shared across analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.defaults import FROM_YEAR, UNTIL_YEAR
from reelyard.functions.years import in_year_range, year_bucket


def filter_title_types(titles: DataFrame, title_types: Sequence[str]) -> DataFrame:
    """Return the rows whose `title_type` exactly matches one of `title_types`."""
    return titles.filter(F.col("title_type").isin(list(title_types)))


def bucket_by_decade(
    titles: DataFrame,
    from_year: int = FROM_YEAR,
    until_year: int = UNTIL_YEAR,
    width: int = 10,
) -> DataFrame:
    """Return `tconst`, `decade` and `genres` for rows in the year range with non-null genres."""
    is_eligible = (
        in_year_range("start_year", from_year, until_year) & F.col("genres").isNotNull()
    )
    decade = year_bucket("start_year", width).alias("decade")
    return titles.filter(is_eligible).select("tconst", decade, "genres")


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode `genres` into `genre`, keeping duplicates. Null or empty arrays produce no rows."""
    return df.withColumn("genre", F.explode("genres")).drop("genres")


def get_title_genres(titles: DataFrame) -> DataFrame:
    """Return the distinct (`tconst`, `genre`) pairs across all rows of each title."""
    return explode_genres(titles.select("tconst", "genres")).distinct()


def get_title_years(titles: DataFrame) -> DataFrame:
    """Return the earliest `start_year` for each title, excluding titles without one."""
    titles_with_year = titles.filter(F.col("start_year").isNotNull())
    return titles_with_year.groupBy("tconst").agg(
        F.min("start_year").alias("start_year")
    )


def get_title_years_and_genres(titles: DataFrame) -> DataFrame:
    """Return one row per title with its earliest `start_year` and sorted, distinct `genres`."""
    return (
        titles.withColumn("genre", F.explode_outer("genres"))
        .groupBy("tconst")
        .agg(
            F.min("start_year").alias("start_year"),
            F.sort_array(F.collect_set("genre")).alias("genres"),
        )
    )

"""Model inputs for titles: per-title metadata and categorical attributes (crew, genre, type)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.joins import lookup_join
from reelyard.plans.credits import mentions

ATTRIBUTE_KEYS = ["trait", "kind"]
GENRE = "genre"
TYPE = "type"


def aggregate_title_metadata(titles: DataFrame) -> DataFrame:
    """Aggregate to one row per title with year, type, runtime, adult flag and distinct genres."""
    return (
        titles.withColumn("genre", F.explode_outer("genres"))
        .groupBy("tconst")
        .agg(
            F.min("start_year").alias("start_year"),
            F.min("title_type").alias("title_type"),
            F.max("runtime_minutes").alias("runtime_minutes"),
            F.bool_or(F.col("is_adult") == 1).alias("is_adult"),
            F.sort_array(F.collect_set("genre")).alias("genres"),
        )
    )


def extract_crew_attributes(
    titles: DataFrame, crew: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return an attribute row per distinct director and writer of a title, with `kind` as the role.

    As with the other extractors, the output includes `tconst` and the `extra_cols` of `titles`.
    """
    credits = mentions(
        lookup_join(crew, titles.select("tconst", *extra_cols), "tconst")
    )
    return (
        credits.select("tconst", *extra_cols, "nconst", "role")
        .toDF("tconst", *extra_cols, *ATTRIBUTE_KEYS)
        .distinct()
    )


def extract_type_attributes(
    titles: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return exactly one attribute row per title, mapping null types to the empty string."""
    return _select_attributes(
        titles, extra_cols, TYPE, F.coalesce("title_type", F.lit(""))
    )


def extract_genre_attributes(
    titles: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one attribute row per title and genre."""
    return _select_attributes(titles, extra_cols, GENRE, F.explode("genres"))


def _select_attributes(
    titles: DataFrame, extra_cols: Sequence[str], kind: str, value: Column
) -> DataFrame:
    return titles.select(
        "tconst", *extra_cols, F.lit(kind).alias("kind"), value.alias("trait")
    )

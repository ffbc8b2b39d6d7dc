"""Explodes the crew table's arrays into rows and resolves person IDs to names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.defaults import CREW_PERIODS, MIN_VOTES, RATING_THRESHOLD
from reelyard.functions.lists import or_empty, pooled
from reelyard.functions.scores import is_highly_rated
from reelyard.functions.years import Period, in_periods
from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import (
    materialize_and_maybe_broadcast,
    lookup_join,
    semi_join,
)
from reelyard.operators.ranking import top_k_per_group
from reelyard.plans.ratings import deduplicate_ratings

DIRECTOR = "director"
WRITER = "writer"
ROLE_LISTS = ("directors", "writers")


def mentions(crew: DataFrame) -> DataFrame:
    """Explode both role arrays into `role` and `nconst`, keeping duplicates and other columns."""
    title_cols = _title_columns(crew)
    exploded = crew.withColumn("_directors", F.size(or_empty("directors"))).select(
        *title_cols,
        "_directors",
        F.posexplode(pooled(*ROLE_LISTS)).alias("_place", "nconst"),
    )
    role = F.when(F.col("_place") < F.col("_directors"), DIRECTOR).otherwise(WRITER)
    return exploded.select(*title_cols, role.alias("role"), "nconst")


def split_by_role(credits: DataFrame) -> list[DataFrame]:
    """Split rows with the `mentions` schema into (director_id, tconst) and (writer_id, tconst)."""
    return [
        credits.filter(F.col("role") == role).select(
            F.col("nconst").alias(f"{role}_id"), "tconst"
        )
        for role in (DIRECTOR, WRITER)
    ]


def person_titles(crew: DataFrame, role_cols: Sequence[str] = ROLE_LISTS) -> DataFrame:
    """Return the distinct (`nconst`, `tconst`) pairs for people listed in any of `role_cols`.

    Other title columns are passed through. Joining them to `crew` before the explode is cheaper.
    """
    credits = crew.select(
        F.explode(pooled(*role_cols)).alias("nconst"), *_title_columns(crew)
    )
    # Joins infer this filter. Making it explicit lets all consumers reuse one plan and one shuffle.
    return credits.filter(F.col("nconst").isNotNull()).distinct()


def distinct_credits(crew: DataFrame) -> DataFrame:
    """Return one row per person and title, with `directed`/`wrote` flags and a `mentions` count."""
    return (
        mentions(crew)
        .groupBy("nconst", *_title_columns(crew))
        .agg(
            F.bool_or(F.col("role") == DIRECTOR).alias("directed"),
            F.bool_or(F.col("role") == WRITER).alias("wrote"),
            F.count("*").alias("mentions"),
        )
    )


def deduplicate_crew(crew: DataFrame) -> DataFrame:
    """Deduplicate crew so a person appears in one row per title and at most once per role array.

    Only titles with multiple rows are exploded and shuffled.
    """
    duplicate_keys = materialize_and_maybe_broadcast(
        count_by(crew, ["tconst"], "size").filter("size > 1").select("tconst")
    )
    distinct_arrays = (
        F.array_distinct(or_empty(name)).alias(name) for name in ROLE_LISTS
    )
    single_row_crew = lookup_join(crew, duplicate_keys, "tconst", "left_anti").select(
        "tconst", *distinct_arrays
    )
    multi_row_crew = lookup_join(
        crew.select("tconst", *ROLE_LISTS), duplicate_keys, "tconst", "left_semi"
    )
    role_arrays = (
        or_empty(F.when(F.col(role), F.array("nconst")))
        for role in ("directed", "wrote")
    )
    return single_row_crew.union(
        distinct_credits(multi_row_crew).select("tconst", *role_arrays)
    )


def explode_crew_members(crew: DataFrame) -> DataFrame:
    """Explode each crew row into one (`tconst`, `nconst`) row per distinct person."""
    return crew.select(
        "tconst", F.explode(F.array_distinct(pooled(*ROLE_LISTS))).alias("nconst")
    )


def fill_null_role_lists(crew: DataFrame) -> DataFrame:
    """Replace null role arrays with empty arrays."""
    return crew.withColumns({name: or_empty(name) for name in ROLE_LISTS})


def period_crew(
    crew: DataFrame, titles: DataFrame, periods: Sequence[Period] = CREW_PERIODS
) -> DataFrame:
    """Filter crew to titles released in any of `periods`, replacing null arrays with empty ones."""
    return fill_null_role_lists(
        semi_join(crew, titles.filter(in_periods("start_year", periods)), "tconst")
    )


def acclaimed_director_credits(
    ratings: DataFrame,
    crew: DataFrame,
    rating_above: float = RATING_THRESHOLD,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Join each highly rated ratings row to its directors, with their 1-based array `position`."""
    directors = F.posexplode("directors").alias("place", "nconst")
    position = (F.col("place") + 1).alias("position")
    return (
        ratings.filter(is_highly_rated(rating_above, min_votes))
        .join(crew, "tconst")
        .select("*", directors)
        .select("tconst", "nconst", position, "average_rating", "num_votes")
    )


def attach_names(
    person_stats: DataFrame,
    people: DataFrame,
    default: str | None = None,
    first: int | None = None,
) -> DataFrame:
    """Add a `name` to `person_stats`, producing one row per matching row in `people`.

    People missing from `people` are dropped, as are null names unless `default` is given.

    `first` limits each person to that many names in sort order, which is all a top-`first` ranking
    with ties broken by name can show. Neither side then has a hot key, and the join reuses the
    shuffles of both.
    """
    names = _names(people, default)
    if first is None:
        return lookup_join(names, person_stats, "nconst")
    return (
        top_k_per_group(names, ["nconst"], ["name"], first)
        .drop("rank")
        .join(person_stats, "nconst")
    )


def get_display_names(people: DataFrame, default: str | None = None) -> DataFrame:
    """Return each person's minimum `name`. Unnamed people get `default`, or are dropped if None."""
    min_names = people.groupBy("nconst").agg(
        F.min("primary_name").alias("primary_name")
    )
    return _names(min_names, default)


def title_details(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame, people: DataFrame
) -> DataFrame:
    """Enrich each titles row with its rating and the sorted names of its directors and writers.

    Each distinct person found in `people` contributes one name, or an empty string if unnamed.
    """

    def collect_names(role: str) -> Column:
        person = F.when(F.col("role") == role, F.struct("name", "nconst"))
        return F.sort_array(F.collect_set(person)["name"])

    named_credits = lookup_join(
        mentions(crew), get_display_names(people, default=""), "nconst"
    )
    role_by_column = {f"{role}_names": role for role in (DIRECTOR, WRITER)}
    crew_names = named_credits.groupBy("tconst").agg(
        *(collect_names(role_by_column[name]).alias(name) for name in role_by_column)
    )
    details = crew_names.join(deduplicate_ratings(ratings), "tconst", "full")
    return lookup_join(titles, details, "tconst", "left").select(
        "tconst",
        "title_type",
        "primary_title",
        "start_year",
        "average_rating",
        "num_votes",
        *(or_empty(column).alias(column) for column in role_by_column),
    )


def _title_columns(crew: DataFrame) -> list[str]:
    return [name for name in crew.columns if name not in ROLE_LISTS]


def _names(people: DataFrame, default: str | None) -> DataFrame:
    names = people.select("nconst", F.col("primary_name").alias("name"))
    return (
        names.filter(F.col("name").isNotNull())
        if default is None
        else names.fillna(default)
    )

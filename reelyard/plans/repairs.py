"""Actionable data quality checks for misspelled IDs and genres and for implausible values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.defaults import UNTIL_YEAR
from reelyard.functions.years import in_year_range
from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.unions import union_all
from reelyard.plans.audits import find_dangling_ids, get_foreign_key_relations
from reelyard.plans.credits import person_titles
from reelyard.plans.titles import explode_genres, get_title_years
from reelyard.sources.schemas import PEOPLE, RATINGS, TITLES, TableLayout
from reelyard.storage.scratch import materialize

# Bounds for the plausibility checks.
FIRST_FILM_YEAR = 1874
MAX_RUNTIME_MINUTES = 7 * 24 * 60
MAX_LIFESPAN_YEARS = 122
RATING_SCALE = (1.0, 10.0)


def id_repairs(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame, people: DataFrame
) -> DataFrame:
    """Find dangling IDs from `reference_audit` that match exactly one ID after normalization.

    Normalization ignores case and surrounding spaces. Replacing each ID with its `repaired_id`
    would restore the references counted in `mentions` to the analyses.
    """

    def find_repairs(
        foreign_keys: Mapping[str, DataFrame], known_ids: DataFrame
    ) -> DataFrame:
        unambiguous_ids = (
            known_ids.toDF("id")
            .groupBy(_normalize_text("id"))
            .agg(F.when(F.min("id") == F.max("id"), F.min("id")).alias("repaired_id"))
            .dropna()
        )
        dangling_ids = find_dangling_ids(foreign_keys, known_ids).select(
            "*", _normalize_text("missing_id")
        )
        return lookup_join(dangling_ids, unambiguous_ids, "folded").drop("folded")

    return union_all(
        find_repairs(*relation)
        for relation in get_foreign_key_relations(titles, ratings, crew, people)
    )


def genre_spellings(titles: DataFrame) -> DataFrame:
    """Find genres that differ from a more common spelling only in case or surrounding spaces.

    The analyses treat these variants as separate genres, so their `entries` are not counted under
    the `usual_spelling`.
    """
    genre_counts = count_by(explode_genres(titles), ["genre"], "entries")
    normalized = materialize(genre_counts.select("*", _normalize_text("genre")))
    most_common = F.min(F.struct(-F.col("entries"), "genre"))["genre"].alias(
        "usual_spelling"
    )
    return (
        lookup_join(normalized, normalized.groupBy("folded").agg(most_common), "folded")
        .filter(F.col("genre") != F.col("usual_spelling"))
        .drop("folded")
    )


def plausibility_audit(
    titles: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    people: DataFrame,
    until_year: int = UNTIL_YEAR,
) -> DataFrame:
    """Find well-formed but implausible values, returning one row per record and `problem`.

    `occurrences` counts the record's rows that fail the check. For `credited_before_birth`, it
    counts the person's titles released before their birth year.
    """
    has_valid_year = in_year_range("start_year", FIRST_FILM_YEAR, until_year)
    lifespan = F.col("death_year").cast("bigint") - F.col("birth_year")
    birth_years = (
        people.groupBy("nconst").agg(F.min("birth_year").alias("birth_year")).dropna()
    )
    credits = person_titles(
        lookup_join(crew, get_title_years(titles.filter(has_valid_year)), "tconst")
    )
    violations = [
        _find_violations(
            TITLES,
            titles,
            unlikely_year=~has_valid_year,
            ends_before_start=F.col("end_year") < F.col("start_year"),
            unlikely_runtime=~F.col("runtime_minutes").between(1, MAX_RUNTIME_MINUTES),
            unknown_adult_flag=~F.col("is_adult").isin(0, 1),
        ),
        _find_violations(
            RATINGS,
            ratings,
            rating_off_scale=~F.col("average_rating").between(*RATING_SCALE),
            rated_without_votes=F.col("num_votes") < 1,
        ),
        _find_violations(
            PEOPLE,
            people,
            dies_before_birth=lifespan < 0,
            unlikely_lifetime=lifespan > MAX_LIFESPAN_YEARS,
        ),
        _find_violations(
            PEOPLE,
            lookup_join(credits, birth_years, "nconst"),
            credited_before_birth=F.col("start_year") < F.col("birth_year"),
        ),
    ]
    return count_by(
        union_all(violations), ["source", "record_id", "problem"], "occurrences"
    )


def _normalize_text(col_name: str) -> Column:
    return F.lower(F.trim(col_name)).alias("folded")


def _find_violations(layout: TableLayout, df: DataFrame, **checks: Column) -> DataFrame:
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    check_results = df.select(F.lit(layout.name), layout.key, problem)
    return check_results.toDF("source", "record_id", "problem").filter(
        F.col("problem").isNotNull()
    )

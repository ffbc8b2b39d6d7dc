"""Director ratings adjusted for the type and decade of their titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.years import year_bucket
from reelyard.operators.aggregates import sum_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.solvers import solve_conjugate_gradient
from reelyard.plans.credits import person_titles
from reelyard.plans.ratings import deduplicate_ratings
from reelyard.storage.scratch import materialize, store

RESIDUAL_TOLERANCE = 1e-12

# In exact arithmetic the solver would need at most one step per cohort.
MAX_STEPS_PER_COHORT = 20


def adjusted_director_ratings(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Return each director's raw mean rating and adjusted rating (global mean plus their effect).

    A rating is modeled as the global mean plus a director effect and a cohort (title type and
    decade) effect, fitted by ridge regression with L2 weight `penalty`. Given the cohort effects,
    each director effect has a closed form, so only the cohort effects are solved for, by the
    conjugate gradient method. Each step is one pass over the director-cohort pairs.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, not {penalty}")
    cell_totals = store(
        _cells(titles, ratings, crew), mean=F.sum("rating_sum") / F.sum("titles")
    )
    global_mean = F.lit(cell_totals.figures["mean"]).cast("double")
    director_totals = sum_by(
        cell_totals.rows, ["nconst"], ["titles", "rating_sum"]
    ).select(
        "nconst",
        (F.col("titles") + penalty).alias("divisor"),
        (F.col("rating_sum") - F.col("titles") * global_mean).alias("career_excess"),
    )
    director_cohorts = materialize(
        lookup_join(cell_totals.rows, director_totals, "nconst")
    )
    director_cohorts = director_cohorts.withColumn(
        "share", F.col("titles") / F.col("divisor")
    )
    centered_sum = F.col("rating_sum") - F.col("titles") * global_mean
    cohorts = store(
        director_cohorts.groupBy("cohort").agg(
            (F.sum(F.col("titles") * (1 - F.col("share"))) + penalty).alias("diagonal"),
            F.sum(centered_sum - F.col("share") * F.col("career_excess")).alias(
                "target"
            ),
        ),
        size=F.count("*"),
    )
    cohort_effects = solve_conjugate_gradient(
        cohorts.rows,
        "cohort",
        lambda vector: _cross_cohort_matvec(director_cohorts, vector),
        lambda progress: progress.largest_residual_per_diagonal <= RESIDUAL_TOLERANCE,
        max_steps=MAX_STEPS_PER_COHORT * (cohorts.figures["size"] + 1),
    )
    director_effect = F.sum(
        (centered_sum - F.col("titles") * F.col("value")) / F.col("divisor")
    )
    return (
        lookup_join(director_cohorts, cohort_effects, "cohort")
        .groupBy("nconst")
        .agg(
            F.sum("titles").alias("title_count"),
            (F.sum("rating_sum") / F.sum("titles")).alias("plain_rating"),
            (global_mean + director_effect).alias("adjusted_rating"),
        )
    )


def _cross_cohort_matvec(director_cohorts: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply `vector` by the off-diagonal cohort coupling, per director to avoid a self-join."""
    own_term = F.col("share") * F.col("value")
    other_terms = F.sum(own_term).over(Window.partitionBy("nconst")) - own_term
    products = lookup_join(director_cohorts, vector, "cohort").withColumn(
        "pull", F.col("titles") * other_terms
    )
    return sum_by(products, ["cohort"], ["pull"])


def _cells(titles: DataFrame, ratings: DataFrame, crew: DataFrame) -> DataFrame:
    """Return the count and rating sum of rated titles per director and cohort."""
    decade = year_bucket(F.min("start_year")).cast("string")
    rated_titles = (
        titles.groupBy("tconst")
        .agg(F.concat(decade, F.lit(" "), F.min("title_type")).alias("cohort"))
        .filter(F.col("cohort").isNotNull())
        .join(deduplicate_ratings(ratings), "tconst")
    )
    return (
        person_titles(lookup_join(crew, rated_titles, "tconst"), ["directors"])
        .groupBy("nconst", "cohort")
        .agg(F.count("*").alias("titles"), F.sum("average_rating").alias("rating_sum"))
    )

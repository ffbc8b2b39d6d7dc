"""Predicts a title's rating, or its probability of being highly rated (acclaim).

Each director, writer, genre and title type is target encoded: its history measures how far its
training titles deviate from the mean rating, popularity and acclaim. These statistics are
aggregated over a title's attributes and used as features in a generalized linear model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.defaults import CUTOFF_YEAR
from reelyard.functions.scores import is_highly_rated
from reelyard.models.traits import (
    GENRE,
    ATTRIBUTE_KEYS,
    TYPE,
    extract_crew_attributes,
    aggregate_title_metadata,
    extract_genre_attributes,
    extract_type_attributes,
)
from reelyard.operators.aggregates import sum_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.unions import union_all
from reelyard.plans.credits import DIRECTOR, WRITER
from reelyard.storage.folders import publishing, write_table
from reelyard.storage.scratch import materialize, store

PERSON_KINDS = (DIRECTOR, WRITER)
FEATURE_KINDS = (*PERSON_KINDS, GENRE, TYPE)
HISTORY_METRICS = ("rating", "popularity", "acclaim")
MEASURE_COLUMNS = ("titles", *HISTORY_METRICS)

# Smooth each attribute's statistics towards the mean as if it had this many extra average titles.
PERSON_PRIOR_TITLES = 1.0
CATEGORY_PRIOR_TITLES = 50.0
PRIOR_RECORDS = 0.25

MAX_RUNTIME_MINUTES = 600

# The L2 penalty is divided by the number of examples, so small training sets are regularized most.
L2_PENALTY = 5.0
MIN_PENALTY_PER_EXAMPLE = 1e-4

# Round weights and predictions so they do not depend on floating-point summation order.
DECIMALS = 6


@dataclass(frozen=True)
class PredictionTarget:
    """A label from `HISTORY_METRICS`, with its GLM family and upper bound."""

    name: str
    family: str
    highest: float


RATING = PredictionTarget("rating", "gaussian", 10.0)
ACCLAIM = PredictionTarget("acclaim", "binomial", 1.0)


def build_title_outcomes(ratings: DataFrame) -> DataFrame:
    """Return `rating`, `popularity` (log votes) and `acclaim` for each rated title.

    `acclaim` is 1 if any of the title's rows is highly rated.
    """
    most_voted = F.max(F.struct("num_votes", "average_rating"))
    return ratings.groupBy("tconst").agg(
        most_voted["average_rating"].alias("rating"),
        F.log1p(F.greatest(most_voted["num_votes"], F.lit(0))).alias("popularity"),
        F.max(is_highly_rated().cast("double")).alias("acclaim"),
    )


class ReceptionModel:
    """A model persisted in `model_dir` as two tables: attribute statistics and weights."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self._records = spark.read.parquet(f"{model_dir}/track_records")
        self._fit = spark.read.parquet(f"{model_dir}/weights").first()

    @classmethod
    def train(
        cls,
        training_df: DataFrame,
        crew: DataFrame,
        target: PredictionTarget,
        model_dir: str,
    ) -> "ReceptionModel":
        """Fit and save a model on `aggregate_title_metadata` joined to `build_title_outcomes`."""
        training = store(
            training_df,
            varies=F.min(target.name) < F.max(target.name),
            **{name: F.round(F.avg(name), DECIMALS) for name in HISTORY_METRICS},
        )
        means = training.figures
        deviations = {name: F.col(name) - means[name] for name in HISTORY_METRICS}
        centered = training.rows.withColumns({"titles": F.lit(1), **deviations})
        attributes = materialize(
            _build_attributes(centered, crew, keep=MEASURE_COLUMNS)
        )
        baseline = (
            target.highest / 2 if means[target.name] is None else means[target.name]
        )
        spark = training_df.sparkSession
        with publishing(spark, model_dir) as output_dir:
            stats = write_table(
                sum_by(attributes, ATTRIBUTE_KEYS, MEASURE_COLUMNS),
                f"{output_dir}/track_records",
            )
            if training.figures["varies"]:
                examples = _add_feature_aggregates(
                    training.rows, _leave_one_out_stats(attributes, stats)
                )
                family, (intercept, weights) = target.family, _fit(examples, target)
            else:
                family, intercept, weights = "gaussian", baseline, {}
            spark.range(0, 1, numPartitions=1).select(
                F.lit(family).alias("family"),
                F.lit(target.highest).alias("highest"),
                F.lit(baseline).alias("baseline"),
                F.lit(intercept).alias("intercept"),
                *(
                    F.lit(weights.get(name, 0.0)).alias(name)
                    for name in _feature_columns()
                ),
            ).write.parquet(f"{output_dir}/weights")
        return cls(spark, model_dir)

    def predict(self, titles: DataFrame, crew: DataFrame) -> DataFrame:
        """Add `prediction` and `baseline` (the training mean) to `aggregate_title_metadata` rows."""
        features_df = _add_feature_aggregates(
            titles,
            lookup_join(_build_attributes(titles, crew), self._records, ATTRIBUTE_KEYS),
        )
        terms = (
            self._fit[name] * feature for name, feature in _feature_columns().items()
        )
        score = sum(terms, F.lit(self._fit.intercept))
        if self._fit.family == "binomial":
            score = 1 / (1 + F.exp(-score))
        clipped = F.least(F.greatest(score, F.lit(0.0)), F.lit(self._fit.highest))
        return features_df.select(
            *titles.columns,
            F.round(clipped, DECIMALS).alias("prediction"),
            F.lit(self._fit.baseline).alias("baseline"),
        )


def predict_title_rating(
    titles: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    model_dir: str,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Train and save a model on titles before `cutoff_year`, then predict later titles' ratings."""
    predictions = _train_and_predict(
        titles, ratings, crew, RATING, model_dir, cutoff_year
    )
    return predictions.select(
        "tconst",
        F.col("rating").alias("actual_rating"),
        F.col("prediction").alias("predicted_rating"),
        F.col("baseline").alias("baseline_rating"),
    )


def predict_acclaim(
    titles: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    model_dir: str,
    cutoff_year: int = CUTOFF_YEAR,
) -> DataFrame:
    """Predict the probability of acclaim for titles from `cutoff_year` onwards.

    The model is trained on earlier titles and saved to `model_dir`.
    """
    predictions = _train_and_predict(
        titles, ratings, crew, ACCLAIM, model_dir, cutoff_year
    )
    acclaimed = (F.col("acclaim") == 1).alias("acclaimed")
    return predictions.select(
        "tconst", acclaimed, F.col("prediction").alias("probability")
    )


def evaluate_rating_rmse(predictions: DataFrame) -> DataFrame:
    """Return the RMSE of the model and of a baseline that always predicts the training mean."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("actual_rating") - F.col(prediction_col), 2)))

    return predictions.agg(
        F.count("actual_rating").alias("rated_titles"),
        rmse("predicted_rating").alias("model_error"),
        rmse("baseline_rating").alias("constant_error"),
    )


def evaluate_acclaim_auc(predictions: DataFrame) -> DataFrame:
    """Return the ROC AUC: the probability that an acclaimed title outranks an unacclaimed one."""
    rated = predictions.filter(F.col("acclaimed").isNotNull())
    labelled = rated.withColumn("label", F.col("acclaimed").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    has_both_classes = F.bool_or("acclaimed") & ~F.bool_and("acclaimed")
    return rated.agg(
        F.count("*").alias("rated_titles"),
        F.count_if("acclaimed").alias("acclaimed_titles"),
        F.when(has_both_classes, evaluator.evaluate(labelled)).alias("area_under_roc"),
    )


def _train_and_predict(
    titles: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    target: PredictionTarget,
    model_dir: str,
    cutoff_year: int,
) -> DataFrame:
    dataset = materialize(
        aggregate_title_metadata(titles).join(
            build_title_outcomes(ratings), "tconst", "left"
        )
    )
    training_df = dataset.filter(
        (F.col("start_year") < cutoff_year) & F.col("rating").isNotNull()
    )
    model = ReceptionModel.train(training_df, crew, target, model_dir)
    return model.predict(dataset.filter(F.col("start_year") >= cutoff_year), crew)


def _build_attributes(
    titles: DataFrame, crew: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    attribute_dfs = (
        extract_crew_attributes(titles, crew, keep),
        extract_genre_attributes(titles, keep),
        extract_type_attributes(titles, keep),
    )
    return union_all(attribute_dfs)


def _leave_one_out_stats(attributes: DataFrame, stats: DataFrame) -> DataFrame:
    """Return attribute statistics per training title, excluding the title from its crew's totals.

    This avoids target leakage and matches what an unseen title gets at prediction time. Genres and
    types are not adjusted, as they are too large for a single title to matter.
    """
    totals = stats.select(*ATTRIBUTE_KEYS, F.struct(*MEASURE_COLUMNS).alias("whole"))
    is_person = F.col("kind").isin(*PERSON_KINDS).cast("int")
    adjusted = {
        name: F.col(f"whole.{name}") - is_person * F.col(name)
        for name in MEASURE_COLUMNS
    }
    return lookup_join(attributes, totals, ATTRIBUTE_KEYS).withColumns(adjusted)


def _add_feature_aggregates(titles: DataFrame, stats: DataFrame) -> DataFrame:
    """Add each title's smoothed statistics, summed by attribute kind, for `_feature_columns`."""
    is_person = F.col("kind").isin(*PERSON_KINDS)
    prior = F.when(is_person, PERSON_PRIOR_TITLES).otherwise(CATEGORY_PRIOR_TITLES)
    sums = (
        F.sum(
            F.when(F.col("kind") == kind, F.col(name) / (F.col("titles") + prior))
        ).alias(f"{kind}_{name}")
        for kind in FEATURE_KINDS
        for name in MEASURE_COLUMNS
    )
    return titles.join(stats.groupBy("tconst").agg(*sums), "tconst", "left")


@cache
def _feature_columns() -> dict[str, Column]:
    runtime = F.col("runtime_minutes")
    features = {
        "is_adult": F.col("is_adult"),
        "has_runtime": runtime > 0,
        "log_runtime": F.when(
            runtime > 0, F.log(F.least(runtime, F.lit(MAX_RUNTIME_MINUTES)))
        ),
    }
    for kinds in [*((kind,) for kind in FEATURE_KINDS), PERSON_KINDS]:

        def sum_over_kinds(name: str, kinds: tuple[str, ...] = kinds) -> Column:
            return sum(F.coalesce(f"{kind}_{name}", F.lit(0.0)) for kind in kinds)

        # Take a reliability-weighted mean of the attribute statistics, then smooth the result.
        for name in MEASURE_COLUMNS:
            features["_".join([*kinds, name])] = sum_over_kinds(name) / (
                sum_over_kinds("titles") + PRIOR_RECORDS
            )
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _fit(
    examples: DataFrame, target: PredictionTarget
) -> tuple[float, dict[str, float]]:
    features = _feature_columns()
    labelled = examples.select(
        target.name, F.array(*features.values()).alias("features")
    )
    training = store(labelled, size=F.count("*"))
    estimator = GeneralizedLinearRegression(
        labelCol=target.name,
        family=target.family,
        regParam=max(L2_PENALTY / training.figures["size"], MIN_PENALTY_PER_EXAMPLE),
    )
    model = estimator.fit(
        training.rows.withColumn("features", array_to_vector("features"))
    )
    training.discard()
    weights = (round(float(weight), DECIMALS) for weight in model.coefficients)
    return round(model.intercept, DECIMALS), dict(zip(features, weights))

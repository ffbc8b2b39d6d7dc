"""Model jobs over the stored tables in `data_dir`.

A job saves its model, results and evaluation under `output_dir`, by default a new folder in the
shared folder, and prints the evaluation. `options` are passed through as model parameters.
"""

from pyspark.sql import DataFrame, SparkSession

from reelyard.defaults import CUTOFF_YEAR
from reelyard.models import director_effects, genre, reception, segments
from reelyard.models.recommendations import WriterRecommender
from reelyard.session import run_concurrently
from reelyard.sources.catalog import Catalog
from reelyard.storage.folders import write_table
from reelyard.storage.scratch import new_scratch_path


def adjusted_director_ratings(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return each director's rating, adjusted for the types and decades of their titles."""
    source = Catalog(spark, data_dir)
    return director_effects.adjusted_director_ratings(
        source.titles, source.ratings, source.crew, **options
    )


def predict_title_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict the ratings of new titles from their attributes and their crew's earlier titles."""
    output_dir = output_dir or new_scratch_path(spark, "predict_title_rating")
    source = Catalog(spark, data_dir)
    predictions = reception.predict_title_rating(
        source.titles, source.ratings, source.crew, f"{output_dir}/model", **options
    )
    stored = write_table(predictions, f"{output_dir}/predictions")
    _report_evaluation(reception.evaluate_rating_rmse(stored), output_dir)
    return stored.drop("baseline_rating")


def predict_acclaim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Estimate each new title's probability of getting a high rating and many votes."""
    output_dir = output_dir or new_scratch_path(spark, "predict_acclaim")
    source = Catalog(spark, data_dir)
    predictions = reception.predict_acclaim(
        source.titles, source.ratings, source.crew, f"{output_dir}/model", **options
    )
    stored = write_table(predictions, f"{output_dir}/predictions")
    _report_evaluation(reception.evaluate_acclaim_auc(stored), output_dir)
    return stored


def predict_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict a genre for new titles and for those that lack one."""
    output_dir = output_dir or new_scratch_path(spark, "predict_genre")
    source = Catalog(spark, data_dir)
    predictions = genre.predict_genre(
        source.titles, source.crew, f"{output_dir}/model", **options
    )
    stored = write_table(predictions, f"{output_dir}/predictions")
    _report_evaluation(genre.genre_hit_rates(stored), output_dir)
    return stored.drop("baseline_hit")


def cluster_crew_by_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Cluster directors and writers into segments by the genre distribution of their titles."""
    output_dir = output_dir or new_scratch_path(spark, "cluster_crew_by_genre")
    source = Catalog(spark, data_dir)
    segmentation = segments.cluster_crew_by_genre(source.titles, source.crew, **options)
    write_table(segmentation.segments, f"{output_dir}/segments")
    return write_table(segmentation.members, f"{output_dir}/members")


def recommend_writers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    k: int = 10,
) -> DataFrame:
    """Recommend writers that each director has not yet worked with."""
    output_dir = output_dir or new_scratch_path(spark, "recommend_writers")
    source = Catalog(spark, data_dir)
    recommender = WriterRecommender(source.titles, source.crew, cutoff_year)
    methods = [recommender.recommend, recommender.most_prolific]
    recommendations, baseline = run_concurrently(
        spark, lambda method: method(k), methods
    )
    stored = write_table(recommendations, f"{output_dir}/recommendations")
    _report_evaluation(
        recommender.count_hits(model=stored, prolific=baseline), output_dir
    )
    return stored


def _report_evaluation(evaluation: DataFrame, output_dir: str) -> None:
    """Write and print a single row of evaluation metrics."""
    metrics = write_table(evaluation, f"{output_dir}/evaluation").first().asDict()
    print(
        "Evaluation:", ", ".join(f"{name} = {value}" for name, value in metrics.items())
    )

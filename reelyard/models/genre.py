"""Predicts a title's genre from its crew's earlier titles.

Each director and writer votes for genres in proportion to their training titles. The title's
type adds a weak vote for its most common genre, which is the fallback when the crew is unknown.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelyard.defaults import CUTOFF_YEAR
from reelyard.models.traits import (
    ATTRIBUTE_KEYS,
    TYPE,
    extract_crew_attributes,
    aggregate_title_metadata,
    extract_type_attributes,
)
from reelyard.operators.aggregates import count_by, sum_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.sizing import repartition_by_size
from reelyard.plans.credits import mentions
from reelyard.plans.titles import explode_genres
from reelyard.storage.folders import publishing
from reelyard.storage.scratch import materialize, store

# Smoothing: a feature's votes are shrunk as if it had this many extra titles with no genre.
PRIOR_TITLES = 2

# Votes are integers, so that sums and ties are exact.
PERSON_VOTES = 1_000_000
TYPE_VOTES = 100_000


class GenreModel:
    """A model saved in `folder` as two tables: votes per feature and the most common genre."""

    def __init__(self, spark: SparkSession, folder: str):
        self._votes = spark.read.parquet(f"{folder}/votes")
        most_common = spark.read.parquet(f"{folder}/commonest_genre").first()
        self.commonest_genre = most_common.genre if most_common else None

    @classmethod
    def train(
        cls, title_metadata: DataFrame, crew: DataFrame, folder: str
    ) -> "GenreModel":
        """Fit and save a model from rows of `aggregate_title_metadata` that have a genre."""
        # Partitioning by feature and genres colocates matching rows but spreads out a hot feature.
        features = _build_features(title_metadata, crew, keep=["genres"]).select(
            *ATTRIBUTE_KEYS, "genres"
        )
        counts = (
            repartition_by_size(
                features,
                mentions(crew).count() + title_metadata.count(),
                *ATTRIBUTE_KEYS,
                "genres",
            )
            .select(*ATTRIBUTE_KEYS, F.posexplode("genres").alias("place", "genre"))
            .groupBy(*ATTRIBUTE_KEYS, "genre")
            .agg(
                F.count("*").alias("titles"),
                F.count_if(F.col("place") == 0).alias("led"),
            )
        )
        # Each title has exactly one first genre, so `led` sums to the feature's title count.
        feature_window = Window.partitionBy(*ATTRIBUTE_KEYS)
        share = F.col("titles") / (F.sum("led").over(feature_window) + PRIOR_TITLES)
        is_most_common = F.col("titles") == F.max("titles").over(feature_window)
        weight = F.when(F.col("kind") != TYPE, PERSON_VOTES).when(
            is_most_common, TYPE_VOTES
        )
        votes = counts.select(
            *ATTRIBUTE_KEYS, "genre", F.ceil(share * weight).alias("votes")
        ).dropna()
        genre_counts = count_by(
            explode_genres(title_metadata), ["genre"], "titles"
        ).orderBy(F.desc("titles"), "genre")
        with publishing(title_metadata.sparkSession, folder) as staging_dir:
            votes.write.parquet(f"{staging_dir}/votes")
            genre_counts.limit(1).write.parquet(f"{staging_dir}/commonest_genre")
        return cls(title_metadata.sparkSession, folder)

    def predict(self, title_metadata: DataFrame, crew: DataFrame) -> DataFrame:
        """Add `predicted_genre` to rows of `aggregate_title_metadata`, ignoring their genres."""
        # The join fans out each feature by its genres, so count the rows and repartition.
        matched_votes = lookup_join(
            _build_features(title_metadata, crew), self._votes, ATTRIBUTE_KEYS
        ).select("tconst", "genre", "votes")
        votes = store(matched_votes, size=F.count("*"))
        votes_by_title = repartition_by_size(
            votes.rows, votes.figures["size"], "tconst"
        )
        top_genres = (
            sum_by(votes_by_title, ["tconst", "genre"], ["votes"])
            .groupBy("tconst")
            .agg(F.min(F.struct(-F.col("votes"), "genre"))["genre"].alias("winner"))
        )
        predicted_genre = F.coalesce("winner", F.lit(self.commonest_genre)).alias(
            "predicted_genre"
        )
        return title_metadata.join(top_genres, "tconst", "left").select(
            *title_metadata.columns, predicted_genre
        )


def predict_genre(
    titles: DataFrame, crew: DataFrame, model_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Train on titles with a genre before `cutoff_year`, save the model, and predict the rest.

    For titles that have genres, `hit` indicates whether the prediction is one of them, and
    `baseline_hit` whether the most common genre is.
    """
    title_metadata = materialize(aggregate_title_metadata(titles))
    has_genre = F.size("genres") > 0
    is_training = has_genre & F.coalesce(
        F.col("start_year") < cutoff_year, F.lit(False)
    )
    model = GenreModel.train(title_metadata.filter(is_training), crew, model_dir)

    def is_hit(genre: Column) -> Column:
        return F.when(
            has_genre, F.coalesce(F.array_contains("genres", genre), F.lit(False))
        )

    return model.predict(title_metadata.filter(~is_training), crew).select(
        "tconst",
        has_genre.alias("has_genre"),
        "predicted_genre",
        is_hit(F.col("predicted_genre")).alias("hit"),
        is_hit(F.lit(model.commonest_genre).cast("string")).alias("baseline_hit"),
    )


def genre_hit_rates(predictions: DataFrame) -> DataFrame:
    """Return the hit rates of the model and of the most-common-genre baseline."""
    return predictions.agg(
        F.count("hit").alias("titles_with_genre"),
        F.avg(F.col("hit").cast("int")).alias("model_hit_rate"),
        F.avg(F.col("baseline_hit").cast("int")).alias("commonest_genre_hit_rate"),
    )


def _build_features(
    title_metadata: DataFrame, crew: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    return extract_crew_attributes(title_metadata, crew, keep).unionByName(
        extract_type_attributes(title_metadata, keep)
    )

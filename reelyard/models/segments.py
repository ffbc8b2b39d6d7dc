"""Clusters directors and writers by the genre distribution of their titles."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.operators.aggregates import count_by, sum_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.numbering import add_row_numbers
from reelyard.plans.credits import person_titles
from reelyard.plans.titles import get_title_years_and_genres
from reelyard.storage.scratch import Scratch, checkpoint, materialize, store

PEOPLE_PER_PARTITION = 4_000
MAX_PARTITIONS = 20_000


class Segmentation(NamedTuple):
    """`members` has each person's `segment`; `segments` has each segment's `size` and `centre`."""

    members: DataFrame
    segments: DataFrame


def cluster_crew_by_genre(
    titles: DataFrame, crew: DataFrame, k: int = 8, min_titles: int = 5, seed: int = 0
) -> Segmentation:
    """Cluster people with at least `min_titles` genre-tagged titles into `k` segments.

    A person's profile is the genre counts of their distinct titles, normalized to sum to 1.
    Segments are found by k-means on these profiles, and each centroid maps genres to their mean
    share. Profiles are sparse vectors with one dimension per genre.
    """
    profiles = _build_genre_profiles(titles, crew, min_titles)
    members = materialize(_assign_segments(profiles, k, seed))
    shares = profiles.rows.join(members.select("nconst", "segment"), "nconst")
    mean_share = F.struct("genre", F.col("share") / F.col("size"))
    segments = (
        sum_by(shares, ["segment", "genre"], ["share"])
        .join(count_by(members, ["segment"], "size"), "segment")
        .groupBy("segment", "size")
        .agg(
            F.map_from_entries(F.sort_array(F.collect_list(mean_share))).alias("centre")
        )
    )
    return Segmentation(members, segments)


def _build_genre_profiles(
    titles: DataFrame, crew: DataFrame, min_titles: int
) -> Scratch:
    """Return one row per person and genre, with its `share` and the person's `title_count`."""
    genre_counts = (
        person_titles(
            lookup_join(
                crew,
                get_title_years_and_genres(titles).select("tconst", "genres"),
                "tconst",
            )
        )
        .select("nconst", F.posexplode("genres").alias("place", "genre"))
        .groupBy("nconst", "genre")
        .agg(F.count("*").alias("titles"), F.count_if(F.col("place") == 0).alias("led"))
    )
    # Each title has exactly one first-listed genre, so `led` sums to the person's title count.
    person_window = Window.partitionBy("nconst")
    profiles = genre_counts.withColumns(
        {
            "title_count": F.sum("led").over(person_window),
            "share": F.col("titles") / F.sum("titles").over(person_window),
        }
    )
    num_people = F.round(F.sum(F.col("led") / F.col("title_count")))
    return store(profiles.filter(F.col("title_count") >= min_titles), people=num_people)


def _assign_segments(profiles: Scratch, k: int, seed: int) -> DataFrame:
    person_cols = ["nconst", "title_count"]
    if not profiles.figures["people"] or k == 1:
        return profiles.rows.select(*person_cols, F.lit(0).alias("segment")).distinct()
    genre_index = add_row_numbers(
        profiles.rows.select("genre").distinct(), ["genre"], "number"
    )
    indexed = lookup_join(profiles.rows, genre_index, "genre")
    vector_entry = F.struct((F.col("number") - 1).alias("axis"), "share")

    # Initial centroids are sampled per partition, so partitioning and row order must depend only
    # on the data for results to be reproducible.
    num_partitions = min(
        math.ceil(profiles.figures["people"] / PEOPLE_PER_PARTITION), MAX_PARTITIONS
    )
    features_df = checkpoint(
        indexed.repartition(num_partitions, "nconst")
        .groupBy(*person_cols)
        .agg(F.sort_array(F.collect_list(vector_entry)).alias("coordinates"))
        .sortWithinPartitions("nconst")
        .select(
            *person_cols,
            _sparse_vector(F.col("coordinates"), genre_index.count()).alias("features"),
        )
    )
    # Use the row solver: the block solver densifies vectors and fails if fewer than k are distinct.
    kmeans = KMeans(
        k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment", solver="row"
    )
    return (
        kmeans.fit(features_df).transform(features_df).select(*person_cols, "segment")
    )


def _sparse_vector(entries: Column, size: int) -> Column:
    # No built-in function creates a sparse vector, so parse one from VectorUDT's serialized form.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]

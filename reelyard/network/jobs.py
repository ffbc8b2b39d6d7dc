"""Job entry points that run the network analyses on the tables in `data_dir`.

`options` are forwarded to the analysis function of the same name.
"""

from pyspark.sql import DataFrame, SparkSession

from reelyard.network import communities, core, distance, groups, influence, partners
from reelyard.sources.catalog import Catalog


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of people linked by shared titles."""
    return groups.collaboration_groups(Catalog(spark, data_dir).crew)


def collaboration_distance(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each person's degrees of separation from the most prolific person."""
    return distance.collaboration_distance(Catalog(spark, data_dir).crew, **options)


def crew_influence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each person's PageRank centrality in the network of shared titles."""
    return influence.crew_influence(Catalog(spark, data_dir).crew, **options)


def collaboration_core(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the k-core: people with enough collaborators who are also in the core."""
    return core.collaboration_core(Catalog(spark, data_dir).crew, **options)


def crew_communities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect communities of people who mostly work with each other."""
    return communities.crew_communities(Catalog(spark, data_dir).crew, **options)


def director_writer_pairs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find recurring director-writer pairs and the mean rating of their shared titles."""
    catalog = Catalog(spark, data_dir)
    return partners.director_writer_pairs(catalog.crew, catalog.ratings, **options)


def similar_filmographies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find pairs of people who worked on mostly the same titles."""
    return partners.similar_filmographies(Catalog(spark, data_dir).crew, **options)

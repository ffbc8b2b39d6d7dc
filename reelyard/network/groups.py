"""Connected components of the collaboration graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.lists import pooled
from reelyard.operators.contraction import contract_components, resolve_leaders
from reelyard.operators.joins import lookup_join
from reelyard.plans.credits import ROLE_LISTS, mentions
from reelyard.storage.scratch import materialize


def collaboration_groups(crew: DataFrame) -> DataFrame:
    """Return each person's connected component, identified by its smallest id, and its size.

    Linking a title's crew to a single member yields the same components as generating all pairs.
    """
    crew_with_hub = crew.withColumn("a", F.array_min(pooled(*ROLE_LISTS))).filter(
        F.col("a").isNotNull()
    )
    intra_row_edges = mentions(crew_with_hub).select("a", F.col("nconst").alias("b"))
    multi_hub_titles = (
        crew_with_hub.groupBy("tconst")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter(F.col("b") != F.col("last"))
    )
    cross_row_edges = lookup_join(crew_with_hub, multi_hub_titles, "tconst").select(
        "a", "b"
    )
    passes = contract_components(intra_row_edges.union(cross_row_edges))
    people = (
        mentions(crew).select("nconst").distinct().withColumn("node", F.col("nconst"))
    )
    return label_groups(resolve_leaders(people, passes)).select(
        "nconst", "group_id", "group_size"
    )


def label_groups(people: DataFrame) -> DataFrame:
    """Add `group_id` (the smallest `nconst` with the same `leader`) and `group_size`."""
    people = materialize(people)
    groups = people.groupBy("leader").agg(
        F.min("nconst").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(people, groups, "leader")

"""Community detection: finds groups of people who mostly work with each other.

People and titles form a bipartite graph with one edge per credit. In each pass, every community
merges with the neighbour whose edge weight most exceeds the weight expected by chance, if any.
This affinity is normalized by both communities' volumes so that hubs do not absorb everyone else.

Community quality is measured by cohesion: the fraction of its people's and titles' credits whose
other endpoint is also in the community. Each credit counts once, regardless of team size. In the
final phase, weak communities (cohesion <= 0.5) merge with their strongest neighbour until none
remain.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.network.groups import label_groups
from reelyard.network.stragglers import (
    fits_in_one_task,
    is_weak_community,
    merge_weak_communities,
)
from reelyard.operators.aggregates import sum_by
from reelyard.operators.codes import IdEncoder
from reelyard.operators.contraction import (
    symmetrize_edges,
    find_leaders,
    relabel_edges,
    resolve_leaders,
)
from reelyard.operators.joins import lookup_join
from reelyard.plans.credits import explode_crew_members, mentions, deduplicate_crew
from reelyard.storage.scratch import Scratch, store

MIN_MODULARITY_GAIN = 0.005

# Maximum relative jitter applied to each affinity score to break ties deterministically.
JITTER = 0.001


class CommunityPartition(NamedTuple):
    """Per-pass merge mappings, and each final node's `volume` and internal weight (`inside`)."""

    passes: list[DataFrame]
    nodes: DataFrame
    codes: IdEncoder


def crew_communities(crew: DataFrame, max_passes: int | None = None) -> DataFrame:
    """Return each person's community id (its smallest `nconst`), community size and `cohesion`.

    Every cohesion exceeds 0.5 unless `max_passes` stops the merging early. A person with no
    collaborators forms a singleton community. The result is deterministic.
    """
    partition = merge_communities(
        explode_crew_members(deduplicate_crew(crew)), max_passes
    )
    people = with_community(mentions(crew).select("nconst").distinct(), partition)
    cohesion = partition.nodes.select("a", F.col("inside") / F.col("volume"))
    return lookup_join(
        label_groups(people), cohesion.toDF("leader", "cohesion"), "leader"
    ).select(
        "nconst",
        F.col("group_id").alias("community_id"),
        F.col("group_size").alias("community_size"),
        "cohesion",
    )


def merge_communities(
    credits: DataFrame, max_passes: int | None = None
) -> CommunityPartition:
    """Merge communities until the gain is below `MIN_MODULARITY_GAIN`, then merge the weak ones.

    `max_passes` limits the total number of passes. `credits` must contain distinct
    (`nconst`, `tconst`) rows.
    """
    edges = credits.select(
        _prefixed_node_id("nconst").alias("a"), _prefixed_node_id("tconst").alias("b")
    )
    encoder = IdEncoder(edges.select(F.explode(F.array("a", "b"))))
    edges = encoder.encode(edges, "a", "b")
    links = store(edges.withColumn("weight", F.lit(1).cast("bigint")))
    passes = []
    nodes = _compute_node_stats(links.rows)
    choose_targets = _choose_merge_targets
    while nodes.figures["total"] and len(passes) != max_passes:
        if choose_targets is _choose_weak_node_targets and not nodes.figures["loose"]:
            break
        if (
            choose_targets is _choose_weak_node_targets
            and passes
            and max_passes is None
            and fits_in_one_task(nodes)
        ):
            leaders = merge_weak_communities(links.rows, nodes, JITTER)
        else:
            leaders = find_leaders(choose_targets(links.rows, nodes))
        merged_links = store(
            sum_by(relabel_edges(links.rows, leaders), ["a", "b"], ["weight"])
        )
        merged_nodes = _compute_node_stats(merged_links.rows)
        gain = merged_nodes.figures["modularity"] - nodes.figures["modularity"]
        if gain > 0 or choose_targets is _choose_weak_node_targets:
            links.discard()
            passes.append(leaders)
            links, nodes = merged_links, merged_nodes
        if gain < MIN_MODULARITY_GAIN:
            choose_targets = _choose_weak_node_targets
    links.discard()
    return CommunityPartition(passes, nodes.rows, encoder)


def with_community(people: DataFrame, partition: CommunityPartition) -> DataFrame:
    """Add `leader`, the representative node of each person's community in `partition`."""
    encoded = partition.codes.encode(
        people.withColumn("node", _prefixed_node_id("nconst")), "node"
    )
    return resolve_leaders(encoded, partition.passes).drop("node")


def _prefixed_node_id(id_column: str) -> Column:
    # The prefix prevents collisions, since a person and a title can have the same id.
    return F.concat(F.lit(id_column[0]), id_column)


def _compute_node_stats(links: DataFrame) -> Scratch:
    volume = F.sum("weight").alias("volume")
    internal_weight = F.sum(
        F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)
    ).alias("inside")
    total_volume = F.sum("volume")
    expected_weight = F.sum(F.pow("volume", 2)) / total_volume
    return store(
        symmetrize_edges(links)
        .groupBy("a")
        .agg(volume, internal_weight, F.count("*").alias("degree")),
        total=total_volume,
        modularity=(F.sum("inside") - expected_weight) / total_volume,
        loose=F.count_if(is_weak_community()),
        loose_links=F.sum(F.when(is_weak_community(), F.col("degree"))),
    )


def _choose_merge_targets(links: DataFrame, nodes: Scratch) -> DataFrame:
    """Map each node to its strongest neighbour, or to itself if no affinity is positive."""
    return _choose_strongest_neighbours(links, nodes, F.lit(0.0))


def _choose_weak_node_targets(links: DataFrame, nodes: Scratch) -> DataFrame:
    """Map each weak node to its strongest neighbour, and every other node to itself."""
    return _choose_strongest_neighbours(
        links, nodes, F.when(is_weak_community(), -math.inf).otherwise(math.inf)
    )


def _choose_strongest_neighbours(
    links: DataFrame, nodes: Scratch, self_affinity: Column
) -> DataFrame:
    cross_edges = links.filter(F.col("a") != F.col("b"))
    for endpoint in ("a", "b"):
        cross_edges = lookup_join(
            cross_edges,
            nodes.rows.select("a", "volume").toDF(endpoint, f"volume_{endpoint}"),
            endpoint,
        )
    volume_product = F.col("volume_a").cast("double") * F.col("volume_b")
    affinity = (F.col("weight") - volume_product / nodes.figures["total"]) / F.sqrt(
        volume_product
    )
    jitter = 1 + F.xxhash64("a", "b") * (JITTER / 2**63)
    scored_edges = symmetrize_edges(
        cross_edges.select("a", "b", (affinity * jitter).alias("tie"))
    )
    self_loops = nodes.rows.select(
        "a", F.col("a").alias("b"), self_affinity.alias("tie")
    )
    return (
        scored_edges.union(self_loops)
        .groupBy("a")
        .agg(F.max_by("b", "tie"))
        .toDF("node", "choice")
    )

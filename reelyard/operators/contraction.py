"""Iterative graph contraction, in which each pass merges every node into a chosen target.

A graph is an edge list with endpoint columns `a` and `b`. Each pass leaves only a fraction of the
nodes, so the total cost is a small multiple of the cost of the first pass.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.joins import lookup_join
from reelyard.storage.scratch import Scratch, materialize, store

MAX_HOPS = 4


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges_df.select(
        F.inline(both_directions),
        *(name for name in edges_df.columns if name not in ("a", "b"))
    )


def canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Order endpoints as `a` <= `b`, so that edges between the same nodes compare equal."""
    return edges_df.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})


def find_leaders(pointers_df: DataFrame) -> DataFrame:
    """Follow each `node`'s `choice` pointer for `MAX_HOPS` hops to find the `leader` it merges into.

    Every target node must also have a `choice`, which may be itself. Longer pointer chains are
    merged in several segments, which a later pass can combine.
    """
    stored = store(pointers_df)
    next_hop_df = stored.rows.select(F.col("node").alias("via"), "choice")
    paths_df = stored.rows
    for _ in range(MAX_HOPS - 1):
        paths_df = lookup_join(
            paths_df.select("node", F.col("choice").alias("via")), next_hop_df, "via"
        )
    # Two nodes that point to each other form a cycle; break it by making the smaller one the leader.
    leaders_df = materialize(
        paths_df.select("node", F.least("via", "choice").alias("leader"))
    )
    stored.discard()
    return leaders_df


def relabel_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders, in canonical order."""
    for endpoint in ("a", "b"):
        joined_df = lookup_join(
            edges_df.withColumnRenamed(endpoint, "node"), leaders_df, "node"
        )
        edges_df = joined_df.drop("node").withColumnRenamed("leader", endpoint)
    return canonicalize_edges(edges_df)


def resolve_leaders(df: DataFrame, passes: Sequence[DataFrame]) -> DataFrame:
    """Add the final `leader` of each row's `node` after applying the given passes."""

    def compose_mappings(later_df: DataFrame, earlier_df: DataFrame) -> DataFrame:
        next_leader_df = later_df.select(
            F.col("node").alias("leader"), F.col("leader").alias("onward")
        )
        joined_df = lookup_join(earlier_df, next_leader_df, "leader", "left")
        return joined_df.withColumn("leader", F.coalesce("onward", "leader")).drop(
            "onward"
        )

    # Compose in reverse, starting from the smallest pass, so each table is joined only once.
    return reduce(
        compose_mappings, [*reversed(passes), df.withColumn("leader", F.col("node"))]
    )


def contract_components(edges_df: DataFrame) -> list[DataFrame]:
    """Contract each connected component to one node and return each pass's node-to-leader mapping.

    Each node points to its neighbour with the lowest hash, salted per pass. This collapses a star
    in one pass and shortens even a long chain by a constant factor, so few passes are needed.
    """

    def store_remaining_edges(df: DataFrame) -> Scratch:
        return store(df.filter(F.col("a") != F.col("b")).distinct(), links=F.count("*"))

    passes = []
    graph = store_remaining_edges(canonicalize_edges(edges_df))
    while graph.figures["links"]:
        min_hash_neighbour = F.min(F.struct(F.xxhash64(F.lit(len(passes)), "b"), "b"))[
            "b"
        ]
        pointers_df = (
            symmetrize_edges(graph.rows)
            .groupBy("a")
            .agg(min_hash_neighbour)
            .toDF("node", "choice")
        )
        passes.append(find_leaders(pointers_df))
        prev_graph = graph
        graph = store_remaining_edges(relabel_edges(graph.rows, passes[-1]))
        prev_graph.discard()
    graph.discard()
    return passes

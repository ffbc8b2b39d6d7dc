"""Run multiple merge passes in a single task once only a few weak communities remain.

A weak community merges with one neighbour per pass, so the passes needed for a very high-degree
person grow with the network. Those passes involve only the weak communities and the neighbours they
merge with. One task receives a bounded number of their edges, strongest neighbours first, and
iterates until it needs edges it does not have. The merges are identical to those of separate passes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.contraction import MAX_HOPS, symmetrize_edges
from reelyard.operators.joins import lookup_join
from reelyard.storage.scratch import Scratch, materialize

MAX_STRAGGLERS = 20_000
MAX_LINKS = 4_000_000


def is_weak_community() -> Column:
    """Return a predicate for communities with cohesion (`inside` / `volume`) of at most 0.5."""
    return 2 * F.col("inside") <= F.col("volume")


def fits_in_one_task(nodes: Scratch) -> bool:
    """Check whether the weak communities fit in one task with capacity left for their neighbours."""
    return (
        nodes.figures["loose"] <= MAX_STRAGGLERS
        and nodes.figures["loose_links"] < MAX_LINKS / 2
    )


def merge_weak_communities(
    links: DataFrame, nodes: Scratch, jitter: float
) -> DataFrame:
    """Merge weak communities for one or more passes and return each `node`'s `leader`."""
    dst_stats_df = nodes.rows.withColumnRenamed("a", "b")
    edges_df = symmetrize_edges(links.filter(F.col("a") != F.col("b")))
    weak_df = nodes.rows.filter(is_weak_community())
    neighbours_df = lookup_join(
        lookup_join(edges_df, weak_df.select("a", "volume").toDF("a", "own"), "a"),
        dst_stats_df,
        "b",
    )
    expected_weight = F.col("own") / nodes.figures["total"] * F.col("volume")
    affinity_window = Window.partitionBy("a").orderBy(
        (expected_weight - F.col("weight")) / F.sqrt("volume"), "b"
    )
    cumulative_degree = F.sum("degree").over(
        Window.partitionBy("task").orderBy("rank", "a")
    )
    selected_df = materialize(
        weak_df.select("a", "degree", F.lit(0).alias("rank"))
        .union(
            neighbours_df.select("b", "degree", F.row_number().over(affinity_window))
        )
        .groupBy("a", "degree")
        .agg(F.min("rank").alias("rank"), F.lit(0).alias("task"))
        .withColumn("links_so_far", cumulative_degree)
        .filter(F.col("links_so_far") <= MAX_LINKS)
        .select("a")
    )
    self_loops_df = selected_df.select(
        "a", F.col("a").alias("b"), F.lit(0).alias("weight")
    )
    subgraph_df = lookup_join(
        lookup_join(edges_df, selected_df, "a", "left_semi").unionByName(self_loops_df),
        dst_stats_df,
        "b",
    )
    merged_df = subgraph_df.groupBy(F.lit(0).alias("task")).applyInArrow(
        _make_merge_task(nodes.figures["total"], jitter), "node bigint, leader bigint"
    )
    leaders_df = nodes.rows.select(F.col("a").alias("node")).join(
        merged_df, "node", "left"
    )
    return materialize(leaders_df.withColumn("leader", F.coalesce("leader", "node")))


def _make_merge_task(total: int, jitter: float):
    """Build the merge UDF as a closure so that executors do not need this library installed."""

    def compute_jitter_factor(*endpoints):
        # Matches the hash that `F.xxhash64` computes for the edge's two endpoints.
        digest = 42
        for endpoint in sorted(map(int, endpoints)):
            digest = xxhash.xxh64_intdigest(
                endpoint.to_bytes(8, "little", signed=True), digest
            )
        return 1 + (digest - (digest >> 63 << 64)) * (jitter / 2**63)

    def merge_communities(edges):
        edges = edges.sort_by("a")
        src, dst, weight = (edges[name].to_numpy() for name in ("a", "b", "weight"))
        node_ids, first_idx, dst = np.unique(
            dst, return_index=True, return_inverse=True
        )
        volume, internal_weight = (
            edges[name].to_numpy()[first_idx] for name in ("volume", "inside")
        )
        starts, ends = (
            np.searchsorted(src, node_ids, side) for side in ("left", "right")
        )
        # Union-find: each community is stored at its root node and labelled with its leader's ID.
        root = np.arange(len(node_ids))
        label = node_ids.copy()
        adjacency = {}
        members = {}

        def get_edges(node):
            edge_range = slice(starts[node], ends[node])
            neighbours, weights = adjacency.get(
                node, (dst[edge_range], weight[edge_range])
            )
            return root[neighbours], weights

        def find_best_neighbour(node):
            neighbours, weights = get_edges(node)
            order = np.flatnonzero(neighbours != node)
            order = order[np.argsort(neighbours[order], kind="stable")]
            run_starts = np.flatnonzero(np.diff(neighbours[order], prepend=-1))
            adjacency[node] = neighbours[order[run_starts]], np.add.reduceat(
                weights[order], run_starts
            )
            neighbours, weights = adjacency[node]
            volume_product = float(volume[node]) * volume[neighbours]
            affinity = (weights - volume_product / total) / np.sqrt(volume_product)
            candidates = np.flatnonzero(
                affinity >= affinity.max() - 3 * jitter * abs(affinity.max())
            )
            best_idx = max(
                candidates,
                key=lambda i: affinity[i]
                * compute_jitter_factor(label[node], label[neighbours[i]]),
            )
            return neighbours[best_idx]

        weak_nodes, has_all_edges = np.flatnonzero(2 * internal_weight <= volume), True
        while len(weak_nodes) and has_all_edges:
            targets = {node: find_best_neighbour(node) for node in weak_nodes}
            groups = {}
            for node in {*targets, *targets.values()}:
                current = node
                for _ in range(MAX_HOPS):
                    previous = current
                    current = targets.get(current, current)
                groups.setdefault(min(label[previous], label[current]), []).append(node)
                has_all_edges &= starts[node] < ends[node]
            weak_nodes = []
            for leader, group in groups.items():
                new_root = max(
                    group, key=lambda node: len(members.setdefault(node, [node]))
                )
                for node in set(group) - {new_root}:
                    root[members[node]] = new_root
                    members[new_root] += members.pop(node)
                neighbours, weights = map(np.concatenate, zip(*map(get_edges, group)))
                for node in group:
                    adjacency.pop(node, None)
                adjacency[new_root] = (
                    neighbours[neighbours != new_root],
                    weights[neighbours != new_root],
                )
                internal_weight[new_root] = (
                    internal_weight[group].sum() + weights[neighbours == new_root].sum()
                )
                label[new_root], volume[new_root] = leader, volume[group].sum()
                if 2 * internal_weight[new_root] <= volume[new_root]:
                    weak_nodes.append(new_root)
        return pa.table({"node": node_ids, "leader": label[root]}).filter(
            label[root] != node_ids
        )

    return merge_communities

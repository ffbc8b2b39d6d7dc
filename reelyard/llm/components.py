"""Connected components by local contraction.

Each task finds the components within a bounded partition of the edges, and every node takes the
lowest label assigned to it by any task. Nodes with the same label are merged, shrinking the graph
by at least a constant factor, and the process repeats on the contracted graph. A node's edges never
need to be colocated in one task. See "Connected Components at Scale via Local Contractions"
(Łącki et al., 2018).
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.text import mix_hash64
from reelyard.operators.contraction import relabel_edges
from reelyard.operators.joins import lookup_join
from reelyard.storage.scratch import materialize, store

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated `node` with its component's representative node as `group`.

    Edge endpoints are read from the bigint columns `a` and `b`. Self-loops are ignored.
    """
    label_dfs = []
    for seed in count():
        stored_edges = store(
            edges_df.filter(F.col("a") != F.col("b")), links=F.count("*")
        )
        num_partitions = max(
            math.ceil(stored_edges.figures["links"] / links_per_task), 1
        )
        label_dfs.append(
            materialize(
                _compute_local_labels(
                    stored_edges.rows.repartition(num_partitions), seed
                )
            )
        )
        if num_partitions == 1:
            break
        edges_df = relabel_edges(stored_edges.rows, label_dfs[-1]).distinct()
    components_df = label_dfs.pop()
    for labels_df in reversed(label_dfs):
        joined_df = lookup_join(
            labels_df, components_df.toDF("leader", "onward"), "leader", "left"
        )
        components_df = materialize(
            joined_df.select("node", F.coalesce("onward", "leader").alias("leader"))
        )
    return components_df.toDF("node", "group")


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node id in its component.

    `src` and `dst` hold the endpoints of the undirected edges.
    """
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _compute_local_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not edge_arrays:
            return
        endpoints = np.concatenate(edge_arrays, axis=1).ravel()
        # Randomize the node order in each iteration so a chain does not shrink one node at a time.
        hashes = mix_hash64(
            mix_hash64(endpoints.view(np.uint64)) + np.uint64(seed)
        ).view(np.int64)
        unique_hashes, first_indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        labels = min_component_labels(len(unique_hashes), *local_ids.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[labels], "draw": unique_hashes[labels]}
        )

    candidate_labels_df = edges_df.select("a", "b").mapInArrow(
        label_partition, "node long, leader long, draw long"
    )
    return candidate_labels_df.groupBy("node").agg(
        F.min_by("leader", "draw").alias("leader")
    )

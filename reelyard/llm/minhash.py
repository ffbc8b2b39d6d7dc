"""Shingling, MinHash signatures, and pairwise comparison within a size-bounded tile of texts."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from reelyard.functions.columns import ColumnOrName
from reelyard.llm.components import min_component_labels
from reelyard.llm.text import (
    WordSpans,
    map_texts,
    mix_hash64,
    to_struct_array,
    rolling_hashes,
)

# Posting lists with more than 1/ratio of a tile's texts are counted by matrix multiplication.
_DENSE_POSTING_RATIO = 32
_DENSE_POSTING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Defines near-duplicates as texts with a Jaccard similarity of at least `min_percent` percent.

    A text's shingle set holds its distinct runs of `shingle_words` words. A shorter text forms a
    single shingle. Words are split on ASCII whitespace, with A to Z lowercased, and shingles are
    compared by 64-bit hash. A MinHash signature has `coordinates` values. `miss_rate` bounds the
    false negative rate: the probability that a pair at the similarity threshold has too few
    signature collisions.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )
        if self.min_collisions < 1:
            raise ValueError("so low a similarity needs more coordinates")

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps the false negative rate within `miss_rate`."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text."""
        words = WordSpans(texts, lower=True)
        window_hashes = rolling_hashes(words.hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                sets.append(
                    rolling_hashes(words.hashes[start:end], max(end - start, 1))
                )
            else:
                hashes = np.sort(window_hashes[start : end - self.shingle_words + 1])
                sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
        return sets

    def sketch(self, text: ColumnOrName) -> Column:
        """Return a struct of `n_shingles` and the MinHash `signature` (empty if there are no words)."""
        multipliers = mix_hash64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64)
        ) | np.uint64(1)

        def compute_signatures(texts: pa.Array) -> pa.Array:
            sets = self.shingle_sets(texts)
            sizes = np.array([len(hashes) for hashes in sets])
            shingles = np.concatenate(sets)
            set_starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            min_hashes = [
                np.minimum.reduceat(shingles * factor, set_starts)
                for factor in multipliers
            ]
            offsets = np.append(0, np.cumsum(sizes > 0) * self.coordinates).astype(
                np.int32
            )
            values = np.column_stack(min_hashes).ravel().view(np.int64)
            return to_struct_array(
                n_shingles=sizes, signature=pa.ListArray.from_arrays(offsets, values)
            )

        return map_texts(
            text, compute_signatures, "n_shingles long, signature array<long>"
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges (`a`, `b`) that connect exactly the near-duplicate texts within a tile.

        Each input row has a `node`, its `text` and the posting `lists` it appears in. Pairs that
        collide in enough lists are verified against their full shingle sets. At most one edge is
        returned per node, so the full set of pairs never leaves the task.
        """
        list_ids = tile["lists"].combine_chunks()
        collisions = _pairwise_intersection_sizes(
            list_ids.flatten().to_numpy(), list_ids.value_lengths().to_numpy()
        )
        a, b = np.nonzero(np.triu(collisions >= self.min_collisions, 1))
        if len(a):
            sets = self.shingle_sets(tile["text"].combine_chunks())
            sizes = np.array([len(hashes) for hashes in sets])
            intersections = _pairwise_intersection_sizes(np.concatenate(sets), sizes)[
                a, b
            ].astype(np.int64)
            is_similar = 100 * intersections >= self.min_percent * (
                sizes[a] + sizes[b] - intersections
            )
            a, b = a[is_similar], b[is_similar]
        nodes = tile["node"].to_numpy()
        roots = nodes[min_component_labels(len(nodes), a, b)]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _pairwise_intersection_sizes(
    elements: np.ndarray, set_sizes: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, given their concatenated `elements`."""
    n_sets = len(set_sizes)
    sort_order = np.argsort(elements)
    elements = elements[sort_order]
    set_ids = np.repeat(np.arange(n_sets), set_sizes)[sort_order]
    list_lengths = np.diff(
        np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1], [True]]))
    )
    is_dense = list_lengths > max(n_sets // _DENSE_POSTING_RATIO, 1)
    is_sparse = (list_lengths > 1) & ~is_dense
    counts = np.zeros((n_sets, n_sets), np.int32)

    sparse_mask = np.repeat(is_sparse, list_lengths)
    sparse_elements = elements[sparse_mask]
    sparse_set_ids = set_ids[sparse_mask]
    for offset in range(1, list_lengths[is_sparse].max(initial=0)):
        matches = np.flatnonzero(sparse_elements[offset:] == sparse_elements[:-offset])
        np.add.at(
            counts, (sparse_set_ids[matches], sparse_set_ids[matches + offset]), 1
        )
    counts = counts + counts.T

    dense_set_ids = set_ids[np.repeat(is_dense, list_lengths)]
    columns = np.repeat(np.arange(is_dense.sum()), list_lengths[is_dense])
    for start in range(0, is_dense.sum(), _DENSE_POSTING_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [start, start + _DENSE_POSTING_BATCH_SIZE])
        )
        incidence = np.zeros((n_sets, columns[batch][-1] - start + 1), np.float32)
        incidence[dense_set_ids[batch], columns[batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts

"""An interpretable quality classifier: an additive model with pairwise interactions.

Each text feature and each selected feature pair has a lookup table, and the log-odds of good
quality are the sum of the looked-up values. The tables are learned by cyclic boosting of
shallow trees, as in "Accurate Intelligible Models with Pairwise Interactions" (Lou et al., 2013).
Features are computed on the executors, and scoring needs no shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelyard.functions.columns import ColumnOrName
from reelyard.llm.labels import sample_labelled_documents, sigmoid
from reelyard.llm.repetition import duplicate_lines, repeated_words, worded_lines
from reelyard.llm.text import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    WordSpans,
    make_byte_table,
    map_texts,
)

FEATURES = (
    "words",
    "word_length",
    "short_words",
    "words_from_a_symbol",
    "stutters",
    "repeated_words",
    "repeated_triples",
    "capitals",
    "digits",
    "stops_and_commas",
    "exclamations",
    "symbols",
    "words_per_line",
    "duplicate_lines",
    "finished_lines",
)
FEATURE_BINS = 64
PAIR_BINS = 16
L2_PENALTY = 2.0

_CAPITALS = make_byte_table(bytes.isupper)
_DIGITS = make_byte_table(bytes.isdigit)
_PERIODS_AND_COMMAS = make_byte_table(lambda byte: byte in b".,")
_EXCLAMATIONS = make_byte_table(lambda byte: byte in b"!?")
_SYMBOLS = make_byte_table(
    lambda byte: NON_WHITESPACE[byte[0]] > ALPHANUMERIC[byte[0]]
    and byte not in b".,!?'\"-"
)


@dataclass
class Term:
    """A lookup table over one or two `features`, binned by `edges`."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of the feature matrix."""
        bins = map(np.searchsorted, self.edges, feature_matrix.T[list(self.features)])
        return np.ravel_multi_index(tuple(bins), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Models log-odds as an `intercept` plus one value from each term's lookup table."""

    intercept: float
    terms: Sequence[Term]

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        contributions = (
            term.table.ravel()[term.cells(feature_matrix)] for term in self.terms
        )
        return sum(contributions, np.full(len(feature_matrix), self.intercept))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""
        return map_texts(
            text,
            lambda texts: pa.array(
                sigmoid(self.log_odds(extract_text_features(texts)))
            ),
            "double",
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> AdditiveModel:
    """Fit a model of `labels.quality` on a sample of at most `max_documents` labelled documents.

    With no labels, the model scores every text 0.5.
    """
    features_col = map_texts(
        "text",
        lambda texts: pa.array(list(extract_text_features(texts))),
        "array<double>",
    )
    sample = sample_labelled_documents(documents, labels, "quality", max_documents)
    rows = sorted(
        sample.select("doc_id", "positive", features_col.alias("features")).collect()
    )
    feature_matrix = np.array([row.features for row in rows]).reshape(
        len(rows), len(FEATURES)
    )
    return fit_additive_model(
        feature_matrix, np.array([row.positive for row in rows], np.float64)
    )


def fit_additive_model(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 8,
    n_rounds: int = 40,
    learning_rate: float = 0.15,
) -> AdditiveModel:
    """Boost one term per feature, then the `n_pairs` interactions that best fit the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    feature_indices = range(feature_matrix.shape[1])
    main_effects = _init_terms(
        feature_matrix, combinations(feature_indices, 1), FEATURE_BINS
    )
    log_odds = _boost(
        main_effects,
        feature_matrix,
        labels,
        np.full(len(labels), intercept),
        n_rounds,
        learning_rate,
    )
    ranked_pairs = sorted(
        _init_terms(feature_matrix, combinations(feature_indices, 2), PAIR_BINS),
        key=lambda term: -_fit_best_tree(
            term.cells(feature_matrix), term.table.shape, labels, log_odds
        )[0],
    )
    _boost(
        ranked_pairs[:n_pairs],
        feature_matrix,
        labels,
        log_odds,
        n_rounds,
        learning_rate,
    )
    return AdditiveModel(intercept, [*main_effects, *ranked_pairs[:n_pairs]])


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Most are normalised by word, byte or line count."""
    words = WordSpans(texts)
    lengths = words.ends - words.starts
    lines_per_text = [worded_lines(text) for text in words.texts]
    n_terminated_lines = [
        sum(line.rstrip()[-1:] in b'.!?"' for line in lines) for lines in lines_per_text
    ]
    n_words = words.counts.clip(min=1)
    n_bytes = words.per_text(lengths).clip(min=1)
    n_lines = np.array([len(lines) for lines in lines_per_text]).clip(min=1)
    starts_with_alnum = np.frombuffer(words.data.translate(ALPHANUMERIC), np.bool_)[
        words.starts
    ]
    bigram_starts = words.window_starts(2)
    repeat_text_indices = words.owners[
        bigram_starts[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]]
    ]
    features = {
        "words": words.counts,
        "word_length": n_bytes / n_words,
        "short_words": words.per_text(lengths <= 3) / n_words,
        "words_from_a_symbol": words.per_text(~starts_with_alnum) / n_words,
        "stutters": np.bincount(repeat_text_indices, minlength=len(texts)) / n_words,
        "repeated_words": repeated_words(words, 1) / n_words,
        "repeated_triples": repeated_words(words, 3) / n_words,
        "capitals": words.count_bytes(_CAPITALS) / n_bytes,
        "digits": words.count_bytes(_DIGITS) / n_bytes,
        "stops_and_commas": words.count_bytes(_PERIODS_AND_COMMAS) / n_words,
        "exclamations": words.count_bytes(_EXCLAMATIONS) / n_words,
        "symbols": words.count_bytes(_SYMBOLS) / n_words,
        "words_per_line": words.counts / n_lines,
        "duplicate_lines": duplicate_lines(words) / n_lines,
        "finished_lines": n_terminated_lines / n_lines,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _init_terms(
    feature_matrix: np.ndarray, feature_groups: Iterable[tuple[int, ...]], n_bins: int
) -> list[Term]:
    edges = [
        np.unique(np.quantile(column, np.arange(1, n_bins) / n_bins))
        for column in feature_matrix.T
    ]
    return [
        Term(
            group,
            [edges[i] for i in group],
            np.zeros([len(edges[i]) + 1 for i in group]),
        )
        for group in feature_groups
    ]


def _boost(
    terms: Sequence[Term],
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    learning_rate: float,
) -> np.ndarray:
    """Run `n_rounds` of cyclic boosting, updating the tables in place; return the new log-odds."""
    term_cells = [(term, term.cells(feature_matrix)) for term in terms]
    for term, cells in term_cells * n_rounds:
        step = (
            learning_rate * _fit_best_tree(cells, term.table.shape, labels, log_odds)[1]
        )
        term.table += step
        log_odds = log_odds + step.ravel()[cells]
    return log_odds


def _fit_best_tree(
    cells: np.ndarray, shape: tuple[int, ...], labels: np.ndarray, log_odds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per axis; return its gain and the Newton step per cell."""

    def sum_by_leaf(values: np.ndarray) -> np.ndarray:
        leaf_sums = np.bincount(cells, values, np.prod(shape)).reshape(1, *shape)
        for axis in range(len(shape), 0, -1):
            left_sums = leaf_sums.cumsum(axis)
            leaf_sums = np.concatenate(
                [left_sums, leaf_sums.sum(axis, keepdims=True) - left_sums]
            )
        return leaf_sums

    probabilities = sigmoid(log_odds)
    residual_sums = sum_by_leaf(labels - probabilities)
    steps = residual_sums / (
        sum_by_leaf(probabilities * (1 - probabilities)) + L2_PENALTY
    )
    gains = (residual_sums * steps).sum(0)
    best_splits = np.unravel_index(gains.argmax(), shape)
    leaf_indices = [
        (np.arange(size) > split).astype(np.intp)
        for size, split in zip(shape, best_splits)
    ]
    return (
        gains[best_splits],
        steps[:, *best_splits].reshape([2] * len(shape))[np.ix_(*leaf_indices)],
    )

"""Shared classifier utilities: labelled document sampling, the holdout split and the sigmoid."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.joins import semi_join
from reelyard.storage.scratch import store

MAX_BROADCAST_IDS = 2_000_000

_SAMPLE_HASH_RANGE = 1 << 40


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, is `fold`. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled documents as `doc_id`, `text` and a `positive` flag.

    IDs are sampled by hash, so the same labels always give the same sample. Null IDs and null
    labels are dropped. An ID is positive if any of its labels is 1. If an ID has several texts,
    the lexicographically greatest is used.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int") == 1).alias("positive")
    )
    stored = store(doc_labels, size=F.count("*"))
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    )
    # Pre-filter so that each task does not send its own `max_documents` IDs to the global limit.
    candidates = stored.rows.filter(
        sample_key * stored.figures["size"] < 2 * max_documents
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_documents)
    matched = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return matched.groupBy("doc_id", "positive").agg(F.max("text").alias("text"))


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`.

    Up to `max_broadcast` distinct IDs are broadcast, which avoids shuffling the texts.
    """
    distinct_ids = store(ids.select("doc_id").distinct(), size=F.count("*"))
    if distinct_ids.figures["size"] <= max_broadcast:
        return documents.join(F.broadcast(distinct_ids.rows), "doc_id", "left_semi")
    return semi_join(documents, distinct_ids.rows, "doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2

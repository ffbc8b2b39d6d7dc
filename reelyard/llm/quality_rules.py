"""Filter for documents that resemble a trusted corpus more than the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams of words and punctuation,
as in "Data Selection for Language Models via Importance Resampling" (Xie et al., 2023). A document's
log-likelihood ratio is normalised by length and compared with a fixed threshold, so selection is
deterministic. Counting shuffles one row per bucket per task, and scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName
from reelyard.llm.repetition import duplicate_lines, repeated_words
from reelyard.llm.text import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    WHITE_SPACE,
    WordSpans,
    make_byte_table,
    map_texts,
    to_struct_array,
    iter_text_slices,
    configure_arrow_batch_size,
    rolling_hashes,
)
from reelyard.operators.aggregates import sum_by

REPEAT_WINDOW = 3
SYMBOLS = make_byte_table(lambda byte: byte in b"#*$%&|<>")
WORD_CHARACTERS = make_byte_table(
    lambda byte: byte not in WHITE_SPACE and byte[0] >> 6 != 0b10
)
WORD_AND_PUNCTUATION_CLASSES = make_byte_table(
    lambda byte: NON_WHITESPACE[byte[0]] + ALPHANUMERIC[byte[0]]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. `min_log_ratio` is in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = 1 << 14,
    prior_ngrams: int = 1 << 15,
) -> np.ndarray:
    """Return the log ratio of trusted to raw corpus probability for each hash bucket.

    All rows of both are counted. The trusted counts are smoothed with `prior_ngrams` pseudo-counts
    that follow the raw distribution, so a small trusted corpus gives log ratios near 0, and an empty
    one exactly 0.
    """
    raw_counts = _count_ngram_buckets(raw_docs, buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    trusted_counts = _count_ngram_buckets(trusted_docs, buckets)
    smoothed_weights = trusted_counts / raw_probs + prior_ngrams
    return np.log(smoothed_weights / (trusted_counts.sum() + prior_ngrams))


def compute_quality_metrics(text: ColumnOrName, log_ratios: np.ndarray) -> Column:
    """Return a struct column of quality metrics. All are 0 for a null or empty text.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters #*$%&|<>, `n_dup_lines` the non-blank lines that duplicate an earlier line and
    `n_repeat_words` the words covered by trigrams that occur more than once. `log_ratio` is the
    mean of `log_ratios` over the text's unigrams and bigrams of words and punctuation.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = WordSpans(texts)
        bucket_ids, text_indices = _hash_ngrams(texts, len(log_ratios))
        log_ratio_sums = np.bincount(text_indices, log_ratios[bucket_ids], len(texts))
        return to_struct_array(
            n_words=words.counts,
            word_chars=words.count_bytes(WORD_CHARACTERS),
            n_symbols=words.count_bytes(SYMBOLS),
            n_dup_lines=duplicate_lines(words),
            n_repeat_words=repeated_words(words, REPEAT_WINDOW),
            log_ratio=log_ratio_sums
            / np.bincount(text_indices, minlength=len(texts)).clip(min=1),
        )

    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(text, compute_metrics, f"{count_fields}, log_ratio double")


def apply_quality_rules(
    documents: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id`, the quality metrics and two flags for every row, including duplicates.

    `base_failed` is true if the text is null, too short or too repetitive. `kept` is true if it
    passes those checks and its `log_ratio` is greater than or equal to the threshold.
    """
    too_short = F.col("n_words") < thresholds.min_words
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    meets_log_ratio = F.col("log_ratio") >= thresholds.min_log_ratio
    return (
        documents.select(
            "doc_id", compute_quality_metrics("text", log_ratios).alias("figures")
        )
        .select("doc_id", "figures.*")
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & meets_log_ratio)
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and the text index of each unigram and bigram."""
    tokens = WordSpans(texts, WORD_AND_PUNCTUATION_CLASSES)
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate(
        [tokens.hashes, rolling_hashes(tokens.hashes, 2)[bigram_starts]]
    )
    text_indices = np.concatenate([tokens.owners, tokens.owners[bigram_starts]])
    return (hashes % np.uint64(buckets)).view(np.int64), text_indices


def _count_ngram_buckets(documents: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                counts += np.bincount(
                    _hash_ngrams(texts, buckets)[0], minlength=buckets
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "ngrams": counts[nonzero_buckets]}
        )

    configure_arrow_batch_size(documents.sparkSession)
    partial_counts = (
        documents.select("text")
        .dropna()
        .mapInArrow(count_partition, "bucket long, ngrams long")
    )
    totals = np.zeros(buckets, np.int64)
    for bucket, ngram_count in sum_by(partial_counts, ["bucket"], ["ngrams"]).collect():
        totals[bucket] = ngram_count
    return totals

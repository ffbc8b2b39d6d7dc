"""Detect and remove passages of training documents that also occur in a benchmark.

Each task splits its documents into shards and builds one FM-index per shard. Benchmark phrases are
matched by backward search and located through the sampled suffix array. Overlapping or adjacent
matches are then merged into spans to remove. Documents are never shuffled, so neither duplicates
nor common phrases can cause skew.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.llm.fm_index import FMIndex
from reelyard.llm.text import (
    ALPHANUMERIC,
    WordSpans,
    lists,
    map_texts,
    concat_ranges,
    to_struct_array,
    sanitize_text,
)
from reelyard.operators.numbering import add_running_total
from reelyard.storage.scratch import store

_POSITIONS_TYPE = "array<struct<word long, char long>>"
_MATCHES_SCHEMA = f"n_words long, items array<string>, starts {_POSITIONS_TYPE}, ends {_POSITIONS_TYPE}"
_END_OF_TEXT_ID = 1
_FIRST_WORD_ID = 2


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the benchmark search. Only `window` affects the result.

    A phrase is any `window` consecutive words of a benchmark item, or the whole item if it is
    shorter. Each FM-index covers about `shard_bytes` of text. The benchmark is sent to the tasks in
    blocks of `block_bytes` plus at most one item, and each block takes one pass over the documents.
    """

    window: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 16 << 20


class PhraseIndex:
    """The searchable phrases of one block of benchmark items."""

    def __init__(self, item_ids: list[str], texts: list[str], window: int):
        words = WordSpans(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        phrase_lengths = words.counts.clip(max=window)
        phrase_counts = np.where(
            phrase_lengths > 0, words.counts - phrase_lengths + 1, 0
        )
        self._item_ids = pa.array(item_ids, pa.string())
        self._items = np.repeat(np.arange(len(texts)), phrase_counts)
        self._starts = concat_ranges(words.bounds[:-1], phrase_counts)
        self._lengths = phrase_lengths[self._items]
        self._hashes = words.hashes

    def find_in(self, shard: pa.Array) -> pa.Array:
        """Return each text's word count, matched item IDs, and match start and end positions."""
        words = WordSpans(shard, ALPHANUMERIC, lower=True)
        hits, occurrences = self._locate(words)
        items = occurrences[["owner", "row", "length"]].drop_duplicates().merge(hits)
        item_text_indices, items = (
            items[["owner", "item"]].drop_duplicates().to_numpy().T
        )
        text_indices, starts, lengths = (
            occurrences[["owner", "word", "length"]].to_numpy().T
        )
        continuation_bytes = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )

        def to_text_positions(
            word_index: np.ndarray, byte_offset: np.ndarray
        ) -> pa.Array:
            byte_offsets = np.stack([words.origins[text_indices], byte_offset])
            text_start, char_offset = byte_offsets - np.searchsorted(
                continuation_bytes, byte_offsets
            )
            positions = to_struct_array(
                word=word_index - words.bounds[text_indices],
                char=char_offset - text_start,
            )
            return lists(positions, text_indices, len(shard))

        return to_struct_array(
            n_words=words.counts,
            items=lists(self._item_ids.take(items), item_text_indices, len(shard)),
            starts=to_text_positions(starts, words.starts[starts]),
            ends=to_text_positions(starts + lengths, words.ends[starts + lengths - 1]),
        )

    def _locate(self, words: WordSpans) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Return the matched phrases of each `item`, and the occurrences of those phrases.

        Each occurrence has the index of its text (`owner`) and of its first `word`. Identical
        phrases share a first suffix array `row` and a `length`, and are located once for all items.
        """
        codes, vocabulary = pd.factorize(words.hashes)
        index = FMIndex(
            np.insert(codes + _FIRST_WORD_ID, words.bounds[1:], _END_OF_TEXT_ID)
        )
        query_codes = pd.Index(vocabulary).get_indexer(self._hashes)
        symbols = np.where(query_codes < 0, 0, query_codes + _FIRST_WORD_ID)
        rows, counts = index.search(symbols, self._starts, self._lengths)
        results = {
            "row": rows,
            "length": self._lengths,
            "count": counts,
            "item": self._items,
        }
        hits = pd.DataFrame(
            {name: values[counts > 0] for name, values in results.items()}
        )

        rows, lengths, counts = (
            hits[["row", "length", "count"]].drop_duplicates().to_numpy().T
        )
        positions = index.locate(concat_ranges(rows, counts))
        text_starts = words.bounds + np.arange(len(words.bounds))
        text_indices = np.searchsorted(text_starts, positions, "right") - 1
        phrase_keys = {
            "row": np.repeat(rows, counts),
            "length": np.repeat(lengths, counts),
        }
        occurrences = pd.DataFrame(
            {"owner": text_indices, "word": positions - text_indices, **phrase_keys}
        )
        return hits.drop_duplicates(), occurrences


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the benchmark matches in every row of `documents`, including duplicate rows.

    Returns the input row as a `document` struct, along with `n_words`, `items` and `spans`.
    `items` holds the distinct `item_id`s with a phrase in the text, as sorted strings. `spans`
    holds the merged matches in order, each with its `start` and exclusive `end` in code points and
    its number of `words`. A null text has no words. An item without words never matches, and an
    item with a null ID is reported as "".
    """
    phrase_indexes = _build_phrase_indexes(benchmark, config)
    first_index = next(phrase_indexes, PhraseIndex([], [], config.window))
    matches = documents.select(F.struct("*").alias("document"))
    matches = matches.select("document", _matches(first_index, config)).select(
        "document", "new.*"
    )
    previous = None
    for phrase_index in phrase_indexes:
        stored = store(matches)
        if previous:
            previous.discard()
        previous = stored
        merged_columns = {
            name: F.concat(name, f"new.{name}") for name in ("items", "starts", "ends")
        }
        matches = (
            stored.rows.select("*", _matches(phrase_index, config))
            .withColumns(merged_columns)
            .drop("new")
        )
    sorted_matches = matches.withColumns(
        {name: F.sort_array(name) for name in ("starts", "ends")}
    )
    items = F.sort_array(F.array_distinct("items")).alias("items")
    return sorted_matches.select(
        "document", "n_words", items, _merge_overlapping_spans().alias("spans")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows whose text contains a benchmark phrase, preserving all columns."""
    matches = find_contamination(documents, benchmark, config)
    return matches.where(F.size("spans") == 0).select("document.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove contaminated spans from `text`, keeping all rows and leaving other data unchanged."""
    text = F.col("document.text")
    spans = F.col("spans")
    gap_starts = F.concat(F.array(F.lit(0)), spans["end"])
    gap_ends = F.concat(spans["start"], F.array(F.length(text)))
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda start, end: text.substr(start + 1, end - start)
    )
    clean_text = F.when(F.size(spans) > 0, F.array_join(gaps, "")).otherwise(text)
    clean_document = F.col("document").withField("text", clean_text).alias("document")
    return (
        find_contamination(documents, benchmark, config)
        .select(clean_document)
        .select("document.*")
    )


def _build_phrase_indexes(
    benchmark: DataFrame, config: SearchConfig
) -> Iterator[PhraseIndex]:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, sanitize_text("text").alias("text")).distinct()
    with_sizes = items.withColumn(
        "bytes", F.octet_length("item_id") + F.octet_length("text") + 1
    )
    with_offsets = add_running_total(with_sizes, ["item_id", "text"], "bytes", "before")
    block = F.floor(F.col("before") / config.block_bytes).alias("block")
    stored = store(
        with_offsets.select(block, "item_id", "text"), blocks=F.collect_set("block")
    )
    for block_id in sorted(stored.figures["blocks"]):
        rows = stored.rows.where(F.col("block") == block_id).collect()
        yield PhraseIndex(
            [row.item_id for row in rows], [row.text for row in rows], config.window
        )
    stored.discard()


def _matches(phrase_index: PhraseIndex, config: SearchConfig) -> Column:
    return map_texts(
        "document.text", phrase_index.find_in, _MATCHES_SCHEMA, config.shard_bytes
    ).alias("new")


def _merge_overlapping_spans() -> Column:
    """Merge overlapping or adjacent matches into spans. `starts` and `ends` must each be sorted."""
    starts, ends = F.col("starts"), F.col("ends")

    def has_gap(end: Column, start: Column) -> Column:
        return F.coalesce(end["word"] < start["word"], F.lit(True))

    return F.zip_with(
        F.filter(starts, lambda start, i: has_gap(F.get(ends, i - 1), start)),
        F.filter(ends, lambda end, i: has_gap(end, F.get(starts, i + 1))),
        lambda start, end: F.struct(
            start["char"].alias("start"),
            end["char"].alias("end"),
            (end["word"] - start["word"]).alias("words"),
        ),
    )

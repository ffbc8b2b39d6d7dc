"""Vectorised word splitting and hashing utilities for text processing within a Spark task."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName
from reelyard.session import apply_default_settings

WHITE_SPACE = b"\t\n\x0b\x0c\r "
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_VECTORISED_WORD_BYTES = 32


def make_byte_table(func: Callable[[bytes], int]) -> bytes:
    """Build a `bytes.translate` table that maps each byte to `func(byte)`."""
    return bytes(func(bytes([byte])) for byte in range(256))


NON_WHITESPACE = make_byte_table(lambda byte: byte not in WHITE_SPACE)
ALPHANUMERIC = make_byte_table(lambda byte: byte.isalnum() or not byte.isascii())


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a size.

    Each batch is copied several times off-heap, which costs hundreds of megabytes per core at
    Spark's default of 64 MB. The setting is not restored because plans are evaluated lazily.
    """
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about `slice_bytes` to bound task memory. Individual texts are never split."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // slice_bytes
    boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of `sanitize_text(text)`, giving one value per row."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    configure_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


class WordSpans:
    """The words in a slice of texts, as byte ranges `starts` to `ends` in the concatenated `data`.

    A word is a run of bytes with the same class in `byte_classes`. Class 0 is the delimiter and
    must include the space. Text i starts at byte `origins[i]` and contains words `bounds[i]` up to
    `bounds[i + 1]`, exclusive. If `lower` is set, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, byte_classes: bytes = NON_WHITESPACE, lower: bool = False
    ):
        self.texts = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *self.texts, b" " * 8])
        self.data = data.lower() if lower else data
        self.origins = np.cumsum([1, *(len(text) + 1 for text in self.texts)])
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        is_boundary = class_ids[1:] != class_ids[:-1]
        in_word = class_ids != 0
        self.starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash over all bytes of each word, stable across slices."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = lengths.view(np.uint64) * _HASH_MULTIPLIER
        hashes = mix_hash64(
            hashes ^ uint64_view[self.starts] & _BYTE_PREFIX_MASKS[lengths.clip(max=8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_WORD_BYTES, 8):
            remaining = lengths[long_words] - offset
            block = (
                uint64_view[self.starts[long_words] + offset]
                & _BYTE_PREFIX_MASKS[remaining.clip(max=8)]
            )
            hashes[long_words] = mix_hash64(hashes[long_words] ^ block)
            long_words = long_words[remaining > 8]
        for i in long_words:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the index of the first word of each n-gram that lies within a single text."""
        end_text_indices = self.owners[ngram_size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer `values` by text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count, per text, the bytes that `table` maps to 1."""
        mask = np.frombuffer(self.data.translate(table), np.bool_)
        counts = [
            np.count_nonzero(mask[start:end]) for start, end in pairwise(self.origins)
        ]
        return np.array(counts, np.int64)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, so every input bit affects all output bits."""
    for _ in range(2):
        values = values ^ values >> 32
        values *= _HASH_MULTIPLIER
    return values ^ values >> 29


def rolling_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` consecutive word hashes."""
    n_windows = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, ngram_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix_hash64(combined)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length `fields`."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(values: pa.Array, group_indices: np.ndarray, n_groups: int) -> pa.ListArray:
    """Group `values` by `group_indices` into an array of `n_groups` lists."""
    order = np.argsort(group_indices)
    offsets = np.searchsorted(group_indices[order], np.arange(n_groups + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values.take(order))

"""Encode texts as token IDs using a pretrained tokenizer."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from reelyard.functions.columns import ColumnOrName
from reelyard.llm.text import BATCH_BYTES, map_texts, iter_text_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
ID_BYTES = 4
MAX_CACHED_WORDS = 1 << 19

_BYTES_PER_CALL = 8 << 10

# Most words are letters plus optional trailing punctuation, and the two parts tokenize independently.
# This is only guaranteed if normalisation does not split an accent off the last letter.
_PUNCTUATION_CHARS = '-.,;:!?")#$%&*'
_PLAIN_WORD_PATTERN = rf"^(?:\pL+|\pL*[A-Za-zß-öø-ÿ][{_PUNCTUATION_CHARS}]+)$"
_PROBE_TEXT = "Two  Words,\tit's 3.5%\n\n(or MORE) café?!\r\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and the end-of-document token ID."""

    definition: str
    end_id: int = 0

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> "Vocabulary":
        """Load a `tokenizers` JSON file. It is serialised with the UDF, so executors need no copy."""
        file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
        )
        return cls(file.read_text(encoding="utf-8"), end_id)

    def encode(self, text: ColumnOrName) -> Column:
        """Return a binary column of each text's token IDs plus `end_id`, as little-endian uint32.

        No other special tokens are added, so a null or empty text gives only `end_id`.
        """
        return map_texts(text, _Encoder(self).encode, "binary", BATCH_BYTES)


class _Encoder:
    """Wraps a tokenizer, using a much faster word-level path if the vocabulary supports it.

    Each task has its own copy, which builds the tokenizer lazily.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._letters_seen = _WordCache()
        self._others_seen = _WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = self._by_word(texts) if self._works_by_word else self._by_text(texts)
        end_token = self._vocabulary.end_id.to_bytes(ID_BYTES, "little")
        return pc.binary_join_element_wise(encoded, end_token, b"")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _closing_ids(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab_items = self._tokenizer.get_vocab().items() if suffix else ()
        return np.array(
            [token_id for token, token_id in vocab_items if token.endswith(suffix)]
        )

    @cached_property
    def _works_by_word(self) -> bool:
        """Whether the tokenizer has end-of-word markers and ignores case and whitespace."""
        probe = pa.array([_PROBE_TEXT])
        return len(self._closing_ids) > 0 and self._by_word(probe).equals(
            self._by_text(probe)
        )

    def _by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        encoded = self._distinct_words(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, encoded), b""
        )

    def _distinct_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        prefix_lengths = (
            is_plain
            * pc.binary_length(pc.ascii_rtrim(words, _PUNCTUATION_CHARS)).to_numpy()
        )
        # Reuse the buffer, splitting each word after its letter prefix (empty for non-plain words).
        _, offsets, data = words.buffers()
        split_offsets = np.frombuffer(offsets, np.int32, len(words) + 1).repeat(2)[:-1]
        split_offsets[1::2] += prefix_lengths
        parts = pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(split_offsets), data
        )
        return pc.binary_join_element_wise(
            self._letters_seen.recall(pc.ascii_lower(parts[0::2]), self._letter_runs),
            self._others_seen.recall(parts[1::2], self._any_words),
            b"",
        )

    def _letter_runs(self, runs: list[str]) -> pa.Array:
        """Encode letter runs as one text, then split at the single end-of-word token of each run."""
        ids = self._ids(" ".join(runs))
        ends = np.append(0, np.flatnonzero(np.isin(ids, self._closing_ids)) + 1)
        nonempty_counts = np.cumsum(list(map(bool, runs)))
        return (
            _to_binary_array(ids, ends[nonempty_counts])
            if len(ends) - 1 == nonempty_counts[-1]
            else self._any_words(runs)
        )

    def _any_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), "right")
        return _to_binary_array(np.array(encoding.ids, "<u4"), ends)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


class _WordCache:
    """Caches token IDs for the first `MAX_CACHED_WORDS` distinct words, which covers common ones."""

    def __init__(self):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def recall(
        self, words: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return each word's token IDs, passing each distinct uncached word to `encode` only once."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        uncached_batches = iter_text_slices(
            dict_array.dictionary[n_cached:], _BYTES_PER_CALL
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(encode(batch.to_pylist()) for batch in uncached_batches if batch),
            ]
        )
        self._words = dict_array.dictionary[:MAX_CACHED_WORDS]
        self._ids = ids[:MAX_CACHED_WORDS]
        return ids.take(dict_array.indices[n_cached:])


def _to_binary_array(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, ends * ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers)

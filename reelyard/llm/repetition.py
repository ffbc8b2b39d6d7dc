"""Line and n-gram repetition metrics for each text in a slice."""

import numpy as np
import pandas as pd

from reelyard.llm.text import WordSpans, mix_hash64, rolling_hashes


def worded_lines(text: bytes) -> list[bytes]:
    """Split a text on line feeds and return the non-blank lines."""
    return [line for line in text.split(b"\n") if line and not line.isspace()]


def duplicate_lines(words: WordSpans) -> np.ndarray:
    """Count, per text, the non-blank lines that duplicate an earlier line."""
    return np.array(
        [len(lines) - len(set(lines)) for lines in map(worded_lines, words.texts)]
    )


def repeated_words(words: WordSpans, ngram_size: int) -> np.ndarray:
    """Count, per text, the words covered by n-grams that occur more than once in that text."""
    starts = words.window_starts(ngram_size)
    salts = mix_hash64(np.arange(len(words.texts), dtype=np.uint64))
    ngram_hashes = (
        rolling_hashes(words.hashes, ngram_size)[starts] ^ salts[words.owners[starts]]
    )
    repeat_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    covered = np.zeros(len(words.starts), np.bool_)
    for offset in range(ngram_size):
        covered[repeat_starts + offset] = True
    return words.per_text(covered)

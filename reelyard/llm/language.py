"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three characters in descending frequency. A text
is assigned the language with the smallest out-of-place distance, as in "N-Gram-Based Text
Categorization" (Cavnar and Trenkle, 1994). Fitting shuffles only counts, and prediction needs no
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName
from reelyard.llm.text import (
    map_texts,
    concat_ranges,
    iter_text_slices,
    configure_arrow_batch_size,
    sanitize_text,
)
from reelyard.operators.aggregates import sum_by
from reelyard.operators.ranking import top_k_per_group
from reelyard.storage.scratch import store

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CODE_POINT_BITS = 21
_GAP = ord("_")
_PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles stored as parallel arrays sorted by n-gram.

    Each entry has an n-gram (`ngrams`), an index into `languages` (`owners`) and a rank (`ranks`).
    """

    languages: list[str]
    size: int
    ngrams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def identify(self, text: ColumnOrName, text_ngrams: int = 300) -> Column:
        """Predict a struct of `lang` and `score` from a text's `text_ngrams` most frequent n-grams.

        The score is 1 minus the normalized out-of-place distance: 1 if all ranks agree and 0 if
        the profile contains none of the n-grams. Ties go to the first language in code point
        order. The result is `und` with score 0 if the text is null or has no letters, or if there
        are no profiles.
        """

        def predict(texts: pa.Array) -> pa.Array:
            predictions = [
                self._nearest(text, text_ngrams) for text in texts.to_pylist()
            ]
            return pa.array(predictions, _PREDICTION)

        return map_texts(text, predict, "lang string, score double")

    def _nearest(self, text: str, text_ngrams: int) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_indices = np.argsort(-counts, kind="stable")[: min(text_ngrams, self.size)]
        # Equally frequent n-grams share a rank, which matters in short texts.
        text_ranks = np.searchsorted(-counts[top_indices], -counts[top_indices])
        entry_starts = np.searchsorted(self.ngrams, ngrams[top_indices])
        entry_counts = (
            np.searchsorted(self.ngrams, ngrams[top_indices], "right") - entry_starts
        )
        entries = concat_ranges(entry_starts, entry_counts)
        distances = np.abs(self.ranks[entries] - np.repeat(text_ranks, entry_counts))
        # An n-gram missing from a profile has the maximum distance, `size`, so it contributes 0.
        scores = np.bincount(
            self.owners[entries], self.size - distances, len(self.languages)
        )
        return self.languages[scores.argmax()], scores.max() / (
            self.size * len(top_indices)
        )


def fit_profiles(documents: DataFrame, size: int = 2000) -> LanguageProfiles:
    """Fit a profile of the top `size` n-grams for each non-null `lang`, using all of its texts.

    Duplicate rows are counted each time. Frequency ties are ranked shortest n-gram first, then by
    code point. To bound the model size, more than `MAX_LANGUAGES` languages raise a `ValueError`.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    ngrams, counts = count_ngrams("\n".join(texts.to_pylist()))
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch(
                        {"lang": langs, "ngram": ngrams, "times": counts}
                    )

    configure_arrow_batch_size(documents.sparkSession)
    labelled = documents.select("lang", sanitize_text("text").alias("text")).dropna(
        subset="lang"
    )
    partial_counts = labelled.mapInArrow(
        count_partition_ngrams, "lang string, ngram long, times long"
    )
    counts = sum_by(partial_counts, ["lang", "ngram"], ["times"])
    profiles = store(
        top_k_per_group(counts, ["lang"], [F.desc("times"), "ngram"], size),
        languages=F.count_if(F.col("rank") == 1),
    )
    if profiles.figures["languages"] > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    rows = sorted(profiles.rows.select("ngram", "lang", "rank").collect())
    profiles.discard()
    lang_to_index = {
        lang: index for index, lang in enumerate(sorted({row.lang for row in rows}))
    }
    entries = np.array(
        [(row.ngram, lang_to_index[row.lang], row.rank - 1) for row in rows], np.int64
    )
    return LanguageProfiles(list(lang_to_index), size, *entries.reshape(-1, 3).T.copy())


def keep_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.3
) -> DataFrame:
    """Keep the rows whose language score is at least `min_score`, preserving all columns.

    This drops null texts, texts without letters, and texts in a script or cipher unlike any
    profile. With no profiles there is nothing to score against, so every text with a letter is kept.
    """
    with_letters = documents.filter(F.col("text").rlike(r"\p{L}"))
    if not profiles.languages:
        return with_letters
    return with_letters.filter(profiles.identify("text")["score"] >= min_score)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, encoded as integers in ascending order, and their counts.

    Letters are lowercased. Any other character becomes a word boundary marker, which can appear
    at the start or end of an n-gram.
    """
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    unigrams = np.where(is_letter, characters.view("<i4"), _GAP).astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    ngrams = [
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)

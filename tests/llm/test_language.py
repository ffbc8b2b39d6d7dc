from collections import Counter

import pytest

from reelyard.llm import jobs, language
from reelyard.llm.language import fit_profiles, keep_known_languages
from tests.llm.corpora import (
    documents,
    generate_text,
    read_document_texts,
    write_corpus,
)
from tests.support import assert_same_rows, rows, run_sql, table

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {"en": "the an er in on st", "de": "sch ein ung ü er ge"}


def rank_by_frequency(texts):
    counts = Counter()
    for text in texts:
        normalized = "".join(
            char if char.isalpha() else "_" for char in f" {text.lower()} "
        )
        for size in (1, 2, 3):
            ngrams = (
                normalized[i : i + size] for i in range(len(normalized) - size + 1)
            )
            counts.update(
                gram for gram in ngrams if (gram[1] if size == 3 else gram).strip("_")
            )
    return sorted(counts.items(), key=lambda item: (-item[1], len(item[0]), item[0]))


def test_score_is_derived_from_out_of_place_distance(spark):
    training = {
        lang: [generate_text(n, 50, syllables) for n in range(5)]
        for lang, syllables in SYLLABLES.items()
    }
    records = [(lang, text) for lang, texts in training.items() for text in texts]
    records += [(None, "zzz"), ("en", None)]
    profiles = fit_profiles(table(spark, LABELLED_SCHEMA, records), size=60)
    texts = [
        generate_text(9, 40, SYLLABLES["de"]).upper(),
        generate_text(9, 3, SYLLABLES["en"]),
        "ein the, 4 ü!",
    ]

    def find_nearest_language(text):
        text_profile = rank_by_frequency([text])[:30]
        scores = {}
        for lang in sorted(training):
            lang_ranks = {
                gram: rank
                for rank, (gram, _) in enumerate(rank_by_frequency(training[lang])[:60])
            }
            text_ranks = (
                (gram, sum(other > count for _, other in text_profile))
                for gram, count in text_profile
            )
            distance = sum(
                abs(lang_ranks[gram] - rank) if gram in lang_ranks else 60
                for gram, rank in text_ranks
            )
            scores[lang] = 1 - distance / (60 * len(text_profile))
        return max(scores.items(), key=lambda item: item[1])

    result_df = documents(spark, texts).select(
        profiles.identify("text", text_ngrams=30)
    )
    assert_same_rows(
        result_df, [(find_nearest_language(text),) for text in texts], ordered=True
    )


def test_predicts_language_for_every_text_containing_letters(spark, corpus, sample_dir):
    predictions = jobs.document_languages(spark, corpus).collect()
    has_letters = [
        (doc_id, any(map(str.isalpha, text)))
        for doc_id, text in read_document_texts(corpus)
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred != "und") for row in predictions], has_letters
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    if corpus == sample_dir:
        labels = dict(run_sql(corpus, "SELECT doc_id, lang FROM documents"))
        is_correct = [
            labels[row.doc_id] == row.lang_pred for row in predictions if row.held_out
        ]
        assert sum(is_correct) >= 0.99 * len(is_correct)


def test_training_excludes_held_out_documents_and_ties_resolve_to_first_language(
    spark, tmp_path
):
    records = [(doc_id, "the same text", f"lang{doc_id}") for doc_id in range(9)]
    predictions = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=records)
    ).collect()
    first_training_id = min(row.doc_id for row in predictions if not row.held_out)
    assert {row.lang_pred for row in predictions} == {f"lang{first_training_id}"}
    records = [
        (row.doc_id, "the same text", "aa" if row.held_out else "zz")
        for row in predictions
    ]
    predictions = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=records)
    ).collect()
    assert {row.lang_pred for row in predictions} == {"zz"}


def test_filters_out_texts_in_unknown_languages(spark):
    docs_df = documents(
        spark,
        [generate_text(1, 30), "совсем другой язык", "qzx wkv jqq", "1 2 3", None],
    )
    profiles = fit_profiles(
        table(spark, LABELLED_SCHEMA, [("en", generate_text(0, 500))])
    )
    assert rows(keep_known_languages(docs_df, profiles).select("doc_id")) == [(0,)]
    assert (
        keep_known_languages(
            docs_df, fit_profiles(table(spark, LABELLED_SCHEMA, []))
        ).count()
        == 3
    )


def test_fit_profiles_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="different values"):
        fit_profiles(table(spark, LABELLED_SCHEMA, SYLLABLES.items()))

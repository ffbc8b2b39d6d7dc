from collections import Counter

import numpy as np
import pytest

from reelyard.llm import jobs
from reelyard.llm.quality_model import fit_additive_model, fit_quality_model
from reelyard.llm.quality_rules import fit_log_ratios, apply_quality_rules
from tests.llm.corpora import (
    documents,
    generate_text,
    read_document_texts,
    write_corpus,
)
from tests.support import assert_same_rows, rows, run_sql, table


def compute_expected_metrics(text):
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_rule_metrics_match_reference_implementation(spark, corpus):
    actual = rows(jobs.quality_verdicts(spark, corpus))
    expected = [
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in read_document_texts(corpus)
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(base_failed and kept for *_, base_failed, kept, _ in actual)


def test_likelihood_ratio_filters_low_quality_texts_that_pass_base_rules(
    spark, sample_dir
):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, quality FROM labels"))
    passing_rows = (
        jobs.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in passing_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False] > 0


def test_log_ratio_is_averaged_over_unigrams_and_bigrams(spark):
    trusted_df = documents(spark, ["a a"] * 500)
    raw_df = documents(spark, ["a a", "b b"] * 50_000)
    log_ratios = fit_log_ratios(trusted_df, raw_df, buckets=256, prior_ngrams=1)
    actual = apply_quality_rules(
        documents(spark, ["a", "a " * 99, "b b", None]), log_ratios
    ).collect()
    expected = np.log([2, 2, 1 / 1501, 1])
    assert [row.log_ratio for row in actual] == pytest.approx(expected, abs=0.01)
    assert not fit_log_ratios(documents(spark, []), raw_df).any()


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0.1)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(features[:3000], labels[:3000].astype(float), pairs)
        return model, np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:])

    model, accuracy = fit_and_evaluate(pairs=1)
    assert (
        model.terms[-1].features == (1, 3)
        and accuracy > 0.93
        and fit_and_evaluate(pairs=0)[1] < 0.6
    )


def test_every_row_gets_a_quality_score(spark, corpus, sample_dir):
    scored_rows = rows(jobs.quality_scores(spark, corpus))
    assert_same_rows(
        [row[:1] for row in scored_rows],
        [row[:1] for row in read_document_texts(corpus)],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored_rows
    )
    if corpus == sample_dir:
        labels = dict(run_sql(corpus, "SELECT doc_id, quality FROM labels"))
        is_correct = [
            labels[row[0]] == row[3]
            for row in scored_rows
            if row[1] and row[0] in labels
        ]
        assert np.mean(is_correct) >= 0.95


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["some text", None])
    model = fit_quality_model(docs_df, table(spark, "doc_id long, quality int", []))
    assert rows(docs_df.select(model.score("text"))) == [(0.5,), (0.5,)]


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory, job):
    records = list(
        enumerate(
            generate_text(doc_id, 30) + " zonk ###" * (doc_id % 2)
            for doc_id in range(60)
        )
    )

    def compute_scores(flipped_ids):
        toxic_by_id = {
            doc_id: (doc_id + (doc_id in flipped_ids)) % 2 for doc_id in range(60)
        }
        labels = [(doc_id, 1 - toxic, toxic) for doc_id, toxic in toxic_by_id.items()]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=records, labels=labels
        )
        return job(spark, corpus_dir).collect()

    baseline = compute_scores(flipped_ids=())
    assert_same_rows(
        compute_scores(flipped_ids={row.doc_id for row in baseline if row.held_out}),
        baseline,
    )

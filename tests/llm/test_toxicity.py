"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

from zlib import crc32

import pytest

from reelyard.llm import jobs
from reelyard.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.corpora import documents, generate_text, read_document_texts
from tests.support import assert_same_rows, rows, run_sql, table

TOXICITY_CASES = [
    ("You are an IDIOT!", ["aimed insult"], True),
    ("You’re not an idiot.", ["negated insult"], False),
    ("It is not that you aren't stupid", ["aimed insult"], True),
    ("No, you moron", ["aimed insult"], True),
    ("I do not think much of it and you are scum", ["aimed insult"], True),
    ("They said you were an idiot.", ["reported insult"], False),
    ("The sign read “you idiot. you moron”.", ["reported insult"] * 2, False),
    ('An open " quote\nyou idiot', ["aimed insult"], True),
    ("They said so. You idiot, you fool.", ["aimed insult"], True),
    ("Thank you. Take out the trash.", ["plain mild insult"], False),
    ("What an 'idiot'. Total moron—", ["plain insult"] * 2, True),
    ("I will kill you", ["aimed threat"], True),
    ("I will never hurt you", ["negated threat"], False),
    ("You can kill the process.", [], False),
    ("The caller said they will hurt you.", ["reported threat"], False),
    ("I'll hurt you, loser", ["aimed mild insult", "aimed threat"], True),
    ("idiomatic scumble", [], False),
    ("", [], False),
    (None, [], False),
]


def test_clauses_are_scored_by_target_negation_and_reported_speech(spark):
    docs_df = documents(spark, [text for text, _, _ in TOXICITY_CASES])
    results = [
        row[0] for row in docs_df.select(ToxicityModel().assess("text")).collect()
    ]
    actual = [
        ([clause.pattern for clause in result.clauses], result.score >= 0.5)
        for result in results
    ]
    assert actual == [case[1:] for case in TOXICITY_CASES]
    assert results[8].clauses[0].text == "you idiot, you fool."


def test_learns_insults_but_not_neutral_words_from_duplicated_text(spark):
    insults = ["blarg", "snerk", "vorp"]
    toxic_texts = [
        f"{generate_text(n, 20)} {insults[n % 3]}. {insults[n % 2]} {generate_text(-n, 9)}"
        for n in range(40)
    ]
    texts = (
        toxic_texts
        + ["blarg snerk vorp. lighthouse"] * 100
        + [generate_text(n, 30) for n in range(200)]
    )
    labels_df = table(
        spark, "doc_id long, toxic int", [(n, int(n < 140)) for n in range(len(texts))]
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    assert [model.lexicon.get(word) for word in [*insults, "lighthouse"]] == [
        "insult"
    ] * 3 + [None]
    unseen_df = documents(spark, ["such a Vorp", "not a vorp", "a lighthouse"])
    is_toxic = model.assess("text")["score"] >= 0.5
    assert rows(unseen_df.select(is_toxic)) == [(True,), (False,), (False,)]


@pytest.mark.parametrize("clean", [0, 20])
def test_common_words_are_not_learned_as_insults_when_most_labels_are_toxic(
    spark, clean
):
    texts = [generate_text(n, 40, "a b") + " blarg" * (n >= clean) for n in range(100)]
    labels_df = table(
        spark, "doc_id long, toxic int", [(n, int(n >= clean)) for n in range(100)]
    )
    model = fit_toxicity_model(
        documents(spark, texts), labels_df, start=ToxicityModel(lexicon={})
    )
    assert list(model.lexicon) == ["blarg"] * bool(clean)


def test_rejects_multi_word_lexicon_entry():
    with pytest.raises(ValueError, match="one word"):
        ToxicityModel({"two words": "insult"}).assess("text")


def test_every_row_gets_a_toxicity_score(spark, corpus):
    scored_rows = rows(jobs.toxicity_scores(spark, corpus))
    expected_split = [
        (doc_id, doc_id is not None and crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, _ in read_document_texts(corpus)
    ]
    assert_same_rows([row[:2] for row in scored_rows], expected_split)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted, _ in scored_rows
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, large_sample_dir):
    labels = dict(run_sql(large_sample_dir, "SELECT doc_id, toxic FROM labels"))
    scored_rows = (
        jobs.toxicity_scores(spark, large_sample_dir).filter("held_out").collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.85 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))

"""End-to-end tests for the corpus pipeline. The credential in the test documents is fake."""

import corpus_pipeline
from reelyard.llm.tables import read_table
from reelyard.storage.scratch import materialize
from tests.llm.corpora import QUESTION, mutate_text, generate_text, write_corpus
from tests.support import assert_same_rows, rows


def collect_stage_results(spark, corpus_dir):
    docs_df = source_df = read_table(spark, corpus_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results[name] = docs_df.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    base_text = generate_text(0, 200)
    texts = [
        generate_text(1, 80),
        "4711 0815",
        base_text,
        mutate_text(base_text, 0, 2),
        f"{generate_text(2, 80)} {QUESTION}",
        f"{generate_text(3, 80)} password: hunter2hunter2",
    ]
    records = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(tmp_path, documents=records, benchmark=[(1, QUESTION)])
    results = collect_stage_results(spark, corpus_dir)
    assert {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    } == {
        "language_id": [0, 2, 3, 4, 5],
        "near_dedup": [0, 2, 4, 5],
        "decontamination": [0, 2, 5],
        "secret_scan": [0, 2, 5],
        "packing": [0, 2, 5],
    }
    redacted = f"{generate_text(3, 80)} [ASSIGN]"
    expected = [records[0], records[2], (5, redacted, "en", "web", len(redacted))]
    assert_same_rows([row[:5] for row in results["secret_scan"]], expected)
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), results["packing"])


def test_stages_preserve_columns_of_edge_case_rows(spark, odd_corpus):
    results = collect_stage_results(spark, odd_corpus)
    source_rows = set(read_table(spark, odd_corpus, "documents").collect())
    assert source_rows > set(results["language_id"]) > set(results["near_dedup"])
    assert set(results["near_dedup"]) > set(results["decontamination"])
    assert len({row.text for row in results["near_dedup"]}) == len(
        results["near_dedup"]
    )
    first_pieces = [row[:1] for row in results["packing"] if row.piece == 0]
    assert_same_rows(first_pieces, [row[:1] for row in results["decontamination"]])


def test_intermediate_stages_keep_null_and_empty_texts(spark, odd_corpus):
    blank_df = read_table(spark, odd_corpus, "documents").filter(
        "text IS NULL OR text = ''"
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert_same_rows(stage(spark, blank_df, odd_corpus), rows(blank_df))


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    assert rows(corpus_pipeline.run(spark, empty_corpus)) == []

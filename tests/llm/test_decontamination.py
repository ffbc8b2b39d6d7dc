import re
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelyard.llm import jobs, sql
from reelyard.llm.decontamination import (
    SearchConfig,
    remove_contaminated_spans,
    find_contamination,
)
from reelyard.llm.fm_index import FMIndex
from tests.llm.corpora import documents, generate_text, read_document_texts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows,
    run_sql,
    table,
)

ITEM_SCHEMA = "item_id string, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_contamination(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in items:
        width = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        } - {()}
        for start in (i for i in range(len(words)) if words[i : i + width] in ngrams):
            matched_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
    return (
        len(words),
        len(matched_positions),
        len(matched_ids),
        digest,
        bool(matched_positions),
    )


@settings(deadline=None)
@given(
    text=st.lists(st.integers(1, 5), max_size=200),
    phrase=st.lists(st.integers(0, 9), min_size=1, max_size=3),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FMIndex(np.array(text, np.int64))
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_contamination_matches_reference_sql_without_shuffle(spark, small_sample_dir):
    result_df = jobs.benchmark_contamination(spark, small_sample_dir)
    assert_matches_sql(result_df, small_sample_dir, sql.BENCHMARK_CONTAMINATION)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and result_df.filter("contaminated").count()
    )


def test_edge_case_and_empty_corpora_match_brute_force_search(
    spark, odd_corpus, empty_corpus
):
    for corpus_dir in (odd_corpus, empty_corpus):
        benchmark_rows = run_sql(
            corpus_dir, "SELECT coalesce(item_id::VARCHAR, ''), text FROM benchmark"
        )
        items = [(item_id, tokenize(text)) for item_id, text in benchmark_rows]
        expected = [
            (doc_id, *compute_expected_contamination(text, items))
            for doc_id, text in read_document_texts(corpus_dir)
        ]
        assert_same_rows(jobs.benchmark_contamination(spark, corpus_dir), expected)


def test_spans_merge_within_but_not_across_documents(spark):
    docs_df = documents(
        spark, ["é😀 A b, c d; x y! z b c d.", "a b", "c d", None]
    ).coalesce(1)
    benchmark_df = table(spark, ITEM_SCHEMA, [("1", "a b c d"), ("2", "x y")])
    config = SearchConfig(window=3)
    spans = [
        row.spans for row in find_contamination(docs_df, benchmark_df, config).collect()
    ]
    assert spans == [[(3, 16, 6), (20, 25, 3)], [], [], []]
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, config)
    assert rows(cleaned_df) == list(enumerate(["é😀 ! z .", "a b", "c d", None]))


def test_result_is_independent_of_shard_and_block_size(spark):
    docs_df = documents(
        spark, [generate_text(seed, 80, "a b") for seed in range(30)]
    ).coalesce(2)
    benchmark_df = table(
        spark,
        ITEM_SCHEMA,
        [(str(seed), generate_text(-seed, 12, "a b")) for seed in range(1, 7)],
    )
    baseline = find_contamination(
        docs_df, benchmark_df, SearchConfig(window=3)
    ).collect()
    assert sum(len(row.spans) for row in baseline) > 50
    assert_same_rows(
        find_contamination(docs_df, benchmark_df, SearchConfig(3, 500, 100)), baseline
    )

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from reelyard.llm.labels import sample_labelled_documents, filter_by_ids
from reelyard.llm.minhash import SimilarityConfig
from reelyard.llm.text import ALPHANUMERIC, WordSpans, map_texts
from tests.llm.corpora import documents
from tests.support import assert_same_rows, rows, table


@given(st.lists(st.text("aZ9é😀 \t\x0b\x00_- "), min_size=1))
def test_word_spans_match_reference_regex(texts):
    words = WordSpans(pa.array(texts), ALPHANUMERIC)
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text) for text in texts
    ]
    assert actual == sum(expected, []) and list(words.counts) == list(
        map(len, expected)
    )


def test_word_hash_depends_on_every_byte_and_ignores_separators():
    runs = ["a" * length for length in range(45)]
    variants = {
        prefix + char + suffix for prefix in runs for suffix in runs for char in "b\0"
    }
    hashes = WordSpans(
        pa.array([" ".join(variants), "\n\n".join(variants)])
    ).hashes.reshape(2, -1)
    assert np.array_equal(*hashes) and len(set(hashes[0])) == len(variants)


def test_map_texts_keeps_texts_intact_and_replaces_invalid_utf8(spark):
    docs_df = documents(spark, ["ab", None, "c" * 50, "d", "e"]).coalesce(1)
    assert rows(
        docs_df.select(map_texts("text", lambda batch: batch, "string", slice_bytes=4))
    ) == [(text,) for text in ["ab", "", "c" * 50, "d", "e"]]
    invalid_utf8 = F.lit(b"a\xff").cast("string")
    assert (
        spark.range(1)
        .select(map_texts(invalid_utf8, lambda batch: batch, "string"))
        .first()[0]
        == "a�"
    )


def test_worker_function_unpickles_without_library_installed(tmp_path):
    script = "import pickle, sys; sys.modules['reelyard'] = None; pickle.load(sys.stdin.buffer)"
    pickled_func = cloudpickle.dumps(SimilarityConfig().link_tile)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_func, cwd=tmp_path, check=True
    )


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, map(str, range(300)))
    labels_df = table(
        spark, "doc_id long, good int", [(doc_id, doc_id % 2) for doc_id in range(300)]
    )
    sample = rows(
        sample_labelled_documents(docs_df.union(docs_df), labels_df, "good", 40)
    )
    assert len(sample) == 40 and all(label == doc_id % 2 for doc_id, label, _ in sample)
    assert_same_rows(
        sample_labelled_documents(docs_df, labels_df.repartition(3), "good", 40), sample
    )


def test_filter_by_ids_returns_same_rows_with_and_without_broadcast(spark):
    docs_df = documents(spark, "abc")
    ids_df = table(spark, "doc_id long", [(0,), (2,), (2,), (None,)])
    for max_broadcast in (0, 10):
        assert_same_rows(
            filter_by_ids(docs_df, ids_df, max_broadcast), [(0, "a"), (2, "c")]
        )

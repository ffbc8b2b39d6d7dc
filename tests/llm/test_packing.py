import math
import os
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelyard.llm import jobs
from reelyard.llm.packing import (
    OpenSequences,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from reelyard.llm.tokens import (
    DEFAULT_TOKENIZER_FILE,
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
)
from tests.llm.corpora import documents, generate_text, read_document_texts
from tests.support import assert_same_rows, rows


def encode_expected_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [np.array([*encoding.ids, vocabulary.end_id], "<u4") for encoding in encoded]


def count_gapless_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_placement_matches_list_based_best_fit(lengths, max_open):
    sequences, open_entries, num_sequences = OpenSequences(12, max_open), [], 0
    for step, length in enumerate(lengths):
        best_fit = min(
            (entry for entry in open_entries if entry[0] >= length),
            default=(12, 0, num_sequences),
        )
        remaining, _, sequence_id = best_fit
        assert sequences.place(length) == (sequence_id, 12 - remaining)
        num_sequences += best_fit not in open_entries
        open_entries = sorted(set(open_entries) - {best_fit})
        if remaining > length:
            open_entries = [
                *open_entries[len(open_entries) == max_open :],
                (remaining - length, step, sequence_id),
            ]


def test_packs_every_token_once_with_minimal_padding(spark, corpus):
    docs = read_document_texts(corpus)
    pieces = jobs.packing_plan(spark, corpus).collect()
    encoded = encode_expected_ids(Vocabulary.load(), [text for _, text in docs])
    expected = [
        (
            doc_id,
            piece,
            start,
            len(ids[start : start + 2048]),
            crc32(ids[start : start + 2048]),
        )
        for (doc_id, _), ids in zip(docs, encoded)
        for piece, start in enumerate(range(0, len(ids), 2048))
    ]
    assert_same_rows([row[:5] for row in pieces], expected)
    min_sequences = math.ceil(sum(row.length for row in pieces) / 2048)
    assert count_gapless_sequences(pieces, 2048) <= 1.005 * min_sequences + 1


@pytest.mark.parametrize("file", [DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_for_any_word_separator(spark, file):
    vocabulary = Vocabulary.load(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file), end_id=7
    )
    fragments = [*"aΣİé'ś\x01\x1c\x85  😀9!\t\n\x0b  ", "<|endoftext|>"]
    fragments += ["<|ENDOFTEXT|>", "J\u030c", "Word", ".", ", "]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(fragments, size)) for size in range(200)] + [
        " ",
        "plain words",
    ]
    encoded_df = documents(spark, texts).select(vocabulary.encode("text"))
    assert rows(encoded_df) == [
        (ids.tobytes(),) for ids in encode_expected_ids(vocabulary, texts)
    ]


def test_documents_round_trip_through_multi_stream_packing(spark):
    vocabulary = Vocabulary.load()
    texts = [generate_text(seed, seed) for seed in range(60)]
    config = PackingConfig(
        capacity=32, open_sequences=3, lookahead=1, bytes_per_stream=3000
    )
    packed_df = pack_documents(documents(spark, texts), vocabulary, config)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(pieces, 32) == len(sequences)
    restored = [b""] * len(texts)
    for piece in sorted(pieces):
        sequence_tail = sequences[piece.sequence_id][4 * piece.offset :]
        restored[piece.doc_id] += sequence_tail[: 4 * piece.length]
    assert restored == [ids.tobytes() for ids in encode_expected_ids(vocabulary, texts)]


def test_duplicate_rows_are_distributed_evenly_across_streams(spark):
    duplicates_df = spark.range(400, numPartitions=2).selectExpr(
        "1 AS doc_id", "'a' AS text"
    )
    packed_df = pack_documents(
        duplicates_df, Vocabulary.load(), PackingConfig(bytes_per_stream=200)
    )
    assert [
        row["count"] for row in packed_df.groupBy("sequence_id").count().collect()
    ] == [100] * 4

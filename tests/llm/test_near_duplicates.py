from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelyard.llm import jobs, near_duplicates, sql
from reelyard.llm.components import connected_components
from reelyard.llm.minhash import SimilarityConfig
from reelyard.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from reelyard.llm.tables import read_table
from tests.llm.corpora import documents, mutate_text, generate_text, write_corpus
from tests.support import assert_matches_sql, assert_same_rows, rows, table

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)


@pytest.fixture
def tile_sizes(monkeypatch) -> list[Counter]:
    """Record the number of texts per tile for each linking pass."""
    original_link = near_duplicates._link
    sizes_per_pass = []

    def link_spy(tiles_df, *args):
        sizes_per_pass.append(
            Counter(tile for tile, _ in set(rows(tiles_df.select("tile", "node"))))
        )
        return original_link(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_link", link_spy)
    return sizes_per_pass


def test_groups_match_all_pairs_comparison(spark, corpus):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, corpus), corpus, sql.NEAR_DUPLICATE_GROUPS
    )


def test_clusters_larger_than_a_tile_stay_connected(spark, tmp_path, tile_sizes):
    star = [mutate_text(generate_text(0, 100), seed, seed % 6) for seed in range(150)]
    chain = [generate_text(1, 100)]
    for seed in range(150):
        chain.append(mutate_text(chain[-1], seed, 2 + (seed % 20 == 0)))
    padded = [
        f"{generate_text(2, 80)} {generate_text(seed, seed % 15)}"
        for seed in range(100)
    ]
    words = [f"w{i}" for i in range(22)]
    threshold_cases = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    texts = Random(0).sample([*star, *chain, *padded, *threshold_cases], 404)
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts))
    docs_df = read_table(spark, corpus_dir, "documents")
    groups_df = group_near_duplicates(
        docs_df, NEAR_DUPLICATE_SIMILARITY, block_shingles=1500
    )
    assert_matches_sql(groups_df, corpus_dir, sql.NEAR_DUPLICATE_GROUPS)
    assert all(sizes and max(sizes.values()) <= 60 for sizes in tile_sizes)


def test_large_near_duplicate_group_scales_linearly(spark, tile_sizes):
    docs_df = documents(
        spark, [mutate_text(generate_text(0, 200), seed, 1) for seed in range(1500)]
    )
    groups_df = group_near_duplicates(
        docs_df, NEAR_DUPLICATE_SIMILARITY, block_shingles=8000
    )
    assert rows(groups_df.groupBy("component_id").count()) == [(0, 1500)]
    first_pass, second_pass = tile_sizes
    assert (
        max(first_pass.values()) <= 150
        and first_pass.total() <= 2 * 1500
        and not second_pass
    )


def test_deduplication_keeps_one_row_per_group(spark):
    base_text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    records = [
        (5, base_text),
        (3, mutate_text(base_text, 0, 1)),
        (3, mutate_text(base_text, 0, 1)),
        (None, base_text),
    ]
    records += [(None, other_text), (None, other_text), (7, None), (8, " "), (8, " ")]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id long, text string", records)
    )
    assert_same_rows(deduplicated_df, [records[1], *records[5:]])


def test_minhash_collision_rate_matches_threshold_assumptions(spark):
    unigram_config = SimilarityConfig(shingle_words=1, min_percent=80)
    texts = [
        " ".join(f"p{pair}w{word}" for word in range(shift, shift + 90))
        for pair in range(2000)
        for shift in (0, 10)
    ]
    signature_col = unigram_config.sketch("text")["signature"]
    signatures = np.array(rows(documents(spark, texts).select(signature_col)))
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=2)
    assert collisions.mean() == pytest.approx(64 * 0.8, abs=0.3)
    assert collisions.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() >= unigram_config.min_collisions


def test_rejects_similarity_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(min_percent=5)


def test_connected_components_merge_across_tasks(spark):
    chain = [(node, node + 1) for node in range(1, 600)]
    star = [(-1, -leaf) for leaf in range(1, 601)]
    components_df = connected_components(
        table(spark, "a long, b long", chain + star), links_per_task=100
    )
    sizes_df = (
        components_df.groupBy("group").agg(F.min("node"), F.count("*")).drop("group")
    )
    assert_same_rows(sizes_df, [(-600, 600), (1, 600)])

from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelyard.operators import partitioned
from reelyard.operators.aggregates import (
    max_row_by,
    filter_min_support,
    period_delta,
    weighted_mean,
)
from reelyard.operators.codes import IdEncoder
from reelyard.operators.contraction import contract_components, resolve_leaders
from reelyard.operators.joins import anti_join, lookup_join, semi_join
from reelyard.operators.memberships import set_fingerprint, find_shared_items
from reelyard.operators.numbering import add_row_numbers, add_running_total
from reelyard.operators.ranking import (
    GROUP_LIMIT_SETTING,
    collect_ranked,
    top_k,
    top_k_per_group,
)
from reelyard.operators.sequences import (
    find_value_runs,
    merge_sessions,
    build_partial_sessions,
)
from reelyard.operators.solvers import solve_conjugate_gradient
from reelyard.storage.scratch import materialize
from tests.support import assert_same_rows, rows, settings, table

KEY_VALUE_SCHEMA = "key string, value int"
NOON = datetime(2025, 1, 1, 12)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small tables span all shuffle partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_period_delta_excludes_groups_outside_both_periods(spark):
    years = table(
        spark,
        KEY_VALUE_SCHEMA,
        [("a", 1), ("a", 5), ("a", 6), ("b", 2), ("c", 3), ("c", None)],
    )
    deltas = period_delta(years, ["key"], "value", (1, 2), (5, 6))
    assert_same_rows(deltas, [("a", 1, 2, 1), ("b", 1, 0, -1)])


def test_weighted_mean_counts_zero_weight_rows(spark):
    records = [
        ("a", 2.0, 2**31 - 1),
        ("a", 4.0, 2**31 - 1),
        ("a", 9.0, 0),
        ("b", 5.0, 0),
    ]
    scores = table(spark, "key string, score double, weight int", records)
    means = weighted_mean(scores, ["key"], "score", "weight")
    assert_same_rows(means, [("a", 3, 2**32 - 2, 3.0), ("b", 1, 0, None)])
    assert [row.key for row in filter_min_support(means, 3).collect()] == ["a"]


def test_max_row_by_breaks_ties_on_remaining_columns(spark):
    records = [
        ("a", 1, "z"),
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("a", None, "z"),
        ("b", None, None),
    ]
    versions = table(spark, f"{KEY_VALUE_SCHEMA}, note string", records)
    assert_same_rows(
        max_row_by(versions, ["key"], ["value"]), [("a", 2, "y"), ("b", None, None)]
    )


def test_only_lookup_join_fans_out_on_duplicate_keys(spark):
    left = table(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    right = table(spark, "key string", [("a",), ("a",), (None,)])
    assert_same_rows(lookup_join(left, right, "key"), [("a", 1)] * 4)
    assert_same_rows(semi_join(left, right, "key"), [("a", 1)] * 2)
    assert_same_rows(anti_join(left, right, "key"), [("b", 2), (None, 3)])


def test_top_k_returns_rows_in_rank_order(spark):
    scores = table(
        spark, KEY_VALUE_SCHEMA, [("d", 1), ("c", 5), ("b", 3), ("a", 3)]
    ).repartition(4)
    assert rows(top_k(scores, [F.desc("value"), "key"], 2)) == [
        (1, "c", 5),
        (2, "a", 3),
    ]


@pytest.mark.parametrize("largest_automatic_k", ["1000", "1"])
def test_top_k_per_group_truncates_ties_and_collects_in_rank_order(
    spark, largest_automatic_k
):
    records = [("a", value // 2) for value in range(40)] + [("b", 7), (None, 1)]
    scores = table(spark, KEY_VALUE_SCHEMA, records).repartition(4)
    with settings(spark, {GROUP_LIMIT_SETTING: largest_automatic_k}):
        top_df = top_k_per_group(scores, ["key"], [F.desc("value")], 3)
        nested_df = collect_ranked(top_df, ["key"], ["value"], "best").select(
            "key", "best.value"
        )
        assert_same_rows(nested_df, [("a", [19, 19, 18]), ("b", [7]), (None, [1])])


def test_add_row_numbers_spreads_duplicate_rows_across_partitions(
    spark, many_partitions
):
    records = [(f"k{i % 97}", i % 13) for i in range(2000)] + [("same", 5)] * 2000
    numbered_df = add_row_numbers(
        table(spark, KEY_VALUE_SCHEMA, records), [F.desc("value"), "key"], "position"
    )
    sorted_records = sorted(records, key=lambda record: (-record[1], record[0]))
    assert rows(numbered_df) == [
        (i, *record) for i, record in enumerate(sorted_records, start=1)
    ]
    assert get_max_partition_size(numbered_df) < 1000


def test_running_total_carries_across_range_partitions(spark, many_partitions):
    records = [(f"k{i:03}", i % 7 - 2) for i in range(300)]
    prefix_sums = accumulate((value for _, value in records), initial=0)
    totals = add_running_total(
        table(spark, KEY_VALUE_SCHEMA, records), ["key"], "value", "before"
    )
    assert_same_rows(
        totals, [(*record, total) for record, total in zip(records, prefix_sums)]
    )


def test_prepartitioned_table_salts_hot_key(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(partitioned, "MIN_ROWS", 1)
    monkeypatch.setattr(partitioned, "ROWS_PER_PARTITION", 500)
    monkeypatch.setattr(partitioned, "MAX_PARTITIONS", 8)
    records = [("hot" if i % 2 else f"k{i % 500}", i) for i in range(4000)]
    weights = {key: len(key) for key, _ in records if key != "k0"}
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        partitioned.prepartitioned(
            materialize(table(spark, KEY_VALUE_SCHEMA, records)), "key"
        ) as join,
    ):
        joined_df = join(table(spark, "key string, weight int", weights.items()))
        expected = [
            (key, value, weights[key]) for key, value in records if key in weights
        ]
        assert_same_rows(joined_df, expected)
        assert get_max_partition_size(joined_df) < 1200


@pytest.mark.parametrize("hash_bits", [63, 4])
def test_id_encoder_assigns_unique_codes_despite_hash_collisions(
    spark, many_partitions, hash_bits
):
    records = [(f"k{i % 100}", i) for i in range(300)] + [("", 0)]
    df = table(spark, KEY_VALUE_SCHEMA, records)
    encoder = IdEncoder(df.select("key"), hash_bits)
    encoded_df = encoder.encode(df, "key")
    assert encoded_df.select("key").distinct().count() == 101
    assert_same_rows(encoder.decode(encoded_df, "key"), records)


def test_set_fingerprints_match_only_for_equal_sets(spark):
    records = [("a", 1), ("a", 2), ("b", 2), ("b", 1), ("c", 1), ("d", 3)]
    fingerprints = dict(
        rows(
            table(spark, KEY_VALUE_SCHEMA, records)
            .groupBy("key")
            .agg(set_fingerprint("value"))
        )
    )
    assert (
        fingerprints["a"] == fingerprints["b"] and len(set(fingerprints.values())) == 3
    )


def test_find_shared_items_returns_only_requested_pairs(spark):
    left = table(
        spark, "x string, item int", [("big", n) for n in range(9)] + [("small", 1)]
    )
    right = table(
        spark, "y string, item int", [("big", 1), ("big", 2), ("far", 20), ("spare", 1)]
    )
    pairs = table(
        spark, "x string, y string", [("big", "big"), ("small", "big"), ("big", "far")]
    )
    expected = [("big", "big", 1), ("big", "big", 2), ("small", "big", 1)]
    assert_same_rows(find_shared_items(pairs, left, right, "item"), expected)


@pytest.mark.parametrize("hot_above", [10, 10_000])
def test_value_runs_are_independent_of_hot_key_splitting(
    spark, many_partitions, hot_above
):
    rng = Random(3)
    series_by_key = {
        "restless": rng.choices([1, 2, None], k=300),
        "steady": [1] * 150 + [2] + [1] * 149,
        "cold": [1, 1, 2],
    }
    records, expected = [], []
    for key, series in series_by_key.items():
        events = [
            (key, value, NOON + timedelta(seconds=n)) for n, value in enumerate(series)
        ]
        runs = [list(run) for _, run in groupby(events, lambda event: event[1])]
        records += events
        for run, next_run in pairwise([*runs, [(None, None, None)]]):
            expected.append(
                (*run[0], run[-1][2], len(run), next_run[0][2], run is runs[0])
            )
    events = table(spark, "key string, level int, time timestamp_ntz", records)
    result_df = find_value_runs(
        events, "key", "time", F.col("level"), hot_above=hot_above
    )
    columns = [
        "key",
        "value",
        "first.time",
        "last.time",
        "length",
        "next_start",
        "is_first",
    ]
    assert_same_rows(result_df.select(columns), expected)


def test_gap_equal_to_timeout_does_not_split_session(spark):
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    times = [NOON, NOON, NOON + gap, NOON + 2 * gap, NOON + 3 * gap + epsilon]
    events = table(
        spark, "key string, time timestamp_ntz", [("a", time) for time in times]
    )
    sessions = merge_sessions(
        build_partial_sessions(events, "key", "time", [], gap), "key", "time", gap
    )
    expected = [(times[0], times[3], 4), (times[4], times[4], 1)]
    assert_same_rows(sessions.select("first.time", "last.time", "length"), expected)


def test_long_chain_and_large_star_contract_in_few_passes(spark):
    chain = [(node, node + 1) for node in range(1, 2000)]
    star = [(-1, -leaf) for leaf in range(1, 2001)]
    passes = contract_components(table(spark, "a int, b int", chain + star))
    assert len(passes) <= 8
    nodes = table(spark, "node int", [(node,) for node in range(-2000, 2001)])
    components = (
        resolve_leaders(nodes, passes)
        .groupBy("leader")
        .agg(F.min("node"), F.count("*"))
    )
    assert_same_rows(components.drop("leader"), [(-2000, 2000), (0, 1), (1, 2000)])


def test_conjugate_gradient_matches_numpy(spark):
    keys = "abc"
    diagonal = [4.0, 5.0, 6.0]
    target = [1.0, -2.0, 3.0]
    matrix = np.array([[0.5, 1.0, 0.0], [1.0, 0.0, 2.0], [0.0, 2.0, 1.0]])
    expected = list(zip(keys, np.linalg.solve(np.diag(diagonal) - matrix, target)))
    equations = zip(keys, diagonal, target)
    unknowns = table(spark, "key string, diagonal double, target double", equations)
    entries = [
        (keys[row], keys[column], entry)
        for (row, column), entry in np.ndenumerate(matrix)
    ]
    matrix_df = table(spark, "row string, key string, coupling double", entries)

    def matvec(vector_df):
        dot_product = F.sum(F.col("coupling") * F.col("value"))
        return (
            matrix_df.join(vector_df, "key")
            .groupBy("row")
            .agg(dot_product)
            .toDF("key", "pull")
        )

    solution_df = solve_conjugate_gradient(
        unknowns, "key", matvec, lambda state: state.largest_residual < 1e-12
    )
    assert_same_rows(solution_df.select("key", "value"), expected)
    with pytest.raises(RuntimeError, match="not solved"):
        solve_conjugate_gradient(
            unknowns, "key", matvec, lambda state: False, max_steps=1
        )

import pytest
from pyspark.sql import functions as F

from reelyard.functions.fields import null_sentinel, split_list, to_double, to_int
from reelyard.functions.lists import longest_run, pooled
from reelyard.functions.scores import score_desc, is_highly_rated
from reelyard.functions.years import (
    in_periods,
    in_year_range,
    period_weight,
    year_bucket,
)
from tests.support import rows, table


def assert_expression_results(spark, data_type, build_expr, cases):
    df = table(spark, f"value {data_type}", [(value,) for value, _ in cases])
    assert rows(df.select("value", build_expr(F.col("value")))) == cases


def test_null_sentinel_requires_exact_match(spark):
    cases = [("\\N", None), ("\\n", "\\n"), (" \\N", " \\N"), ("", ""), (None, None)]
    assert_expression_results(spark, "string", null_sentinel, cases)


def test_split_list_drops_only_trailing_empty_items(spark):
    cases = [
        ("a,b", ["a", "b"]),
        ("a,b,,", ["a", "b"]),
        ("a,,b", ["a", "", "b"]),
        (",a", ["", "a"]),
        (" a , ", [" a ", " "]),
        ("a,\\N", ["a", "\\N"]),
        (",,", []),
        ("", [""]),
        (None, None),
    ]
    assert_expression_results(spark, "string", split_list, cases)


def test_split_list_separator_is_a_single_literal_character(spark):
    assert_expression_results(
        spark, "string", lambda text: split_list(text, "|"), [("a|b.c|", ["a", "b.c"])]
    )
    with pytest.raises(ValueError):
        split_list(F.col("value"), ", ")


def test_to_int_accepts_only_ascii_32_bit_integers(spark):
    valid = [
        ("7", 7),
        ("+95", 95),
        ("-0", 0),
        ("0" * 20 + "7", 7),
        ("-2147483648", -(2**31)),
    ]
    malformed = [
        "",
        " 7",
        "7 ",
        "7\n",
        "1.5",
        "1e3",
        "+",
        "19x4",
        "٣",
        "2147483648",
        None,
    ]
    assert_expression_results(
        spark, "string", to_int, valid + [(text, None) for text in malformed]
    )


def test_to_double_requires_finite_values_and_allows_padding(spark):
    valid = [("7", 7.0), (" 7.5 ", 7.5), ("7.", 7.0), ("-.5", -0.5), ("+75E-1", 7.5)]
    malformed = [
        "",
        ".",
        "7,5",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "7.5d",
        "0x1p3",
        "e1",
        None,
    ]
    assert_expression_results(
        spark, "string", to_double, valid + [(text, None) for text in malformed]
    )


def test_periods_are_inclusive_and_year_ranges_are_half_open(spark):
    period_cases = [
        (1994, False),
        (1995, True),
        (2000, True),
        (2001, False),
        (2005, True),
        (None, None),
    ]
    assert_expression_results(
        spark,
        "int",
        lambda year: in_periods(year, [(1995, 2000), (2005, 2010)]),
        period_cases,
    )
    range_cases = [
        (1899, False),
        (1900, True),
        (2029, True),
        (2030, False),
        (None, None),
    ]
    assert_expression_results(
        spark, "int", lambda year: in_year_range(year, 1900, 2030), range_cases
    )


def test_base_period_takes_precedence_on_overlap(spark):
    cases = [(1989, 0), (1990, -1), (2000, -1), (2001, 1), (2011, 0), (None, 0)]
    assert_expression_results(
        spark,
        "int",
        lambda year: period_weight(year, (1990, 2000), (2000, 2010)),
        cases,
    )


def test_year_bucket_floors_to_bucket_start(spark):
    assert_expression_results(
        spark,
        "int",
        year_bucket,
        [(1999, 1990), (2000, 2000), (0, 0), (-1, -10), (None, None)],
    )
    assert_expression_results(
        spark, "int", lambda year: year_bucket(year, 25), [(1999, 1975)]
    )


def test_pooled_treats_null_arrays_as_empty(spark):
    df = table(spark, "a array<string>, b array<string>", [(None, ["x"]), (None, None)])
    assert rows(df.select(pooled("a", "b"))) == [(["x"],), ([],)]


def test_longest_run_of_consecutive_numbers(spark):
    cases = [
        ([], 0),
        ([5], 1),
        ([3, 1, 7, 2, 8], 3),
        ([-1, 0], 2),
        ([2**31 - 1, 2**31 - 2], 2),
    ]
    assert_expression_results(spark, "array<int>", longest_run, cases)


def test_rating_threshold_is_exclusive_and_vote_threshold_is_inclusive(spark):
    records = [(8.5, 10_000), (8.6, 9_999), (8.6, 10_000)]
    ratings = table(spark, "average_rating double, num_votes int", records)
    assert rows(ratings.filter(is_highly_rated())) == [(8.6, 10_000)]
    assert rows(ratings.filter(is_highly_rated(rating_above=8.6))) == []


def test_score_desc_treats_floating_point_noise_as_a_tie(spark):
    records = [("d", None), ("b", 0.1 + 0.2), ("a", 0.3), ("c", 0.300001)]
    scores = table(spark, "name string, score double", records)
    sorted_df = scores.orderBy(score_desc("score"), "name")
    assert [row.name for row in sorted_df.collect()] == ["c", "a", "b", "d"]

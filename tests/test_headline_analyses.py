"""Tests for edge cases in the four headline analyses and the differences between them."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from reelyard.plans.genres import genre_growth, genre_lists, top_genres_by_decade
from reelyard.plans.leaderboards import prolific_crew, top_directors
from reelyard.sources.schemas import CREW, RATINGS, TITLES
from tests.support import assert_same_rows, table, title

NAME_SCHEMA = "nconst string, primary_name string"


def cases(**cases_by_id):
    return pytest.mark.parametrize(
        ("works", "expected"), cases_by_id.values(), ids=cases_by_id
    )


def assert_ranking(result_df, expected):
    ranked_rows = [(rank, *row) for rank, row in enumerate(expected, start=1)]
    assert_same_rows(result_df, ranked_rows, ordered=True)


def create_titles_df(spark, works):
    return table(
        spark, TITLES.schema, [title(f"t{n}", *work) for n, work in enumerate(works)]
    )


def create_people_df(spark, id_lists):
    """Build a people DataFrame, using each ID without its trailing digits as the name.

    Special IDs: "unknown" has no row, "unnamed" has a null name and "twice" gets an extra row.
    """
    ids = {nconst for id_list in id_lists for nconst in id_list or ()} - {
        "unknown",
        "unnamed",
    }
    records = [(nconst, nconst.rstrip("0123456789")) for nconst in ids]
    return table(spark, NAME_SCHEMA, [*records, ("unnamed", None), ("twice", "twice")])


@cases(
    no_titles=([], []),
    missing_values=([(1995, ["A"], None), (None, ["B"]), (2015, None), (2015, [])], []),
    other_types=(
        [(1995, ["A"], "short"), (2015, ["A"], "tvEpisode"), (2015, ["A"], "Movie")],
        [],
    ),
    outside_both_periods=([(year, ["A"]) for year in (1989, 2001, 2009, 2021)], []),
    ends_of_the_periods=(
        [(1990, ["A"]), (2000, ["A"]), (2010, ["B"], "tvSeries"), (2020, ["B"])],
        [("B", 2), ("A", -2)],
    ),
    several_genres=(
        [(1995, ["Drama", "Comedy"]), (2015, ["Drama", "Action"])],
        [("Action", 1), ("Drama", 0), ("Comedy", -1)],
    ),
    decline=([(1995, ["A"]), (1995, ["A"]), (2015, ["A"])], [("A", -1)]),
    repeated_item=([(2015, ["A", "A"])], [("A", 2)]),
    tie_across_the_cut=([(2015, list("GFEDCBA"))], [(genre, 1) for genre in "ABCDE"]),
)
def test_genre_growth(spark, works, expected):
    assert_ranking(genre_growth(create_titles_df(spark, works)), expected)


def test_genre_growth_with_1000_titles(spark):
    def get_year(index):
        is_rising_genre = index % 10 < 5
        return 1995 if (index % 3 == 0) == is_rising_genre else 2015

    titles = create_titles_df(
        spark, [(get_year(n), [f"G{n % 10}"]) for n in range(1, 1001)]
    )
    expected = [("G0", 34), ("G1", 34), ("G2", 34), ("G4", 34), ("G3", 32)]
    assert_ranking(genre_growth(titles), expected)


def test_genre_growth_accepts_custom_periods_and_title_types(spark):
    titles = create_titles_df(
        spark, [(1950, ["A"], "short"), (1960, ["B", "C"], "short"), (1960, ["A"])]
    )
    assert_ranking(
        genre_growth(titles, (1950, 1950), (1960, 1960), ["short"], k=1), [("B", 1)]
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    works=st.lists(
        st.tuples(st.integers(1985, 2025), st.lists(st.sampled_from("ABCDEFG")))
    ),
    partitions=st.integers(1, 5),
)
def test_genre_growth_is_independent_of_row_order_and_partitioning(
    spark, works, partitions
):
    growth = Counter(
        genre for year, genres in works if 2010 <= year <= 2020 for genre in genres
    )
    growth.subtract(
        genre for year, genres in works if 1990 <= year <= 2000 for genre in genres
    )
    expected = sorted(growth.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
    assert_ranking(
        genre_growth(create_titles_df(spark, works).repartition(partitions)), expected
    )


@cases(
    too_few_titles=([(1920, ["A"], 7.0, 100)] * 4, []),
    missing_values=([(None, ["A"], 7.0, 100), (1930, None, 7.0, 100)] * 5, []),
    unrated_titles_do_not_count=([(1920, ["A"], 7.0, 100)] * 4 + [(1920, ["A"])], []),
    votes_are_weights=(
        [(1940, ["A", "B"], 9.0, 300)] * 2
        + [(1949, ["A"], 4.0, 50), (1941, ["B"], 6.0, 100)] * 3,
        [(1940, [("A", 8.0), ("B", 8.0)])],
    ),
    overlapping_genres=(
        [
            (1940, ["D", "A"], *rating)
            for rating in [(8.0, 100), (8.5, 120), (8.2, 110), (8.4, 115)]
        ]
        + [(1940, ["D", "T"], 7.5, 150), (1940, ["D", "T"], 7.7, 130)]
        + [(1940, ["A", "T"], 9.0, 200), (1940, ["A", "T"], 8.9, 190)]
        + [(1940, ["T"], 7.0, 80), (1940, ["T"], 7.1, 85)],
        [
            (
                1940,
                [
                    ("A", approx(8.597605)),
                    ("T", approx(8.120359)),
                    ("D", approx(8.019310)),
                ],
            )
        ],
    ),
    each_decade_needs_its_own_titles=(
        [(1989, ["A"], 7.0, 100), (1990, ["A"], 8.0, 150), (1990, ["A"], 8.0, 110)]
        + [(1990, ["A"], 7.5, 160), (1999, ["A"], 9.0, 200), (1999, ["A"], 8.5, 90)]
        + [(2000, ["A"], 8.5, 120), (2000, ["A"], 7.0, 130), (2001, ["A"], 7.5, 80)]
        + [(2001, ["A"], 8.0, 140), (2002, ["A"], 7.8, 100)],
        [(1990, [("A", approx(8.232394))]), (2000, [("A", approx(7.771930))])],
    ),
    edges_of_decades_and_of_the_range=(
        [(year, ["A"], year / 1000, 1) for year in (1899, 1900, 1999, 2000, 2029, 2030)]
        * 5,
        [(year - year % 10, [("A", year / 1000)]) for year in (1900, 1999, 2000, 2029)],
    ),
    best_three_with_a_tie_across_the_cut=(
        [(1950, ["Z"], 9.0, 1), (1950, ["C", "B", "A"], 8.1, 3)] * 5,
        [(1950, [("Z", 9.0), ("A", 8.1), ("B", 8.1)])],
    ),
    no_votes_rank_last=(
        [(1950, ["A"], 9.0, 0), (1950, ["B"], 1.0, 1)] * 5,
        [(1950, [("B", 1.0), ("A", None)])],
    ),
    votes_beyond_32_bits=([(1950, ["A"], 7.5, 2**31 - 1)] * 5, [(1950, [("A", 7.5)])]),
)
def test_top_genres_by_decade(spark, works, expected):
    titles = create_titles_df(spark, [(*work[:2], None) for work in works])
    rating_rows = [(f"t{n}", *work[2:]) for n, work in enumerate(works) if work[2:]]
    ranked_df = top_genres_by_decade(titles, table(spark, RATINGS.schema, rating_rows))
    assert_same_rows(genre_lists(ranked_df), expected, ordered=True)


def test_duplicate_title_and_rating_rows_fan_out_genre_entries(spark):
    titles = table(spark, TITLES.schema, [title("t", 1984, ["A"])] * 3)
    ratings = table(spark, RATINGS.schema, [("t", 6.0, 1), ("t", 9.0, 2)])
    assert_same_rows(
        top_genres_by_decade(titles, ratings, width=25, min_titles=6),
        [(1975, 1, "A", 8.0)],
    )


def acclaimed(director, *ratings):
    return [([director], rating, 10_000) for rating in ratings]


@cases(
    best_mean_first=(
        acclaimed("One", 9.0, 8.6, 8.8) + acclaimed("Two", 8.9, 9.1, 8.7),
        [("Two", 8.9), ("One", 8.8)],
    ),
    too_few_titles=(acclaimed("A", 9.0, 8.6), []),
    rating_at_the_threshold=(acclaimed("A", 8.5, 8.4, 9.0, 9.1), []),
    too_few_votes=(
        acclaimed("A", 9.0, 9.0) + [(["A"], 9.0, 9_999), (["A"], 9.0, 0)],
        [],
    ),
    other_titles_and_votes_have_no_weight=(
        acclaimed("A", 9.0, 9.0, 0.0) + [(["A"], 9.9, 900_000)],
        [("A", 9.3)],
    ),
    co_directors_get_full_credit=(
        [(["B", "A"], 9.0, 10_000)] * 3,
        [("A", 9.0), ("B", 9.0)],
    ),
    repeated_item=([(["A", "A", "A"], 9.0, 10_000), (None, 9.0, 10_000)], [("A", 9.0)]),
    equal_means_of_different_ratings=(
        acclaimed("C", 8.6, 8.7, 9.1)
        + acclaimed("B", 8.8) * 3
        + acclaimed("A", 8.7, 8.8, 8.9),
        [("A", 8.8), ("B", 8.8), ("C", 8.8)],
    ),
    namesakes=(
        acclaimed("Smith1", 9.0, 8.9, 9.1) + acclaimed("Smith2", 9.2, 9.3, 9.4),
        [("Smith", 9.3), ("Smith", 9.0)],
    ),
    repeated_people_row=(acclaimed("twice", 9.0, 9.0, 9.0), [("twice", 9.0)] * 2),
    nameless_leave_before_the_cut=(
        [(["unknown", "unnamed"], 9.9, 10_000), (list("LKJIHGFEDCBA"), 9.0, 10_000)]
        * 3,
        [(name, 9.0) for name in "ABCDEFGHIJ"],
    ),
)
def test_top_directors(spark, works, expected):
    crew = table(
        spark, CREW.schema, [(f"t{n}", work[0], ["W"]) for n, work in enumerate(works)]
    )
    ratings = table(
        spark, RATINGS.schema, [(f"t{n}", *work[1:]) for n, work in enumerate(works)]
    )
    people = create_people_df(spark, [["W"], *(work[0] for work in works)])
    assert_ranking(top_directors(people, ratings, crew), expected)


@cases(
    ends_of_the_periods=(
        [(year, ["A"], None) for year in (1995, 2000, 2005, 2010, 2015, 2020)],
        [("A", 6)],
    ),
    outside_the_periods=(
        [(year, ["A"], None) for year in (1994, 2001, 2014, 2021, None)],
        [],
    ),
    null_lists=(
        [(1995, None, None), (1995, None, ["B"]), (2005, ["A"], None)],
        [("A", 1), ("B", 1)],
    ),
    both_roles_and_repeats_count_once=([(1995, ["A", "A"], ["A"])], [("A", 1)]),
    most_titles_first=(
        [(1995, ["Z"], None), (2005, ["Z"], ["Y"]), (2015, ["Z", "Y", "X"], None)],
        [("Z", 3), ("Y", 2), ("X", 1)],
    ),
    namesakes=(
        [(1995, ["Smith1"], None), (2005, ["Smith2"], None)],
        [("Smith", 1)] * 2,
    ),
    repeated_people_row=([(1995, ["twice"], None)], [("twice", 1)] * 2),
    unknown_leave_and_unnamed_stay=(
        [
            (1995, ["unknown"], None),
            (1995, ["unknown", "unnamed"], list("LKJIHGFEDCBA")),
        ],
        [(name, 1) for name in ["", *"ABCDEFGHI"]],
    ),
)
def test_prolific_crew(spark, works, expected):
    titles = create_titles_df(spark, [(year, None, None) for year, _, _ in works])
    crew = table(
        spark, CREW.schema, [(f"t{n}", *work[1:]) for n, work in enumerate(works)]
    )
    people = create_people_df(
        spark, [id_list for work in works for id_list in work[1:]]
    )
    # Duplicating every title and crew row must not change the result.
    assert_ranking(
        prolific_crew(titles.union(titles), people, crew.union(crew)), expected
    )

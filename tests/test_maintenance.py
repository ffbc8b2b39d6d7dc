"""Tests that maintained tables stay consistent across crashes, replays and out-of-order input."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelyard.maintenance import jobs, sql
from reelyard.maintenance.current_ratings import CurrentRatings
from reelyard.maintenance.deliveries import MergedTable
from reelyard.maintenance.genre_summary import GenreRatingSummary
from reelyard.sources.catalog import Catalog
from reelyard.sources.schemas import LINE_SCHEMA, RATINGS, RATING_UPDATE_SCHEMA, TITLES
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    rows,
    crash_at_write,
    table,
    title,
)


def delivery(spark, *lines):
    return table(
        spark, LINE_SCHEMA, [(n, "file.tsv", line) for n, line in enumerate(lines)]
    )


def test_merge_recovers_from_crash_and_is_idempotent(spark, tmp_path):
    initial_rows = [
        ("kept", 1.0, 1),
        ("kept", 1.0, 1),
        ("old", 2.0, 2),
        ("old", 3.0, 3),
    ]
    # The last line is intentionally malformed.
    lines_df = delivery(spark, "old\t9\t9", "new\t5\t5", "old\t4\t4", "kept\tx\t1")
    target = MergedTable(spark, RATINGS, str(tmp_path))
    target.start_from(table(spark, RATINGS.schema, initial_rows))
    with pytest.raises(Stopped), crash_at_write("ratings"):
        target.merge(lines_df)
    assert_same_rows(target.read().drop("outcome"), initial_rows)

    expected = [("kept", 1.0, 1, "kept")] * 2
    expected += [("old", 4.0, 4, "replaced"), ("new", 5.0, 5, "inserted")]
    assert_same_rows(target.merge(lines_df), expected)
    assert rows(target.quarantine.read_all().select("line_id", "reason")) == [
        (3, "bad_number")
    ]
    assert_same_rows(
        target.merge(lines_df).drop("outcome"), [row[:3] for row in expected]
    )


def test_interrupted_upsert_resumes_with_missing_months(spark, odd_dir, tmp_path):
    with pytest.raises(Stopped), crash_at_write("changes", from_batch=3):
        jobs.upsert_ratings(spark, odd_dir, str(tmp_path))
    resumed_df = jobs.upsert_ratings(spark, odd_dir, str(tmp_path))
    assert_matches_sql(resumed_df, odd_dir, sql.UPSERT_RATINGS)
    updates_df = Catalog(spark, odd_dir).rating_updates
    assert CurrentRatings(spark, str(tmp_path)).catch_up(updates_df) == 0


def test_upserts_are_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    catalog = Catalog(spark, odd_dir)
    current = CurrentRatings(spark, str(tmp_path))
    current.start_from(catalog.ratings)
    for month in (5, 4, 1, 3, 2, 4):
        current.upsert(catalog.rating_updates.filter(F.month("updated_at") == month))
    assert_matches_sql(current.read(), odd_dir, sql.UPSERT_RATINGS)


@pytest.mark.parametrize("first_kept", [0, 1])
def test_changed_month_is_reprocessed(spark, tmp_path, first_kept):
    times = [datetime(2025, 1, 1), datetime(2025, 1, 2)]
    updates = [(i, "t", 5.0 + i, 1, time, time) for i, time in enumerate(times)]
    current = CurrentRatings(spark, str(tmp_path))
    assert current.catch_up(table(spark, RATING_UPDATE_SCHEMA, updates[:1])) == 1
    assert (
        current.catch_up(table(spark, RATING_UPDATE_SCHEMA, updates[first_kept:])) == 1
    )
    assert rows(current.read()) == [("t", 6.0, 1, times[1], 1)]


def test_summary_refresh_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = rows(jobs.refresh_genre_ratings(spark, odd_dir, str(tmp_path)))
    second_run_df = jobs.refresh_genre_ratings(spark, odd_dir, str(tmp_path))
    assert_same_rows(second_run_df, [(*row[:-1], row[-2]) for row in first_run_rows])


def test_replacing_high_vote_rating_leaves_no_rounding_error(spark, tmp_path):
    titles = table(
        spark, TITLES.schema, [title(name, 1999, ["A"]) for name in ("big", "small")]
    )
    summary = GenreRatingSummary(titles, str(tmp_path))
    summary.start_from(
        table(spark, RATINGS.schema, [("big", 9.7, 2**31 - 1), ("small", 3.3, 1)])
    )
    refreshed_df = summary.apply_delivery(delivery(spark, "big\t9.7\t0"))
    assert rows(refreshed_df.drop("previous_rating")) == [(1990, "A", 2, 1, 3.3)]

"""Test that streaming jobs produce the same results despite crashes, late data and duplicates."""

import re
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelyard.sources.catalog import Catalog
from reelyard.sources.loading import get_quarantine_table
from reelyard.sources.schemas import CREW, RATINGS, RATING_UPDATE_SCHEMA, TITLES
from reelyard.sources.sql import VALIDATE_ROWS
from reelyard.storage.tables import COMPACTION_INTERVAL
from reelyard.streaming import jobs, sql
from reelyard.streaming.activity import DailyGenreActivityStream
from reelyard.streaming.alerts import AcclaimAlertStream
from reelyard.streaming.base import read_text_stream, read_parquet_stream
from reelyard.streaming.bursts import RatingBurstStream
from reelyard.streaming.rankings import (
    GenreGrowthStream,
    ProlificCrewStream,
    TopGenresStream,
)
from reelyard.streaming.replay import Archive, ChangedArchiveError, replay
from tests.catalogs import write_catalog
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    crash_at_write,
    executed_queries,
    rows,
    run_sql,
    settings,
    table,
    title,
)

NOON = datetime(2025, 6, 1, 12)
MINUTES_PER_YEAR = 365 * 24 * 60


def make_reading(update_id, offset_minutes, rating=9.0, votes=10_000):
    return update_id, "t", rating, votes, NOON + timedelta(minutes=offset_minutes), NOON


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that writes an input file, runs a job on it and returns the job's result."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def write_and_process(job, *records, schema=RATING_UPDATE_SCHEMA):
        pq.write_table(
            build_arrow_table(schema, records),
            landing_dir / f"{next(file_counter)}.parquet",
        )
        job.catch_up(read_parquet_stream(spark, str(landing_dir), schema))
        return job.result()

    return write_and_process


@pytest.mark.parametrize(
    ("name", "last_table", "line_tables"),
    [
        ("stream_genre_growth", "ranking", ["title_lines"]),
        ("stream_prolific_crew", "changes", []),
        ("stream_top_genres_by_decade", "ranking", []),
        ("stream_daily_genre_activity", "daily_activity", []),
        ("stream_acclaim_alerts", "changes", []),
        ("stream_rating_bursts", "changes", []),
        ("stream_title_rating_join", "matches", ["title_lines", "rating_lines"]),
    ],
)
def test_batch_retry_is_idempotent_after_post_write_crash(
    spark, odd_dir, tmp_path, name, last_table, line_tables
):
    job = getattr(jobs, name)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        with crash_at_write(last_table, from_batch=1, afterwards=True):
            job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path)), odd_dir, getattr(sql, name.upper())
    )

    invalid_rows = run_sql(
        odd_dir, f"SELECT source, line, reason FROM ({VALIDATE_ROWS})"
    )
    quarantined_df = (
        get_quarantine_table(spark, str(tmp_path))
        .read_all()
        .select("source", "line", "reason")
    )
    assert_same_rows(
        quarantined_df, [row for row in invalid_rows if row[0] in line_tables]
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_prolific_crew", {"released", "credits", "title_counts"}),
        ("stream_top_genres_by_decade", {"title_cells", "title_contributions"}),
        ("stream_daily_genre_activity", {"genres"}),
        ("stream_acclaim_alerts", {"alerts"}),
        ("stream_title_rating_join", {"titles", "ratings"}),
    ],
)
def test_batch_joins_do_not_shuffle_stored_tables(spark, odd_dir, name, tables):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.explainMode": "simple",
    }
    with settings(spark, no_broadcast_conf), executed_queries(spark) as queries:
        getattr(jobs, name)(spark, odd_dir)
    # Match a hash join over a bucketed scan with only filters and projections in between.
    shuffle_free_pattern = (
        r"HashJoin .*\n(?:.*(?:Project|Filter|ColumnarToRow).*\n)*?.*Bucketed: true.*"
    )
    scans = [
        scan
        for query in queries
        for scan in re.findall(shuffle_free_pattern, query.plan)
    ]
    assert {
        folder for folder in tables if any(f"/{folder}/" in scan for scan in scans)
    } == tables


def test_stream_remains_correct_after_log_compaction(spark, odd_dir, tmp_path):
    catalog = Catalog(spark, odd_dir)
    arrival_order = F.hash(*CREW.columns)
    job = ProlificCrewStream(catalog.titles, str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        counts_df = replay(
            job,
            Archive(catalog.crew, arrival_order),
            instalments=COMPACTION_INTERVAL + 2,
        )
    assert_matches_sql(counts_df, odd_dir, sql.STREAM_PROLIFIC_CREW)
    for compacted_dir in (
        "credits/folded-1",
        "title_counts/snapshots",
        "title_counts/changes",
    ):
        assert (tmp_path / compacted_dir / f"batch={COMPACTION_INTERVAL - 1}").exists()
    assert (tmp_path / "credits" / f"batch={COMPACTION_INTERVAL}").exists()


def test_resuming_replay_raises_when_source_rows_change(spark, tmp_path):
    tables = {
        "titles": [title("t", 1999), title("u", 1999)],
        "crew": [("t", ["x"], None)],
    }
    output_dir = str(tmp_path / "out")
    counts_df = jobs.stream_prolific_crew(
        spark, write_catalog(tmp_path, tables), output_dir
    )
    assert rows(counts_df) == [("x", 1)]
    tables["crew"].append(("u", ["x", "y"], None))
    with pytest.raises(ChangedArchiveError, match="other rows"):
        jobs.stream_prolific_crew(spark, write_catalog(tmp_path, tables), output_dir)


def test_late_updates_add_and_retract_alerts(spark, tmp_path, send):
    job = AcclaimAlertStream(spark, str(tmp_path))

    def get_alerts_after(*updates):
        return sorted(rows(send(job, *updates).select("update_id", "direction")))

    assert (
        get_alerts_after(
            make_reading(1, 0, rating=5.0), make_reading(2, 20, rating=5.0)
        )
        == []
    )
    assert get_alerts_after(make_reading(3, 10), make_reading(4, 30)) == [
        (2, "left"),
        (3, "entered"),
        (4, "entered"),
    ]
    assert get_alerts_after(make_reading(5, 5), make_reading(3, 10)) == [
        (2, "left"),
        (4, "entered"),
        (5, "entered"),
    ]
    assert get_alerts_after(make_reading(0, -MINUTES_PER_YEAR))[:2] == [
        (0, "entered"),
        (1, "left"),
    ]


def test_late_update_merges_two_sessions_into_burst(spark, tmp_path, send):
    job = RatingBurstStream(spark, str(tmp_path))
    first_update = make_reading(1, 0, 7.0, 50)
    last_update = make_reading(2, 60, 8.0, 40)
    assert (
        rows(send(job, first_update, last_update, make_reading(3, MINUTES_PER_YEAR)))
        == []
    )
    assert rows(send(job, last_update, last_update, last_update)) == []
    assert rows(send(job, make_reading(4, 30), first_update)) == [
        ("t", NOON, last_update[4], 3, 7.0, 8.0, -10)
    ]


def test_daily_activity_counts_late_updates_by_event_date_and_ignores_duplicates(
    spark, tmp_path, send
):
    titles_df = table(spark, TITLES.schema, [title("t", None, ["A", "A"])] * 2)
    job = DailyGenreActivityStream(titles_df, str(tmp_path))
    send(job, make_reading(1, 0, 6.0), make_reading(2, MINUTES_PER_YEAR))
    expected = [(date(2025, 6, 1), "A", 2, 1, 7.0), (date(2026, 6, 1), "A", 1, 1, 9.0)]
    assert_same_rows(
        send(job, make_reading(1, 0, 6.0), make_reading(3, 1, 8.0)), expected
    )


def test_late_update_does_not_overwrite_newer_rating(spark, tmp_path, send):
    titles_df = table(
        spark, TITLES.schema, [title("t", 1999, ["A"]), title("u", 1999, ["B"])]
    )
    ratings_df = table(
        spark, RATINGS.schema, [("t", 1.0, 5), ("t", 2.0, 5), ("u", 5.0, 5)]
    )
    job = TopGenresStream(titles_df, ratings_df, str(tmp_path), min_titles=1)
    expected = [(1990, 1, "A", 9.0), (1990, 2, "B", 5.0)]
    assert_same_rows(send(job, make_reading(1, 10, 9.0)), expected)
    assert_same_rows(send(job, make_reading(2, 0, 3.0)), expected)


def test_update_batch_does_not_materialize_copies_of_title_ids(spark, tmp_path):
    title_ids = [f"t{i}" for i in range(100)]
    titles_df = table(
        spark, TITLES.schema, [title(key, 1999, ["A"]) for key in (*title_ids, None)]
    )
    ratings_df = table(
        spark, RATINGS.schema, [(key, 1.0, 5) for key in (*title_ids, *title_ids, None)]
    )
    updates = [
        (update_id, key, 9.0, 1, NOON, NOON)
        for update_id, key in enumerate((*title_ids, None))
    ]
    job = TopGenresStream(titles_df, ratings_df, str(tmp_path))
    job.set_up()
    with executed_queries(spark) as queries:
        job.process(table(spark, RATING_UPDATE_SCHEMA, updates * 2), 0)
    assert_same_rows(job.result(), [(1990, 1, "A", 9.0)])
    # Six scans: the batch, its deltas, two stored tables, and the batch's IDs once per table.
    assert sum(query.rows_read for query in queries) // len(title_ids) == 6


def test_credits_are_deduplicated_across_batches(spark, tmp_path, send):
    titles_df = table(
        spark, TITLES.schema, [title("t", 1999), title("u", 2005), title("v", 2003)]
    )
    job = ProlificCrewStream(titles_df, str(tmp_path))
    send(job, ("t", ["a", "b"], None), schema=CREW.schema)
    second_batch = [(tconst, None, ["a"]) for tconst in "tuv"]
    assert_same_rows(send(job, *second_batch, schema=CREW.schema), [("a", 2), ("b", 1)])


def test_running_stream_updates_ranking_as_files_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = GenreGrowthStream(spark, str(tmp_path))
    query = job.start(
        read_text_stream(spark, str(landing_dir)), every="100 milliseconds"
    )
    try:
        for year, expected in [(2015, ("A", 1, 0, 1, 1)), (1995, ("A", 1, 1, 1, 0))]:
            staged_file = tmp_path / f"{year}.tsv"
            staged_file.write_text(f"t\tmovie\tx\tx\t0\t{year}\t\\N\t\\N\tA\n")
            (landing_dir / staged_file.name).hardlink_to(staged_file)
            # The first call may return after a trigger that listed the folder before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(job.result()) == [expected]
    finally:
        query.stop()

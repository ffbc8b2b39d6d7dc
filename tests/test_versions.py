"""Test that catalog versions are published atomically. All deliveries are synthetic test data."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reelyard.maintenance import versions
from reelyard.maintenance.versions import VersionedCatalog, compare_versions
from reelyard.operators.memberships import rows_fingerprint
from reelyard.sources.catalog import Catalog
from reelyard.sources.loading import InvalidLineError
from reelyard.sources.schemas import LAYOUTS, RATINGS, TITLES
from reelyard.storage.folders import make_marker
from reelyard.storage.retention import find_superseded_folders
from tests.support import (
    Stopped,
    assert_same_rows,
    executed_queries,
    rows,
    measure_shuffle_bytes,
    table,
)

STORED_ROWS = [("kept", 1.0, 1), ("kept", 1.0, 1), ("old", 2.0, 2), ("old", 3.0, 3)]
MERGED_ROWS = [("kept", 1.0, 1), ("kept", 1.0, 1), ("old", 4.0, 4), ("new", 5.0, 5)]


def write_delivery(folder: Path, *extra_rating_lines: str) -> str:
    files = {
        "titles.tsv": ["new\tmovie\tx\tx\t0\t2015\t\\N\t90\tDrama"],
        "ratings-1.tsv": ["old\t9\t9", "new\t5\t5"],
        "ratings-2.tsv": ["old\t8\t8", "old\t4\t4", *extra_rating_lines],
        "crew.tsv": ["new\tn1\t\\N"],
        "people.tsv": [],
    }
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines))
    return str(folder)


@pytest.fixture
def catalog(spark, tmp_path) -> VersionedCatalog:
    initial_rows = {
        layout: STORED_ROWS if layout == RATINGS else [] for layout in LAYOUTS
    }
    catalog = VersionedCatalog(spark, str(tmp_path))
    catalog.start_from(
        {
            layout: table(spark, layout.schema, records)
            for layout, records in initial_rows.items()
        }
    )
    return catalog


def test_invalid_line_raises_in_strict_mode_and_is_quarantined_otherwise(
    spark, catalog, tmp_path
):
    # The extra line is intentionally malformed.
    delivery_dir = write_delivery(tmp_path / "delivery", "kept\tx\t1")
    with pytest.raises(
        InvalidLineError, match=r"ratings-2.tsv \(bad_number in average_rating\)"
    ):
        catalog.publish(delivery_dir)
    assert catalog.versions() == [0]

    assert catalog.publish(delivery_dir, strict=False) == 1
    assert_same_rows(catalog.read().ratings, MERGED_ROWS)
    assert_same_rows(catalog.read(0).ratings, STORED_ROWS)
    quarantined_df = spark.read.parquet(
        f"{catalog.read().folder}/quarantine/rating_lines"
    )
    assert rows(quarantined_df.select("line", "reason")) == [
        ("kept\tx\t1", "bad_number")
    ]


def test_crash_before_commit_keeps_previous_version_current(catalog, tmp_path):
    def fail_on_success_marker(spark, path):
        if path.endswith("_SUCCESS"):
            raise Stopped
        make_marker(spark, path)

    delivery_dir = write_delivery(tmp_path / "delivery")
    initial_snapshot = catalog.read()
    with pytest.raises(Stopped), patch.object(
        versions, "make_marker", fail_on_success_marker
    ):
        catalog.publish(delivery_dir)
    assert catalog.read() == initial_snapshot
    with pytest.raises(LookupError):
        catalog.read(1)

    assert catalog.publish(delivery_dir) == 1
    assert_same_rows(catalog.read().ratings, MERGED_ROWS)
    assert_same_rows(initial_snapshot.ratings, STORED_ROWS)
    assert (initial_snapshot.titles.count(), catalog.read().titles.count()) == (0, 1)


def test_publish_creates_new_version_only_when_delivery_changes(
    spark, catalog, tmp_path
):
    assert (
        catalog.publish(write_delivery(tmp_path / "first", "a\t1\t1", "a\t2\t2")) == 1
    )
    assert (
        catalog.publish(write_delivery(tmp_path / "again", "a\t1\t1", "a\t2\t2")) == 1
    )
    assert (
        catalog.publish(write_delivery(tmp_path / "reordered", "a\t2\t2", "a\t1\t1"))
        == 2
    )
    assert_same_rows(catalog.read().ratings, [*MERGED_ROWS, ("a", 1.0, 1)])
    assert find_superseded_folders(spark, str(tmp_path)) == [
        f"file:{catalog.read(0).folder}"
    ]


def test_upsert_does_not_shuffle_stored_records(spark, tmp_path):
    # Use random hex digits for the names so that compression cannot hide a shuffle.
    rng = Random(1)
    title_ids = ["new" if i % 63 == 0 else f"t{i}" for i in range(1000)]
    titles = [
        (key, "movie", rng.randbytes(500).hex(), None, 0, 1, 1, 1, None)
        for key in title_ids
    ]
    initial_rows = {layout: titles if layout == TITLES else [] for layout in LAYOUTS}
    catalog = VersionedCatalog(spark, str(tmp_path))
    catalog.start_from(
        {
            layout: table(spark, layout.schema, records)
            for layout, records in initial_rows.items()
        }
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: catalog.publish(write_delivery(tmp_path / "delivery"))
    )
    upserted_row = ("new", "movie", "x", "x", 0, 2015, None, 90, ["Drama"])
    assert_same_rows(
        catalog.read().titles, [upserted_row, *(t for t in titles if t[0] != "new")]
    )
    assert shuffle_bytes < sum(len(record[2]) for record in titles) / 10


def test_lines_are_parsed_and_fingerprinted_in_single_pass(spark, catalog, tmp_path):
    # An empty ID is valid. The null ID, blank line and null rating are intentionally invalid.
    invalid_lines = ["\\N\t1\t1", "", "old\t\\N\t1"]
    lines = [*(f"t{i}\t1\t1" for i in range(1000)), "\t1\t1", "\t2\t2", *invalid_lines]
    with executed_queries(spark) as queries:
        catalog.publish(write_delivery(tmp_path / "delivery", *lines), strict=False)
    assert_same_rows(
        catalog.read().ratings.filter("tconst NOT LIKE 't%'"),
        [*MERGED_ROWS, ("", 2.0, 2)],
    )
    quarantined_df = spark.read.parquet(
        f"{catalog.read().folder}/quarantine/rating_lines"
    )
    expected = [
        (
            "rating_lines",
            1007,
            "ratings-2.tsv",
            invalid_lines[0],
            "missing_required",
            "tconst",
        ),
        ("rating_lines", 1008, "ratings-2.tsv", invalid_lines[1], "field_count", None),
        (
            "rating_lines",
            1009,
            "ratings-2.tsv",
            invalid_lines[2],
            "missing_required",
            "average_rating",
        ),
    ]
    assert_same_rows(quarantined_df, expected)
    # Seven passes: two to number lines, one to parse, one to find invalid lines, three to upsert.
    assert sum(query.rows_read for query in queries) // len(lines) == 7
    assert (
        sum("Generate" in query.plan and query.most_rows > 1000 for query in queries)
        == 1
    )


def test_delivery_marker_matches_fingerprint_of_all_lines(spark, catalog, tmp_path):
    rating_lines = ["old\t9\t9", "new\t5\t5", "old\t8\t8", "old\t4\t4"]
    lines = [
        ("titles", 1, "new\tmovie\tx\tx\t0\t2015\t\\N\t90\tDrama"),
        *(("ratings", line_id, line) for line_id, line in enumerate(rating_lines, 1)),
        ("crew", 1, "new\tn1\t\\N"),
    ]
    all_lines_df = table(spark, "source string, line_id bigint, line string", lines)
    (digest,) = all_lines_df.agg(
        F.sha2(rows_fingerprint(*all_lines_df.columns), 256)
    ).first()
    catalog.publish(write_delivery(tmp_path / "delivery"))
    assert Path(catalog.read().folder, f"_delivery-{digest}").exists()


def test_compare_versions_counts_only_tables_without_stored_row_counts(
    spark, catalog, odd_dir
):
    previous_catalog = Catalog(spark, odd_dir)
    changes_df = compare_versions(previous_catalog, catalog.read())
    row_counts_df = changes_df.filter("analysis = 'ratings'").select(
        "value", "previous_value"
    )
    assert rows(row_counts_df) == [(len(STORED_ROWS), previous_catalog.ratings.count())]
    assert not any(catalog.read().folder in file for file in row_counts_df.inputFiles())

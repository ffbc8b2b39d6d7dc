"""Tests that cleaning deduplicates records by ID and quarantines everything it removes."""

import pytest
from pyspark.sql import functions as F

from reelyard.maintenance.cleaning import union_catalog_records, write_clean_catalog
from reelyard.sources.catalog import Catalog
from reelyard.sources.schemas import LAYOUTS
from tests.catalogs import write_catalog
from tests.support import assert_same_rows, executed_queries, rows, table, title

RECORDS = {
    "titles": [
        title("t1", None, ["A"]),
        title("t1", 2001, ["B", "A", "B"]),
        title("t1", 2001, ["B", "A", "B", "A"]),
        *[title("t2", 1999)] * 3,
    ],
    "ratings": [
        ("t1", 9.0, 5),
        ("t1", 2.0, 7),
        ("t1", 3.0, 7),
        ("gone", 1.0, 1),
        ("gone", 1.0, 1),
    ],
    "crew": [
        ("t1", ["p2", "nobody"], None),
        ("t1", ["p1", "p2"], ["nobody", "nobody"]),
        ("t2", None, None),
        ("gone", ["p1"], []),
    ],
    "people": [
        ("p1", "Ann", None, None, ["x", "x"], ["t2", "gone", "t1", "t2"]),
        ("p2", None, 1950, None, None, None),
        ("p2", "Bo", None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory) -> Catalog:
    tables = (table(spark, layout.schema, RECORDS[layout.name]) for layout in LAYOUTS)
    return write_clean_catalog(*tables, str(tmp_path_factory.mktemp("cleaned")))


def quarantine(catalog: Catalog, table_name: str):
    return catalog.spark.read.parquet(f"{catalog.folder}/quarantine/{table_name}")


def test_deduplicates_by_id_and_drops_dangling_references(cleaned):
    assert_same_rows(cleaned.titles, [title("t1", 2001, ["B", "A"]), title("t2", 1999)])
    assert_same_rows(cleaned.ratings, [("t1", 3.0, 7)])
    assert_same_rows(cleaned.crew, [("t1", ["p1", "p2"], []), ("t2", [], [])])
    people = [
        ("p1", "Ann", None, None, ["x"], ["t2", "t1"]),
        ("p2", None, 1950, None, None, None),
    ]
    assert_same_rows(cleaned.people, people)


def test_quarantines_removed_records_and_items_with_reason(cleaned):
    def get_reasons(table_name: str) -> list[tuple]:
        quarantined_rows = quarantine(cleaned, table_name).collect()
        return sorted((row[0], row.reason, row.copies) for row in quarantined_rows)

    assert get_reasons("titles") == [("t1", "conflict", 1)] * 2 + [("t2", "repeat", 2)]
    assert get_reasons("ratings")[:2] == [
        ("gone", "repeat", 1),
        ("gone", "unknown_title", 1),
    ]
    assert get_reasons("crew") == [("gone", "unknown_title", 1), ("t1", "pooled", 1)]
    assert get_reasons("people") == [("p2", "conflict", 1)]
    expected_items = [
        ("titles", "t1", "genres", "B", 1, "repeat"),
        ("crew", "t1", "directors", "p2", 1, "repeat"),
        ("crew", "t1", "directors", "nobody", 1, "unknown_person"),
        ("crew", "t1", "writers", "nobody", 2, "unknown_person"),
        ("people", "p1", "primary_profession", "x", 1, "repeat"),
        ("people", "p1", "known_for_titles", "t2", 1, "repeat"),
        ("people", "p1", "known_for_titles", "gone", 1, "unknown_title"),
    ]
    assert_same_rows(quarantine(cleaned, "items"), expected_items)


def test_row_counts_reconcile_and_cleaning_is_idempotent(spark, odd_dir, tmp_path):
    source_dfs = Catalog(spark, odd_dir).all_records()
    first_pass = write_clean_catalog(*source_dfs.values(), f"{tmp_path}/once")
    for layout, cleaned_df in first_pass.all_records().items():
        (removed_count,) = (
            quarantine(first_pass, layout.name).agg(F.sum("copies")).first()
        )
        assert cleaned_df.count() + removed_count == source_dfs[layout].count()

    second_pass = write_clean_catalog(
        *first_pass.all_records().values(), f"{tmp_path}/twice"
    )
    assert_same_rows(
        union_catalog_records(second_pass), rows(union_catalog_records(first_pass))
    )
    assert all(quarantine(second_pass, name).isEmpty() for name in [*RECORDS, "items"])


def test_null_ids_and_array_items_match_no_record(spark, tmp_path):
    records = {
        "titles": [
            title("t1", 1999, [None, None]),
            title("t2", 1),
            title(None, 1),
            title(None, 2),
        ],
        "ratings": [(None, 1.0, 1), (None, 2.0, 2), ("t1", None, None)],
        "crew": [
            *[(None, ["p1"], None)] * 2,
            ("t1", ["p2", None, "nobody", "p1"], []),
            ("t2", ["p1", None, "p1", None], None),
        ],
        "people": [(key, None, None, None, None, []) for key in ("p1", "p2", None)],
    }
    tables = (table(spark, layout.schema, records[layout.name]) for layout in LAYOUTS)
    cleaned = write_clean_catalog(*tables, str(tmp_path))
    assert_same_rows(
        cleaned.titles, [title("t1", 1999, [None]), title("t2", 1), title(None, 1)]
    )
    assert_same_rows(cleaned.ratings, [("t1", None, None)])
    assert_same_rows(cleaned.crew, [("t1", ["p1", "p2"], []), ("t2", ["p1"], [])])
    assert_same_rows(cleaned.people, records["people"])
    assert_same_rows(
        quarantine(cleaned, "ratings"), [(None, 2.0, 2, 1, "unknown_title")]
    )
    assert_same_rows(
        quarantine(cleaned, "crew"), [(None, ["p1"], None, 2, "unknown_title")]
    )
    expected_items = [
        ("titles", "t1", "genres", None, 1, "repeat"),
        ("crew", "t1", "directors", None, 1, "unknown_person"),
        ("crew", "t1", "directors", "nobody", 1, "unknown_person"),
        ("crew", "t2", "directors", None, 2, "unknown_person"),
        ("crew", "t2", "directors", "p1", 1, "repeat"),
    ]
    assert_same_rows(quarantine(cleaned, "items"), expected_items)


def test_valid_catalog_does_not_scan_one_row_per_credit(spark, tmp_path):
    ids = [f"{i:03}" for i in range(100)]
    records = {
        "titles": [title(key, 1999, ["A"]) for key in ids],
        "ratings": [(key, 5.0, 5) for key in ids],
        "crew": [(key, ids[:10], ids[-10:]) for key in ids],
        "people": [(key, None, None, None, ["x"], [key]) for key in ids],
    }
    source_dfs = Catalog(spark, write_catalog(tmp_path, records)).all_records()
    with executed_queries(spark) as queries:
        cleaned = write_clean_catalog(*source_dfs.values(), f"{tmp_path}/cleaned")
    assert_same_rows(cleaned.crew, records["crew"])
    # Three scans of each table, four of the known IDs and two of the arrays that reference them.
    assert 0 < sum(query.rows_read for query in queries) <= (3 * 4 + 4 + 2) * len(ids)

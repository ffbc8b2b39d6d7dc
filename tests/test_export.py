import csv
import json

import pyarrow.parquet as pq
import pytest

from reelyard.operators.numbering import add_row_numbers
from reelyard.sources.export import FORMATS, export_result, read_export
from tests.catalogs import NAMES
from tests.support import assert_same_rows, settings, table

READERS = {
    "parquet": lambda path: pq.read_table(path).to_pylist(),
    "json": lambda path: map(json.loads, path.read_text("utf-8").splitlines()),
    "csv": lambda path: csv.DictReader(path.read_text("utf-8").splitlines()),
}


def test_export_overwrites_previous_output_and_round_trips_values(spark, tmp_path):
    schema = "rank bigint, name string"
    export_result(table(spark, schema, [(0, "stale")]), str(tmp_path))
    records = list(enumerate([*NAMES, " ", "\\N", '\\"', "a\\,b", "'", '"\0"', '""']))
    df = table(spark, schema, records)
    export_result(df, str(tmp_path))
    for file_format in FORMATS:
        assert_same_rows(
            read_export(spark, str(tmp_path), file_format, df.schema), records
        )


def test_external_readers_see_rows_in_order_across_part_files(spark, tmp_path):
    names = [f"{name}{i or ''}" for name in filter(None, NAMES) for i in range(100)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = add_row_numbers(
            table(spark, "name string", zip(names)), ["name"], "rank"
        )
        export_result(ranked_df, str(tmp_path))
    for file_format, reader in READERS.items():
        part_files = sorted((tmp_path / file_format).glob("part-*"))
        actual = [
            (int(row["rank"]), row["name"])
            for path in part_files
            for row in reader(path)
        ]
        assert len(part_files) > 1 and actual == list(enumerate(sorted(names), start=1))


def test_rejects_unknown_format_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        export_result(spark.range(1), str(tmp_path), ["csv", "xlsx"])
    assert not any(tmp_path.iterdir())

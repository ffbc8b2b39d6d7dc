"""Helpers for building small DataFrames and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelyard.storage.tables import BatchTable

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def build_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        dict(zip(arrow_schema.names, record, strict=True)) for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(schema, records), schema)


def title(
    tconst: str, year: int | None, genres: list[str] | None = None, kind="movie"
) -> tuple:
    """Build a titles record, populating only the fields the analyses use."""
    return tconst, kind, None, None, 0, year, None, None, genres


def connect_duckdb(catalog_dir: str):
    """Open an in-process DuckDB connection with a view for each table in a catalog directory."""
    connection = duckdb.connect()
    for path in Path(catalog_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(catalog_dir: str, query: str) -> list[tuple]:
    connection = connect_duckdb(catalog_dir)
    return connection.sql(query).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | list, expected: list, ordered: bool = False
) -> None:
    """Compare rows as multisets, or as lists if `ordered`. Floats are compared with a tolerance."""
    actual = _normalize_value(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected = _normalize_value(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, catalog_dir: str, query: str, ordered: bool = False
):
    connection = connect_duckdb(catalog_dir)
    expected = connection.sql(query)
    assert result_df.columns == list(expected.columns)
    for (name, spark_type), sql_type in zip(result_df.dtypes, map(str, expected.types)):
        assert "STRUCT" in sql_type or SPARK_TYPES.get(sql_type) == spark_type, name
    assert_same_rows(result_df, expected.fetchall(), ordered)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class QueryProfile(NamedTuple):
    """A query's physical plan, peak join or generator output row count, and total rows scanned."""

    plan: str
    most_rows: int
    rows_read: int


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def crash_at_write(name: str, from_batch: int = 0, afterwards: bool = False):
    """Simulate a crash before a batch is written to table `name`, or just after if `afterwards`."""
    original_write = BatchTable.write

    def failing_write(target: BatchTable, batch_id: int, df: DataFrame) -> DataFrame:
        if not target.path.endswith(f"/{name}") or batch_id < from_batch:
            return original_write(target, batch_id, df)
        if afterwards:
            original_write(target, batch_id, df)
        raise Stopped

    with patch.object(BatchTable, "write", failing_write):
        yield


@contextmanager
def executed_queries(spark: SparkSession) -> Iterator[list[QueryProfile]]:
    """Yield a list, filled on exit, of every query run in the block, including streaming ones."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq) -> list:
        return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq))

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def get_row_counts(execution_id: int, node_pattern: str) -> list[int]:
        values = status_store.executionMetrics(execution_id).mkString("|")
        counts = dict(re.findall(r"(\d+) -> ([\d,]+)(?=\||$)", values))
        return [
            int(counts.get(metric_id, "0").replace(",", ""))
            for node in to_list(status_store.planGraph(execution_id).allNodes())
            if re.search(node_pattern, node.name())
            for metric_id in re.findall(
                r"number of output rows,(\d+)", node.metrics().toString()
            )
        ]

    queries, start_id = [], run_marker_query()
    yield queries
    for execution_id in range(start_id + 1, run_marker_query()):
        produced = get_row_counts(execution_id, "Join|Generate")
        scanned = get_row_counts(execution_id, "^Scan")
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        queries.append(QueryProfile(plan, max(produced, default=0), sum(scanned)))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes `action` shuffles, with auto-broadcast disabled to mimic large tables."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    return get_total_shuffle_bytes() - bytes_before


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

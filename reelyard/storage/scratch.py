"""Intermediate results, written to shared storage so that they survive executor loss.

Each scratch table gets a new, randomly named directory. These are the only tables the library ever
deletes: either when they are discarded or, at the latest, when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelyard.session import is_local
from reelyard.storage.folders import locate

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list["Scratch"]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelyard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/reelyard/{prefix}-{uuid4().hex}"


@dataclass(frozen=True)
class Scratch:
    """A temporary table written by `store`. `figures` holds the metrics observed during the write."""

    rows: DataFrame
    figures: dict[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the table's files now rather than when the application exits."""
        fs, hadoop_path = locate(self.rows.sparkSession, self._folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def store(rows: DataFrame, **metrics: Column) -> Scratch:
    """Write `rows` to a new scratch table and compute the aggregate `metrics` in the same pass.

    Besides truncating the lineage, writing to Parquet gives the optimizer accurate size statistics,
    so the table is broadcast only if it really is small.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "scratch")
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    rows.write.parquet(folder)
    fs, hadoop_path = locate(spark, folder)
    fs.deleteOnExit(hadoop_path)
    stored_df = spark.read.schema(rows.schema).parquet(folder)
    table = Scratch(stored_df, observation.get if metrics else {}, folder)
    _tables_in_scope.get([]).append(table)
    return table


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, for plans that reuse the result or need accurate size statistics."""
    return store(rows).rows


@contextmanager
def scratch_scope() -> Iterator[Callable[[Scratch], DataFrame]]:
    """On exit, discard the scratch tables that this thread created inside the block.

    Yields a function that promotes a table to the enclosing scope and returns its DataFrame.
    """
    parent_tables = _tables_in_scope.get([])
    tables = []

    def promote(table: Scratch) -> DataFrame:
        tables.remove(table)
        parent_tables.append(table)
        return table.rows

    token = _tables_in_scope.set(tables)
    try:
        yield promote
    finally:
        _tables_in_scope.reset(token)
        for table in tables:
            table.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, preserving the partitioning and the row order within each partition."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()

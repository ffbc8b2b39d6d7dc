"""Batched file ingestion that can be interrupted at any point and resumed later."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.aggregates import count_by
from reelyard.operators.numbering import add_row_numbers
from reelyard.operators.unions import union_all
from reelyard.session import run_concurrently
from reelyard.sources.catalog import Catalog
from reelyard.sources.lines import find_inputs, list_files, read_lines
from reelyard.sources.parsing import get_invalid_lines, parse_valid_records
from reelyard.sources.schemas import TableLayout
from reelyard.storage.folders import move
from reelyard.storage.tables import BatchTable

FILE_KEYS = ["source", "file_name"]
FILE_SCHEMA = "source string, file_name string"
FILES_PER_BATCH = 2000


class ResumableLoad:
    """Load an input directory in batches of files, ingesting every line exactly once.

    Each batch stages its records and writes its rejected lines, then commits its files to the
    ledger, and only then moves the records into the tables. The output directory is therefore a
    `Catalog` of fully loaded files. Output from an uncommitted batch is replaced by the next one.
    Files are tracked by name, so they must not change after delivery.
    """

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self._spark = spark
        self._inputs = find_inputs(spark, input_dir)
        self._ledger = BatchTable(spark, f"{output_dir}/finished_files", FILE_SCHEMA)
        self._quarantine = BatchTable(
            spark,
            f"{output_dir}/quarantine",
            f"{FILE_SCHEMA}, line string, reason string, field string",
        )
        self._tables, self._staged = {}, {}
        for layout in self._inputs:
            schema = f"{layout.schema}, file_name string"
            path = Catalog(spark, output_dir).path(layout.name)
            self._tables[layout] = BatchTable(spark, path, schema)
            self._staged[layout] = BatchTable(
                spark, f"{output_dir}/staged/{layout.name}", schema
            )
        self._publish(self._ledger.next_batch() - 1)

    def pending_files(self) -> DataFrame:
        """Return the input files that have not been committed to the ledger."""
        file_dfs = (
            _with_source(list_files(self._spark, path), layout)
            for layout, path in self._inputs.items()
        )
        return union_all(file_dfs).join(self._ledger.read_all(), FILE_KEYS, "left_anti")

    def run(
        self, max_files: int | None = None, files_per_batch: int = FILES_PER_BATCH
    ) -> int:
        """Load pending files, up to `max_files` if set, and return the number loaded."""
        pending_df = add_row_numbers(self.pending_files(), FILE_KEYS, "place")
        num_files = (
            pending_df.count()
            if max_files is None
            else min(pending_df.count(), max_files)
        )
        # List the directories once; each batch then filters by name and opens only its own files.
        lines_by_layout = {
            layout: read_lines(self._spark, path)
            for layout, path in self._inputs.items()
        }
        for first in range(1, num_files + 1, files_per_batch):
            last = min(first + files_per_batch - 1, num_files)
            self._load_batch(
                pending_df.filter(F.col("place").between(first, last)), lines_by_layout
            )
        return num_files

    def records(self, layout: TableLayout) -> DataFrame:
        """Return the records from all committed files, each with its `file_name`."""
        return self._tables[layout].read(self._ledger.batches())

    def rejected_lines(self) -> DataFrame:
        """Return the invalid lines from all committed files, with their rejection reasons."""
        return self._quarantine.read(self._ledger.batches())

    def summary(self) -> DataFrame:
        """Return `rows_loaded` and `rows_rejected` per committed file, counted from stored data."""
        record_dfs = (
            _with_source(self.records(layout), layout) for layout in self._tables
        )
        return (
            self._ledger.read_all()
            .join(
                count_by(union_all(record_dfs), FILE_KEYS, "rows_loaded"),
                FILE_KEYS,
                "left",
            )
            .join(
                count_by(self.rejected_lines(), FILE_KEYS, "rows_rejected"),
                FILE_KEYS,
                "left",
            )
            .fillna(0)
        )

    def _load_batch(
        self, files_df: DataFrame, lines_by_layout: Mapping[TableLayout, DataFrame]
    ) -> None:
        batch_files = files_df.collect()
        if any(file.file_name is None for file in batch_files):
            raise ValueError(
                "a delivered file has no name, so the ledger could never list it"
            )
        dfs_by_table, rejected_dfs = {}, []
        for layout in lines_by_layout:
            file_names = [
                file.file_name
                for file in batch_files
                if file.source == layout.line_table
            ]
            lines_df = lines_by_layout[layout].filter(
                F.col("file_name").isin(file_names)
            )
            dfs_by_table[self._staged[layout]] = parse_valid_records(
                lines_df, layout, "file_name"
            )
            rejected_dfs.append(get_invalid_lines(lines_df, layout))
        dfs_by_table[self._quarantine] = union_all(rejected_dfs)
        batch_id = self._ledger.next_batch()
        run_concurrently(
            self._spark,
            lambda table: table.write(batch_id, dfs_by_table[table]),
            dfs_by_table,
        )
        self._ledger.write(batch_id, files_df)
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        for layout, staging_table in self._staged.items():
            if staging_table.has(batch_id):
                move(
                    self._spark,
                    staging_table.folder(batch_id),
                    self._tables[layout].folder(batch_id),
                )


def _with_source(df: DataFrame, layout: TableLayout) -> DataFrame:
    return df.select(F.lit(layout.line_table).alias("source"), "file_name")

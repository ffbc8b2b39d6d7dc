"""Load raw input lines into typed tables.

Tables are written to `<output_dir>/<name>.parquet`, so the output directory can be read as a
`Catalog`. Rejected lines are written to `<output_dir>/quarantine`.
"""

from collections.abc import Mapping

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.unions import union_all
from reelyard.session import run_concurrently
from reelyard.sources.catalog import Catalog
from reelyard.sources.lines import (
    find_inputs,
    mark_headers,
    read_lines,
    read_numbered_lines,
)
from reelyard.sources.parsing import (
    get_invalid_lines,
    parse_lines,
    parse_records_strict,
    parse_valid_records,
)
from reelyard.sources.schemas import LINE_SCHEMA, TableLayout
from reelyard.storage.folders import publishing_together, write_table
from reelyard.storage.scratch import materialize
from reelyard.storage.tables import BatchTable


class InvalidLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def read_records(
    spark: SparkSession, layout: TableLayout, path: str, header: bool = False
) -> DataFrame:
    """Read typed records directly from text files. Spark actions fail on an invalid line."""
    return parse_records_strict(read_lines(spark, path, header), layout)


def require_valid(lines_df: DataFrame, layout: TableLayout) -> None:
    """Raise `InvalidLineError` for the first invalid line by `line_id`, if there is one."""
    if invalid_row := get_invalid_lines(lines_df, layout).orderBy("line_id").first():
        reason = " in ".join(filter(None, [invalid_row.reason, invalid_row.field]))
        location = f"{layout.name} line in {invalid_row.file_name}"
        raise InvalidLineError(f"invalid {location} ({reason}): {invalid_row.line}")


def get_quarantine_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table where an incremental job stores invalid numbered lines for each batch."""
    schema = f"source string, {LINE_SCHEMA}, reason string, field string"
    return BatchTable(spark, f"{folder}/quarantine", schema)


def load_table(
    spark: SparkSession,
    layout: TableLayout,
    path: str,
    output_dir: str,
    strict: bool = True,
    header: bool = False,
) -> DataFrame:
    """Validate every field in the text files under `path` and write them as a typed table.

    In strict mode, an invalid line raises `InvalidLineError` and nothing is published. Otherwise,
    invalid lines are quarantined. Set `header` to skip each file's header line.
    """
    lines_df = read_lines(spark, path, header)
    target_path = Catalog(spark, output_dir).path(layout.name)
    if not strict:
        write_table(
            get_invalid_lines(lines_df, layout),
            f"{output_dir}/quarantine/{layout.line_table}",
        )
        return write_table(parse_valid_records(lines_df, layout), target_path)
    try:
        return write_table(parse_records_strict(lines_df, layout), target_path)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InvalidLineError(error.getMessageParameters()["errorMessage"]) from None


def load_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = True,
    header: bool = False,
) -> Catalog:
    """Load the four inputs in `input_dir` with `load_table` and publish all of them or none."""
    input_paths = find_inputs(spark, input_dir)
    output_names = [f"{layout.name}.parquet" for layout in input_paths]
    if not strict:
        output_names += [f"quarantine/{layout.line_table}" for layout in input_paths]
    with publishing_together(spark, output_dir, output_names) as staging_dir:
        run_concurrently(
            spark,
            lambda layout: load_table(
                spark, layout, input_paths[layout], staging_dir, strict, header
            ),
            input_paths,
        )
    return Catalog(spark, output_dir)


def archive_delivery(spark: SparkSession, input_dir: str, output_dir: str) -> Catalog:
    """Archive the four inputs in `input_dir` as tables of numbered lines, without validation."""
    archive = Catalog(spark, output_dir)
    for layout, path in find_inputs(spark, input_dir).items():
        write_table(read_numbered_lines(spark, path), archive.path(layout.line_table))
    return archive


def validate_lines(lines_by_layout: Mapping[TableLayout, DataFrame]) -> DataFrame:
    """Return every input line that would fail a strict load, with its rejection reason."""
    invalid_dfs = (
        get_invalid_lines(lines_df, layout)
        for layout, lines_df in lines_by_layout.items()
    )
    return union_all(invalid_dfs)


def load_files_atomically(
    lines_df: DataFrame, layout: TableLayout, output_dir: str
) -> DataFrame:
    """Load each file of numbered lines completely or not at all, skipping headers.

    Records keep their `file_name`. Returns one row per file with its `status`, its
    `rows_loaded` as counted in the written table, and the `first_bad_line_id` of a failed file.
    """
    marked_df = mark_headers(lines_df)
    is_invalid_line = F.col("reason").isNotNull() & ~F.col("is_header")
    file_status_df = materialize(
        parse_lines(marked_df, layout)
        .groupBy("file_name")
        .agg(
            F.min(F.when(is_invalid_line, F.col("line_id"))).alias("first_bad_line_id")
        )
    )
    is_valid_file = F.col("first_bad_line_id").isNull()
    accepted_df = lookup_join(
        marked_df.filter(~F.col("is_header")),
        file_status_df.filter(is_valid_file),
        "file_name",
        "left_semi",
    )
    target_path = Catalog(lines_df.sparkSession, output_dir).path(layout.name)
    loaded_df = write_table(
        parse_valid_records(accepted_df, layout, "file_name"), target_path
    )
    return file_status_df.join(
        count_by(loaded_df, ["file_name"], "records"), "file_name", "left"
    ).select(
        F.lit(layout.line_table).alias("source"),
        "file_name",
        F.when(is_valid_file, "loaded").otherwise("failed").alias("status"),
        F.coalesce("records", F.lit(0)).alias("rows_loaded"),
        "first_bad_line_id",
    )

"""Conversion between input text files and DataFrames of lines.

An input file is either a single text file or, to allow parallel writes, a partition directory
`file_name=<name>` of part files ordered by name. The partitioned form escapes two cases: a file
name that Spark would read as null is prefixed with ~, and a line starting with a byte order mark,
which is stripped at the start of a part file, is prefixed with the ESC character.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.fields import FIELD_SEPARATOR
from reelyard.operators.joins import lookup_join
from reelyard.operators.numbering import add_running_total
from reelyard.session import run_concurrently
from reelyard.sources.schemas import LAYOUTS, TableLayout
from reelyard.storage.folders import glob_paths, publishing
from reelyard.storage.scratch import materialize

_SOURCE_SCHEMAS = {
    "text": "value string",
    "binaryFile": "path string, modificationTime timestamp, length bigint, content binary",
}

# Per column: the escape character and a regex matching the start of values that need escaping,
# whether or not they are already escaped.
_ESCAPES = {
    "file_name": ("~", r"~*+(?:__HIVE_DEFAULT_PARTITION__)?\z"),
    "value": ("\x1b", r"\x1b*+\uFEFF"),
}

# Columns that identify a block, i.e. the file split read by a single task.
_BLOCK_KEYS = ("file_name", "part", "offset")


class MissingInputError(FileNotFoundError):
    """Raised when any of the four required inputs is missing."""


def find_inputs(spark: SparkSession, input_dir: str) -> dict[TableLayout, str]:
    """Return a glob pattern for each of the four inputs in `input_dir`.

    For example, titles can be a `titles` directory, `titles.tsv`, numbered `titles-*.tsv` files
    or a file with the table's dump name. Any of the files may be compressed.
    """
    inputs, missing = {}, []
    for layout in LAYOUTS:
        name = layout.name
        patterns = [name, f"{name}.tsv*", f"{name}-*.tsv*", f"{layout.dump_name}*"]
        inputs[layout] = f"{input_dir}/{{{','.join(patterns)}}}"
        if not any(glob_paths(spark, inputs[layout])):
            missing.append(f"{name} (looked for {', '.join(patterns)})")
    if missing:
        raise MissingInputError(f"{input_dir} has no input for {'; '.join(missing)}")
    return inputs


def read_lines(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read the lines under `path` as `file_name` and `line`, skipping headers if `header` is set."""
    lines = _scan(spark, path, "text").select("file_name", F.col("value").alias("line"))
    if header:
        return lines.filter(~is_header_text()).union(
            _find_false_headers(_read_lines_with_positions(spark, path))
        )
    return lines


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines under `path` in archive format, with a 1-based `line_id` in file name order."""
    lines = materialize(_read_lines_with_positions(spark, path))
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        F.min("row").alias("first_row"), F.count("*").alias("size")
    )
    blocks = materialize(add_running_total(blocks, _BLOCK_KEYS, "size", "lines_before"))
    line_id = F.col("lines_before") + F.col("row") - F.col("first_row") + 1
    return lookup_join(lines, blocks, _BLOCK_KEYS).select(
        line_id.alias("line_id"), "file_name", "line"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` of every non-empty file under `path` without reading its contents."""
    return _scan(spark, path, "binaryFile").select("file_name").distinct()


def is_header_text() -> Column:
    """Return a predicate that is true when the first field of `line` is a key column name."""
    first_field = F.substring_index("line", FIELD_SEPARATOR, 1)
    return first_field.isin(sorted({layout.key for layout in LAYOUTS}))


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add `is_header` to numbered lines, true for a file's first line if it holds column names."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_id").alias("first_line_id")
    )
    is_header = (F.col("line_id") == F.col("first_line_id")) & is_header_text()
    joined = lookup_join(lines, materialize(first_lines), "file_name")
    return joined.select(*lines.columns, is_header.alias("is_header"))


def restore_files(lines: DataFrame, path: str) -> None:
    """Write archived lines as text partitioned by source file, preserving their original order."""
    with publishing(lines.sparkSession, path) as staging_dir:
        escaped_cols = {
            col_name: F.regexp_replace(col_name, f"^(?={pattern})", escape_char)
            for col_name, (escape_char, pattern) in _ESCAPES.items()
        }
        output_df = lines.withColumnRenamed("line", "value").withColumns(escaped_cols)
        output_df = output_df.orderBy("file_name", "line_id").select(
            "file_name", "value"
        )
        output_df.write.partitionBy("file_name").text(staging_dir)


def restore_delivery(
    spark: SparkSession, archives: Mapping[TableLayout, DataFrame], delivery_dir: str
) -> None:
    """Write archived lines to `delivery_dir` in the directory structure `find_inputs` expects."""
    run_concurrently(
        spark,
        lambda layout: restore_files(archives[layout], f"{delivery_dir}/{layout.name}"),
        archives,
    )


def _read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its block keys and a `row` number that is sequential in the block."""
    return _scan(spark, path, "text").select(
        "file_name",
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def _find_false_headers(lines: DataFrame) -> DataFrame:
    """Return the lines that look like a header but are not the first line of their file."""
    candidate = F.when(is_header_text(), F.struct("row", "line")).alias("suspect")
    # A block's non-candidate lines collapse into one null group, keeping only the first position.
    grouped = materialize(
        lines.groupBy(*_BLOCK_KEYS, candidate).agg(F.min("row").alias("row"))
    )
    position = F.struct("part", "offset", "row")
    first_positions = grouped.groupBy("file_name").agg(F.min(position).alias("opening"))
    return (
        lookup_join(
            grouped.filter(F.col("suspect").isNotNull()), first_positions, "file_name"
        )
        .filter(position != F.col("opening"))
        .select("file_name", "suspect.line")
    )


def _scan(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    reader = spark.read.format(file_format)
    schema = _SOURCE_SCHEMAS[file_format]
    if any(glob_paths(spark, f"{path}/file_name=*")):
        partitioned_df = reader.schema(f"{schema}, file_name string").load(path)
        unescaped_cols = {
            col_name: F.when(
                F.col(col_name).startswith(escape_char),
                F.regexp_replace(col_name, f"^{escape_char}(?={pattern})", ""),
            ).otherwise(F.col(col_name))
            for col_name, (escape_char, pattern) in _ESCAPES.items()
            if col_name in partitioned_df.columns
        }
        return partitioned_df.withColumns(unescaped_cols)
    # `_metadata.file_name` is URL-encoded, but "+" is literal and must not be decoded as a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return reader.schema(schema).load(path).withColumn("file_name", file_name)

"""Lossless export of results to Parquet, JSON Lines or CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelyard.session import run_concurrently
from reelyard.storage.folders import publishing

# By default, Spark's CSV writer trims whitespace and treats backslash and NUL as escape characters.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
FORMATS = tuple(FORMAT_OPTIONS)

# Spark's CSV reader converts "" to null. To preserve empty strings, read them as a newline, which
# never occurs in catalog data, and then convert them back.
_EMPTY_STRING_PLACEHOLDER = "\n"


def export_result(
    df: DataFrame, output_dir: str, formats: Sequence[str] = FORMATS
) -> None:
    """Write `df` to one directory per format, overwriting any previous export.

    Each partition is written as one file and files are numbered in partition order, so sort order
    is preserved within and across files.
    """
    unsupported = sorted(set(formats) - set(FORMATS))
    if unsupported:
        raise ValueError(
            f"cannot export as {unsupported}; the formats are {list(FORMATS)}"
        )
    spark = df.sparkSession

    def write_format(file_format: str) -> None:
        with publishing(spark, f"{output_dir}/{file_format}") as staging_dir:
            df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(
                staging_dir
            )

    run_concurrently(spark, write_format, set(formats))


def read_export(
    spark: SparkSession, output_dir: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an export in `file_format`, using the schema of the exported DataFrame."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**FORMAT_OPTIONS[file_format])
    )
    path = f"{output_dir}/{file_format}"
    if file_format != "csv":
        return reader.load(path)
    df = reader.option("emptyValue", _EMPTY_STRING_PLACEHOLDER).load(path)
    return df.replace(_EMPTY_STRING_PLACEHOLDER, "")

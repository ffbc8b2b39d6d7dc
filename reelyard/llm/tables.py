"""Read a corpus stored as a directory with one `<name>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as `documents`, `labels` or `benchmark` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

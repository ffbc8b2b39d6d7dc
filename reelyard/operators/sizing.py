"""Repartitions by row count to bound the number of rows per task.

Spark sizes tasks by compressed input bytes. That is a poor estimate of an aggregation's memory
use when its rows compress well, or when a preceding join or explode multiplies them.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
MAX_TASKS = 100_000


def repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Hash-partition about `size` rows by `keys`, so grouping by them needs no further shuffle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        min(max(math.ceil(size / ROWS_PER_TASK), parallelism), MAX_TASKS), *keys
    )

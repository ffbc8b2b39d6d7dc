"""Pre-partitions a large table for repeated joins on the same key."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.aggregates import count_by
from reelyard.storage.scratch import store

# Below this row count, there are few enough keys to use a broadcast join instead.
MIN_ROWS = 500_000

ROWS_PER_PARTITION = 5_000_000
MAX_PARTITIONS = 100_000
SHARDS_PER_PARTITION = 3


@contextmanager
def prepartitioned(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` to a table with one row each for a subset of its keys.

    `rows` must be materialized and distinct. It is shuffled, sorted and cached once, so each join
    shuffles only the other table. Hot keys are salted into shards, and the matching row of the
    other table is replicated to each shard. Cached blocks lost with an executor are recomputed
    from the materialized rows.
    """
    row_count = rows.count()
    if row_count < MIN_ROWS:
        yield lambda other_df: rows.join(F.broadcast(other_df), key)
        return

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(math.ceil(row_count / ROWS_PER_PARTITION), parallelism), MAX_PARTITIONS
    )
    num_shards = F.ceil(
        F.col("_rows") / row_count * num_partitions * SHARDS_PER_PARTITION
    ).alias("_shards")
    # Fewer than MAX_PARTITIONS * SHARDS_PER_PARTITION keys can need more than one shard.
    hot_keys = store(
        count_by(rows, [key], "_rows").select(key, num_shards).filter("_shards > 1"),
        size=F.count("*"),
    )
    join_keys = [key, "_shard"] if hot_keys.figures["size"] else [key]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if "_shard" not in join_keys:
            return df
        with_shard_counts = df.join(F.broadcast(hot_keys.rows), key, "left").fillna(
            {"_shards": 1}
        )
        return with_shard_counts.withColumn("_shard", salt).drop("_shards")

    hash_salt = F.pmod(F.xxhash64(*rows.columns), "_shards")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    cached = (
        add_salt(rows, hash_salt)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .cache()
    )
    try:
        # The planner only sees a cached table's partitioning once the cache is populated.
        cached.count()
        yield lambda other_df: cached.join(
            add_salt(other_df, all_salts), join_keys
        ).drop("_shard")
    finally:
        cached.unpersist()

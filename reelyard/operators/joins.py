"""Skew-tolerant joins that let Spark split hot keys across many tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle and nothing downstream relies on the join's partitioning. The common pattern "aggregate
by key, then join on that key" breaks the first condition and sends the hot key to one task. These
joins restore both conditions. A side is broadcast only when its size or row count allows it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.storage.scratch import store

JoinKeys = str | Sequence[str]

MAX_BROADCAST_ROWS = 100_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join `df`, whose join keys may be skewed, to `lookup_df`."""
    keys = _key_list(on)
    return _forget_partitioning(
        df.join(_forget_partitioning(lookup_df, keys), keys, how), keys
    )


def semi_join(df: DataFrame, include_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Keep rows whose join key is in `include_df`. Duplicate keys there never multiply rows."""
    return lookup_join(
        df, include_df.select(*_key_list(on)).distinct(), on, "left_semi"
    )


def anti_join(df: DataFrame, exclude_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Keep rows whose join key is not in `exclude_df`."""
    return lookup_join(
        df, exclude_df.select(*_key_list(on)).distinct(), on, "left_anti"
    )


def materialize_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a narrow, usually small table and add a broadcast hint if its row count allows.

    AQE would also switch to a broadcast join, but only after shuffling the other side.
    """
    stored = store(df, size=F.count("*"))
    return (
        F.broadcast(stored.rows)
        if stored.figures["size"] <= MAX_BROADCAST_ROWS
        else stored.rows
    )


def _key_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _forget_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    # greatest(x, x) equals x, but it hides the partitioning from the planner, forcing a new shuffle.
    return df.withColumns({key: F.greatest(key, key) for key in keys})

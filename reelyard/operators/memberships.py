"""Operations on sets stored as (owner, item) rows, so no set has to fit in one row or task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join


def set_fingerprint(item_col: str) -> Column:
    """Aggregate distinct items into a 128-bit fingerprint for testing set equality.

    Two different sets collide with probability 2**-128.
    """
    digest = F.sha2(F.col(item_col).cast("string"), 256)
    halves = (
        F.conv(F.substring(digest, start, 16), 16, -10).cast("bigint")
        for start in (1, 17)
    )
    return F.concat_ws(":", *(F.hex(F.bit_xor(half)) for half in halves))


def rows_fingerprint(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum of their values and duplicate counts."""
    hashes = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)")
    return F.concat_ws("_", F.count("*"), F.sum(hashes))


def find_shared_items(
    pairs_df: DataFrame, left_df: DataFrame, right_df: DataFrame, item_col: str
) -> DataFrame:
    """Intersect the item sets of each owner pair, returning one row per pair and shared item.

    `left_df` and `right_df` each hold distinct (owner, `item_col`) rows; `pairs_df` holds distinct
    rows of the two owner columns. Only the smaller set of each pair is expanded, so the cost for an
    owner with a huge set is bounded by the sizes of the sets it is paired with.
    """
    (left_owner_col,) = set(left_df.columns) - {item_col}
    (right_owner_col,) = set(right_df.columns) - {item_col}
    with_sizes_df = lookup_join(
        pairs_df, count_by(left_df, [left_owner_col], "_left_size"), left_owner_col
    )
    with_sizes_df = lookup_join(
        with_sizes_df,
        count_by(right_df, [right_owner_col], "_right_size"),
        right_owner_col,
    )
    members_df = (
        left_df.select(F.lit(True), left_owner_col, item_col)
        .union(right_df.select(F.lit(False), right_owner_col, item_col))
        .toDF("_left", "_owner", item_col)
    )

    def with_join_keys(df: DataFrame, is_left: Column) -> DataFrame:
        owner = F.when(is_left, F.col(left_owner_col)).otherwise(F.col(right_owner_col))
        return df.withColumns({"_left": is_left, "_owner": owner})

    smaller_side_df = with_join_keys(
        with_sizes_df, F.col("_left_size") <= F.col("_right_size")
    )
    probe_df = with_join_keys(
        lookup_join(smaller_side_df, members_df, ["_owner", "_left"]), ~F.col("_left")
    )
    shared_df = lookup_join(
        probe_df, members_df, ["_owner", "_left", item_col], "left_semi"
    )
    return shared_df.select(*pairs_df.columns, item_col)

"""Drops rows from Parquet tables by file and row index, to avoid shuffling wide rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.joins import lookup_join
from reelyard.storage.scratch import store

ROW_POSITION_COLUMNS = ("_file", "_row")

# Number of consecutive rows covered by one bigint bitmask.
ROWS_PER_MASK = 64

# Above this many bitmasks, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_MASKS = 1_500_000


def with_row_positions(parquet_df: DataFrame) -> DataFrame:
    """Add `ROW_POSITION_COLUMNS` to a DataFrame read directly from Parquet files."""
    position_exprs = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    return parquet_df.select(
        "*",
        *(expr.alias(name) for name, expr in zip(ROW_POSITION_COLUMNS, position_exprs)),
    )


def drop_rows_by_position(df: DataFrame, positions_to_drop: DataFrame) -> DataFrame:
    """Drop the given positions from `with_row_positions` output and remove the position columns."""
    mask_index = F.expr(f"_row div {ROWS_PER_MASK}").alias("_stretch")
    bit_offset = (F.col("_row") % ROWS_PER_MASK).cast("int")
    row_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    masks = store(
        positions_to_drop.groupBy("_file", mask_index).agg(
            F.bit_or(row_bit).alias("_mask")
        ),
        size=F.count("*"),
    )
    masks_df = (
        F.broadcast(masks.rows)
        if masks.figures["size"] <= MAX_BROADCAST_MASKS
        else masks.rows
    )
    with_masks = lookup_join(
        df.select("*", mask_index), masks_df, ["_file", "_stretch"], "left"
    )
    should_keep = F.coalesce("_mask", F.lit(0)).bitwiseAND(row_bit) == 0
    return with_masks.filter(should_keep).drop(
        *ROW_POSITION_COLUMNS, "_stretch", "_mask"
    )

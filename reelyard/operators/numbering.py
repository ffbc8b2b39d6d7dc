"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned by the sort order. Each partition computes local values, which are
then offset by the total of the preceding partitions. The driver collects one subtotal per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName
from reelyard.storage.scratch import checkpoint, materialize, store

# The lower 33 bits of monotonically_increasing_id() hold the row's offset within its partition.
ROW_OFFSET_MASK = (1 << 33) - 1

# Tables with at most this many rows are sorted in a single partition.
SINGLE_RANGE_ROWS = 1000


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort all rows and prepend `output_col` with 1-based row numbers, without gaps or ties.

    The result stays sorted within and across partitions, so collecting or writing it preserves
    the order without a second sort.
    """
    local_row_number = F.monotonically_increasing_id().bitwiseAND(ROW_OFFSET_MASK) + 1
    # A materialized unique ID as tiebreaker spreads a hot sort key across many range partitions.
    indexed = store(
        df.withColumn("_serial", F.monotonically_increasing_id()), size=F.count("*")
    )
    if indexed.figures["size"] <= SINGLE_RANGE_ROWS:
        sorted_df = indexed.rows.coalesce(1).sortWithinPartitions(*order_by, "_serial")
        return sorted_df.select(local_row_number.alias(output_col), *df.columns)
    sorted_df = indexed.rows.orderBy(*order_by, "_serial").drop("_serial")
    ranges_df = checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_place": local_row_number}
        )
    )
    indexed.discard()
    global_row_number = _range_offset(ranges_df, F.count("*")) + F.col("_place")
    return ranges_df.select(global_row_number.alias(output_col), *df.columns)


def add_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the running total of the integer `value_col` excluding the current row."""
    partitioned_df = df.repartitionByRange(*order_by)
    ranges_df = materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))
    window = Window.partitionBy("_range").orderBy(*order_by)
    local_total = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = _range_offset(ranges_df, F.sum(value_col)) + F.coalesce(
        local_total, F.lit(0)
    )
    return ranges_df.withColumn(output_col, running_total).drop("_range")


def _range_offset(ranges_df: DataFrame, subtotal: Column) -> Column:
    subtotals = dict(ranges_df.groupBy("_range").agg(subtotal).collect())
    offsets = [0]
    for partition_id in range(max(subtotals, default=0)):
        offsets.append(offsets[-1] + (subtotals.get(partition_id) or 0))
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return offset_array[F.col("_range")]

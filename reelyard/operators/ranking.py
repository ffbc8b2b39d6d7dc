"""Top-k selection, global or per group, with a 1-based `rank` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName
from reelyard.operators.joins import lookup_join
from reelyard.operators.numbering import add_row_numbers

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows, sorted by `order_by`. Each task emits at most `k` rows."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top rows of each group, at most `k` even when there are ties.

    Spark's window group limit keeps `k` rows per group in each task before the shuffle, so a
    skewed group is never sent whole to one task. Spark disables this optimization for a large
    `k`, in which case the rows are numbered using range partitioning.
    """
    if k <= int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)
    numbered = add_row_numbers(df, [*keys, *order_by], "_position").withColumn(
        "_group", F.struct(*keys)
    )
    group_offsets = numbered.groupBy("_group").agg(F.min("_position").alias("_start"))
    rank = F.col("_position") - F.col("_start") + 1
    top_rows = lookup_join(numbered, group_offsets, "_group").filter(rank <= k)
    return top_rows.select(
        *df.columns, rank.cast("int" if k < 2**31 else "bigint").alias("rank")
    )


def collect_ranked(
    ranked: DataFrame, keys: Sequence[str], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect the output of `top_k_per_group` into one array per group, ordered by rank."""
    entries = F.collect_list(F.struct("rank", F.struct(*fields).alias("entry")))
    return ranked.groupBy(*keys).agg(F.sort_array(entries)["entry"].alias(output_col))

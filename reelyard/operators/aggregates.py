"""Grouped aggregations. All use map-side partial aggregation, so a hot key shuffles few rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.scores import weighted_score
from reelyard.functions.years import Period, in_periods, period_weight


def period_delta(
    df: DataFrame, keys: Sequence[str], year_col: str, base: Period, target: Period
) -> DataFrame:
    """Compute each group's `base_count`, `target_count` and their difference `growth` in one pass.

    Groups with no rows in either period are omitted.
    """
    weight = period_weight(year_col, base, target)
    return (
        df.filter(in_periods(year_col, [base, target]))
        .groupBy(*keys)
        .agg(
            F.count_if(weight < 0).alias("base_count"),
            F.count_if(weight > 0).alias("target_count"),
            F.sum(weight).alias("growth"),
        )
    )


def group_mean(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's row count (`entries`) and the unweighted `mean` of `value_col`."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("entries"), F.avg(value_col).alias("mean")
    )


def weighted_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's `entries`, `total_weight` and weighted `mean` (null if no weight)."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("entries"),
        F.sum(weight_col).alias("total_weight"),
        F.try_divide(
            F.sum(weighted_score(value_col, weight_col)), F.sum(weight_col)
        ).alias("mean"),
    )


def filter_min_support(groups_df: DataFrame, min_entries: int) -> DataFrame:
    """Keep the aggregated groups with at least `min_entries` entries."""
    return groups_df.filter(F.col("entries") >= min_entries)


def sum_by(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Sum `value_cols` per group, keeping the column names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))


def count_by(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the rows per group as `output_col`."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact count of distinct non-null `value_col` values per group as `output_col`."""
    return df.groupBy(*keys).agg(F.count_distinct(value_col).alias(output_col))


def max_row_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's maximum row by the `order_by` columns, with nulls sorting lowest.

    The remaining columns break ties, so the result does not depend on input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *tiebreak_cols)).alias("_greatest"))
        .select(*(name if name in keys else f"_greatest.{name}" for name in df.columns))
    )

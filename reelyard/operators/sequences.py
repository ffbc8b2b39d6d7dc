"""Run detection (gaps and islands) and sessionization of keyed events.

A plain window would sort all events of a hot key in one task. To avoid this skew, events are
pre-aggregated within time slices, leaving only one or two rows per slice for the final merge.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join
from reelyard.storage.scratch import materialize, store

# Keys with more events than this are treated as hot keys.
HOT_KEY_THRESHOLD = 20_000


def find_value_runs(
    events: DataFrame,
    key: str,
    time_col: str,
    value: Column,
    detail_cols: Sequence[str] = (),
    hot_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per run of consecutive events with the same key and `value`.

    Events must be distinct and are ordered by `time_col`, then `detail_cols`. Each run has its
    `value`, its `length`, its `first` and `last` event as structs of `time_col` and `detail_cols`,
    `next_start` (the next run's start time, or null) and `is_first` (true for the key's first run).

    Hot keys are range-partitioned into slices of equal event count, however skewed the times are.
    """
    materialized = materialize(
        events.select(
            key, value.alias("value"), F.struct(time_col, *detail_cols).alias("first")
        )
    )
    partial_runs = materialized.withColumns(
        {
            "last": F.col("first"),
            "length": F.lit(1),
            "next_start": F.lit(None).cast(events.schema[time_col].dataType),
            "slice": F.lit(None).cast("int"),
        }
    )
    event_counts = count_by(materialized, [key], "events")
    hot_keys = store(
        event_counts.filter(F.col("events") > hot_above), size=F.count("*")
    )
    if hot_keys.figures["size"]:
        hot_events = lookup_join(
            partial_runs, hot_keys.rows, key, "left_semi"
        ).repartitionByRange(key, "first")
        hot_runs = _merge_adjacent_runs(
            hot_events.withColumn("slice", F.spark_partition_id()), key, time_col
        )
        # Runs that touch neither slice boundary are final. The rest get a null slice so that they
        # can be merged across slices.
        is_final = (F.col("run") > 1) & F.col("next_start").isNotNull()
        hot_runs = hot_runs.withColumn("slice", F.when(is_final, F.col("slice"))).drop(
            "run"
        )
        partial_runs = lookup_join(
            partial_runs, hot_keys.rows, key, "left_anti"
        ).unionByName(hot_runs)
    is_first = F.col("slice").isNull() & (F.col("run") == 1)
    return (
        _merge_adjacent_runs(partial_runs, key, time_col)
        .withColumn("is_first", is_first)
        .drop("slice", "run")
    )


def build_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    detail_cols: Sequence[str],
    gap: timedelta,
) -> DataFrame:
    """Aggregate events into partial sessions with a `first` event, `last` event and `length`.

    Each covers one tumbling window of duration `gap`, so its events always belong to the same
    session, and the number of partial sessions per key is bounded by the time range.
    """
    event = F.struct(time_col, *detail_cols)
    window_duration = f"{gap // timedelta(microseconds=1)} microseconds"
    return (
        events.withColumn("slice", F.window(time_col, window_duration)["start"])
        .groupBy(key, "slice")
        .agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            F.count("*").alias("length"),
        )
        .drop("slice")
    )


def merge_sessions(
    sessions: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Merge sessions that overlap or are at most `gap` apart. The output can be merged again."""
    window = Window.partitionBy(key).orderBy("first", "last", "length")
    max_prior_end = F.max(F.col("last")[time_col]).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("opens", F.col("first")[time_col] - max_prior_end > gap)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(key, "session")
        .agg(*_span_aggregates())
        .drop("session")
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("length").alias("length"),
    ]


def _merge_adjacent_runs(partial_runs: DataFrame, key: str, time_col: str) -> DataFrame:
    """Within each slice, merge partial runs that have equal values and no run between them."""
    window = Window.partitionBy(key, "slice").orderBy("first")
    previous = F.lag(F.struct("value", "next_start")).over(window)
    continues_run = (
        F.col("previous").isNotNull()
        & F.col("previous.value").eqNullSafe(F.col("value"))
        & F.col("previous.next_start").isNull()
    )
    next_run_start = F.lead(F.col("first")[time_col]).over(window)
    return (
        partial_runs.withColumn("previous", previous)
        .withColumn("run", F.count_if(~continues_run).over(window))
        .groupBy(key, "slice", "run", "value")
        .agg(*_span_aggregates(), F.max("next_start").alias("next_start"))
        .withColumn("next_start", F.coalesce("next_start", next_run_start))
    )

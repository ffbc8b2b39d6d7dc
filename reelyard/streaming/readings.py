"""Deduplicates rating updates within and across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.sources.schemas import RATINGS
from reelyard.storage.tables import CompactedLog


class ReadingLog:
    """Per-batch log of the rating updates a job has received, with the event date in `day`.

    Duplicates can arrive arbitrarily late, so Spark's streaming deduplication would need unbounded
    state, and it would send all duplicates of an update to one task. This log combines duplicates
    before the shuffle, and each batch scans back only to the date of its earliest update.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            f"{RATINGS.schema}, updated_at timestamp_ntz, update_id bigint, day date"
        )
        self._table = CompactedLog(
            spark, f"{output_dir}/readings", schema, sort_by=["day"]
        )

    def append(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Deduplicate updates within the batch, then store and return them.

        Use this only for jobs that tolerate duplicates across batches.
        """
        return self._table.write(
            batch_id, _add_day_column(updates).dropDuplicates(["update_id"])
        )

    def admit(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Deduplicate updates within the batch and against the log, then store and return them."""
        dated_updates = _add_day_column(updates)
        deduplicated = dated_updates.dropDuplicates(["update_id"])
        # Semi-join first so that a small batch can be broadcast and the log is not shuffled.
        existing = self.since(dated_updates, before=batch_id).join(
            deduplicated, "update_id", "left_semi"
        )
        return self._table.write(
            batch_id, deduplicated.join(existing, "update_id", "left_anti")
        )

    def since(self, updates: DataFrame, before: int) -> DataFrame:
        """Return logged updates dated on or after the earliest `day` in `updates`.

        Only batches with an ID less than `before` are read.
        """
        # The filter is pushed down to the scan, which skips files for earlier days.
        first_day = updates.agg(F.min("day")).scalar()
        return self._table.read(before).filter(F.col("day") >= first_day)


def _add_day_column(updates: DataFrame) -> DataFrame:
    return updates.withColumn("day", F.col("updated_at").cast("date"))

"""A stored table with one current rating per title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.memberships import rows_fingerprint
from reelyard.plans.feed import (
    UPDATE_ORDER_COLUMNS,
    get_latest_updates,
    truncate_to_month,
    to_baseline_updates,
)
from reelyard.plans.ratings import deduplicate_ratings
from reelyard.sources.schemas import RATINGS
from reelyard.storage.folders import exists, make_folder
from reelyard.storage.scratch import store
from reelyard.storage.tables import KeyedTable


class CurrentRatings:
    """Stores each title's latest rating update, or its baseline rating if it has no updates.

    The newer row wins regardless of batch, so late-arriving updates never overwrite newer ones
    and batches can be replayed or reordered. An upsert writes only the titles in its batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = KeyedTable(
            spark,
            f"{folder}/current_ratings",
            f"{RATINGS.schema}, updated_at timestamp_ntz, update_id bigint",
            keys=["tconst"],
            precedence=UPDATE_ORDER_COLUMNS,
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Initialise the table from the deduplicated `ratings`, unless it already exists."""
        if self._table.next_batch() == 0:
            self._table.upsert(0, to_baseline_updates(deduplicate_ratings(ratings)))

    def upsert(self, updates: DataFrame) -> None:
        """Upsert one batch of rating updates."""
        self._table.upsert(self._table.next_batch(), get_latest_updates(updates))

    def catch_up(self, updates: DataFrame, max_batches: int | None = None) -> int:
        """Apply one batch per arrival month, oldest first, and return the number of batches.

        Once a month is stored, a checkpoint marker records a fingerprint of its updates. An
        interrupted run resumes at the first missing month, and a changed month is reapplied.
        """
        fingerprint_expr = rows_fingerprint(*updates.columns)
        updates = updates.withColumn("month", truncate_to_month("received_at"))
        marker_paths = {
            month: f"{self._folder}/applied_months/{month:%Y-%m}-{fingerprint}"
            for month, fingerprint in sorted(
                updates.groupBy("month").agg(fingerprint_expr).collect()
            )
        }
        pending_months = [
            month
            for month, path in marker_paths.items()
            if not exists(self._spark, path)
        ]
        months_to_apply = pending_months[:max_batches]
        if not months_to_apply:
            return 0
        # Deduplicate all selected months in one pass. Sorting lets each batch skip other months.
        latest_updates = get_latest_updates(
            updates.filter(F.col("month").isin(months_to_apply)), per=["month"]
        )
        batches = store(latest_updates.sortWithinPartitions("month"))
        for month in months_to_apply:
            batch = batches.rows.filter(F.col("month") == month)
            self._table.upsert(self._table.next_batch(), batch)
            make_folder(self._spark, marker_paths[month])
        batches.discard()
        return len(months_to_apply)

    def read(self) -> DataFrame:
        return self._table.read()

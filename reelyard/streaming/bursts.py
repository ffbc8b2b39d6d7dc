"""Detects bursts of voting on a title, such as during a premiere or a campaign."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.joins import lookup_join
from reelyard.operators.sequences import merge_sessions, build_partial_sessions
from reelyard.plans.feed import UPDATE_DETAIL_COLUMNS
from reelyard.storage.scratch import store
from reelyard.storage.tables import KeyedTable
from reelyard.streaming.base import StreamJob
from reelyard.streaming.readings import ReadingLog

READING_STRUCT = "struct<updated_at timestamp_ntz, update_id bigint, average_rating double, num_votes int>"


class RatingBurstStream(StreamJob):
    """Finds sessions of at least `min_readings` rating updates with gaps of at most `gap_minutes`.

    Every session is stored, however short, because a late update can extend it or merge it with
    the next one. Each batch builds partial sessions from its new updates and merges them with the
    stored sessions they could overlap or extend.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap_minutes: float = 30,
        min_readings: int = 3,
    ):
        super().__init__(spark, output_dir)
        self._gap = timedelta(minutes=gap_minutes)
        self._min_readings = min_readings
        self._readings = ReadingLog(spark, output_dir)
        self._runs = KeyedTable(
            spark,
            f"{output_dir}/runs",
            f"tconst string, first {READING_STRUCT}, last {READING_STRUCT}, length bigint, open_until date",
            keys=["tconst", "first"],
            sort_by=["open_until"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = F.col("first.updated_at")
        expiry_time = F.col("last.updated_at") + self._gap
        new_updates = self._readings.admit(batch_id, batch_df)
        partial_sessions = store(
            build_partial_sessions(
                new_updates, "tconst", "updated_at", UPDATE_DETAIL_COLUMNS, self._gap
            ),
            first_day=F.min(start_time.cast("date")),
        )
        earliest_starts = partial_sessions.rows.groupBy("tconst").agg(
            F.min(start_time).alias("earliest")
        )

        def filter_merge_candidates(sessions: DataFrame) -> DataFrame:
            # The date filter is pushed down to the scan, which skips long-expired sessions.
            recent = sessions.filter(
                F.col("open_until") >= partial_sessions.figures["first_day"]
            )
            return lookup_join(recent, earliest_starts, "tconst").filter(
                expiry_time >= F.col("earliest")
            )

        reopened = self._runs.read(
            before=batch_id, narrow=filter_merge_candidates
        ).drop("earliest")
        sessions_to_merge = partial_sessions.rows.unionByName(
            reopened.drop("open_until")
        )
        merged = merge_sessions(sessions_to_merge, "tconst", "updated_at", self._gap)
        self._runs.upsert(
            batch_id,
            merged.withColumn("open_until", expiry_time.cast("date")),
            withdrawn=reopened,
        )

    def result(self) -> DataFrame:
        bursts = self._runs.read().filter(F.col("length") >= self._min_readings)
        vote_change = F.col("last.num_votes").cast("bigint") - F.col("first.num_votes")
        return bursts.select(
            "tconst",
            F.col("first.updated_at").alias("started_at"),
            F.col("last.updated_at").alias("ended_at"),
            F.col("length").alias("readings"),
            F.col("first.average_rating").alias("first_rating"),
            F.col("last.average_rating").alias("last_rating"),
            vote_change.alias("vote_change"),
        )

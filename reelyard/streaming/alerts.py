"""Alerts for titles that enter or leave the highly rated set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.defaults import MIN_VOTES, RATING_THRESHOLD
from reelyard.functions.scores import is_highly_rated
from reelyard.operators.joins import lookup_join
from reelyard.plans.feed import UPDATE_COLUMNS, acclaim_alerts, get_latest_updates
from reelyard.storage.buckets import BucketLayout
from reelyard.storage.scratch import materialize
from reelyard.storage.tables import KeyedTable
from reelyard.streaming.base import StreamJob
from reelyard.streaming.readings import ReadingLog


class AcclaimAlertStream(StreamJob):
    """Incrementally maintains the `acclaim_alerts` table from a stream of rating updates.

    Each title in a batch that has ever been highly rated is reprocessed from its earliest new
    update. Alerts from that point on are retracted and recomputed from the update log, using the
    last earlier alert as the initial state. The cost therefore scales with how late updates are,
    not with the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rating_above: float = RATING_THRESHOLD,
        min_votes: int = MIN_VOTES,
    ):
        super().__init__(spark, output_dir)
        self._thresholds = rating_above, min_votes
        self._readings = ReadingLog(spark, output_dir)
        self._alerts = KeyedTable(
            spark,
            f"{output_dir}/alerts",
            "update_id bigint, tconst string, updated_at timestamp_ntz, direction string, "
            "average_rating double, num_votes int",
            keys=["update_id"],
            buckets=BucketLayout(
                spark, f"{output_dir}/alerts", ["tconst"], spread_by=["update_id"]
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.col("updated_at")
        batch_updates = self._readings.append(batch_id, batch_df)
        batch_titles = materialize(
            batch_updates.groupBy("tconst").agg(
                F.min(event_time).alias("rewind_to"),
                F.bool_or(is_highly_rated(*self._thresholds)).alias("acclaimed"),
            )
        )
        alerts = materialize(
            lookup_join(
                self._alerts.find(batch_titles, before=batch_id), batch_titles, "tconst"
            )
        )
        replay_titles = (
            batch_titles.filter("acclaimed")
            .union(alerts.select(*batch_titles.columns))
            .distinct()
        )
        in_replay_range = event_time >= F.col("rewind_to")

        recent_updates = self._readings.since(batch_updates, before=batch_id + 1)
        replay_updates = (
            lookup_join(recent_updates, replay_titles, "tconst")
            .filter(in_replay_range)
            .select(*UPDATE_COLUMNS)
        )
        initial_states = get_latest_updates(alerts.filter(~in_replay_range))
        self._alerts.upsert(
            batch_id,
            acclaim_alerts(
                replay_updates.unionByName(initial_states), *self._thresholds
            ),
            withdrawn=alerts.filter(in_replay_range).drop("rewind_to", "acclaimed"),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

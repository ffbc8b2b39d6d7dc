"""Daily rating activity per genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.operators.aggregates import sum_by
from reelyard.operators.joins import lookup_join
from reelyard.plans.titles import explode_genres, get_title_years_and_genres
from reelyard.storage.tables import CompactedLog, StaticTable, VersionedTable
from reelyard.streaming.base import StreamJob
from reelyard.streaming.readings import ReadingLog

TITLE_DAY_KEYS = ["activity_date", "tconst"]
GENRE_DAY_KEYS = ["activity_date", "genre"]
MEASURE_COLUMNS = ("readings", "title_count", "rating_sum")


class DailyGenreActivityStream(StreamJob):
    """Computes the update count, distinct title count and mean rating by day and genre.

    Each rating update is counted once, on its event date, even if it is late or duplicated. Each
    batch is pre-aggregated to one row per title and day to remove skew from hot titles. A log of
    those rows tracks which titles have already been counted for each day.
    """

    def __init__(self, titles: DataFrame, output_dir: str):
        super().__init__(titles.sparkSession, output_dir)
        self._titles = titles
        self._genres = StaticTable(
            self.spark,
            f"{output_dir}/genres",
            "tconst string, genres array<string>",
            "tconst",
        )
        self._readings = ReadingLog(self.spark, output_dir)
        self._title_days = CompactedLog(
            self.spark,
            f"{output_dir}/title_days",
            "activity_date date, tconst string, readings bigint, rating_sum double",
            sort_by=["activity_date"],
        )
        self._daily = VersionedTable(
            self.spark,
            f"{output_dir}/daily_activity",
            "activity_date date, genre string, "
            "readings bigint, title_count bigint, rating_sum double",
        )

    def set_up(self) -> None:
        self._genres.start_from(get_title_years_and_genres(self._titles))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        title_days = self._title_days.write(
            batch_id,
            self._readings.admit(batch_id, batch_df)
            .withColumnRenamed("day", "activity_date")
            .groupBy(*TITLE_DAY_KEYS)
            .agg(
                F.count("*").alias("readings"),
                F.sum("average_rating").alias("rating_sum"),
            ),
        )
        # This filter is pushed down to the scan, skipping files before the batch's earliest date.
        is_recent = (
            F.col("activity_date") >= title_days.agg(F.min("activity_date")).scalar()
        )
        recent_keys = (
            self._title_days.read(before=batch_id)
            .filter(is_recent)
            .select(*TITLE_DAY_KEYS)
        )
        seen_keys = recent_keys.join(title_days, TITLE_DAY_KEYS, "left_semi").distinct()
        # Add 1 for every title and day in the batch, then subtract 1 for those already counted.
        deltas = title_days.withColumn("title_count", F.lit(1)).unionByName(
            seen_keys.withColumn("title_count", F.lit(-1)), allowMissingColumns=True
        )
        genres = self._genres.find(title_days)
        genre_deltas = explode_genres(lookup_join(deltas, genres, "tconst")).drop(
            "tconst"
        )
        previous = self._daily.read_latest(before=batch_id)
        self._daily.write(
            batch_id,
            sum_by(previous.unionByName(genre_deltas), GENRE_DAY_KEYS, MEASURE_COLUMNS),
        )

    def result(self) -> DataFrame:
        mean_rating = (F.col("rating_sum") / F.col("readings")).alias("mean_rating")
        return self._daily.read_latest().select(
            *GENRE_DAY_KEYS, "readings", "title_count", mean_rating
        )

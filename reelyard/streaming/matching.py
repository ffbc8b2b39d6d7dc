"""Joins titles to ratings from two independent streams of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.joins import lookup_join
from reelyard.session import run_concurrently
from reelyard.sources.loading import get_quarantine_table, validate_lines
from reelyard.sources.parsing import parse_valid_records
from reelyard.sources.schemas import RATINGS, TITLES
from reelyard.storage.buckets import BucketLayout
from reelyard.storage.tables import BatchTable, CompactedLog
from reelyard.streaming.base import StreamJob

TITLE_FIELDS = "tconst string, primary_title string, start_year int"
RATING_FIELDS = "average_rating double, num_votes int"


class TitleRatingStream(StreamJob):
    """Inner joins valid title and rating lines on `tconst`, appending each pair exactly once.

    Either side can arrive arbitrarily late, so both are retained indefinitely. They are stored in
    tables rather than stream-stream join state, which would put all lines for a hot key in one
    task. Each pair is written by the batch containing the later of its two lines, and a batch
    shuffles only the stored lines it matches.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._titles = _create_line_log(spark, f"{output_dir}/titles", TITLE_FIELDS)
        self._ratings = _create_line_log(spark, f"{output_dir}/ratings", RATINGS.schema)
        self._matches = BatchTable(
            spark,
            f"{output_dir}/matches",
            f"title_line_id bigint, rating_line_id bigint, {TITLE_FIELDS}, {RATING_FIELDS}",
        )
        self.quarantine = get_quarantine_table(spark, output_dir)

    def prepare(self, title_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
        titles = title_lines.withColumn("is_title", F.lit(True))
        return titles.unionByName(rating_lines.withColumn("is_title", F.lit(False)))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = {
            TITLES: batch_df.filter("is_title"),
            RATINGS: batch_df.filter(~F.col("is_title")),
        }
        dfs_by_table = {
            self._titles: parse_valid_records(lines[TITLES], TITLES, "line_id"),
            self._ratings: parse_valid_records(lines[RATINGS], RATINGS, "line_id"),
            self.quarantine: validate_lines(lines),
        }
        new_titles, new_ratings, _ = run_concurrently(
            self.spark,
            lambda table: table.write(batch_id, dfs_by_table[table]),
            dfs_by_table,
        )
        new_title_matches = _join_titles_and_ratings(
            new_titles, self._ratings.read(batch_id + 1, wanted=new_titles)
        )
        old_title_matches = _join_titles_and_ratings(
            self._titles.read(batch_id, wanted=new_ratings), new_ratings
        )
        self._matches.write(batch_id, new_title_matches.unionByName(old_title_matches))

    def result(self) -> DataFrame:
        return self._matches.read_all()


def _create_line_log(spark: SparkSession, path: str, fields: str) -> CompactedLog:
    buckets = BucketLayout(spark, path, ["tconst"], spread_by=["line_id"])
    return CompactedLog(spark, path, f"line_id bigint, {fields}", buckets)


def _join_titles_and_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    return lookup_join(
        titles.withColumnRenamed("line_id", "title_line_id"),
        ratings.withColumnRenamed("line_id", "rating_line_id"),
        "tconst",
    )

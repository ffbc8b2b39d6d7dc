"""Streaming versions of the genre growth, prolific crew and top genres analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.defaults import (
    BASE_PERIOD,
    CREW_PERIODS,
    FILM_AND_SERIES_TYPES,
    TARGET_PERIOD,
)
from reelyard.functions.years import Period, in_periods
from reelyard.maintenance.genre_summary import GenreRatingSummary
from reelyard.operators.aggregates import (
    count_by,
    filter_min_support,
    period_delta,
    sum_by,
)
from reelyard.operators.joins import lookup_join
from reelyard.operators.numbering import add_row_numbers
from reelyard.plans.credits import person_titles
from reelyard.plans.feed import get_latest_updates
from reelyard.plans.genres import rank_genres
from reelyard.plans.titles import filter_title_types, explode_genres
from reelyard.sources.loading import get_quarantine_table
from reelyard.sources.parsing import get_invalid_lines, parse_valid_records
from reelyard.sources.schemas import TITLES
from reelyard.storage.buckets import BucketLayout
from reelyard.storage.scratch import materialize
from reelyard.storage.tables import (
    KeyedTable,
    CompactedLog,
    StaticTable,
    VersionedTable,
)
from reelyard.streaming.base import StreamJob

CREDIT_KEYS = ["nconst", "tconst"]
PERIOD_COUNT_COLUMNS = ("base_count", "target_count", "growth")


class GenreGrowthStream(StreamJob):
    """Ranks all genres by `genre_growth` from a stream of raw title lines.

    Each batch adds its counts to the stored ranking and quarantines its invalid lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        base: Period = BASE_PERIOD,
        target: Period = TARGET_PERIOD,
        title_types: Sequence[str] = FILM_AND_SERIES_TYPES,
    ):
        super().__init__(spark, output_dir)
        self._periods = base, target
        self._title_types = title_types
        self._ranking = VersionedTable(
            spark,
            f"{output_dir}/ranking",
            "genre string, rank int, base_count bigint, target_count bigint, growth bigint",
        )
        self.quarantine = get_quarantine_table(spark, output_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch_id, get_invalid_lines(batch_df, TITLES))
        title_genres = explode_genres(
            filter_title_types(parse_valid_records(batch_df, TITLES), self._title_types)
        )
        batch_counts = period_delta(
            title_genres, ["genre"], "start_year", *self._periods
        )
        previous_counts = self._ranking.read_latest(before=batch_id).drop("rank")
        counts = sum_by(
            previous_counts.unionByName(batch_counts), ["genre"], PERIOD_COUNT_COLUMNS
        )
        self._ranking.write(
            batch_id, add_row_numbers(counts, [F.desc("growth"), "genre"], "rank")
        )

    def result(self) -> DataFrame:
        return self._ranking.read_latest()


class ProlificCrewStream(StreamJob):
    """Counts each person's distinct titles released in `periods` from a stream of crew records.

    The credit log is bucketed by person and title, which spreads a prolific person's credits
    across all buckets. It is a table rather than streaming state, where Spark could not split the
    rows of a hot title across tasks. Each batch writes only new credits and changed counts.
    """

    def __init__(
        self,
        titles: DataFrame,
        output_dir: str,
        periods: Sequence[Period] = CREW_PERIODS,
    ):
        super().__init__(titles.sparkSession, output_dir)
        spark = self.spark
        credits_path = f"{output_dir}/credits"
        counts_path = f"{output_dir}/title_counts"
        self._titles = titles.filter(in_periods("start_year", periods))
        self._released = StaticTable(
            spark, f"{output_dir}/released", "tconst string", "tconst"
        )
        self._credits = CompactedLog(
            spark,
            credits_path,
            "nconst string, tconst string",
            BucketLayout(spark, credits_path, CREDIT_KEYS),
        )
        self._counts = KeyedTable(
            spark,
            counts_path,
            "nconst string, title_count bigint",
            keys=["nconst"],
            buckets=BucketLayout(spark, counts_path, ["nconst"]),
        )

    def set_up(self) -> None:
        self._released.start_from(self._titles.select("tconst").distinct())

    def released_crew(self, crew: DataFrame) -> DataFrame:
        """Filter crew rows to titles released in the configured periods."""
        return lookup_join(crew, self._released.find(crew), "tconst", "left_semi")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        credits = materialize(person_titles(self.released_crew(batch_df)))
        existing_credits = self._credits.read(batch_id, wanted=credits)
        new_credits = self._credits.write(
            batch_id, credits.join(existing_credits, CREDIT_KEYS, "left_anti")
        )
        counts = self._counts.find(new_credits, before=batch_id).union(
            count_by(new_credits, ["nconst"], "gained")
        )
        self._counts.upsert(batch_id, sum_by(counts, ["nconst"], ["title_count"]))

    def result(self) -> DataFrame:
        return self._counts.read()


class TopGenresStream(StreamJob):
    """Incrementally maintains `top_genres_by_decade` from a stream of rating updates.

    A title's latest update replaces its stored ratings. Version 0 is the initial ranking, before
    any updates, so batch N writes version N + 1.
    """

    def __init__(
        self,
        titles: DataFrame,
        ratings: DataFrame,
        output_dir: str,
        min_titles: int = 5,
        k: int = 3,
    ):
        super().__init__(titles.sparkSession, output_dir)
        self._ratings = ratings
        self._min_titles = min_titles
        self._k = k
        self._summary = GenreRatingSummary(titles, output_dir)
        self._ranking = VersionedTable(
            self.spark,
            f"{output_dir}/ranking",
            "decade int, rank int, genre string, rating double",
        )

    def set_up(self) -> None:
        if not self._ranking.batches():
            self._summary.start_from(self._ratings)
            self._rank(0)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summary.replace_ratings(batch_id + 1, get_latest_updates(batch_df))
        self._rank(batch_id + 1)

    def result(self) -> DataFrame:
        return self._ranking.read_latest()

    def _rank(self, version: int) -> None:
        eligible_genres = filter_min_support(
            self._summary.read(before=version + 1), self._min_titles
        )
        self._ranking.write(version, rank_genres(eligible_genres, self._k))

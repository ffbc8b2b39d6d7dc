"""A stored summary of ratings by decade and genre that is updated incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.maintenance.deliveries import get_latest_delivered_records
from reelyard.operators.aggregates import count_by, sum_by
from reelyard.plans.feed import UPDATE_ORDER_COLUMNS, to_baseline_updates
from reelyard.plans.titles import bucket_by_decade, explode_genres
from reelyard.sources.loading import get_quarantine_table
from reelyard.sources.parsing import get_invalid_lines
from reelyard.sources.schemas import RATINGS
from reelyard.storage.buckets import BucketedKeys, BucketLayout
from reelyard.storage.scratch import store
from reelyard.storage.tables import KeyedTable, StaticTable, VersionedTable

GROUP = ("decade", "genre")
MEASURE_COLUMNS = ("entries", "total_votes", "score_units", "score_rest")
MEASURE_SCHEMA = (
    "entries bigint, total_votes bigint, score_units decimal(38,0), score_rest double"
)

# Ratings are summed in fixed point (four decimals), so subtracting one leaves no rounding error.
# Only extra precision, or a rating too large for fixed point, goes into a floating-point remainder.
UNITS_PER_POINT = 10_000
MAX_FIXED_POINT_RATING = 100_000


class GenreRatingSummary:
    """The entries, votes and vote-weighted rating of `genre_decade_ratings`, for a fixed `titles`.

    Each title's contribution is stored alongside the summary. When titles get new ratings, only
    their deltas are computed and applied, and the result equals a full rebuild.
    """

    def __init__(self, titles: DataFrame, folder: str):
        spark = titles.sparkSession
        self._titles = titles
        self._cells = StaticTable(
            spark,
            f"{folder}/title_cells",
            "tconst string, cells array<struct<decade int, genre string, copies bigint>>",
            "tconst",
        )
        self._versions = VersionedTable(
            spark,
            f"{folder}/genre_summary",
            f"decade int, genre string, {MEASURE_SCHEMA}",
        )
        self._contributions = KeyedTable(
            spark,
            f"{folder}/title_contributions",
            f"tconst string, updated_at timestamp_ntz, update_id bigint, {MEASURE_SCHEMA}",
            keys=["tconst"],
            precedence=UPDATE_ORDER_COLUMNS,
            buckets=BucketLayout(spark, f"{folder}/title_contributions", ["tconst"]),
        )
        self.quarantine = get_quarantine_table(spark, folder)

    def start_from(self, ratings: DataFrame) -> None:
        """Build version 0 from all ratings rows, unless the summary already exists."""
        if not self._versions.batches():
            entry_counts = count_by(
                explode_genres(bucket_by_decade(self._titles)),
                ["tconst", *GROUP],
                "copies",
            )
            cells = F.collect_list(F.struct(*GROUP, "copies")).alias("cells")
            self._cells.start_from(entry_counts.groupBy("tconst").agg(cells))
            contributions = self._contributions.upsert(
                0, to_baseline_updates(_aggregate_measures(ratings, ["tconst"]))
            )
            self._add(0, contributions, self._contributions.keys_of(0))

    def replace_ratings(self, version: int, ratings: DataFrame) -> None:
        """Write `version`, replacing each title's earlier ratings with its single row in `ratings`.

        A rating is ignored if the title's stored one is newer by `updated_at` and `update_id`.
        """
        incoming = self._contributions.upsert(
            version, _aggregate_measures(ratings, ["tconst", *UPDATE_ORDER_COLUMNS])
        )
        title_keys = self._contributions.keys_of(version)
        existing = self._contributions.find(title_keys, before=version)
        update_order = F.struct(*UPDATE_ORDER_COLUMNS)
        existing = existing.select(
            "tconst",
            update_order.alias("held_time"),
            F.struct(*MEASURE_COLUMNS).alias("held"),
        )
        delta_columns = {
            name: F.col(name) - F.coalesce(f"held.{name}", F.lit(0))
            for name in MEASURE_COLUMNS
        }
        deltas = store(
            incoming.join(existing, "tconst", "left")
            .filter(F.col("held").isNull() | (update_order >= F.col("held_time")))
            .withColumns(delta_columns)
            .select("tconst", *MEASURE_COLUMNS)
        )
        self._add(version, deltas.rows, title_keys)
        deltas.discard()

    def apply_delivery(self, rating_lines: DataFrame) -> DataFrame:
        """Replace the delivered titles' ratings; return the summary with its `previous_rating`."""
        version = self._versions.next_batch()
        self.quarantine.write(version, get_invalid_lines(rating_lines, RATINGS))
        self.replace_ratings(
            version,
            to_baseline_updates(get_latest_delivered_records(rating_lines, RATINGS)),
        )
        previous_rating = F.col("rating").alias("previous_rating")
        previous = self.read(before=version).select(*GROUP, previous_rating)
        return self.read().join(previous, list(GROUP), "left")

    def read(self, before: int | None = None) -> DataFrame:
        """Return one row per decade and genre with entries. `rating` is null without votes."""
        score = F.col("score_units").cast("double") / UNITS_PER_POINT + F.col(
            "score_rest"
        )
        rating = F.try_divide(score, "total_votes").alias("rating")
        return self._versions.read_latest(before).select(
            *GROUP, "entries", "total_votes", rating
        )

    def _add(self, version: int, title_deltas: DataFrame, titles: BucketedKeys) -> None:
        previous = self._versions.read_latest(before=version)
        group_deltas = (
            title_deltas.join(self._cells.find(titles), "tconst")
            .select(F.inline("cells"), *MEASURE_COLUMNS)
            .select(
                *GROUP,
                *(
                    (F.col(name) * F.col("copies")).alias(name)
                    for name in MEASURE_COLUMNS
                ),
            )
        )
        totals = sum_by(previous.union(group_deltas), GROUP, MEASURE_COLUMNS)
        self._versions.write(version, totals.filter(F.col("entries") > 0))


def _aggregate_measures(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    rating = F.col("average_rating")
    votes = F.col("num_votes")
    fits_fixed_point = F.abs(rating) <= MAX_FIXED_POINT_RATING
    units = F.when(
        fits_fixed_point, F.rint(rating * UNITS_PER_POINT).cast("bigint")
    ).otherwise(0)
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("entries"),
        F.sum(votes).alias("total_votes"),
        F.sum((units * votes).cast("decimal(28,0)")).alias("score_units"),
        F.sum((rating - units / UNITS_PER_POINT) * votes).alias("score_rest"),
    )

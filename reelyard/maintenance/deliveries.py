"""Diffs and merges deliveries of raw lines against stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.aggregates import max_row_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.places import (
    ROW_POSITION_COLUMNS,
    drop_rows_by_position,
    with_row_positions,
)
from reelyard.plans.credits import mentions
from reelyard.sources.loading import get_quarantine_table
from reelyard.sources.parsing import get_invalid_lines, parse_lines, parse_valid_records
from reelyard.sources.schemas import CREW, TableLayout
from reelyard.storage.scratch import Scratch, materialize, store
from reelyard.storage.tables import VersionedTable


def get_latest_delivered_records(lines: DataFrame, layout: TableLayout) -> DataFrame:
    """Return one record per delivered id, taken from its valid line with the highest `line_id`."""
    records = parse_valid_records(lines, layout, "line_id")
    return max_row_by(records, [layout.key], ["line_id"]).drop("line_id")


def parse_and_persist(lines: DataFrame, layout: TableLayout) -> Scratch:
    """Parse numbered lines once and persist the result, keeping raw text only for invalid lines."""
    raw_columns = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in ("file_name", "line")
    }
    return store(parse_lines(lines, layout).withColumns(raw_columns))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines from the output of `parse_and_persist`, in their raw form."""
    return parsed.filter(F.isnotnull("reason")).select("line_id", "file_name", "line")


def apply_delivery(
    stored: DataFrame | None, parsed: DataFrame, layout: TableLayout
) -> DataFrame:
    """Return each delivered id's latest record, plus the `stored` Parquet rows with other ids.

    `parsed` holds the delivered lines as written by `parse_and_persist`. Only ids and row positions
    are shuffled to find the superseded rows, not the full records.
    """
    delivered = parse_valid_records(parsed, layout, "line_id")
    last_line_ids = delivered.groupBy(layout.key).agg(
        F.max("line_id").alias("last_line_id")
    )
    rows = with_row_positions(delivered)
    if stored is not None:
        rows = with_row_positions(stored).unionByName(rows, allowMissingColumns=True)
    matched = lookup_join(
        rows.select(layout.key, "line_id", *ROW_POSITION_COLUMNS),
        last_line_ids,
        layout.key,
    )
    superseded = matched.filter(~F.col("line_id").eqNullSafe(F.col("last_line_id")))
    return drop_rows_by_position(rows, superseded).drop("line_id")


def upsert_records(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Upsert the delivered records, each replacing all stored rows with the same key.

    `outcome` is `replaced`, `inserted` or, for unchanged rows and their duplicates, `kept`.
    """
    unchanged = lookup_join(stored, delivered, key, "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    existing_keys = (
        stored.select(key).distinct().withColumn("outcome", F.lit("replaced"))
    )
    return unchanged.unionByName(
        delivered.join(existing_keys, key, "left").fillna({"outcome": "inserted"})
    )


def diff_credits(crew: DataFrame, crew_lines: DataFrame) -> DataFrame:
    """Return the credits that a delivery has `added` to or `removed` from the titles it contains.

    A title's old credits are the union of its stored rows. Invalid lines and headers are ignored.
    """
    delivered = materialize(
        get_latest_delivered_records(crew_lines, CREW).filter(
            F.col("tconst") != CREW.key
        )
    )
    before = lookup_join(crew, delivered, "tconst", "left_semi").withColumn(
        "is_new", F.lit(False)
    )
    after = delivered.withColumn("is_new", F.lit(True))
    change_type = F.when(F.bool_and("is_new"), "added").when(
        ~F.bool_or("is_new"), "removed"
    )
    return (
        mentions(before.unionByName(after))
        .groupBy("tconst", "role", "nconst")
        .agg(change_type.alias("change_type"))
        .filter(F.col("change_type").isNotNull())
    )


class MergedTable:
    """A versioned table of records that is updated by merging deliveries.

    Every merge writes a new version, so readers see the previous one until the write completes.
    """

    def __init__(self, spark: SparkSession, layout: TableLayout, folder: str):
        self._layout = layout
        self._versions = VersionedTable(
            spark, f"{folder}/{layout.name}", f"{layout.schema}, outcome string"
        )
        self.quarantine = get_quarantine_table(spark, folder)

    def start_from(self, records: DataFrame) -> None:
        """Write the initial version, unless the table already exists."""
        if not self._versions.batches():
            self._versions.write(0, records.withColumn("outcome", F.lit("inserted")))

    def merge(self, lines: DataFrame) -> DataFrame:
        """Merge a delivery of numbered lines, quarantine invalid ones and return the new table."""
        version = self._versions.next_batch()
        self.quarantine.write(version, get_invalid_lines(lines, self._layout))
        delivered = materialize(get_latest_delivered_records(lines, self._layout))
        merged = upsert_records(
            self.read().drop("outcome"), delivered, self._layout.key
        )
        return self._versions.write(version, merged)

    def read(self) -> DataFrame:
        """Return the current records, each with its `outcome` from the latest merge."""
        return self._versions.read_latest()

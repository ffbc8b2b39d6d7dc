"""Access to a directory of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelyard.sources import schemas
from reelyard.sources.schemas import TableLayout

# Partition column of the tables written by a resumable load.
BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class Catalog:
    """Reads `<folder>/<table>.parquet` with fixed schemas. Only accessed tables need to exist."""

    spark: SparkSession
    folder: str

    @property
    def titles(self) -> DataFrame:
        return self.records(schemas.TITLES)

    @property
    def ratings(self) -> DataFrame:
        return self.records(schemas.RATINGS)

    @property
    def crew(self) -> DataFrame:
        return self.records(schemas.CREW)

    @property
    def people(self) -> DataFrame:
        return self.records(schemas.PEOPLE)

    @property
    def rating_updates(self) -> DataFrame:
        return self._read("rating_updates", schemas.RATING_UPDATE_SCHEMA)

    def records(self, layout: TableLayout) -> DataFrame:
        return self._read(layout.name, layout.schema)

    def lines(self, layout: TableLayout) -> DataFrame:
        """Read the archived raw input lines for `layout`."""
        return self._read(layout.line_table, schemas.LINE_SCHEMA)

    def all_records(self) -> dict[TableLayout, DataFrame]:
        return {layout: self.records(layout) for layout in schemas.LAYOUTS}

    def all_lines(self) -> dict[TableLayout, DataFrame]:
        return {layout: self.lines(layout) for layout in schemas.LAYOUTS}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(self.path(table)).drop(BATCH_COLUMN)
        )

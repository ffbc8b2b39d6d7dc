"""Parquet tables that are written one numbered batch at a time.

A batch is committed only once its directory has a `_SUCCESS` marker, so partial writes are never
visible. A job derives batch N from the state read with `before=N`, which makes reruns idempotent
and restarts safe. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.operators.aggregates import max_row_by
from reelyard.storage.buckets import BucketedKeys, BucketLayout, LookupKeys
from reelyard.storage.folders import exists, make_folder, glob_paths, publishing

COMPACTION_INTERVAL = 16
VERSIONS_MARKER = "_versions"

_METADATA_COLUMNS = ("written_in", "present")


def list_complete_batches(spark: SparkSession, path: str) -> list[int]:
    """Return the IDs of the committed batches under `path`, in ascending order."""
    markers = glob_paths(spark, f"{path}/batch=*/_SUCCESS")
    return sorted(
        int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
    )


class BatchTable:
    """An incrementally written table with one `batch=N` directory per batch.

    If `buckets` is set, each directory uses that bucket layout and rows can be looked up by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        buckets: BucketLayout | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._buckets = buckets

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the committed batches, in ascending order."""
        batch_ids = list_complete_batches(self.spark, self.path)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write `df` as this batch, replacing any earlier attempt, and return the stored rows."""
        df = df.select(*self.schema.names).to(self.schema)
        with publishing(self.spark, self.folder(batch_id)) as staging_dir:
            if self._buckets:
                self._buckets.write(df, staging_dir)
            else:
                df.write.parquet(staging_dir)
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.read_folders([self.folder(batch_id) for batch_id in batch_ids])

    def read_all(self, before: int | None = None) -> DataFrame:
        return self.read(self.batches(before))

    def read_folders(
        self, folders: Sequence[str], wanted: LookupKeys | None = None
    ) -> DataFrame:
        """Read `folders` with this table's schema, optionally filtered to the keys in `wanted`."""
        if not folders:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).limit(0).select(*null_columns)
        if wanted is not None:
            return self._buckets.find(folders, self.schema, wanted)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def keys_of(self, batch_id: int) -> BucketedKeys:
        """Return the bucket keys of a stored batch, preserving their on-disk bucketing."""
        return self._buckets.keys_in(self.folder(batch_id), self.schema)

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class VersionedTable(BatchTable):
    """A table in which every batch is a full snapshot."""

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        make_folder(self.spark, f"{self.path}/{VERSIONS_MARKER}")
        return super().write(batch_id, df)

    def read_latest(self, before: int | None = None) -> DataFrame:
        has_previous_batch = before is not None and self.has(before - 1)
        return self.read(
            [before - 1] if has_previous_batch else self.batches(before)[-1:]
        )


class StaticTable:
    """A write-once lookup table with one row per `key`, bucketed for per-batch key lookups."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._table = BatchTable(spark, path, schema, BucketLayout(spark, path, [key]))

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from `df`, unless it already exists."""
        if not self._table.has(0):
            self._table.write(0, df)

    def find(self, wanted: LookupKeys) -> DataFrame:
        """Return the rows whose key is in `wanted`."""
        return self._table.read_folders([self._table.folder(0)], wanted)


class CompactedLog:
    """An append-only log of batches 0, 1, 2, ..., for jobs that read their history in every batch.

    Every `fold_every` directories at one level are compacted into one at the next level. Readers
    therefore open few directories even for a long log, and can compute their paths without listing.
    Compacted files are sorted by `sort_by` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        buckets: BucketLayout | None = None,
        sort_by: Sequence[str] = (),
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._buckets = buckets
        self._sort_by = sort_by
        self._fold_every = fold_every

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write `df` as this batch, replacing any earlier attempt, and return the stored rows."""
        stored_df = self._level(0).write(batch_id, df)
        level, span = 0, 1
        while (batch_id + 1) % (span * self._fold_every) == 0:
            merged_df = self._level(level).read(
                range(batch_id, batch_id - span * self._fold_every, -span)
            )
            level, span = level + 1, span * self._fold_every
            compacted_df = (
                merged_df.sortWithinPartitions(*self._sort_by)
                if self._sort_by
                else merged_df
            )
            self._level(level).write(batch_id, compacted_df)
        return stored_df

    def read(self, before: int, wanted: DataFrame | None = None) -> DataFrame:
        """Read the batches with IDs below `before`, optionally filtered to the keys in `wanted`."""
        return self._level(0).read_folders(list(self._folders(before)), wanted)

    def _folders(self, before: int) -> Iterator[str]:
        level, span = 0, 1
        while before:
            while before % (span * self._fold_every):
                yield self._level(level).folder(before - 1)
                before -= span
            level, span = level + 1, span * self._fold_every

    def _level(self, level: int) -> BatchTable:
        path = f"{self._path}/folded-{level}" if level else self._path
        return BatchTable(self._spark, path, self._schema, self._buckets)


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only its changes.

    For each key, the version with the greatest `precedence` values wins, with ties going to the
    latest batch. Changes are compacted into a snapshot every `fold_every` batches, so a reader never
    merges more than that many. Snapshot files are sorted by `sort_by` to enable data skipping for
    filters on those columns. If `buckets` is set, rows can be looked up by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        fold_every: int = COMPACTION_INTERVAL,
        buckets: BucketLayout | None = None,
    ):
        storage_schema = f"{schema}, written_in bigint, present boolean"
        self._snapshots = BatchTable(
            spark, f"{path}/snapshots", storage_schema, buckets
        )
        self._changes = BatchTable(spark, f"{path}/changes", storage_schema, buckets)
        self._keys = keys
        self._order = [*precedence, *_METADATA_COLUMNS]
        self._sort_by = sort_by or keys
        self._fold_every = fold_every

    def next_batch(self) -> int:
        return max(self._snapshots.next_batch(), self._changes.next_batch())

    def upsert(
        self, batch_id: int, df: DataFrame, withdrawn: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df` and return its rows as stored. Delete `withdrawn` rows unless also upserted."""
        changes_df = df.withColumn("present", F.lit(True))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(
                withdrawn.withColumn("present", F.lit(False))
            )
        stored_df = self._changes.write(
            batch_id, changes_df.withColumn("written_in", F.lit(batch_id))
        )
        folders, num_uncompacted = self._live_folders(before=batch_id)
        if num_uncompacted + 1 >= self._fold_every:
            snapshot_df = self._winners(
                self._changes.read_folders(folders).union(stored_df)
            )
            self._snapshots.write(
                batch_id, snapshot_df.sortWithinPartitions(*self._sort_by)
            )
        return stored_df.filter("present").drop(*_METADATA_COLUMNS)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current row for each key.

        `narrow` filters the stored versions before they are merged, so that only the required keys
        are shuffled. If it keeps one version of a row, it must also keep all later versions.
        """
        versions_df = self._changes.read_folders(self._live_folders(before)[0])
        return self._winners(narrow(versions_df) if narrow else versions_df).drop(
            *_METADATA_COLUMNS
        )

    def keys_of(self, batch_id: int) -> BucketedKeys:
        """Return the bucket keys a batch upserted or deleted, for `find` on this or another table."""
        return self._changes.keys_of(batch_id)

    def find(self, wanted: LookupKeys, before: int) -> DataFrame:
        """Return the current rows whose bucket key is in `wanted`, without shuffling other rows."""
        versions_df = self._changes.read_folders(self._live_folders(before)[0], wanted)
        return self._winners(versions_df).drop(*_METADATA_COLUMNS)

    def _live_folders(self, before: int | None) -> tuple[list[str], int]:
        """Return the paths of the latest snapshot and later change batches, and the latter's count."""
        change_folders = []
        for batch_id in reversed(
            range(self.next_batch() if before is None else before)
        ):
            if self._snapshots.has(batch_id):
                return [self._snapshots.folder(batch_id), *change_folders], len(
                    change_folders
                )
            if self._changes.has(batch_id):
                change_folders.append(self._changes.folder(batch_id))
        return change_folders, len(change_folders)

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        return max_row_by(versions_df, self._keys, self._order).filter("present")

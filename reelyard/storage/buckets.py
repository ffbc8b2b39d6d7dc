"""Hash-bucketed storage that supports key lookups without shuffling the stored rows."""

import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.operators.joins import lookup_join
from reelyard.session import default_settings, local_settings
from reelyard.storage.folders import make_folder, glob_paths, qualify_path
from reelyard.storage.scratch import store

ROWS_PER_SHARD = 10_000

_BUCKET_IN_FILE_NAME = r"_(\d+)\."


class BucketedKeys(NamedTuple):
    """Key `rows` hashed into `bucket_count` buckets, with the non-empty bucket IDs in `buckets`."""

    rows: DataFrame
    buckets: list[int]
    bucket_count: int


LookupKeys = DataFrame | BucketedKeys


class BucketLayout:
    """Spark bucketing by `keys` for the Parquet directories under `path`.

    The bucket count is fixed to the number of shuffle partitions at the first write. For skewed
    keys, `spread_by` names columns that distinguish rows with the same key. A hot key is then salted
    into shards that are spread across buckets, and its first shard records the shard count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        spread_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._on = [*keys, "_shard"]
        self._spread_by = spread_by

    @cached_property
    def _count(self) -> int:
        for marker in glob_paths(self._spark, f"{self._path}/_buckets-*"):
            return int(marker.rpartition("-")[2])
        with default_settings(self._spark, local_settings(self._spark)):
            num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        make_folder(self._spark, f"{self._path}/_buckets-{num_buckets}")
        return num_buckets

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write `rows` to a new directory, with one file per non-empty bucket."""
        writer = self._sharded(rows).repartition(self._count, *self._on).write
        with self._table_name() as table_name:
            writer.bucketBy(self._count, self._on).saveAsTable(
                table_name, "parquet", path=qualify_path(self._spark, folder)
            )

    def keys_in(self, folder: str, schema: StructType) -> BucketedKeys:
        """Return the keys stored in `folder`. Looking them up in the same layout needs no shuffle."""
        keys_df = (
            self._read([folder], schema).filter(F.col("_shard") == 0).select(*self._on)
        )
        file_names = map(
            posixpath.basename, glob_paths(self._spark, f"{folder}/*.parquet")
        )
        bucket_ids = {
            int(re.search(_BUCKET_IN_FILE_NAME, name)[1]) for name in file_names
        }
        return BucketedKeys(keys_df, sorted(bucket_ids), self._count)

    def find(
        self, folders: Sequence[str], schema: StructType, wanted: LookupKeys
    ) -> DataFrame:
        """Return the rows in `folders` whose key is in `wanted`.

        Only the lookup keys are shuffled, and files in all other buckets are pruned.
        """
        stored_df = self._read(folders, schema)
        matched_df = self._probe(stored_df, self._first_shards(wanted))
        if self._spread_by:
            first_shards = store(matched_df, shards=F.max("_shards"))
            matched_df = first_shards.rows
            if first_shards.figures["shards"]:
                hot_keys_df = (
                    matched_df.groupBy(*self._keys)
                    .agg(F.max("_shards").alias("_shards"))
                    .dropna()
                )
                remaining_shard_ids = F.explode(
                    F.sequence(F.lit(1), F.col("_shards") - 1)
                )
                remaining_shards = self._dealt(
                    hot_keys_df.withColumn("_shard", remaining_shard_ids)
                )
                matched_df = matched_df.unionByName(
                    self._probe(stored_df, remaining_shards)
                )
        return matched_df.select(*schema.names)

    def _sharded(self, rows: DataFrame) -> DataFrame:
        if not self._spread_by:
            return rows.withColumns(
                {"_shard": F.lit(0), "_shards": F.lit(None).cast("int")}
            )
        salt_hash = F.hash(*self._spread_by)
        num_shards = F.ceil(F.count("*") / ROWS_PER_SHARD).cast("int").alias("_shards")
        key_stats_df = rows.groupBy(*self._keys).agg(
            num_shards, F.min(salt_hash).alias("_first")
        )
        hot_keys_df = key_stats_df.filter(F.col("_shards") > 1)
        # The row with the lowest hash always maps to shard 0, so that shard is never empty.
        shard_id = F.coalesce(
            F.pmod(salt_hash.bitwiseXOR(F.col("_first")), "_shards"), F.lit(0)
        )
        return (
            lookup_join(rows, hot_keys_df, self._keys, "left")
            .withColumn("_shard", shard_id)
            .drop("_first")
        )

    def _first_shards(self, wanted: LookupKeys) -> BucketedKeys:
        if isinstance(wanted, BucketedKeys):
            if (wanted.rows.columns, wanted.bucket_count) == (self._on, self._count):
                return wanted
            wanted = wanted.rows
        return self._dealt(wanted.withColumn("_shard", F.lit(0)))

    def _dealt(self, wanted: DataFrame) -> BucketedKeys:
        bucket_id = F.pmod(F.hash(*self._on), F.lit(self._count))
        distinct_keys = store(
            wanted.select(*self._on).distinct(), buckets=F.collect_set(bucket_id)
        )
        keys_df = distinct_keys.rows.repartition(self._count, *self._on)
        return BucketedKeys(
            keys_df, list(distinct_keys.figures["buckets"]), self._count
        )

    def _probe(self, stored_df: DataFrame, keys: BucketedKeys) -> DataFrame:
        file_bucket_id = F.regexp_extract(
            "_metadata.file_name", _BUCKET_IN_FILE_NAME, 1
        ).cast("int")
        pruned_df = stored_df.filter(file_bucket_id.isin(keys.buckets))
        # A hash join on the few lookup keys in each bucket avoids sorting the stored rows.
        return pruned_df.join(keys.rows.hint("shuffle_hash"), self._on, "left_semi")

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        relative_paths = ",".join(
            posixpath.relpath(folder, self._path) for folder in folders
        )
        location = (
            f"{qualify_path(self._spark, self._path)}/{{{relative_paths}}}".replace(
                "'", r"\'"
            )
        )
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}, _shard int, _shards int) USING parquet "
                f"CLUSTERED BY ({', '.join(self._on)}) INTO {self._count} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        # Bucketing requires a Spark catalog table. It is external, so dropping it keeps the files.
        table_name = f"reelyard_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

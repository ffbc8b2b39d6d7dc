"""Directory utilities for any Spark-accessible file system. Published outputs are never deleted."""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI, including the file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Unlike a rename, this is atomic on every file system."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    fs, target_path = locate(spark, target)
    source_path = locate(spark, source)[1]
    fs.mkdirs(target_path.getParent())
    can_move = fs.exists(source_path) and not fs.exists(target_path)
    if not (can_move and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def publishing_together(
    spark: SparkSession, parent: str, names: Sequence[str]
) -> Iterator[str]:
    """Yield a staging directory, then move its `names` to `parent` when the block succeeds.

    If the block fails, existing outputs are unchanged. If a move fails, earlier moves are rolled
    back. Replaced outputs are backed up under `_replaced`, which Spark's readers ignore.
    """
    commit_id = uuid4().hex
    staging_dir = posixpath.join(parent, "_incoming", commit_id)
    backup_dir = posixpath.join(parent, "_replaced", commit_id)
    yield staging_dir
    with ExitStack() as rollback:
        for name in names:
            path = posixpath.join(parent, name)
            backup_moves = (
                [(path, f"{backup_dir}/{name}")] if exists(spark, path) else []
            )
            for source, target in [*backup_moves, (f"{staging_dir}/{name}", path)]:
                move(spark, source, target)
                rollback.callback(move, spark, target, source)
        rollback.pop_all()
    fs, hadoop_path = locate(spark, staging_dir)
    fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that does not exist yet, then publish it to `path` on success."""
    parent, name = posixpath.split(path.rstrip("/"))
    with publishing_together(spark, parent, [name]) as staging_dir:
        yield f"{staging_dir}/{name}"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish `df` as a Parquet table at `path` and return the stored table."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_dir:
        df.write.parquet(staging_dir, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)

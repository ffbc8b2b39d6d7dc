"""Identify a job's obsolete directories. Deleting them is left to the caller."""

import posixpath
from collections.abc import Iterator

from pyspark.sql import SparkSession

from reelyard.storage.folders import glob_paths
from reelyard.storage.tables import VERSIONS_MARKER, list_complete_batches


def find_superseded_folders(
    spark: SparkSession, folder: str, keep: int = 2
) -> list[str]:
    """List the deletable directories in `folder`, retaining the last `keep` versions of each table.

    This includes replaced outputs, older versions, and batches that have been compacted. An
    interrupted batch restarts from the previous version, so at least two must be retained.
    """
    if keep < 2:
        raise ValueError(f"keep must be at least 2, not {keep}")

    def find_expired_batches(
        table_path: str, versions_path: str, inclusive: bool
    ) -> Iterator[str]:
        retained = list_complete_batches(spark, versions_path)[-keep:]
        cutoff = retained[0] + inclusive if len(retained) == keep else 0
        return (
            f"{table_path}/batch={batch_id}"
            for batch_id in list_complete_batches(spark, table_path)
            if batch_id < cutoff
        )

    superseded = list(
        glob_paths(spark, f"{folder}/{{_replaced,*/_replaced,*/*/_replaced}}")
    )
    for versioned_path in map(
        posixpath.dirname, glob_paths(spark, f"{folder}/*/{VERSIONS_MARKER}")
    ):
        superseded += find_expired_batches(
            versioned_path, versioned_path, inclusive=False
        )
    for snapshots_path in glob_paths(spark, f"{folder}/*/snapshots"):
        superseded += find_expired_batches(
            snapshots_path, snapshots_path, inclusive=False
        )
        superseded += find_expired_batches(
            f"{posixpath.dirname(snapshots_path)}/changes",
            snapshots_path,
            inclusive=True,
        )
    for compacted_path in glob_paths(spark, f"{folder}/*/folded-*"):
        log_path, _, level = compacted_path.rpartition("/folded-")
        lower_level_path = (
            log_path if level == "1" else f"{log_path}/folded-{int(level) - 1}"
        )
        superseded += find_expired_batches(
            lower_level_path, compacted_path, inclusive=True
        )
    return sorted(superseded)

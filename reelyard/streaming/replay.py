"""Backfills a streaming job by replaying archived tables in arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName, as_column
from reelyard.operators.memberships import rows_fingerprint
from reelyard.storage.folders import exists, make_folder, move, publishing
from reelyard.streaming.base import StreamJob, read_text_stream, read_parquet_stream

DEFAULT_INSTALMENTS = 3

# Backfills use large batches because latency does not matter and each batch scans stored state.
BACKFILL_BATCH_BYTES = 4 * 2**40


class ChangedArchiveError(ValueError):
    """Raised when a replay is resumed with different input rows than it started with."""


@dataclass(frozen=True)
class Archive:
    """Rows to replay in ascending `arrival` order.

    Rows are written as Parquet. If `as_text` is set, their `line` column is written as text.
    """

    rows: DataFrame
    arrival: ColumnOrName
    as_text: bool = False

    def cut(self, path: str, instalments: int) -> None:
        """Write the rows to `instalment=N` partitions of similar size, unless already written."""
        spark = self.rows.sparkSession
        (fingerprint,) = self.rows.agg(rows_fingerprint(*self.rows.columns)).first()
        marker = f"_cut-{instalments}-{fingerprint}"
        if exists(spark, f"{path}/{marker}"):
            return
        if exists(spark, path):
            raise ChangedArchiveError(
                f"{path} was cut from other rows; replay these into a new folder, "
                "or deliver the new ones as files to the job's stream"
            )
        arrival = as_column(self.arrival)
        quantiles = [(index + 1) / instalments for index in range(instalments)]
        upper_bounds = self.rows.agg(
            F.percentile_approx(arrival, quantiles, 100)
        ).scalar()
        exceeds_bound = (
            (arrival > upper_bounds[index]).cast("int")
            for index in range(instalments - 1)
        )
        df = self.rows.withColumn(
            "instalment", F.coalesce(sum(exceeds_bound, F.lit(0)), F.lit(0))
        )
        with publishing(spark, path) as staging_dir:
            if self.as_text:
                partition_columns = ["instalment", "file_name"]
                lines = df.select(*partition_columns, "line").hint(
                    "rebalance", *partition_columns
                )
                lines.write.partitionBy(*partition_columns).text(staging_dir)
            else:
                df.write.partitionBy("instalment").parquet(staging_dir)
            make_folder(spark, f"{staging_dir}/{marker}")

    def stream(self, input_dir: str) -> DataFrame:
        spark = self.rows.sparkSession
        if self.as_text:
            return read_text_stream(spark, input_dir, BACKFILL_BATCH_BYTES)
        return read_parquet_stream(
            spark, input_dir, self.rows.schema, BACKFILL_BATCH_BYTES
        )


def replay(
    job: StreamJob, *archives: Archive, instalments: int = DEFAULT_INSTALMENTS
) -> DataFrame:
    """Replay the archives into the job's landing directories in instalments and return its result.

    The job stops after each instalment and resumes from its checkpoint for the next, like a
    scheduled run. Call this again to resume an interrupted replay. Raises `ChangedArchiveError` if
    the input rows have changed since the replay started.
    """
    spark = job.spark
    landing_dirs = [
        f"{job.folder}/landing/input-{index}" for index in range(len(archives))
    ]
    for archive, landing_dir in zip(archives, landing_dirs):
        make_folder(spark, landing_dir)
        archive.cut(f"{landing_dir}-waiting", instalments)
    streams = [
        archive.stream(landing_dir)
        for archive, landing_dir in zip(archives, landing_dirs)
    ]
    for instalment in range(instalments):
        for landing_dir in landing_dirs:
            pending_dir = f"{landing_dir}-waiting/instalment={instalment}"
            if exists(spark, pending_dir):
                move(spark, pending_dir, f"{landing_dir}/instalment-{instalment}")
        job.catch_up(*streams)
    return job.result()

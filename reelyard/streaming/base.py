"""File stream readers and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from reelyard.session import default_settings, local_settings
from reelyard.storage.scratch import scratch_scope

# Maximum input size per micro-batch, which also bounds the work repeated after a restart.
MAX_BATCH_BYTES = 8 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream rows from Parquet files under `input_dir`, including its subdirectories."""
    return _create_stream_reader(spark, batch_bytes).schema(schema).parquet(input_dir)


def read_text_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from text files under `input_dir`. `line_id` is always null."""
    text_df = _create_stream_reader(spark, batch_bytes).text(input_dir)
    return text_df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one directory.

    After a restart, Spark passes the uncommitted batch to `process` again with the same batch ID.
    Jobs compute each batch only from that input and the state stored for earlier batch IDs, so
    retries are idempotent and no row is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir
        self._is_set_up = False

    def set_up(self) -> None:
        """Initialize static tables. Called once, before the job first starts."""

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the job's input streams into a single stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        `every` is a trigger interval such as "1 minute". Without it, the query processes all
        available input and then stops.
        """
        if not self._is_set_up:
            self.set_up()
            self._is_set_up = True
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._process_and_tidy)
        )
        with default_settings(self.spark, local_settings(self.spark)):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, batch_id)


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # Raise maxFileAge: by default, Spark ignores files over a week older than the newest file.
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )

"""Pack documents into fixed-length training sequences with minimal splitting.

Only documents longer than a sequence are split. The chunks are distributed evenly across
independent streams, one per partition, and each stream is packed online by bounded-space best fit,
as in "Bounded Space On-Line Bin Packing: Best Is Better than First" (Csirik and Johnson, 2001).
A task tracks only the free space of its open sequences, regardless of how many chunks it processes.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.llm.text import configure_arrow_batch_size
from reelyard.llm.tokens import ID_BYTES, Vocabulary

_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing `capacity`-token sequences, with at most `open_sequences` open per stream.

    Each group of `lookahead` chunks is placed longest first, so that short chunks fill the gaps.
    With a lookahead of 1, chunks are placed in arrival order.
    """

    capacity: int = 2048
    open_sequences: int = 1024
    lookahead: int = 1024
    bytes_per_stream: int = 64 << 20

    def streams(self, documents: DataFrame) -> int:
        """Return the number of streams needed, adding one byte per document for its end token."""
        (total_bytes,) = documents.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
        ).first()
        return math.ceil((total_bytes or 1) / self.bytes_per_stream)


class OpenSequences:
    """Tracks sequences that still accept chunks. Bit r of a bitset is set if one has r tokens free."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._limit = max_open
        self._rooms = 0
        self._with_room = defaultdict(deque)
        self._open = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset in it.

        Picks the fullest open sequence with enough space, breaking ties in FIFO order. If none fits,
        a new one is opened, and the fullest is closed if that would exceed the limit.
        """
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            sequence = self._take(free_space)
        else:
            free_space = self._capacity
            sequence = self._started
            self._started += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._rooms))
            self._with_room[free_space - length].append(sequence)
            self._rooms |= 1 << free_space - length
            self._open += 1
        return sequence, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        sequence = self._with_room[free_space].popleft()
        if not self._with_room[free_space]:
            self._rooms ^= 1 << free_space
        self._open -= 1
        return sequence


def split_into_chunks(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each row and split it into chunks of `capacity` tokens; the last may be shorter.

    Every row yields at least one chunk. The output has `doc_id`, the zero-based chunk index `piece`,
    the token offset `start`, `length`, and `ids` in the binary format of `Vocabulary.encode`.
    """
    n_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    starts = F.posexplode(F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity))).alias(
        "piece", "start"
    )
    return (
        documents.select("doc_id", vocabulary.encode("text").alias("ids"))
        .select("doc_id", "ids", starts)
        .select(
            "doc_id",
            "piece",
            "start",
            F.least(n_tokens - F.col("start"), F.lit(capacity)).alias("length"),
            F.substring(
                "ids", F.col("start") * ID_BYTES + 1, capacity * ID_BYTES
            ).alias("ids"),
        )
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, n_streams: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset`. Chunks in a sequence are contiguous from 0.

    Requires `doc_id`, `piece` and a `length` between 1 and the capacity; other columns are passed
    through. Round-robin partitioning avoids skew from duplicate rows, and each partition is sorted
    by hash so that a retried task produces the same assignment.
    """
    configure_arrow_batch_size(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(config.capacity, config.open_sequences)
        base_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in batches:
            lengths = batch["length"].to_numpy()
            order = np.lexsort([-lengths, np.arange(len(lengths)) // config.lookahead])
            assignments = [
                sequences.place(length) for length in lengths[order].tolist()
            ]
            local_ids, offsets = (
                np.array(assignments, np.int64).reshape(-1, 2)[np.argsort(order)].T
            )
            assigned_batch = batch.append_column(
                "sequence_id", pa.array(base_id + local_ids)
            )
            yield assigned_batch.append_column("offset", pa.array(offsets))

    sort_keys = [
        F.xxhash64("doc_id", "piece"),
        "doc_id",
        "piece",
        F.xxhash64(*chunks.columns),
    ]
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        chunks.repartition(n_streams)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, schema)
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Chunk documents and assign the chunks to sequences, keeping duplicate rows and null IDs."""
    chunks = split_into_chunks(documents, vocabulary, config.capacity)
    return assign_chunks_to_sequences(chunks, config.streams(documents), config)


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1

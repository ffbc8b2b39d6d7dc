"""Credits as a block-partitioned sparse person-title matrix, for repeated multiplication.

People and titles are each hash partitioned into blocks. The credits between one person block and
one title block form a tile. The order of each tile's people is fixed up front, so the two blocks
can then exchange plain numeric arrays without ids, and the credits are never shuffled again.

UDFs are defined as nested functions so that executors do not need this library installed.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelyard.operators.aggregates import count_by
from reelyard.storage.scratch import materialize, store

CREDITS_PER_BLOCK = 3_000_000

# Smaller blocks are not worth the overhead, even if cores are idle.
MIN_CREDITS_PER_BLOCK = 100_000


class CreditBlocks(NamedTuple):
    """Distinct credits as a `count` x `count` block matrix. Binary columns are packed int32 arrays.

    `people` has one row per person `block`, with the ids (`nconst`) and their `credits` counts.
    `routes` also has one row per person block, listing for each title block (`peer`) the indices
    (`slots`) of the people in that tile. `tiles` has one row per title `block` and person block
    (`peer`), with each credit's tile-local `person` index and block-local `title` index.

    The first `shared_titles` title indices are common to all blocks. They refer to skewed titles
    with too many credits for a single block.
    """

    count: int
    shared_titles: int
    people: DataFrame
    routes: DataFrame
    tiles: DataFrame


def arrow_layout(schema: str) -> pa.Schema:
    """Convert a DDL schema string to the Arrow schema used for UDF output."""
    return to_arrow_schema(StructType.fromDDL(schema))


def repartition_by_block(rows: DataFrame, count: int) -> DataFrame:
    """Repartition so that each `block` has its own partition."""
    return rows.repartitionById(count, "block")


@contextmanager
def credit_blocks(credits: DataFrame) -> Iterator[CreditBlocks]:
    """Partition (`nconst`, `tconst`) rows, which may contain duplicates, into blocks.

    `routes` and `tiles` are cached until the context exits, and are recomputed from materialized
    rows if an executor is lost. `people` remains readable after the context exits.
    """
    credits = credits.select("nconst", "tconst").dropna()
    num_credits = credits.count()
    num_cores = credits.sparkSession.sparkContext.defaultParallelism
    count = max(
        math.ceil(num_credits / CREDITS_PER_BLOCK),
        min(num_cores, num_credits // MIN_CREDITS_PER_BLOCK),
        1,
    )
    assigned, num_shared_titles = _assign_blocks(credits, count)
    tile_table = store(_build_tiles(assigned, count, num_shared_titles))
    tile_people = tile_table.rows.select("peer", "block", "nconst", "credits")
    people = materialize(
        _index_people(tile_people.toDF("block", "peer", "nconst", "credits"), count)
    )
    routes, tiles = (
        repartition_by_block(df, count).sortWithinPartitions("block").cache()
        for df in (
            people.select("block", "routes"),
            tile_table.rows.drop("nconst", "credits"),
        )
    )
    try:
        # The planner only knows a cached table's partitioning once the cache is populated.
        routes.count()
        tiles.count()
        yield CreditBlocks(
            count, num_shared_titles, people.drop("routes"), routes, tiles
        )
    finally:
        routes.unpersist()
        tiles.unpersist()
        tile_table.discard()


def _assign_blocks(credits: DataFrame, count: int) -> tuple[DataFrame, int]:
    """Return the credits with `block`, `peer` and `shared` added, and the shared title count."""

    def hash_to_block(col_name: str) -> Column:
        return F.pmod(F.xxhash64(col_name), F.lit(count)).cast("int")

    # Safe to collect: there are fewer than four skewed titles per block.
    skewed_titles = count_by(credits, ["tconst"], "size").where(
        F.col("size") > CREDITS_PER_BLOCK / 4
    )
    skewed_ids = [row.tconst for row in skewed_titles.collect()]
    shared_index = F.lit(0)
    if skewed_ids:
        is_skewed = F.col("tconst").isin(skewed_ids)
        credits = credits.where(~is_skewed).union(credits.where(is_skewed).distinct())
        shared_index = F.when(
            is_skewed, F.array_position(F.lit(skewed_ids), F.col("tconst"))
        ).otherwise(0)
    block = F.when(shared_index > 0, hash_to_block("nconst")).otherwise(
        hash_to_block("tconst")
    )
    block_cols = {
        "block": block,
        "peer": hash_to_block("nconst"),
        "shared": shared_index.cast("int"),
    }
    return credits.withColumns(block_cols), len(skewed_ids)


def _build_tiles(credits: DataFrame, count: int, num_shared_titles: int) -> DataFrame:
    def split_into_tiles(key, rows):
        shared_idx = rows["shared"].to_numpy()
        peers = rows["peer"].to_numpy()
        local_idx = (
            rows["tconst"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        title_idx = np.where(
            shared_idx > 0, shared_idx - 1, local_idx + num_shared_titles
        ).astype(np.int64)
        person_ids = rows["nconst"].combine_chunks()
        peer_order = np.argsort(peers)
        tiles = []
        for row_idx in np.split(
            peer_order, np.flatnonzero(np.diff(peers[peer_order])) + 1
        ):
            people = person_ids.take(row_idx).dictionary_encode()
            pairs = np.sort(title_idx[row_idx] << 32 | people.indices.to_numpy())
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            person_idx = (pairs & 0xFFFFFFFF).astype(np.int32)
            tiles.append(
                {
                    "block": key[0].as_py(),
                    "peer": int(peers[row_idx[0]]),
                    "nconst": people.dictionary.to_pylist(),
                    "credits": np.bincount(person_idx).astype(np.int32).tobytes(),
                    "person": person_idx.tobytes(),
                    "title": (pairs >> 32).astype(np.int32).tobytes(),
                }
            )
        return pa.Table.from_pylist(tiles, arrow_schema)

    binary_fields = "credits binary, person binary, title binary"
    schema = f"block int, peer int, nconst array<string>, {binary_fields}"
    arrow_schema = arrow_layout(schema)
    return (
        repartition_by_block(credits, count)
        .groupBy("block")
        .applyInArrow(split_into_tiles, schema)
    )


def _index_people(tiles: DataFrame, count: int) -> DataFrame:
    def index_block(key, rows):
        id_lists = rows["nconst"].combine_chunks()
        people = id_lists.flatten().dictionary_encode()
        slots = people.indices.to_numpy()
        credit_counts = np.frombuffer(b"".join(rows["credits"].to_pylist()), np.int32)
        slots_per_tile = np.split(
            slots, np.cumsum(id_lists.value_lengths().to_numpy())[:-1]
        )
        block = {
            "block": key[0].as_py(),
            "nconst": people.dictionary.to_pylist(),
            "credits": np.bincount(slots, credit_counts).astype(np.int32).tobytes(),
            "routes": [
                (peer, tile_slots.tobytes())
                for peer, tile_slots in zip(rows["peer"].to_pylist(), slots_per_tile)
            ],
        }
        return pa.Table.from_pylist([block], arrow_schema)

    routes_type = "array<struct<peer: int, slots: binary>>"
    schema = f"block int, nconst array<string>, credits binary, routes {routes_type}"
    arrow_schema = arrow_layout(schema)
    return (
        repartition_by_block(tiles, count)
        .groupBy("block")
        .applyInArrow(index_block, schema)
    )

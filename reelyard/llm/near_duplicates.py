"""Group near-duplicates with an inverted-index join on their MinHash signature coordinates.

1. Exact duplicates are collapsed, and each distinct text is added to one posting list for each
   (coordinate, value) of its signature.
2. Near-duplicates collide in at least T lists. With each text's lists sorted shortest first, they
   must therefore share a list outside the T - 1 longest. Only this prefix is joined (prefix
   filtering), which skips the long lists that boilerplate produces. Texts that share fewer than T
   lists are pruned here.
3. Texts that share a prefix list are co-located in tiles of bounded size. Each tile counts all
   collisions, verifies the pairs with at least T against their full shingle sets, and emits only a
   spanning forest.
4. The first pass tiles each neighbourhood independently. It resolves small groups and connects a
   group of duplicates of any size in linear time. The second pass compares all texts that share a
   prefix list and are not yet connected, so that no edge is missed.

The cost is superlinear only for texts that resemble very many others without being linked to them,
since each such candidate pair must be checked and rejected. That work is spread evenly over tiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.llm.components import connected_components
from reelyard.llm.minhash import SimilarityConfig
from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join
from reelyard.session import default_settings
from reelyard.storage.scratch import materialize, scratch_scope, store

# A tile holds at most two blocks. A text's weight is its shingle count, with a minimum of
# 1/BLOCK_TEXTS of a block.
BLOCK_SHINGLES = 1 << 19
BLOCK_TEXTS = 768

# Every step is materialized, so its shuffle files can be deleted without waiting for GC.
_FREE_SHUFFLES_EARLY = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest ID in the row's connected component of near-duplicates, and
    `kept` is true if that is the row's own ID. A text that is null or has no words matches nothing.
    Rows are grouped by text alone: duplicate rows get the same result, and `component_id` is null
    only if the group has no non-null ID. `block_shingles` bounds the memory used per task.
    """
    groups = _cluster_distinct_texts(documents, similarity, block_shingles)
    rows = lookup_join(
        documents.select("doc_id", _text_digest()), groups, "digest", "left"
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return rows.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Deduplicate to one row per group, keeping the smallest ID. Rows without words are all kept."""
    groups = _cluster_distinct_texts(documents, similarity, block_shingles)
    rows = documents.filter(_has_words()).select(
        _text_digest(), F.struct("*").alias("row")
    )
    first_row = F.min_by("row", F.struct(F.isnull("row.doc_id"), "row.doc_id")).alias(
        "row"
    )
    # Both sides have one row per digest, so the join needs no shuffle beyond that of the groupBy.
    duplicates = groups.filter(~F.col("leads")).select("digest")
    deduplicated = (
        rows.groupBy("digest").agg(first_row).join(duplicates, "digest", "left_anti")
    )
    return deduplicated.select("row.*").union(documents.filter(~_has_words()))


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _cluster_distinct_texts(
    documents: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return `digest`, `n_shingles`, `component_id` and `leads` for each distinct text.

    `leads` is true for the representative text of each group.
    """
    non_blank = documents.filter(_has_words()).select("doc_id", "text")
    with default_settings(
        documents.sparkSession, _FREE_SHUFFLES_EARLY
    ), scratch_scope() as keep:
        sketches = _sketch_distinct_texts(non_blank, similarity)
        members = _find_candidate_nodes(non_blank, sketches, similarity, block_shingles)
        tiles = _assign_neighbourhood_tiles(members, block_shingles)
        groups = connected_components(_link(tiles, members, similarity))
        tiles = _assign_remaining_tiles(members, tiles, groups, block_shingles)
        groups = connected_components(
            _link(tiles, members, similarity).union(groups.toDF("a", "b"))
        )

        grouped = _with_group(sketches.drop("signature"), groups)
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
            "first"
        )
        components = lookup_join(
            grouped, grouped.groupBy("group").agg(representative), "group"
        ).select(
            "digest",
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first.digest") == F.col("digest")).alias("leads"),
        )
        return keep(store(components))


def _sketch_distinct_texts(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a unique `node` ID, digest, smallest `doc_id` and sketch for each distinct text."""
    return materialize(
        documents.select(
            "doc_id", _text_digest(), similarity.sketch("text").alias("sketch")
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "doc_id",
            "sketch.*",
        )
    )


def _find_candidate_nodes(
    documents: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the nodes that share enough posting lists to have a near-duplicate.

    Each `node` comes with its `lists`, `prefix`, `weight` and `text`.
    """
    coordinates = sketches.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.select(
        "node", F.xxhash64("coordinate", "value").alias("list")
    )
    shared_lists = count_by(postings, ["list"], "length").filter(F.col("length") > 1)
    shortest_first = F.sort_array(F.collect_list(F.struct("length", "list")))["list"]
    node_lists = (
        lookup_join(postings, shared_lists, "list")
        .groupBy("node")
        .agg(shortest_first.alias("lists"))
    )
    prefix_length = F.size("lists") - similarity.min_collisions + 1
    candidates = store(
        node_lists.filter(prefix_length > 0).join(
            sketches.select("node", "digest", "n_shingles"), "node"
        )
    )
    distinct_texts = documents.select(_text_digest(), "text").dropDuplicates(["digest"])
    members = materialize(
        distinct_texts.join(candidates.rows, "digest").select(
            "node",
            "lists",
            F.slice("lists", 1, prefix_length).alias("prefix"),
            F.greatest("n_shingles", F.lit(block_shingles // BLOCK_TEXTS)).alias(
                "weight"
            ),
            "text",
        )
    )
    candidates.discard()
    return members


def _assign_neighbourhood_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each `node` a `tile` and an `anchor` under each of two hash seeds (`draw`).

    Each seed orders the nodes pseudo-randomly, and a node's anchor is the first node that shares a
    prefix list with it. Nodes with the same anchor share a tile, or are hash-partitioned across
    several if they do not fit. The second seed partitions them differently, which connects the
    tiles of the first.
    """
    postings = members.select("node", "weight", F.explode("prefix").alias("list"))
    seeds = ["first", "second"]
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("length"),
        *(F.min(F.xxhash64(F.lit(seed), "node")).alias(seed) for seed in seeds),
    )
    anchors = materialize(
        lookup_join(postings, list_stats.filter(F.col("length") > 1), "list")
        .groupBy("node", "weight")
        .agg(*(F.min(seed).alias(seed) for seed in seeds))
        .unpivot(["node", "weight"], seeds, "draw", "anchor")
    )
    blocks = _assign_blocks(anchors, ["draw", "anchor"], block_shingles)
    return materialize(blocks.withColumnRenamed("block", "tile"))


def _assign_remaining_tiles(
    members: DataFrame, tiles: DataFrame, groups: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign a common `tile` to any two nodes that share a prefix list and may still need comparing.

    A large group gets dedicated blocks, which need not be compared with each other. Other nodes are
    blocked by the smallest anchor in their unresolved lists (those spanning several tiles and
    groups), which packs each neighbourhood into a few full blocks.
    """
    assignments = _with_group(tiles.filter(F.col("draw") == "first"), groups)
    nodes = materialize(assignments.join(members.select("node", "prefix"), "node"))
    postings = nodes.select(F.explode("prefix").alias("list"), *assignments.columns)
    is_unresolved = (F.min("tile") != F.max("tile")) & (
        F.min("group") != F.max("group")
    )
    list_stats = postings.groupBy("list").agg(
        is_unresolved.alias("is_open"), F.min("anchor").alias("anchor")
    )
    postings = materialize(
        lookup_join(postings.drop("anchor"), list_stats.filter("is_open"), "list")
    )

    nodes = postings.groupBy("node", "weight", "group").agg(
        F.min("anchor").alias("anchor")
    )
    is_large = F.sum("weight") * 4 > block_shingles
    owners = nodes.groupBy("group").agg(F.when(is_large, F.col("group")).alias("owner"))
    keyed_nodes = lookup_join(nodes, owners, "group").withColumn(
        "home", F.coalesce("owner", "anchor")
    )
    blocks = _assign_blocks(keyed_nodes, ["home"], block_shingles).select(
        "node", "block", "owner"
    )
    return _assign_cross_block_tiles(
        materialize(postings.select("list", "node").join(blocks, "node"))
    )


def _assign_cross_block_tiles(postings: DataFrame) -> DataFrame:
    """Assign each `node` one `tile` per block in its lists, skipping blocks its own group owns.

    Most long lists of related texts span the same set of blocks, so each set is fingerprinted
    (`reach`) and expanded only once.
    """
    list_blocks = postings.select("list", "block", "owner").distinct()
    fingerprints = list_blocks.groupBy("list").agg(F.bit_xor("block").alias("reach"))
    node_block_sets = materialize(
        lookup_join(postings, fingerprints, "list").drop("list").distinct()
    )
    other_blocks = node_block_sets.select(
        "reach", F.struct("block", "owner").alias("other")
    ).distinct()
    same_group = F.coalesce(F.col("owner") == F.col("other.owner"), F.lit(False))
    tile = F.xxhash64(
        F.least("block", "other.block"), F.greatest("block", "other.block")
    )
    return (
        lookup_join(node_block_sets, other_blocks, "reach")
        .filter(~same_group)
        .select("node", tile.alias("tile"))
    )


def _assign_blocks(
    nodes: DataFrame, keys: Sequence[str], block_shingles: int
) -> DataFrame:
    """Add a `block`, hash-partitioning nodes with equal `keys` into as few blocks as weight allows.

    Block IDs derive from a fingerprint of the node set, so identical small sets share one block.
    """
    key_stats = nodes.groupBy(*keys).agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
        F.bit_xor(F.xxhash64("node")).alias("name"),
    )
    block = F.xxhash64("name", F.pmod(F.xxhash64("node", *keys), "blocks"))
    return lookup_join(nodes, key_stats, keys).select(
        *nodes.columns, block.alias("block")
    )


def _link(
    tiles: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    assignments = tiles.select("tile", "node").distinct()
    by_tile = lookup_join(
        assignments, members.select("node", "lists", "text"), "node"
    ).groupBy("tile")
    return by_tile.applyInArrow(
        lambda tile: similarity.link_tile(tile), "a long, b long"
    )


def _with_group(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return nodes.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )

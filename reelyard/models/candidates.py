"""Finds each director's top-ranked writers, excluding past collaborators.

Writers are ranked within pools, and each director searches one or two pools in preference order.
The result is exact, without joining directors to all writers or to all their collaborators.

Directors who share a pool and the same set of large titles form a group. The pool's open pages,
those with a writer not credited on these titles, are found once per group, and the group's
directors search only those pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.scores import score_desc
from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import (
    anti_join,
    materialize_and_maybe_broadcast,
    lookup_join,
    semi_join,
)
from reelyard.operators.memberships import set_fingerprint
from reelyard.operators.numbering import add_row_numbers
from reelyard.operators.ranking import collect_ranked, top_k_per_group
from reelyard.operators.unions import union_all
from reelyard.plans.credits import split_by_role
from reelyard.storage.scratch import materialize, store

# A pool's ranking is paginated so that one bigint bitmask can mark a page's known writers
# (past collaborators). A title is large if it has enough writers to fill a page.
PAGE_SIZE = 64
ALL_KNOWN_MASK = -1

# Each retry of a search multiplies the number of pages scanned by this factor.
WIDTH_FACTOR = 15

DIRECTOR_GROUP_KEYS = ["crowds", "pool"]


def top_k_candidates(
    directors: DataFrame, writers: DataFrame, credits: DataFrame, k: int
) -> DataFrame:
    """Return `director_id`, `rank` and `writer_id` for each director's top `k` candidates.

    `directors` has `director_id`, `pool` and `preference`, lowest first. `writers` has
    `writer_id`, `pool` and `merit`, highest first. A candidate is neither the director nor a
    writer of a title that they directed according to `credits`.

    Initially only the first open page of each pool is scanned. For the few directors who have
    worked with too many of those writers, the search is retried on more pages until resolved.
    """
    director_credits, writer_credits = split_by_role(credits)
    pools = WriterPools(writers)
    large_titles = count_by(writer_credits, ["tconst"], "writers").filter(
        F.col("writers") >= PAGE_SIZE
    )
    large_titles = materialize_and_maybe_broadcast(large_titles.select("tconst"))
    large_title_credits = materialize(
        lookup_join(credits, large_titles, "tconst", "left_semi")
    )
    large_title_directors, large_title_writers = split_by_role(large_title_credits)
    fingerprints = large_title_directors.groupBy("director_id").agg(
        set_fingerprint("tconst").alias("crowds")
    )
    group_titles = (
        lookup_join(large_title_directors, fingerprints, "director_id")
        .select("crowds", "tconst")
        .distinct()
    )
    small_titles = lookup_join(director_credits, large_titles, "tconst", "left_anti")
    directors = materialize(
        lookup_join(directors, fingerprints, "director_id", "left").fillna(
            {"crowds": ""}
        )
    )

    is_unresolved = F.exists("chosen", F.isnull)
    resolved, width = [], 1
    while True:
        groups = materialize(directors.select(*DIRECTOR_GROUP_KEYS).distinct())
        open_pages = pools.open_pages(groups, group_titles, large_title_writers, width)
        pages = materialize(lookup_join(directors, open_pages, DIRECTOR_GROUP_KEYS))
        page_writers = materialize_and_maybe_broadcast(pools.writers_on(open_pages))
        marked_pages = _mark_known_writers(
            pages,
            small_titles,
            lookup_join(writer_credits, page_writers, "writer_id"),
            "director_id",
        )
        writer_lists = collect_ranked(
            page_writers, ["pool", "page"], ["writer_id"], "listed"
        )
        pages_with_writers = lookup_join(marked_pages, writer_lists, ["pool", "page"])
        selections = store(
            _select_candidates(pages_with_writers, k), unsure=F.count_if(is_unresolved)
        )
        resolved.append(selections.rows.filter(~is_unresolved))
        if not selections.figures["unsure"]:
            break
        unresolved = materialize_and_maybe_broadcast(
            selections.rows.filter(is_unresolved).select("director_id")
        )
        directors = materialize(
            lookup_join(directors, unresolved, "director_id", "left_semi")
        )
        small_titles = materialize(
            lookup_join(small_titles, unresolved, "director_id", "left_semi")
        )
        remaining_title_ids = materialize_and_maybe_broadcast(
            small_titles.select("tconst").distinct()
        )
        writer_credits = lookup_join(
            writer_credits, remaining_title_ids, "tconst", "left_semi"
        )
        width *= WIDTH_FACTOR
    candidates = union_all(resolved).select(
        "*", F.posexplode("chosen").alias("place", "writer_id")
    )
    return candidates.select(
        "director_id", (F.col("place") + 1).alias("rank"), "writer_id"
    )


class WriterPools:
    """Each pool's writers, ranked by descending merit and split into pages numbered from 0."""

    def __init__(self, writers: DataFrame):
        numbered = add_row_numbers(
            writers, ["pool", score_desc("merit"), "writer_id"], "number"
        )
        pool_ranges = materialize(
            numbered.groupBy("pool").agg(
                F.min("number").alias("first"), F.count("*").alias("size")
            )
        )
        rank = F.col("number") - F.col("first")
        page = F.floor(rank / PAGE_SIZE).alias("page")
        self._ranked = materialize(
            lookup_join(numbered, pool_ranges, "pool").select(
                "pool", page, rank.alias("rank"), "writer_id"
            )
        )
        self._lengths = pool_ranges.select(
            "pool", F.ceil(F.col("size") / PAGE_SIZE).alias("pages")
        )

    def open_pages(
        self,
        groups: DataFrame,
        titles: DataFrame,
        writer_credits: DataFrame,
        width: int,
    ) -> DataFrame:
        """Return each group's first `width` pages with a writer not `known` from its `titles`.

        `writer_credits` has those titles' writers. `more` flags the last page if more follow it.
        """
        groups = lookup_join(groups, self._lengths, "pool")
        is_open = F.col("known") != ALL_KNOWN_MASK
        page = F.col("page")
        resolved, depth = [], width
        while True:
            page_numbers = F.explode(
                F.sequence(F.lit(0), F.least("pages", F.lit(depth)) - 1)
            )
            unmarked_pages = groups.withColumns(
                {"page": page_numbers, "known": F.lit(0)}
            )
            # The last page within the depth is a sentinel for the rest of a longer pool.
            is_truncated = (page == depth - 1) & (F.col("pages") > depth)
            ranked_credits = lookup_join(
                writer_credits, self.writers_on(unmarked_pages), "writer_id"
            )
            pages = _mark_known_writers(
                unmarked_pages, titles, ranked_credits, "crowds"
            ).filter(is_open | is_truncated)
            needs_retry = is_truncated & ~(is_open & (F.col("rank") == width))
            first_pages = store(
                top_k_per_group(pages, DIRECTOR_GROUP_KEYS, [page], width),
                short=F.count_if(needs_retry),
            )
            groups = first_pages.rows.filter(needs_retry).select(
                *DIRECTOR_GROUP_KEYS, "pages"
            )
            resolved.append(anti_join(first_pages.rows, groups, DIRECTOR_GROUP_KEYS))
            if not first_pages.figures["short"]:
                break
            depth *= WIDTH_FACTOR
        has_more = ((F.col("rank") == width) & (page + 1 < F.col("pages"))).alias(
            "more"
        )
        return materialize(
            union_all(resolved).select(*DIRECTOR_GROUP_KEYS, page, "known", has_more)
        )

    def writers_on(self, pages: DataFrame) -> DataFrame:
        """Return the `writer_id` and `rank` of every writer on each of the distinct `pages`."""
        return semi_join(self._ranked, pages, ["pool", "page"])


def _mark_known_writers(
    pages: DataFrame, titles: DataFrame, ranked_credits: DataFrame, owner_key: str
) -> DataFrame:
    """Set the `known` bits in `pages` for the writers of the `titles` with the same `owner_key`.

    `ranked_credits` has the `pool`, `page` and `rank` of each writer of a `tconst`.
    """
    offset = (F.col("rank") % PAGE_SIZE).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
    title_masks = ranked_credits.groupBy("tconst", "pool", "page").agg(
        F.bit_or(bit).alias("met")
    )
    title_pools = lookup_join(
        titles, pages.select(owner_key, "pool").distinct(), owner_key
    )
    owner_masks = (
        lookup_join(title_pools, title_masks, ["tconst", "pool"])
        .groupBy(owner_key, "pool", "page")
        .agg(F.bit_or("met").alias("met"))
    )
    known_mask = F.col("known").bitwiseOR(F.coalesce("met", F.lit(0)))
    joined = pages.join(owner_masks, [owner_key, "pool", "page"], "left")
    return joined.withColumn("known", known_mask).drop("met")


def _select_candidates(pages: DataFrame, k: int) -> DataFrame:
    """Return each director's top `k` candidates in `chosen`; a null entry marks unscanned pages."""

    def is_candidate(writer_id: Column, offset: Column) -> Column:
        return (F.bit_get("known", offset) == 0) & (writer_id != F.col("director_id"))

    eligible = F.filter("listed.writer_id", is_candidate)
    with_sentinel = F.when(
        F.col("more"), F.array_append(eligible, F.lit(None))
    ).otherwise(eligible)
    page_candidates = pages.withColumn("writers", F.slice(with_sentinel, 1, k)).drop(
        "listed"
    )
    # Even with one writer per page, 2 * k pages from two pools contain k distinct writers.
    order_by = [F.size("writers") == 0, "preference", "page"]
    top_pages = top_k_per_group(page_candidates, ["director_id"], order_by, 2 * k)
    top_writers = F.slice(F.array_distinct(F.flatten("offers.writers")), 1, k)
    collected = collect_ranked(top_pages, ["director_id"], ["writers"], "offers")
    return collected.select("director_id", top_writers.alias("chosen"))

"""Deduplicates a catalogue to one record per id and removes dangling references.

Removed rows are written to `quarantine/<table>` and removed list items to `quarantine/items`, so
no data is lost. Each has a `reason` and the number of `copies` that were removed:

- `repeat`: an exact duplicate of a row or item that was already counted.
- `conflict`: another row with the same id was preferred.
- `pooled`: this crew row's lists were merged with those of the title's other rows.
- `unknown_title`, `unknown_person`: the referenced id has no record.

Rows are selected with aggregates, so partial aggregation before the shuffle keeps skewed ids
cheap. The same pass flags flawed ids: those with multiple rows, duplicate list items or a missing
title. Only flagged ids are processed further to build the quarantine.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.lists import or_empty
from reelyard.operators.aggregates import count_by, sum_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.unions import union_all
from reelyard.plans.credits import ROLE_LISTS, fill_null_role_lists
from reelyard.session import run_concurrently
from reelyard.sources.catalog import Catalog
from reelyard.sources.schemas import (
    CREW,
    LAYOUTS,
    LIST,
    PEOPLE,
    RATINGS,
    TITLES,
    TableLayout,
)
from reelyard.storage.folders import publishing_together
from reelyard.storage.scratch import materialize, scratch_scope

ITEM_COLUMNS = ("source", "record_id", "list", "item")


class CleaningResult(NamedTuple):
    """A table's cleaned `records`, and the rows and list items that were removed from it."""

    records: DataFrame
    removed_rows: DataFrame
    removed_items: list[DataFrame]


def write_clean_catalog(
    titles: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    people: DataFrame,
    output_dir: str,
) -> Catalog:
    """Publish the four cleaned tables in their original schemas, together with their quarantine.

    Titles and people keep the row with the fewest nulls, with ties going to the smallest values in
    column order. Ratings keep the row with the most votes, then the highest rating. A title's crew
    rows are merged into sorted lists; other lists keep the first occurrence of each item. Ids are
    not normalised. Cleaning is idempotent, and row order and exact duplicates do not affect the
    cleaned tables.
    """
    spark = titles.sparkSession
    with scratch_scope():
        results = {TITLES: _deduplicate_by_id(titles, TITLES, _null_count(TITLES))}
        title_ids = results[TITLES].records.select("tconst")
        results[PEOPLE] = _clean_people(people, title_ids)
        results[RATINGS] = _clean_ratings(ratings, title_ids)
        results[CREW] = _clean_crew(
            crew, title_ids, results[PEOPLE].records.select("nconst")
        )

        removed_items = (
            items for result in results.values() for items in result.removed_items
        )
        outputs = {"quarantine/items": union_all(removed_items)}
        for layout, result in results.items():
            outputs[f"{layout.name}.parquet"] = result.records.select(layout.columns)
            outputs[f"quarantine/{layout.name}"] = result.removed_rows
        with publishing_together(spark, output_dir, list(outputs)) as staging_dir:
            staged_outputs = {
                f"{staging_dir}/{name}": df for name, df in outputs.items()
            }
            run_concurrently(
                spark,
                lambda path: staged_outputs[path].write.parquet(path),
                staged_outputs,
            )
    return Catalog(spark, output_dir)


def union_catalog_records(catalog: Catalog) -> DataFrame:
    """Union all tables with `source` and `record_id` columns, padding missing columns with null."""
    tagged_tables = (
        df.withColumnRenamed(layout.key, "record_id").select(
            F.lit(layout.name).alias("source"), "*"
        )
        for layout, df in catalog.all_records().items()
    )
    return union_all(tagged_tables, pad=True)


def _clean_people(people: DataFrame, title_ids: DataFrame) -> CleaningResult:
    records, removed_rows, duplicate_items = _deduplicate_by_id(
        people, PEOPLE, _null_count(PEOPLE)
    )
    known_for = _items(records, PEOPLE, ["known_for_titles"])
    dangling = materialize(
        lookup_join(known_for, title_ids.toDF("item"), "item", "left_anti")
    )
    dangling_by_person = (
        dangling.groupBy("record_id")
        .agg(F.collect_list("item"))
        .toDF("nconst", "unknown")
    )
    valid_titles = F.array_except("known_for_titles", or_empty("unknown"))
    records = records.join(dangling_by_person, "nconst", "left").withColumn(
        "known_for_titles", valid_titles
    )
    return CleaningResult(
        records,
        removed_rows,
        [*duplicate_items, _with_removal_reason(dangling, "unknown_title")],
    )


def _clean_ratings(ratings: DataFrame, title_ids: DataFrame) -> CleaningResult:
    order_by = -F.col("num_votes").cast("long"), -F.col("average_rating")
    return _deduplicate_by_id(ratings, RATINGS, *order_by, known_ids=title_ids)


def _clean_crew(
    crew: DataFrame, title_ids: DataFrame, person_ids: DataFrame
) -> CleaningResult:
    """Merge the credits of flawed titles. Other titles keep their one row, minus unknown people."""
    is_flawed = F.col("is_flawed")
    is_known = F.col("is_known")
    preferred = _select_preferred_rows(crew, CREW, known_ids=title_ids)
    conflicts = materialize(
        _get_conflicting_rows(crew, preferred.filter(is_flawed), CREW)
    )
    reason = F.when(is_known, "pooled").otherwise("unknown_title")
    removed_rows = _get_rejected_rows(
        conflicts.withColumn("is_chosen", is_known & F.col("is_chosen")), reason
    )

    merged_items = _items(conflicts.filter(is_known), CREW, list(ROLE_LISTS), "copies")
    merged_items = sum_by(merged_items, ITEM_COLUMNS, ["copies"]).withColumn(
        "is_flawed", F.lit(True)
    )
    valid_rows = preferred.filter(~is_flawed).select(
        "row.*", F.lit(1).alias("copies"), is_flawed
    )
    items = merged_items.unionByName(
        _items(valid_rows, CREW, list(ROLE_LISTS), "copies", "is_flawed")
    )
    credits = _flag_known_ids(items.drop("source"), "item", person_ids)
    credits = materialize(credits.filter(is_flawed | ~is_known))
    removed_items = _get_excess_copies(
        credits.drop("is_flawed"), "is_known", "unknown_person"
    )
    records = _build_crew_records(preferred.filter(is_known), credits)
    return CleaningResult(
        records, removed_rows, [removed_items.withColumn("source", F.lit(CREW.name))]
    )


def _build_crew_records(preferred: DataFrame, credits: DataFrame) -> DataFrame:
    """Rebuild flawed titles' lists from known `credits`; drop unknown people from other titles."""
    is_flawed = F.col("is_flawed")
    is_known = F.col("is_known")
    item = F.col("item")
    conditions = {name: is_known & (F.col("list") == name) for name in ROLE_LISTS}
    conditions["unknown"] = ~is_flawed & ~is_known
    credits_by_title = credits.groupBy(F.col("record_id").alias("tconst")).agg(
        *(
            F.collect_list(F.when(condition, item)).alias(name)
            for name, condition in conditions.items()
        )
    )

    def clean_role_list(name: str) -> Column:
        known_people = F.array_except(
            F.array_compact(f"row.{name}"), or_empty("unknown")
        )
        return F.sort_array(
            F.when(is_flawed, F.col(name)).otherwise(known_people)
        ).alias(name)

    records = preferred.join(credits_by_title, "tconst", "left")
    return fill_null_role_lists(
        records.select("tconst", *map(clean_role_list, ROLE_LISTS))
    )


def _deduplicate_by_id(
    df: DataFrame,
    layout: TableLayout,
    *order_by: Column,
    known_ids: DataFrame | None = None,
) -> CleaningResult:
    """Keep each id's preferred row and deduplicate its lists. Filter to `known_ids`, if given."""
    preferred = _select_preferred_rows(df, layout, *order_by, known_ids=known_ids)
    flawed = preferred.filter("is_flawed")
    list_columns = _list_column_names(layout)
    duplicate_items = []
    if list_columns:
        flawed = materialize(flawed)
        item_counts = count_by(
            _items(flawed.select("row.*"), layout, list_columns), ITEM_COLUMNS, "copies"
        )
        duplicate_items.append(
            _with_removal_reason(
                item_counts.filter("copies > 1"), "repeat", F.col("copies") - 1
            )
        )
    removed_rows = _get_rejected_rows(
        _get_conflicting_rows(df, flawed, layout), "conflict"
    )
    if known_ids is not None:
        dangling = flawed.filter(~F.col("is_known")).select("row.*")
        removed_rows = removed_rows.unionByName(
            _with_removal_reason(dangling, "unknown_title")
        )
    records = preferred.filter("is_known").select("row.*")
    records = records.withColumns(
        {name: F.array_distinct(name) for name in list_columns}
    )
    return CleaningResult(records, removed_rows, duplicate_items)


def _select_preferred_rows(
    df: DataFrame,
    layout: TableLayout,
    *order_by: Column,
    known_ids: DataFrame | None = None,
) -> DataFrame:
    """Select each id's first `row`, in ascending order of `order_by` and then of its columns.

    `is_known` is true unless `known_ids` is given and lacks the id. `is_flawed` is true if the id
    is unknown, has multiple rows or has duplicate items in a list.
    """
    first_row = F.min(F.struct(*order_by, F.struct(*layout.columns).alias("row")))[
        "row"
    ]
    preferred = df.groupBy(layout.key).agg(
        first_row.alias("row"), F.count("*").alias("row_count")
    )
    if known_ids is None:
        preferred = preferred.withColumn("is_known", F.lit(True))
    else:
        preferred = _flag_known_ids(preferred, layout.key, known_ids)
    is_flawed = ~F.col("is_known") | (F.col("row_count") > 1)
    for name in _list_column_names(layout):
        items = or_empty(f"row.{name}")
        is_flawed |= F.size(items) > F.size(F.array_distinct(items))
    return materialize(
        preferred.select(layout.key, "row", "is_known", is_flawed.alias("is_flawed"))
    )


def _get_conflicting_rows(
    df: DataFrame, flawed: DataFrame, layout: TableLayout
) -> DataFrame:
    """Return the distinct rows of flawed or null ids, with `is_known`, `is_chosen` and `copies`."""
    flagged = (
        lookup_join(df.select(layout.columns), flawed, layout.key, "left")
        .filter(F.col("is_flawed") | F.isnull(layout.key))
        .fillna({"is_known": False})
        .withColumn("is_chosen", F.struct(*layout.columns) == F.col("row"))
    )
    return count_by(flagged, [*layout.columns, "is_known", "is_chosen"], "copies")


def _get_rejected_rows(conflicts: DataFrame, reason: Column | str) -> DataFrame:
    return _get_excess_copies(conflicts, "is_chosen", reason).drop("is_known")


def _get_excess_copies(
    counts: DataFrame, keep_column: str, reason: Column | str
) -> DataFrame:
    """Return the `copies` to remove, labelled with `reason`.

    Where `keep_column` is true, one copy is kept and the rest are labelled "repeat" instead.
    """
    removal_reason = F.when(F.col(keep_column), "repeat").otherwise(reason)
    removed = _with_removal_reason(
        counts, removal_reason, F.col("copies") - F.col(keep_column).cast("long")
    )
    return removed.filter(F.col("copies") > 0).drop(keep_column)


def _with_removal_reason(
    df: DataFrame, reason: Column | str, copies: Column | int = 1
) -> DataFrame:
    return df.withColumns(
        {"copies": F.lit(copies).cast("long"), "reason": F.lit(reason)}
    )


def _items(
    df: DataFrame, layout: TableLayout, list_columns: list[str], *extra_columns: str
) -> DataFrame:
    lists_by_name = F.map_from_arrays(F.lit(list_columns), F.array(*list_columns))
    return (
        df.select(
            layout.key, F.explode(lists_by_name).alias("list", "items"), *extra_columns
        )
        .select(
            F.lit(layout.name), layout.key, "list", F.explode("items"), *extra_columns
        )
        .toDF(*ITEM_COLUMNS, *extra_columns)
    )


def _list_column_names(layout: TableLayout) -> list[str]:
    return [field.name for field in layout.fields if field.type == LIST]


def _flag_known_ids(df: DataFrame, id_column: str, known_ids: DataFrame) -> DataFrame:
    lookup = known_ids.toDF(id_column).withColumn("is_known", F.lit(True))
    return lookup_join(df, lookup, id_column, "left").fillna({"is_known": False})


def _null_count(layout: TableLayout) -> Column:
    return sum(F.isnull(name).cast("int") for name in layout.columns)

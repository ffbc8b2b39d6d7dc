"""Data quality checks: duplicate keys, referential integrity and column profiling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.operators.aggregates import count_by
from reelyard.operators.unions import union_all
from reelyard.sources.schemas import DECIMAL, INT, LIST, TEXT, Field, TableLayout


def key_audit(tables: Mapping[TableLayout, DataFrame]) -> DataFrame:
    """Find duplicate keys in each table. A `version_count` of 1 means the rows are identical."""
    version_counts = (
        count_by(df, layout.columns, "copies").select(
            F.lit(layout.name).alias("source"),
            F.col(layout.key).alias("record_id"),
            "copies",
        )
        for layout, df in tables.items()
    )
    return (
        union_all(version_counts)
        .groupBy("source", "record_id")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
    )


def reference_audit(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame, people: DataFrame
) -> DataFrame:
    """Find dangling foreign keys, with their source column (`link`) and count (`mentions`)."""
    return union_all(
        find_dangling_ids(*relation)
        for relation in get_foreign_key_relations(titles, ratings, crew, people)
    )


def get_foreign_key_relations(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame, people: DataFrame
) -> list[tuple[dict[str, DataFrame], DataFrame]]:
    """Return the foreign key columns and the existing IDs, for titles and for people."""
    title_foreign_keys = {
        "ratings.tconst": ratings.select("tconst"),
        "crew.tconst": crew.select("tconst"),
        "people.known_for_titles": people.select(F.explode("known_for_titles")),
    }
    person_foreign_keys = {
        "crew.directors": crew.select(F.explode("directors")),
        "crew.writers": crew.select(F.explode("writers")),
    }
    return [
        (title_foreign_keys, titles.select("tconst")),
        (person_foreign_keys, people.select("nconst")),
    ]


def find_dangling_ids(
    foreign_keys: Mapping[str, DataFrame], known_ids: DataFrame
) -> DataFrame:
    """Return the `reference_audit` rows for one ID type."""
    references = (
        ids.toDF("missing_id").withColumn("link", F.lit(name))
        for name, ids in foreign_keys.items()
    )
    # Pivoting to one count per foreign key keeps the result partitioned by ID for the join.
    counts = (
        union_all(references)
        .groupBy("missing_id")
        .agg(
            F.array(
                *(F.count_if(F.col("link") == name) for name in foreign_keys)
            ).alias("counts")
        )
    )
    unpivoted_counts = F.explode(
        F.map_from_arrays(F.lit(list(foreign_keys)), "counts")
    ).alias("link", "mentions")
    return (
        counts.join(known_ids.toDF("missing_id").distinct(), "missing_id", "left_anti")
        .select("missing_id", unpivoted_counts)
        .filter(F.col("mentions") > 0)
        .select("link", "missing_id", "mentions")
    )


def column_profile(tables: Mapping[TableLayout, DataFrame]) -> DataFrame:
    """Compute each column's row, null, empty and distinct counts, and its numeric min and max.

    Each table is scanned once, and all statistics are derived from exact value counts.
    """
    cells = union_all((_cells(df, layout) for layout, df in tables.items()))
    value_counts = cells.groupBy(
        "source", "column_name", "text", "number", "items"
    ).agg(F.sum("rows").alias("rows"))
    is_null = (
        F.col("text").isNull() & F.col("number").isNull() & F.col("items").isNull()
    )
    is_empty = (F.col("text") == "") | (F.size("items") == 0)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return value_counts.groupBy("source", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_rows_where(is_empty).alias("empty_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def _cells(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Unpivot to one row per cell, with the value in `text`, `number` or `items` by data type."""

    def build_cell(field: Field, value: Column) -> Column:
        def build_typed_column(name: str, *types: str) -> Column:
            return (
                (value if field.type in types else F.lit(None))
                .cast(types[0])
                .alias(name)
            )

        return F.struct(
            F.lit(layout.name).alias("source"),
            F.lit(field.name).alias("column_name"),
            build_typed_column("text", TEXT),
            build_typed_column("number", DECIMAL, INT),
            build_typed_column("items", LIST),
        )

    cells = F.array(*(build_cell(field, F.col(field.name)) for field in layout.fields))
    # Add a null placeholder with a count of 0 per column, so empty tables are profiled too.
    placeholders = F.array(*(build_cell(field, F.lit(None)) for field in layout.fields))
    return df.select(F.inline(cells), F.lit(1).alias("rows")).union(
        df.sparkSession.range(0, 1, numPartitions=1).select(
            F.inline(placeholders), F.lit(0)
        )
    )

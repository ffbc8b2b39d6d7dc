"""Title counts and ratings for every combination of type, decade and genre."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.years import year_bucket
from reelyard.operators.aggregates import weighted_mean
from reelyard.plans.ratings import deduplicate_ratings

DIMENSIONS = {"title_type": "string", "decade": "int", "genre": "string"}


def catalog_cube(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute distinct titles, total votes and vote-weighted rating for every grouping set.

    `grouped_by` identifies the grouping set. A title can belong to several cells but counts once
    per subtotal, whereas `DataFrame.cube` would double-count it. Titles with the same cells are
    pre-aggregated, so only those aggregates are expanded into the eight grouping sets.
    """
    title_cells = (
        titles.withColumn("decade", year_bucket("start_year"))
        .withColumn("genre", F.explode_outer("genres"))
        .groupBy("tconst")
        .agg(F.sort_array(F.collect_set(F.struct(*DIMENSIONS))).alias("cells"))
        .join(deduplicate_ratings(ratings), "tconst", "left")
    )
    preaggregated = weighted_mean(title_cells, ["cells"], "average_rating", "num_votes")
    grouping_sets = (
        s for size in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, size)
    )
    total_votes = F.sum("total_weight")
    return (
        preaggregated.select(
            "*", F.inline(F.concat(*map(_project_cells, grouping_sets)))
        )
        .groupBy("grouped_by", *DIMENSIONS)
        .agg(
            F.sum("entries").alias("title_count"),
            F.coalesce(total_votes, F.lit(0)).alias("total_votes"),
            F.try_divide(
                F.sum(F.col("mean") * F.col("total_weight")), total_votes
            ).alias("rating"),
        )
    )


def _project_cells(subset: tuple[str, ...]) -> Column:
    """Project `cells` onto the `subset` dimensions and return the distinct grouping keys."""

    def to_grouping_key(cell: Column) -> Column:
        values = (
            (cell[name] if name in subset else F.lit(None).cast(data_type)).alias(name)
            for name, data_type in DIMENSIONS.items()
        )
        return F.struct(F.lit(",".join(subset)).alias("grouped_by"), *values)

    return F.array_distinct(F.transform("cells", to_grouping_key))

"""Statistics from mergeable sketches and histograms, which avoid shuffling the raw values."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.aggregates import count_by, sum_by
from reelyard.operators.joins import lookup_join
from reelyard.plans.credits import mentions
from reelyard.plans.titles import bucket_by_decade, explode_genres

VOTE_QUANTILES = {"votes_p50": 0.5, "votes_p90": 0.9, "votes_p99": 0.99}

# The vote histogram is summed in ranges of 2 ** RANGE_BITS values to bound window partition size.
RANGE_BITS = 16

# Number of intermediate groups in the two-stage merge of frequent-items sketches.
MERGE_GROUPS = 256


def approx_crew_by_genre_decade(
    titles: DataFrame, crew: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct people per genre and decade. A null decade marks the genre's total.

    The HyperLogLog sketches have a standard error near `2 ** (-precision_bits / 2)`, by default
    0.8%. Each credit is added to one sketch, shared by all titles with the same genres and
    decades. Only those sketches are then merged into every group they belong to.
    """
    title_cells = (
        explode_genres(bucket_by_decade(titles))
        .groupBy("tconst")
        .agg(F.sort_array(F.collect_set(F.struct("genre", "decade"))).alias("cells"))
    )
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("nconst"), precision_bits)
    return (
        mentions(
            lookup_join(crew, title_cells, "tconst").withColumn(
                "alike", F.xxhash64("cells")
            )
        )
        .groupBy("alike")
        .agg(F.first("cells").alias("cells"), sketch.alias("sketch"))
        .select("sketch", F.inline("cells"))
        .withColumn("decade", F.explode(F.array("decade", F.lit(None))))
        .groupBy("genre", "decade")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people_estimate"))
    )


def approx_vote_quantiles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentile of votes per decade and genre.

    Each is the smallest value whose cumulative share of the group reaches the quantile. As in
    `genre_decade_ratings`, duplicate rows and array elements are counted. Both sides are
    pre-aggregated and their counts multiplied, which avoids a many-to-many join of the raw rows.
    """
    group_keys = ["decade", "genre"]
    title_counts = count_by(
        explode_genres(bucket_by_decade(titles)), ["tconst", *group_keys], "title_rows"
    )
    rating_counts = count_by(ratings, ["tconst", "num_votes"], "rating_rows")
    weighted = lookup_join(rating_counts, title_counts, "tconst").withColumns(
        {
            "times": F.col("title_rows") * F.col("rating_rows"),
            "range": F.shiftright("num_votes", RANGE_BITS),
        }
    )
    histogram = sum_by(weighted, [*group_keys, "range", "num_votes"], ["times"])
    group_window = Window.partitionBy(*group_keys)
    range_offsets = sum_by(histogram, [*group_keys, "range"], ["times"]).select(
        *group_keys,
        "range",
        (F.sum("times").over(group_window.orderBy("range")) - F.col("times")).alias(
            "earlier"
        ),
        F.sum("times").over(group_window).alias("entries"),
    )
    running_count = F.sum("times").over(
        Window.partitionBy(*group_keys, "range").orderBy("num_votes")
    )
    cumulative_share = (F.col("earlier") + F.col("so_far")) / F.col("entries")
    quantiles = (
        F.min(F.when(cumulative_share >= probability, F.col("num_votes"))).alias(name)
        for name, probability in VOTE_QUANTILES.items()
    )
    cumulative_histogram = histogram.withColumn("so_far", running_count).join(
        range_offsets, [*group_keys, "range"]
    )
    return cumulative_histogram.groupBy(*group_keys, "entries").agg(*quantiles)


def approx_busiest_crew(crew: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: IDs with at least `min_share` of all mentions, without grouping by ID.

    Every such ID is reported, and none with less than half that share. The error of an estimate
    is at most a quarter of `min_share` times the exact `total_mentions`.
    """
    # A frequent-items sketch that tracks m IDs has an error below 3.5 / m of the total.
    max_items_tracked = F.lit(math.ceil(3.5 * 4 / min_share))
    max_results = F.lit(math.ceil(2 / min_share))
    sketches = (
        mentions(crew)
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "nconst", max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("mentions"),
        )
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("mentions").alias("total_mentions"),
    )
    heavy_hitters = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", max_results)
    )
    return merged.select(
        heavy_hitters.alias("nconst", "mentions_estimate"), "total_mentions"
    ).filter(F.col("mentions_estimate") >= 0.75 * min_share * F.col("total_mentions"))

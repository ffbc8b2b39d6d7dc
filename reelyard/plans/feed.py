"""Analyses of ratings over time, based on the rating update feed.

A title's updates are ordered by `updated_at`, then `update_id`. Arrival time and duplicate
deliveries do not affect the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.defaults import MIN_VOTES, RATING_THRESHOLD
from reelyard.functions.scores import score_desc, is_highly_rated
from reelyard.operators.aggregates import max_row_by
from reelyard.operators.ranking import top_k_per_group
from reelyard.operators.sequences import find_value_runs
from reelyard.plans.leaderboards import director_ratings
from reelyard.plans.ratings import rating_totals

UPDATE_ORDER_COLUMNS = ("updated_at", "update_id")
UPDATE_DETAIL_COLUMNS = ("update_id", "average_rating", "num_votes")
UPDATE_COLUMNS = ("tconst", "average_rating", "num_votes", *UPDATE_ORDER_COLUMNS)


def truncate_to_month(time_col: str) -> Column:
    """Return the first day of a timestamp's calendar month."""
    return F.trunc(F.col(time_col).cast("date"), "month")


def to_baseline_updates(ratings: DataFrame) -> DataFrame:
    """Convert ratings to updates with a null timestamp and ID, which sort before real updates."""
    return ratings.withColumns(
        {
            "updated_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("bigint"),
        }
    )


def get_latest_updates(updates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest update for each title, optionally also grouped by the `per` columns."""
    columns = dict.fromkeys([*UPDATE_COLUMNS, *per])
    return max_row_by(updates.select(*columns), ["tconst", *per], UPDATE_ORDER_COLUMNS)


def rating_history(updates: DataFrame) -> DataFrame:
    """Build each title's SCD Type 2 rating history, with intervals [`valid_from`, `valid_to`).

    A version is a run of consecutive updates with the same rating, and takes its vote count from
    the last one. Updates with the same timestamp are deduplicated, keeping the highest ID.
    """
    deduped_updates = get_latest_updates(updates, per=["updated_at"])
    runs = find_value_runs(
        deduped_updates, "tconst", "updated_at", F.col("average_rating"), ["num_votes"]
    )
    return runs.select(
        "tconst",
        F.col("first.updated_at").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("value").alias("average_rating"),
        "last.num_votes",
        F.col("length").alias("readings"),
    )


def acclaim_alerts(
    updates: DataFrame,
    rating_above: float = RATING_THRESHOLD,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Find updates where a title `entered` or `left` the highly rated set, which starts empty."""
    deduped_updates = updates.select(*UPDATE_COLUMNS).distinct()
    is_acclaimed = is_highly_rated(rating_above, min_votes)
    runs = find_value_runs(
        deduped_updates, "tconst", "updated_at", is_acclaimed, UPDATE_DETAIL_COLUMNS
    )
    return runs.filter(F.col("value") | ~F.col("is_first")).select(
        "first.update_id",
        "tconst",
        "first.updated_at",
        F.when(F.col("value"), "entered").otherwise("left").alias("direction"),
        "first.average_rating",
        "first.num_votes",
    )


def trending_titles(updates: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` titles by votes gained in each week. Weeks start on Monday.

    The gain compares a title's last update of the week with its last update before that week, or
    with its first update if there is none. Titles without a positive gain are excluded.
    """
    update = F.struct(*UPDATE_ORDER_COLUMNS, "num_votes")
    week_start = F.trunc(F.col("updated_at").cast("date"), "week").alias("week_start")
    prev_votes = F.lag("num_votes").over(
        Window.partitionBy("tconst").orderBy("week_start")
    )
    weekly_gains = (
        updates.groupBy("tconst", week_start)
        .agg(
            F.min(update)["num_votes"].alias("opening_votes"),
            F.max(update)["num_votes"].alias("num_votes"),
        )
        .withColumn(
            "votes_gained", F.col("num_votes") - F.coalesce(prev_votes, "opening_votes")
        )
        .filter(F.col("votes_gained") > 0)
    )
    ranked = top_k_per_group(
        weekly_gains, ["week_start"], [F.desc("votes_gained"), "tconst"], k
    )
    return ranked.select("week_start", "rank", "tconst", "votes_gained", "num_votes")


def top_directors_by_month(
    people: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    updates: DataFrame,
    rating_above: float = RATING_THRESHOLD,
    min_votes: int = MIN_VOTES,
    min_titles: int = 3,
    k: int = 10,
) -> DataFrame:
    """Compute `top_directors` as of the end of each month that has an update.

    A title's baseline `ratings` apply until its first update, and each month's last update is
    carried forward until the next. All months are computed in a single pass, in which only highly
    rated rows are exploded into the months they cover.
    """
    is_acclaimed = is_highly_rated(rating_above, min_votes)
    updates = updates.withColumn("since", truncate_to_month("updated_at"))
    month_end_ratings = get_latest_updates(updates, per=["since"]).select(
        "tconst",
        "since",
        is_acclaimed.cast("bigint").alias("entries"),
        F.col("average_rating").alias("rating_sum"),
    )
    baseline = rating_totals(ratings.filter(is_acclaimed)).select(
        "tconst", "entries", "rating_sum"
    )
    valid_until = F.lead("since").over(
        Window.partitionBy("tconst").orderBy(F.asc_nulls_first("since"))
    )
    months = updates.agg(F.collect_set("since")).scalar()

    def is_valid_in_month(month: Column) -> Column:
        return month.between(
            F.coalesce("since", month), F.coalesce(F.date_sub("until", 1), month)
        )

    monthly_ratings = (
        month_end_ratings.unionByName(baseline, allowMissingColumns=True)
        .withColumn("until", valid_until)
        .filter(F.col("entries") > 0)
        .withColumn("months", months)
        .withColumn("month_start", F.explode(F.filter("months", is_valid_in_month)))
    )
    candidates = director_ratings(
        monthly_ratings, crew, people, min_titles, per=["month_start"]
    )
    ranked = top_k_per_group(
        candidates, ["month_start"], [score_desc("rating"), "name"], k
    )
    return ranked.select("month_start", "rank", "name", "rating")

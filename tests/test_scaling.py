"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join
from reelyard.plans import careers, credits, estimates, genres, jobs, leaderboards
from reelyard.sources.catalog import Catalog
from reelyard.storage.scratch import materialize
from reelyard.streaming.rankings import ProlificCrewStream
from tests.support import get_physical_plan, rows, settings

# Simulate large tables: disable auto-broadcast and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

LAZY_JOBS = [
    jobs.genre_growth,
    jobs.top_directors,
    jobs.prolific_crew,
    jobs.genre_decade_ratings,
    jobs.genre_trends_by_year,
    jobs.forecast_genre_output,
    jobs.series_running_by_year,
    jobs.prolific_crew_by_period,
    jobs.top_crew_by_genre,
    jobs.career_summary,
    jobs.person_best_titles,
    jobs.director_track_record,
    jobs.top_titles_by_genre_year,
    jobs.weighted_title_chart,
    jobs.catalog_cube,
    jobs.top_directors_by_month,
    jobs.top_directors_by_threshold,
    jobs.trending_titles,
    jobs.id_repairs,
    jobs.plausibility_audit,
    jobs.key_audit,
    jobs.reference_audit,
    jobs.column_profile,
    jobs.approx_crew_by_genre_decade,
    jobs.approx_vote_quantiles,
    jobs.approx_busiest_crew,
]

ROW_COUNT = 150_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed tables, each with one hot title or person key on a third of its rows."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").otherwise(row_id.cast("string"))
    wide_df = materialize(
        spark.range(0, ROW_COUNT, numPartitions=8).select(
            key.alias("tconst"),
            key.alias("nconst"),
            F.md5(row_id.cast("string")).alias("primary_name"),
            (1995 + row_id % 5).cast("int").alias("start_year"),
            F.array(F.lit("Drama")).alias("genres"),
            F.lit(9.0).alias("average_rating"),
            F.lit(10_000).alias("num_votes"),
            F.array(key).alias("directors"),
            F.array(F.md5(row_id.cast("string"))).alias("writers"),
        )
    )
    return {
        "titles": wide_df.select("tconst", "start_year", "genres"),
        "ratings": wide_df.select("tconst", "average_rating", "num_votes"),
        "crew": wide_df.select("tconst", "directors", "writers"),
        "people": wide_df.select("nconst", "primary_name"),
    }


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plans_avoid_python_udfs_cross_joins_forced_broadcasts_and_global_windows(
    spark, empty_dir, job
):
    plan = get_physical_plan(job(spark, empty_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|BroadcastExchange", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_predicate_pushdown_and_column_pruning(spark, empty_dir):
    growth_plan = get_physical_plan(jobs.genre_growth(spark, empty_dir))
    assert "In(title_type, [movie,tvSeries])" in growth_plan
    assert "GreaterThanOrEqual(start_year,1990)" in growth_plan
    assert (
        "ReadSchema: struct<title_type:string,start_year:int,genres:array<string>>"
        in growth_plan
    )
    directors_plan = get_physical_plan(jobs.top_directors(spark, empty_dir))
    assert "GreaterThan(average_rating,8.5)" in directors_plan
    assert "GreaterThanOrEqual(num_votes,10000)" in directors_plan
    assert "writers" not in directors_plan and "birth_year" not in directors_plan


def test_rankings_apply_limit_before_shuffle(spark, empty_dir):
    growth_plan = get_physical_plan(jobs.genre_growth(spark, empty_dir))
    assert "TakeOrderedAndProject" in growth_plan and growth_plan.count("Exchange") == 1
    catalog = Catalog(spark, empty_dir)
    decade_plan = get_physical_plan(
        genres.top_genres_by_decade(catalog.titles, catalog.ratings)
    )
    assert re.search("WindowGroupLimit .* Partial", decade_plan)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.weighted_title_chart, 2),
        (jobs.person_best_titles, 2),
        (jobs.director_track_record, 3),
    ],
)
def test_shared_subplan_reuses_exchange(spark, odd_dir, job, tables):
    result_df = job(spark, odd_dir)
    result_df.collect()
    scans = re.findall(
        r"FileScan parquet .* Location: (.*)", get_physical_plan(result_df)
    )
    assert (
        "ReusedExchange" in get_physical_plan(result_df) and len(set(scans)) == tables
    )


def test_main_analyses_shuffle_no_more_than_skew_handling_requires(spark, empty_dir):
    catalog = Catalog(spark, empty_dir)
    dfs = (
        genres.top_genres_by_decade(catalog.titles, catalog.ratings),
        leaderboards.top_directors(catalog.people, catalog.ratings, catalog.crew),
        leaderboards.prolific_crew(catalog.titles, catalog.people, catalog.crew),
    )
    assert [get_physical_plan(df).count("Exchange hashpartitioning") for df in dfs] == [
        5,
        5,
        6,
    ]


def test_lookup_join_splits_hot_key_unlike_plain_join(skewed):
    crew = skewed["crew"]
    counts = count_by(skewed["titles"], ["tconst"], "rows")

    def uses_skew_join(joined_df):
        result_df = (
            joined_df.groupBy("tconst")
            .agg(F.max("writers").alias("last"))
            .agg(F.max("last"))
        )
        result_df.collect()
        return "skew=true" in get_physical_plan(result_df)

    assert uses_skew_join(lookup_join(crew, counts, "tconst"))
    assert not uses_skew_join(crew.join(counts, "tconst"))


def test_period_crew_uses_skew_join_for_hot_title(skewed):
    result_df = credits.period_crew(skewed["crew"], skewed["titles"]).agg(
        F.max("writers")
    )
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_hot_title_in_crew_batch_is_spread_across_partitions(skewed, tmp_path):
    stream = ProlificCrewStream(skewed["titles"], str(tmp_path))
    stream.set_up()
    by_partition = stream.released_crew(skewed["crew"]).groupBy(F.spark_partition_id())
    sizes = [
        row.size for row in by_partition.agg(F.count("writers").alias("size")).collect()
    ]
    assert sum(sizes) == ROW_COUNT and max(sizes) < ROW_COUNT / 10


def test_hot_key_on_both_sides_is_aggregated_without_join_explosion(skewed):
    titles, ratings, crew, people = skewed.values()
    hot_count = ROW_COUNT // 3
    other_count = ROW_COUNT - ROW_COUNT // 3
    entries = genres.genre_decade_ratings(titles, ratings).select("entries")
    assert rows(entries) == [(hot_count * hot_count + other_count,)]
    quantiles = estimates.approx_vote_quantiles(titles, ratings)
    assert rows(quantiles) == [
        (1990, "Drama", hot_count * hot_count + other_count, *[10_000] * 3)
    ]
    means = leaderboards.director_mean_ratings(people, ratings, crew)
    assert rows(means.groupBy("entries").count()) == [
        (hot_count * hot_count, hot_count)
    ]
    assert leaderboards.prolific_crew(titles, people, crew).count() == 10
    summaries = careers.career_summary(titles, ratings, crew)
    assert rows(summaries.groupBy("title_count").count()) == [
        (1, ROW_COUNT + other_count + 1)
    ]
    (_, _, estimate), _ = rows(estimates.approx_crew_by_genre_decade(titles, crew))
    assert estimate == pytest.approx(ROW_COUNT + other_count, rel=0.05)

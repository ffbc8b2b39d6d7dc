"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from reelyard.plans import estimates, jobs, sql
from tests.support import rows, run_sql


def assert_quantiles(actual, sorted_votes):
    for quantile, estimate in zip(
        estimates.VOTE_QUANTILES.values(), actual, strict=True
    ):
        low_rank = bisect_left(sorted_votes, estimate)
        high_rank = bisect_right(sorted_votes, estimate)
        assert low_rank < high_rank
        assert (
            low_rank / len(sorted_votes) <= quantile + 0.002
            and high_rank / len(sorted_votes) >= quantile - 0.002
        )


def assert_heavy_hitters(actual, exact):
    total = sum(exact.values())
    reported_ids = {nconst for nconst, _, _ in actual}
    assert len(reported_ids) == len(actual)
    assert reported_ids >= {
        nconst for nconst, count in exact.items() if count >= 0.002 * total
    }
    for nconst, estimate, total_mentions in actual:
        assert total_mentions == total and exact[nconst] >= 0.001 * total
        assert abs(estimate - exact[nconst]) <= 0.001 * total


def test_approx_crew_by_genre_decade(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in run_sql(data_dir, sql.EXACT_CREW_BY_GENRE_DECADE)
    }
    actual = rows(jobs.approx_crew_by_genre_decade(spark, data_dir))
    assert len(actual) == len(exact)
    for genre, decade, estimate in actual:
        assert estimate >= 1
        assert abs(estimate - exact[genre, decade]) <= max(
            2, 0.05 * exact[genre, decade]
        )


def test_approx_vote_quantiles(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in run_sql(data_dir, sql.SORTED_VOTES_BY_DECADE_GENRE)
    }
    actual = rows(jobs.approx_vote_quantiles(spark, data_dir))
    assert len(actual) == len(exact)
    for decade, genre, entry_count, *quantiles in actual:
        assert entry_count == len(exact[decade, genre])
        assert_quantiles(quantiles, exact[decade, genre])


def test_approx_busiest_crew(spark, data_dir):
    exact = dict(run_sql(data_dir, sql.EXACT_MENTION_COUNTS))
    assert_heavy_hitters(rows(jobs.approx_busiest_crew(spark, data_dir)), exact)


def test_error_bounds_hold_when_group_exceeds_sketch_capacity(spark):
    num_rows, row_id = 200_000, F.col("id")
    director = F.when(row_id % 3 == 0, "house").when(row_id % 300 == 1, "steady")
    source_df = spark.range(num_rows).select(
        row_id.cast("string").alias("tconst"),
        F.lit(1999).alias("start_year"),
        F.array(F.lit("Drama")).alias("genres"),
        (row_id * 7919 % num_rows).cast("int").alias("num_votes"),
        F.array(director.otherwise(row_id.cast("string"))).alias("directors"),
        F.lit(None).cast("array<string>").alias("writers"),
    )
    titles = source_df.select("tconst", "start_year", "genres")
    crew = source_df.select("tconst", "directors", "writers")
    mention_counts = dict(rows(crew.groupBy(F.col("directors")[0]).count()))

    assert_heavy_hitters(rows(estimates.approx_busiest_crew(crew)), mention_counts)
    for _, _, estimate in rows(estimates.approx_crew_by_genre_decade(titles, crew)):
        assert abs(estimate - len(mention_counts)) <= 0.05 * len(mention_counts)
    (row,) = rows(
        estimates.approx_vote_quantiles(titles, source_df.select("tconst", "num_votes"))
    )
    assert_quantiles(row[3:], range(num_rows))

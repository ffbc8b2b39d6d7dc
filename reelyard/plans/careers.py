"""Career statistics for directors and writers, including those missing from `people`.

Each title uses its earliest year and its rating from `deduplicate_ratings`. Duplicates are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.lists import longest_run, pooled
from reelyard.functions.scores import weighted_score
from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import collect_ranked, top_k_per_group
from reelyard.plans.charts import chart_order
from reelyard.plans.credits import distinct_credits, person_titles
from reelyard.plans.ratings import deduplicate_ratings
from reelyard.plans.titles import get_title_years_and_genres, get_title_years
from reelyard.sources.schemas import RATINGS


def career_summary(titles: DataFrame, ratings: DataFrame, crew: DataFrame) -> DataFrame:
    """Compute each person's title counts, active years, longest streak, rating and main genre.

    Credits are scanned once. Each is counted under its genres, and under a null genre with its
    year. The summary is computed from the resulting per-genre and per-year subtotals.
    """
    title_attributes = get_title_years_and_genres(titles).join(
        deduplicate_ratings(ratings), "tconst", "full"
    )
    is_year_row = F.col("genre").isNull()
    subtotals = (
        distinct_credits(lookup_join(crew, title_attributes, "tconst", "left"))
        .withColumn("genre", F.explode(pooled("genres", F.array(F.lit(None)))))
        .groupBy(
            "nconst", "genre", F.when(is_year_row, F.col("start_year")).alias("year")
        )
        .agg(
            F.count("*").alias("titles"),
            F.count_if("directed").alias("directed"),
            F.count_if("wrote").alias("wrote"),
            F.sum(weighted_score()).alias("score"),
            F.sum("num_votes").alias("votes"),
        )
    )

    def sum_over_years(col_name: str) -> Column:
        return F.sum(F.when(is_year_row, F.col(col_name)))

    # Each person has few rows, spread across partitions, so map-side aggregation would not help.
    by_person = subtotals.repartition("nconst").groupBy("nconst")
    return by_person.agg(
        sum_over_years("titles").alias("title_count"),
        sum_over_years("directed").alias("directed_count"),
        sum_over_years("wrote").alias("written_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        longest_run(F.collect_list("year")).alias("longest_run"),
        F.try_divide(sum_over_years("score"), sum_over_years("votes")).alias("rating"),
        F.min(F.when(~is_year_row, F.struct(-F.col("titles"), "genre")))["genre"].alias(
            "main_genre"
        ),
    )


def person_best_titles(ratings: DataFrame, crew: DataFrame, k: int = 3) -> DataFrame:
    """Return each person's count of rated titles and their top `k` by rating, then votes."""
    rated_credits = person_titles(
        lookup_join(crew, deduplicate_ratings(ratings), "tconst")
    )
    ranked = top_k_per_group(rated_credits, ["nconst"], chart_order(), k)
    best_titles = collect_ranked(ranked, ["nconst"], RATINGS.columns, "best_titles")
    return count_by(rated_credits, ["nconst"], "rated_count").join(
        best_titles, "nconst"
    )


def director_track_record(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame
) -> DataFrame:
    """Return each director's dated titles, with their title count and mean rating in prior years.

    Running totals are computed over yearly aggregates rather than titles, then joined back.
    """
    dated_titles = get_title_years(titles).join(
        deduplicate_ratings(ratings), "tconst", "left"
    )
    dated_titles = dated_titles.select(
        "tconst", "start_year", F.col("average_rating").alias("rating")
    )
    director_titles = person_titles(
        lookup_join(crew, dated_titles, "tconst"), ["directors"]
    )
    year_window = Window.partitionBy("nconst").orderBy("start_year")

    def sum_prior_years(yearly_agg: Column) -> Column:
        return F.sum(yearly_agg).over(
            year_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    prior_stats = director_titles.groupBy("nconst", "start_year").agg(
        F.coalesce(sum_prior_years(F.count("*")), F.lit(0)).alias("prior_titles"),
        F.try_divide(
            sum_prior_years(F.sum("rating")), sum_prior_years(F.count("rating"))
        ).alias("prior_rating"),
    )
    return lookup_join(director_titles, prior_stats, ["nconst", "start_year"]).select(
        *director_titles.columns, "prior_titles", "prior_rating"
    )

"""Views of the ratings table, alone and matched with titles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.defaults import FROM_YEAR, UNTIL_YEAR
from reelyard.functions.scores import weighted_score
from reelyard.functions.years import year_bucket
from reelyard.operators.aggregates import max_row_by
from reelyard.operators.joins import semi_join
from reelyard.plans.titles import bucket_by_decade
from reelyard.sources.schemas import RATINGS

TOTAL_COLUMNS = ("entries", "total_votes", "score_sum", "rating_sum")


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """One row per title: the one with the most votes, then the highest rating."""
    # Joins infer this filter. Stating it gives all users of the result one plan and one shuffle.
    rows = ratings.select(RATINGS.columns).filter(F.col("tconst").isNotNull())
    return max_row_by(rows, ["tconst"], ["num_votes", "average_rating"])


def rating_totals(ratings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per title, and value of the `per` columns, with the additive `TOTALS` of its rows.

    Joining these instead of the rows counts every repeat without multiplying rows by it.
    """
    return ratings.groupBy("tconst", *per).agg(
        F.count("*").alias("entries"),
        F.sum("num_votes").alias("total_votes"),
        F.sum(weighted_score()).alias("score_sum"),
        F.sum("average_rating").alias("rating_sum"),
    )


def weighted_rating() -> Column:
    """The vote-weighted mean rating of a row of `TOTALS`; null without votes."""
    return F.try_divide("score_sum", "total_votes")


def plain_rating() -> Column:
    """The unweighted mean rating of a row of `TOTALS`; null without entries."""
    return F.try_divide("rating_sum", "entries")


def rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every titles row with every ratings row of its id, its decade and its rating times votes."""
    return titles.join(ratings, "tconst").select(
        "tconst",
        "title_type",
        "primary_title",
        "start_year",
        year_bucket("start_year").alias("decade"),
        "average_rating",
        "num_votes",
        weighted_score().alias("weighted_score"),
    )


def eligible_ratings(
    ratings: DataFrame,
    titles: DataFrame,
    from_year: int = FROM_YEAR,
    until_year: int = UNTIL_YEAR,
) -> DataFrame:
    """The ratings rows of titles that have a genre list and a year in the range."""
    return semi_join(ratings, bucket_by_decade(titles, from_year, until_year), "tconst")

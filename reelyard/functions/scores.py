"""Column expressions for ratings and votes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.defaults import MIN_VOTES, RATING_THRESHOLD
from reelyard.functions.columns import ColumnOrName, as_column

SCORE_SORT_DECIMALS = 9


def is_highly_rated(
    rating_above: float | Column = RATING_THRESHOLD, min_votes: int | Column = MIN_VOTES
) -> Column:
    """Check whether a row is rated strictly above `rating_above` with at least `min_votes` votes."""
    return (F.col("average_rating") > rating_above) & (F.col("num_votes") >= min_votes)


def weighted_score(
    value: ColumnOrName = "average_rating", weight: ColumnOrName = "num_votes"
) -> Column:
    """Return a row's contribution to a weighted mean, by default its rating times its votes."""
    return as_column(value).cast("double") * as_column(weight)


def score_desc(score: ColumnOrName) -> Column:
    """Return a descending, nulls-last sort expression for a score rounded to nine decimals.

    The low-order bits of a floating-point sum depend on partitioning. Rounding keeps equal means
    tied, so the next sort key breaks the tie and rankings are deterministic.
    """
    return F.round(score, SCORE_SORT_DECIMALS).desc_nulls_last()

"""Column expressions for release year periods, ranges and buckets. Null years never match."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName, as_column

Period = tuple[int, int]


def in_periods(year: ColumnOrName, periods: Iterable[Period]) -> Column:
    """Check whether the year falls in any of the periods (bounds inclusive)."""
    conditions = [as_column(year).between(start, end) for start, end in periods]
    return reduce(operator.or_, conditions, F.lit(False))


def in_year_range(year: ColumnOrName, from_year: int, until_year: int) -> Column:
    """Check whether `from_year <= year < until_year`."""
    year = as_column(year)
    return (year >= from_year) & (year < until_year)


def period_weight(year: ColumnOrName, base: Period, target: Period) -> Column:
    """Return -1 in the base period, +1 in the target period and 0 otherwise.

    The base period takes precedence where the two overlap.
    """
    year = as_column(year)
    return F.when(year.between(*base), -1).when(year.between(*target), 1).otherwise(0)


def year_bucket(year: ColumnOrName, width: int = 10) -> Column:
    """Round the year down to a multiple of `width`, by default its decade."""
    if width < 1:
        raise ValueError(f"width must be at least 1, not {width}")
    year = as_column(year)
    return F.try_subtract(year, F.pmod(year, F.lit(width)))


def explode_year_range(first: int, last: int) -> Column:
    """Generate one row per year from `first` to `last`, inclusive."""
    if last < first:
        raise ValueError(f"the last year, {last}, precedes the first, {first}")
    return F.explode(F.sequence(F.lit(first), F.lit(last)))

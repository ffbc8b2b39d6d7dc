"""Yearly genre trends. Titles are counted distinctly, so duplicate rows or genres have no effect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.defaults import FILM_AND_SERIES_TYPES, FROM_YEAR, UNTIL_YEAR
from reelyard.functions.lists import pooled
from reelyard.functions.years import (
    Period,
    explode_year_range,
    in_periods,
    in_year_range,
)
from reelyard.operators.aggregates import count_by, count_distinct_by
from reelyard.plans.titles import filter_title_types, explode_genres


def genre_trends_by_year(
    titles: DataFrame,
    from_year: int = FROM_YEAR,
    until_year: int = UNTIL_YEAR,
    title_types: Sequence[str] = FILM_AND_SERIES_TYPES,
    moving_years: int = 5,
) -> DataFrame:
    """Return each genre's title count and share per year, including years with no titles.

    Also returns the year-over-year change and the moving average over `moving_years` years.
    """
    filtered = filter_title_types(titles, title_types).filter(
        in_year_range("start_year", from_year, until_year)
    )
    # Add a null genre to every title so the yearly totals are computed in the same pass.
    counts = _yearly_counts(
        filtered.withColumn("genres", pooled("genres", F.array(F.lit(None))))
    )
    dense_counts = (
        counts.groupBy("genre")
        .agg(_year_count_map().alias("counts"))
        .withColumn("start_year", explode_year_range(from_year, until_year - 1))
        .select(
            "genre", "start_year", _count_for_year("start_year").alias("title_count")
        )
    )
    count = F.col("title_count")
    year_total = F.max(F.when(F.isnull("genre"), count)).over(
        Window.partitionBy("start_year")
    )
    genre_window = Window.partitionBy("genre").orderBy("start_year")
    return (
        dense_counts.withColumn("share", F.try_divide(count, year_total))
        .filter(F.col("genre").isNotNull())
        .select(
            "*",
            (count - F.lag(count).over(genre_window)).alias("yearly_change"),
            F.avg(count)
            .over(genre_window.rowsBetween(1 - moving_years, 0))
            .alias("moving_mean"),
        )
    )


def forecast_genre_output(
    titles: DataFrame,
    fit_period: Period = (1990, 2020),
    years_ahead: int = 5,
    title_types: Sequence[str] = FILM_AND_SERIES_TYPES,
) -> DataFrame:
    """Forecast each genre's yearly title count from a least-squares linear fit over `fit_period`.

    Years with no titles count as 0, and negative forecasts are clamped to 0. Each year's
    `actual_count` is included for comparison and does not affect the forecast.
    """
    first_year, last_year = fit_period
    if last_year <= first_year:
        raise ValueError("a trend needs a period of at least two years")
    mean_year = (first_year + last_year) / 2
    sum_squares = sum(
        (year - mean_year) ** 2 for year in range(first_year, last_year + 1)
    )
    horizon = last_year + years_ahead
    filtered = filter_title_types(titles, title_types).filter(
        F.col("start_year").between(first_year, horizon)
    )
    training_count = F.when(
        in_periods("start_year", [fit_period]), F.col("title_count")
    )
    fits = (
        _yearly_counts(filtered)
        .groupBy("genre")
        .agg(
            (F.sum(training_count) / (last_year - first_year + 1)).alias("level"),
            (
                F.sum(training_count * (F.col("start_year") - mean_year)) / sum_squares
            ).alias("slope"),
            _year_count_map().alias("counts"),
        )
        .filter(F.col("level") > 0)
    )
    forecast = F.col("level") + F.col("slope") * (F.col("forecast_year") - mean_year)
    return fits.withColumn(
        "forecast_year", explode_year_range(last_year + 1, horizon)
    ).select(
        "genre",
        "forecast_year",
        F.round("slope", 6).alias("slope"),
        F.round(F.greatest(forecast, F.lit(0.0)), 6).alias("forecast"),
        _count_for_year("forecast_year").alias("actual_count"),
    )


def series_running_by_year(
    titles: DataFrame, from_year: int = FROM_YEAR, until_year: int = UNTIL_YEAR
) -> DataFrame:
    """Count the `running`, `started` and `ended` series per genre and year.

    A null end year means the series is still running; rows that end before they start are dropped.
    Series with identical spans are pre-aggregated before the spans are exploded into years.
    """
    # Clamp out-of-range years, which are all equivalent, to bound the number of distinct spans.
    start = F.greatest("start_year", F.lit(from_year - 1))
    end = F.least("end_year", F.lit(until_year))
    overlaps_range = (
        (F.col("start_year") < until_year) & (end >= from_year) & (end >= start)
    )
    series = (
        explode_genres(filter_title_types(titles, ["tvSeries"]).filter(overlaps_range))
        .groupBy("tconst", "genre")
        .agg(
            F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias(
                "spans"
            )
        )
    )
    year = F.col("run_year")

    def count_series_at(boundary: str) -> Column:
        return F.sum(
            F.array_contains(f"spans.{boundary}", year).cast("int") * F.col("series")
        )

    return (
        count_by(series, ["genre", "spans"], "series")
        .withColumn("run_year", explode_year_range(from_year, until_year - 1))
        .filter(
            F.exists("spans", lambda span: year.between(span["start"], span["end"]))
        )
        .groupBy("genre", "run_year")
        .agg(
            F.sum("series").alias("running"),
            count_series_at("start").alias("started"),
            count_series_at("end").alias("ended"),
        )
    )


def _yearly_counts(titles: DataFrame) -> DataFrame:
    return count_distinct_by(
        explode_genres(titles), ["genre", "start_year"], "tconst", "title_count"
    )


def _year_count_map() -> Column:
    return F.map_from_entries(F.collect_list(F.struct("start_year", "title_count")))


def _count_for_year(year_col: str) -> Column:
    return F.coalesce(F.try_element_at("counts", year_col), F.lit(0))

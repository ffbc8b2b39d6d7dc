"""Entry points that backfill the streaming jobs from the archives in `data_dir`.

Each job stores its tables and checkpoint under `output_dir`, which defaults to a new directory in
the shared scratch directory. `options` are passed to the job's constructor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.sources.catalog import Catalog
from reelyard.sources.schemas import CREW, RATINGS, TITLES
from reelyard.storage.scratch import new_scratch_path
from reelyard.streaming.activity import DailyGenreActivityStream
from reelyard.streaming.alerts import AcclaimAlertStream
from reelyard.streaming.bursts import RatingBurstStream
from reelyard.streaming.matching import TitleRatingStream
from reelyard.streaming.rankings import (
    GenreGrowthStream,
    ProlificCrewStream,
    TopGenresStream,
)
from reelyard.streaming.replay import Archive, replay


def stream_genre_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Update the genre growth ranking as raw title files arrive."""
    job = GenreGrowthStream(
        spark, output_dir or new_scratch_path(spark, "genre_growth"), **options
    )
    return replay(
        job, Archive(Catalog(spark, data_dir).lines(TITLES), "line_id", as_text=True)
    )


def stream_prolific_crew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Update each person's distinct title count as crew records arrive."""
    output_dir = output_dir or new_scratch_path(spark, "prolific_crew")
    catalog = Catalog(spark, data_dir)
    job = ProlificCrewStream(catalog.titles, output_dir, **options)
    # Crew records have no arrival time and the counts are order-independent, so order by hash.
    return replay(job, Archive(catalog.crew, F.hash(*CREW.columns)))


def stream_top_genres_by_decade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Update each decade's top genres as rating updates replace existing ratings."""
    output_dir = output_dir or new_scratch_path(spark, "top_genres")
    catalog = Catalog(spark, data_dir)
    job = TopGenresStream(catalog.titles, catalog.ratings, output_dir, **options)
    return replay(job, _get_rating_updates_archive(catalog))


def stream_daily_genre_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily rating activity per genre, handling late and duplicate updates."""
    catalog = Catalog(spark, data_dir)
    job = DailyGenreActivityStream(
        catalog.titles, output_dir or new_scratch_path(spark, "daily_activity")
    )
    return replay(job, _get_rating_updates_archive(catalog))


def stream_acclaim_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Emit an alert when a title enters or leaves the highly rated set."""
    job = AcclaimAlertStream(
        spark, output_dir or new_scratch_path(spark, "acclaim_alerts"), **options
    )
    return replay(job, _get_rating_updates_archive(Catalog(spark, data_dir)))


def stream_rating_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Detect bursts of voting on a title and report how its rating changed."""
    job = RatingBurstStream(
        spark, output_dir or new_scratch_path(spark, "rating_bursts"), **options
    )
    return replay(job, _get_rating_updates_archive(Catalog(spark, data_dir)))


def stream_title_rating_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join titles to ratings from two independent streams of raw lines."""
    catalog = Catalog(spark, data_dir)
    job = TitleRatingStream(
        spark, output_dir or new_scratch_path(spark, "title_ratings")
    )
    return replay(
        job,
        *(Archive(catalog.lines(layout), "line_id") for layout in (TITLES, RATINGS))
    )


def _get_rating_updates_archive(catalog: Catalog) -> Archive:
    return Archive(catalog.rating_updates, "received_at")

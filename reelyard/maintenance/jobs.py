"""Table maintenance jobs over the stored tables, archived delivery and feed in `data_dir`.

The maintained tables are written under `output_dir`, by default a new folder in the shared folder.
A job that is rerun with the same folder resumes from the state stored there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.maintenance import cleaning, deliveries
from reelyard.maintenance.current_ratings import CurrentRatings
from reelyard.maintenance.genre_summary import GenreRatingSummary
from reelyard.maintenance.versions import VersionedCatalog, compare_versions
from reelyard.sources.catalog import Catalog
from reelyard.sources.lines import restore_delivery
from reelyard.sources.schemas import CREW, RATINGS, TITLES
from reelyard.storage.folders import write_table
from reelyard.storage.scratch import new_scratch_path


def merge_title_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered title lines into a stored copy of the titles table."""
    source = Catalog(spark, data_dir)
    table = deliveries.MergedTable(
        spark, TITLES, output_dir or new_scratch_path(spark, "merged_titles")
    )
    table.start_from(source.titles)
    return table.merge(source.lines(TITLES))


def credit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits that the delivery adds to or removes from the stored crew table."""
    source = Catalog(spark, data_dir)
    return deliveries.diff_credits(source.crew, source.lines(CREW))


def upsert_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_per_run: int = 4,
) -> DataFrame:
    """Upsert the feed into the current ratings table in monthly batches.

    Each run stops after `months_per_run` batches, and the next resumes from the stored table.
    """
    output_dir = output_dir or new_scratch_path(spark, "current_ratings")
    source = Catalog(spark, data_dir)
    table = CurrentRatings(spark, output_dir)
    table.start_from(source.ratings)
    while table.catch_up(source.rating_updates, months_per_run):
        table = CurrentRatings(spark, output_dir)
    return table.read()


def refresh_genre_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored rating summary by decade and genre from the delivered rating lines."""
    source = Catalog(spark, data_dir)
    summary = GenreRatingSummary(
        source.titles, output_dir or new_scratch_path(spark, "genre_summary")
    )
    summary.start_from(source.ratings)
    return summary.apply_delivery(source.lines(RATINGS))


def publish_catalog_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the delivery as the next catalog version, and report how the analyses changed.

    Invalid lines are quarantined unless `strict`. Each table's archived lines are restored to one
    text file, because the original file names do not necessarily reflect the line order.
    """
    output_dir = output_dir or new_scratch_path(spark, "catalog_versions")
    source = Catalog(spark, data_dir)
    delivery_dir = f"{output_dir}/delivery"
    single_file_lines = {
        layout: lines.withColumn("file_name", F.lit(layout.dump_name))
        for layout, lines in source.all_lines().items()
    }
    restore_delivery(spark, single_file_lines, delivery_dir)
    catalog = VersionedCatalog(spark, output_dir)
    catalog.start_from(source.all_records())
    version = catalog.publish(delivery_dir, strict)
    changes = compare_versions(catalog.read(version - 1), catalog.read(version))
    return write_table(changes, f"{output_dir}/changes")


def clean_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a catalog deduplicated by id and free of dangling references; return its records.

    The analyses can read `output_dir` like `data_dir`. Removed data is in its `quarantine`.
    """
    output_dir = output_dir or new_scratch_path(spark, "clean_catalog")
    tables = Catalog(spark, data_dir).all_records().values()
    return cleaning.union_catalog_records(
        cleaning.write_clean_catalog(*tables, output_dir)
    )

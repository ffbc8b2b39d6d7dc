"""Jobs that load and validate the archived raw input in `data_dir`.

Each job writes under `output_dir`, which defaults to a new path in the shared scratch directory.
Jobs that read text files first restore them from the archive to `<output_dir>/delivery`.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from reelyard.operators.unions import union_all
from reelyard.session import run_concurrently
from reelyard.sources.catalog import Catalog
from reelyard.sources.lines import restore_delivery, restore_files
from reelyard.sources.loading import load_table, load_files_atomically, validate_lines
from reelyard.sources.resumable import ResumableLoad
from reelyard.sources.schemas import CREW, LAYOUTS, PEOPLE, RATINGS, TITLES, TableLayout
from reelyard.storage.folders import write_table
from reelyard.storage.scratch import new_scratch_path


def load_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the title lines into a typed table, quarantining the invalid ones."""
    return _load_archive(spark, TITLES, data_dir, output_dir)


def load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rating lines into a typed table, quarantining the invalid ones."""
    return _load_archive(spark, RATINGS, data_dir, output_dir)


def load_crew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the crew lines into a typed table, quarantining the invalid ones."""
    return _load_archive(spark, CREW, data_dir, output_dir)


def load_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the person lines into a typed table, quarantining the invalid ones."""
    return _load_archive(spark, PEOPLE, data_dir, output_dir)


def validate_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that would fail a strict load, along with the failure reason."""
    output_dir = output_dir or new_scratch_path(spark, "validate_rows")
    invalid_lines = validate_lines(Catalog(spark, data_dir).all_lines())
    return write_table(invalid_lines, f"{output_dir}/quarantine/all_lines")


def strict_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each file atomically and report which files failed and where."""
    output_dir = output_dir or new_scratch_path(spark, "strict_file_load")
    catalog = Catalog(spark, data_dir)

    def load_source(layout: TableLayout) -> DataFrame:
        return load_files_atomically(catalog.lines(layout), layout, output_dir)

    return union_all(run_concurrently(spark, load_source, LAYOUTS))


def resume_catalog_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Load all files incrementally over several runs and return the stored row counts per file.

    Each run loads one batch of files, and the next resumes using only the ledger, until no
    pending files remain.
    """
    output_dir = output_dir or new_scratch_path(spark, "resume_catalog_load")
    delivery_dir = f"{output_dir}/delivery"
    restore_delivery(spark, Catalog(spark, data_dir).all_lines(), delivery_dir)
    loader = ResumableLoad(spark, delivery_dir, output_dir)
    files_per_run = math.ceil(loader.pending_files().count() / runs)
    while loader.run(max_files=files_per_run):
        loader = ResumableLoad(spark, delivery_dir, output_dir)
    return loader.summary()


def _load_archive(
    spark: SparkSession, layout: TableLayout, data_dir: str, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, f"load_{layout.name}")
    input_path = f"{output_dir}/delivery/{layout.name}"
    restore_files(Catalog(spark, data_dir).lines(layout), input_path)
    return load_table(spark, layout, input_path, output_dir, strict=False)

"""A versioned catalog in which each version is published atomically.

A version is one folder with all four tables, visible only once it contains a commit marker. The
marker is written last and published versions are immutable. A run can therefore be interrupted at
any point, even on storage without atomic folder renames, and readers still get the prior version.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from hashlib import sha256
from itertools import zip_longest

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelyard.maintenance.deliveries import (
    apply_delivery,
    rejected_lines,
    parse_and_persist,
)
from reelyard.operators.memberships import rows_fingerprint
from reelyard.operators.unions import union_all
from reelyard.plans.report import catalog_report
from reelyard.session import run_concurrently
from reelyard.sources.catalog import Catalog
from reelyard.sources.lines import find_inputs, mark_headers, read_numbered_lines
from reelyard.sources.loading import require_valid
from reelyard.sources.parsing import get_invalid_lines
from reelyard.sources.schemas import LAYOUTS, TableLayout
from reelyard.storage.folders import (
    exists,
    make_folder,
    make_marker,
    glob_paths,
    publishing,
)
from reelyard.storage.scratch import materialize, scratch_scope
from reelyard.storage.tables import VERSIONS_MARKER, list_complete_batches

# Each table in a version has a marker file named with this prefix followed by its row count.
ROW_COUNT_MARKER = "_rows-"


class VersionedCatalog:
    """Versions stored under `<folder>/catalog`, numbered from 0. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/catalog"

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        return list_complete_batches(self._spark, self._path)

    def read(self, version: int | None = None) -> Catalog:
        """Return an immutable snapshot of a published version, by default the latest."""
        published = [number for number in self.versions() if version in (None, number)]
        if not published:
            raise LookupError(f"{self._path} has no such version")
        return Catalog(self._spark, self._folder(published[-1]))

    def start_from(self, tables: Mapping[TableLayout, DataFrame]) -> None:
        """Write the four tables as version 0, unless a version already exists."""
        if self.versions():
            return
        with self._publishing(0) as staged:
            run_concurrently(
                self._spark,
                lambda layout: _write_table(tables[layout], layout, staged),
                LAYOUTS,
            )

    def publish(self, input_dir: str, strict: bool = True, header: bool = False) -> int:
        """Upsert a folder of delivered text files, and return the resulting version number.

        The last valid line for each id, in file name order, replaces all rows with that id or is
        inserted. A strict run raises `InvalidLineError` on an invalid line; otherwise such lines
        go to the version's `quarantine`. `header` skips each file's header line. Replaying the
        current version's delivery is detected by its content fingerprint and is a no-op.
        """
        with _stage_delivery(self._spark, input_dir, strict, header) as (
            delivery,
            delivery_marker,
        ):
            version = max(self.versions(), default=-1) + 1
            previous = self.read() if version else None
            if previous and exists(self._spark, f"{previous.folder}/{delivery_marker}"):
                return version - 1
            with self._publishing(version) as staged:
                tables = delivery.items()
                run_concurrently(
                    self._spark,
                    lambda item: _merge_table(*item, previous, staged),
                    tables,
                )
                make_marker(self._spark, f"{staged.folder}/{delivery_marker}")
        return version

    @contextmanager
    def _publishing(self, version: int) -> Iterator[Catalog]:
        make_folder(self._spark, f"{self._path}/{VERSIONS_MARKER}")
        with publishing(self._spark, self._folder(version)) as staging_dir:
            yield Catalog(self._spark, staging_dir)
        make_marker(self._spark, f"{self._folder(version)}/_SUCCESS")

    def _folder(self, version: int) -> str:
        return f"{self._path}/batch={version}"


def compare_versions(previous: Catalog, current: Catalog) -> DataFrame:
    """Compare the headline analyses and table row counts of two versions side by side.

    Returns one row per `analysis`, `decade` and `rank` in either version. `label` and `value` come
    from `current`, `previous_label` and `previous_value` from `previous`; each is null where that
    version lacks the row. Row counts are reported with the table name as `analysis`.
    """
    renames = {name: f"previous_{name}" for name in ("label", "value")}
    metrics = union_all(
        [
            _compute_metrics(current),
            _compute_metrics(previous).withColumnsRenamed(renames),
        ],
        pad=True,
    )
    aggregations = (F.max(name).alias(name) for name in (*renames, *renames.values()))
    return metrics.groupBy("analysis", "decade", "rank").agg(*aggregations)


def _compute_metrics(catalog: Catalog) -> DataFrame:
    report = catalog_report(
        catalog.titles, catalog.ratings, catalog.crew, catalog.people
    )
    row_counts = (
        _row_count(catalog, layout).withColumn("analysis", F.lit(layout.name))
        for layout in LAYOUTS
    )
    # Spark replans a query after every stage, so materialize each report as a separate query.
    return union_all([materialize(report), *row_counts], pad=True)


def _row_count(catalog: Catalog, layout: TableLayout) -> DataFrame:
    """Return a table's row count as `value`, scanning the table only if its marker is missing."""
    for marker in glob_paths(
        catalog.spark, f"{catalog.path(layout.name)}/{ROW_COUNT_MARKER}*"
    ):
        count = F.lit(float(marker.rpartition("-")[2]))
        return catalog.spark.range(1, numPartitions=1).select(count.alias("value"))
    return catalog.records(layout).agg(F.count("*").cast("double").alias("value"))


@contextmanager
def _stage_delivery(
    spark: SparkSession, input_dir: str, strict: bool, header: bool
) -> Iterator[tuple[dict[TableLayout, DataFrame], str]]:
    """Yield each table's parsed lines and the delivery's marker name, computed in a single pass."""
    inputs = find_inputs(spark, input_dir)
    cleanup = ExitStack()

    def stage_table(layout: TableLayout) -> tuple[DataFrame, str]:
        with scratch_scope() as keep:
            lines = read_numbered_lines(spark, inputs[layout])
            if header:
                lines = (
                    mark_headers(lines).filter(~F.col("is_header")).drop("is_header")
                )
            observation = Observation()
            fingerprint = rows_fingerprint("source", "line_id", "line")
            with_source = lines.withColumn("source", F.lit(layout.name))
            table = parse_and_persist(
                with_source.observe(observation, fingerprint.alias("lines")).drop(
                    "source"
                ),
                layout,
            )
            cleanup.callback(table.discard)
            parsed = keep(table)
        if strict:
            require_valid(rejected_lines(parsed), layout)
        return parsed, observation.get["lines"]

    with cleanup:
        tables, fingerprints = zip(*run_concurrently(spark, stage_table, LAYOUTS))
        yield dict(
            zip(LAYOUTS, tables)
        ), f"_delivery-{_compute_fingerprint(fingerprints)}"


def _compute_fingerprint(table_fingerprints: Iterable[str]) -> str:
    # `rows_fingerprint` components are sums, so the per-table values add up to the delivery's.
    components = zip_longest(
        *(map(int, fingerprint.split("_")) for fingerprint in table_fingerprints),
        fillvalue=0,
    )
    return sha256(
        "_".join(str(sum(terms)) for terms in components).encode()
    ).hexdigest()


def _merge_table(
    layout: TableLayout, parsed: DataFrame, previous: Catalog | None, staged: Catalog
) -> None:
    invalid_lines = get_invalid_lines(rejected_lines(parsed), layout)
    invalid_lines.write.parquet(f"{staged.folder}/quarantine/{layout.line_table}")
    with scratch_scope():
        existing = previous.records(layout) if previous else None
        _write_table(apply_delivery(existing, parsed, layout), layout, staged)


def _write_table(records: DataFrame, layout: TableLayout, staged: Catalog) -> None:
    path = staged.path(layout.name)
    observation = Observation()
    records = records.select(layout.columns).observe(
        observation, F.count("*").alias("rows")
    )
    # Every version is retained as a full copy, so the stronger compression is worthwhile.
    records.write.parquet(path, compression="zstd")
    make_marker(staged.spark, f"{path}/{ROW_COUNT_MARKER}{observation.get['rows']}")

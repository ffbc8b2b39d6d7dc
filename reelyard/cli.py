"""Command-line interface. See `python -m reelyard --help`."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelyard.extracts import jobs as extract_jobs
from reelyard.maintenance import jobs as maintenance_jobs
from reelyard.maintenance.versions import VersionedCatalog
from reelyard.models import jobs as model_jobs
from reelyard.network import jobs as network_jobs
from reelyard.plans import jobs as analysis_jobs
from reelyard.plans.report import run_report
from reelyard.session import build_session
from reelyard.sources import jobs as loading_jobs
from reelyard.sources.export import FORMATS, export_result, read_export
from reelyard.sources.lines import MissingInputError
from reelyard.sources.loading import InvalidLineError, archive_delivery, load_catalog
from reelyard.sources.resumable import ResumableLoad
from reelyard.storage.retention import find_superseded_folders
from reelyard.streaming import jobs as streaming_jobs
from reelyard.streaming.replay import ChangedArchiveError

JOB_GROUPS = {
    "Loading": loading_jobs,
    "Analyses": analysis_jobs,
    "Extracts": extract_jobs,
    "Maintenance": maintenance_jobs,
    "Streams": streaming_jobs,
    "Network": network_jobs,
    "Models": model_jobs,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    request = _build_parser().parse_args(argv)
    if request.command == "list":
        _list_jobs()
        return 0
    try:
        request.action(build_session(request.master, dict(request.conf)), request)
    except (MissingInputError, InvalidLineError, ChangedArchiveError) as error:
        print(f"reelyard: {error}", file=sys.stderr)
        return 1
    return 0


def find_jobs(group: str | None = None) -> dict[str, Callable[..., DataFrame]]:
    """Return job functions by name for one of the `JOB_GROUPS`, or for all groups by default."""
    return {
        name: job
        for group_name, module in JOB_GROUPS.items()
        if group in (None, group_name)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _list_jobs() -> None:
    for group in JOB_GROUPS:
        print(group)
        for name, job in find_jobs(group).items():
            print(f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _report(spark: SparkSession, request: argparse.Namespace) -> None:
    run_report(
        spark,
        request.input_dir,
        request.output_dir,
        not request.quarantine,
        request.header,
    )


def _load(spark: SparkSession, request: argparse.Namespace) -> None:
    strict = not request.quarantine
    load_catalog(spark, request.input_dir, request.output_dir, strict, request.header)


def _publish(spark: SparkSession, request: argparse.Namespace) -> None:
    catalog = VersionedCatalog(spark, request.output_dir)
    version = catalog.publish(request.input_dir, not request.quarantine, request.header)
    print(catalog.read(version).folder)


def _resume(spark: SparkSession, request: argparse.Namespace) -> None:
    files_loaded = ResumableLoad(spark, request.input_dir, request.output_dir).run(
        request.max_files
    )
    print(f"Files loaded: {files_loaded}")


def _archive(spark: SparkSession, request: argparse.Namespace) -> None:
    archive_delivery(spark, request.input_dir, request.output_dir)


def _superseded(spark: SparkSession, request: argparse.Namespace) -> None:
    for folder in find_superseded_folders(spark, request.output_dir, request.keep):
        print(folder)


def _run(spark: SparkSession, request: argparse.Namespace) -> None:
    job = find_jobs()[request.job]
    options = {name: _parse_value(text) for name, text in request.set}
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = request.output_dir
    result_df = job(spark, request.data_dir, **options)
    if request.output_dir:
        result_dir = f"{request.output_dir}/result"
        export_result(result_df, result_dir, [request.format])
        result_df = read_export(spark, result_dir, request.format, result_df.schema)
    result_df.show(request.rows, truncate=60)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master; by default the configured one"
    )
    session_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)

    io_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    io_parser.add_argument(
        "input_dir", help="the folder with the four tab-separated inputs"
    )
    io_parser.add_argument("output_dir", help="the folder to write to")

    validation_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    validation_parser.add_argument(
        "--header", action="store_true", help="skip each file's header line"
    )
    validation_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set invalid lines aside instead of failing",
    )

    parser = argparse.ArgumentParser(
        prog="reelyard", description="Catalogue analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "report",
        parents=[validation_parser],
        help="load raw files and run the four headline analyses",
    ).set_defaults(action=_report)
    subparsers.add_parser(
        "load", parents=[validation_parser], help="load raw files into typed tables"
    ).set_defaults(action=_load)
    subparsers.add_parser(
        "publish",
        parents=[validation_parser],
        help="apply raw files as a new version and print its folder",
    ).set_defaults(action=_publish)
    resume_parser = subparsers.add_parser(
        "resume",
        parents=[io_parser],
        help="load the raw files that no earlier run has finished",
    )
    resume_parser.add_argument(
        "--max-files", type=int, help="stop after this many files"
    )
    resume_parser.set_defaults(action=_resume)
    subparsers.add_parser(
        "archive",
        parents=[io_parser],
        help="store raw files as tables of numbered lines",
    ).set_defaults(action=_archive)
    superseded_parser = subparsers.add_parser(
        "superseded",
        parents=[session_parser],
        help="list a job's folders that are safe to remove",
    )
    superseded_parser.add_argument(
        "output_dir", help="the folder that the job writes to"
    )
    superseded_parser.add_argument(
        "--keep", type=int, default=2, help="states of each table to retain"
    )
    superseded_parser.set_defaults(action=_superseded)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[session_parser], help="run a job on stored tables"
    )
    run_parser.add_argument(
        "job", choices=list(find_jobs()), metavar="job", help="a name from `list`"
    )
    run_parser.add_argument("data_dir", help="the folder with the stored tables")
    run_parser.add_argument(
        "output_dir", nargs="?", help="where to write the result and any tables"
    )
    run_parser.add_argument(
        "--set", help="a parameter of the job, its value in JSON", **key_value_kwargs
    )
    run_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="that of the result"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.set_defaults(action=_run)
    return parser

"""Tests for the CLI, using synthetic input files."""

from pathlib import Path

import pytest

from reelyard import cli
from reelyard.sources.schemas import LAYOUTS
from tests.support import rows

EXPECTED_REPORT = """\
Genres that grew most
    1. Drama (+5)
Best genres of each decade
  2010s  1. Drama (9.0000)
Best directors
    1. Zoë Example (9.0000)
Most prolific directors and writers
    1. Zoë Example (5)
"""


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


@pytest.fixture
def delivery(tmp_path):
    """Write the four input files under their dump file names, each with a header line."""
    lines = {
        "titles": [f"t{n}\tmovie\tx\tx\t0\t2015\t\\N\t90\tDrama" for n in range(5)],
        "ratings": [f"t{n}\t9.0\t10000" for n in range(5)],
        "crew": [f"t{n}\tn1\t\\N" for n in range(5)],
        "people": ["n1\tZoë Example\t\\N\t\\N\t\\N\t\\N"],
    }
    for layout in LAYOUTS:
        text = "\n".join(["\t".join(layout.columns), *lines[layout.name]])
        (tmp_path / layout.dump_name).write_text(text, encoding="utf-8")
    return str(tmp_path)


@pytest.mark.parametrize("flag", ["--header", "--quarantine"])
def test_report_is_printed_and_saved(spark, delivery, capsys, flag):
    assert cli.main(["report", delivery, f"{delivery}/out", flag]) == 0
    assert capsys.readouterr().out == EXPECTED_REPORT
    assert spark.read.parquet(f"{delivery}/out/report").count() == 4


def test_report_fails_on_invalid_line_by_default(delivery, capsys):
    assert cli.main(["report", delivery, f"{delivery}/out"]) == 1
    assert "invalid titles line in title.basics.tsv" in capsys.readouterr().err
    assert not list(Path(delivery, "out").glob("*.parquet"))


def test_missing_input_error_names_the_table(tmp_path, capsys):
    assert cli.main(["report", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "no input for titles" in capsys.readouterr().err


def test_runs_job_on_loaded_tables_with_parameter_overrides(delivery):
    tables_dir = f"{delivery}/tables"
    output_dir = f"{delivery}/out"
    assert cli.main(["load", delivery, tables_dir, "--header"]) == 0
    options = ["--set", "base=[2015, 2015]", "--format", "csv"]
    assert cli.main(["run", "genre_growth", tables_dir, output_dir, *options]) == 0
    (csv_path,) = Path(output_dir).glob("result/csv/*.csv")
    assert csv_path.read_text() == "rank,genre,growth\n1,Drama,-5\n"


def test_resume_loads_only_remaining_files(delivery, capsys):
    assert cli.main(["resume", delivery, f"{delivery}/out", "--max-files", "3"]) == 0
    assert cli.main(["resume", delivery, f"{delivery}/out"]) == 0
    assert capsys.readouterr().out == "Files loaded: 3\nFiles loaded: 1\n"
    assert cli.main(["run", "genre_growth", f"{delivery}/out"]) == 0
    assert "|   1|Drama|     5|" in capsys.readouterr().out


def test_validates_archived_input(spark, delivery):
    tables_dir = f"{delivery}/tables"
    output_dir = f"{delivery}/out"
    assert cli.main(["archive", delivery, tables_dir]) == 0
    assert cli.main(["run", "validate_rows", tables_dir, output_dir]) == 0
    header_df = spark.read.parquet(f"{output_dir}/result/parquet").select(
        "source", "line_id"
    )
    assert sorted(rows(header_df)) == [
        ("people_lines", 1),
        ("rating_lines", 1),
        ("title_lines", 1),
    ]


def test_lists_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    job_names = [words[0] for words in entries]
    assert "top_directors" in job_names and len(set(job_names)) == len(job_names)
    assert all(len(words) > 3 for words in entries)


def test_runs_job_on_published_version(delivery, capsys):
    assert cli.main(["publish", delivery, f"{delivery}/out"]) == 1
    assert cli.main(["publish", delivery, f"{delivery}/out", "--header"]) == 0
    version_dir = capsys.readouterr().out.strip()
    assert cli.main(["run", "top_directors", version_dir]) == 0
    assert "Zoë Example" in capsys.readouterr().out

"""Tests for loading raw text files. All records and malformed lines are synthetic."""

import gzip
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

from reelyard.sources import jobs
from reelyard.sources.catalog import Catalog
from reelyard.sources.lines import (
    MissingInputError,
    find_inputs,
    read_lines,
    read_numbered_lines,
    restore_files,
)
from reelyard.sources.loading import (
    InvalidLineError,
    load_table,
    load_files_atomically,
    read_records,
)
from reelyard.sources.parsing import parse_lines, parse_valid_records
from reelyard.sources.resumable import ResumableLoad
from reelyard.sources.schemas import CREW, LINE_SCHEMA, PEOPLE, RATINGS, TITLES
from tests.catalogs import write_catalog
from tests.support import (
    Stopped,
    assert_same_rows,
    crash_at_write,
    rows,
    settings,
    table,
)

RATING_HEADER = "tconst\taverageRating\tnumVotes"


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_parse_error_reports_first_invalid_field(spark):
    expected = [
        ("t\t7.5\t10", None, None),
        ("t\t7.5\t10\t\t", None, None),
        ("\t 7.5e0 \t+010", None, None),
        ("", "field_count", None),
        ("\t\t", "field_count", None),
        ("t\t7.5\t", "field_count", None),
        ("t\t7.5\t10\tx", "field_count", None),
        ("\\N\tx\tx", "missing_required", "tconst"),
        ("t\tNaN\t\\N", "bad_number", "average_rating"),
        ("t\t\t10", "bad_number", "average_rating"),
        ("t\t7.5\t\\N", "missing_required", "num_votes"),
        ("t\t7.5\t1.5", "bad_number", "num_votes"),
        (RATING_HEADER, "bad_number", "average_rating"),
    ]
    lines_df = table(spark, "line string", [case[:1] for case in expected])
    assert (
        rows(parse_lines(lines_df, RATINGS).select("line", "reason", "field"))
        == expected
    )


@pytest.mark.parametrize(
    ("layout", "line", "record"),
    [
        (
            TITLES,
            't\t\t"Ōpen\t \\N\t0\t1999\t\\N\t\\N\ta,,\\N,',
            ("t", "", '"Ōpen', " \\N", 0, 1999, None, None, ["a", "", "\\N"]),
        ),
        (CREW, "t\t\t,", ("t", [""], [])),
        (CREW, "tconst\tdirectors\twriters", ("tconst", ["directors"], ["writers"])),
        (
            PEOPLE,
            "n\t\\N\t-44\t\\N\t\\N\tt1,t1",
            ("n", None, -44, None, None, ["t1", "t1"]),
        ),
    ],
)
def test_parsing_preserves_text_verbatim(spark, layout, line, record):
    assert rows(
        parse_valid_records(table(spark, "line string", [(line,)]), layout)
    ) == [record]


def test_strict_read_fails_even_when_all_columns_are_pruned(spark, tmp_path):
    path = write_lines(tmp_path / "ratings.tsv", "t1\t7.5\t10", "t2\t7.5\tmany")
    with pytest.raises(SparkRuntimeException, match="bad_number in num_votes"):
        read_records(spark, RATINGS, path).count()


def test_failed_strict_load_preserves_existing_table(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    load_table(
        spark, RATINGS, write_lines(tmp_path / "good.tsv", "t1\t7.5\t10"), output_dir
    )
    with pytest.raises(InvalidLineError, match=r"bad\.tsv \(field_count\): t3"):
        load_table(
            spark,
            RATINGS,
            write_lines(tmp_path / "bad.tsv", "t2\t1\t1", "t3"),
            output_dir,
        )
    assert rows(spark.read.parquet(f"{output_dir}/ratings.parquet")) == [
        ("t1", 7.5, 10)
    ]


def test_lenient_load_quarantines_all_invalid_lines(spark, tmp_path):
    path = write_lines(
        tmp_path / "in" / "a b+c.tsv", "t1\t7.5\t10", "", "", "t1\t7.5\t10"
    )
    loaded_df = load_table(spark, RATINGS, path, str(tmp_path), strict=False)
    assert rows(loaded_df) == [("t1", 7.5, 10)] * 2
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "rating_lines"))
    assert (
        rows(quarantined_df)
        == [("rating_lines", "a b+c.tsv", "", "field_count", None)] * 2
    )


def test_header_must_be_first_line_and_start_with_id_column(spark, tmp_path):
    write_lines(tmp_path / "a.tsv", RATING_HEADER, "t1\t1\t1", RATING_HEADER)
    write_lines(tmp_path / "b.tsv", "tconst2\t2\t2")
    expected = [
        ("a.tsv", "t1\t1\t1"),
        ("a.tsv", RATING_HEADER),
        ("b.tsv", "tconst2\t2\t2"),
    ]
    assert_same_rows(read_lines(spark, str(tmp_path), header=True), expected)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8"}):
        assert_same_rows(read_lines(spark, str(tmp_path), header=True), expected)


def test_archive_round_trips_across_many_input_splits(spark, tmp_path):
    file_names = ["1", "a=b %20.tsv", "big.tsv", "big.tsv"]
    archive = [
        (n + 1, file_names[n // 50], f"line {n}" if n % 7 else "") for n in range(200)
    ]
    small_split_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "100",
    }
    with settings(spark, small_split_conf):
        restore_files(table(spark, LINE_SCHEMA, archive[::-1]), str(tmp_path / "files"))
        assert_same_rows(read_numbered_lines(spark, str(tmp_path / "files")), archive)


def test_archive_round_trips_file_names_and_lines_that_need_escaping(spark, tmp_path):
    file_names = ["", "__HIVE_DEFAULT_PARTITION__", "~", "~a"]
    lines = ["\ufefft1", "\x1b\ufefft2", "\x1bt3"]
    archive = [
        (line_id, *row)
        for line_id, row in enumerate(product(file_names, lines), start=1)
    ]
    restore_files(table(spark, LINE_SCHEMA, archive), str(tmp_path / "files"))
    assert_same_rows(read_numbered_lines(spark, str(tmp_path / "files")), archive)


def test_file_with_empty_name_is_loaded_once(spark, tmp_path):
    catalog_dir = write_catalog(
        tmp_path, {"rating_lines": [(1, "", "t1\t1\t1"), (2, "a.tsv", "t2")]}
    )
    expected = [("rating_lines", "", 1, 0), ("rating_lines", "a.tsv", 0, 1)]
    assert_same_rows(jobs.resume_catalog_load(spark, catalog_dir), expected)


def test_find_inputs_supports_all_naming_conventions(spark, tmp_path):
    write_lines(tmp_path / "title.basics.tsv", "one")
    write_lines(tmp_path / "crew" / "part.tsv", "one")
    (tmp_path / "ratings-00001.tsv.gz").write_bytes(gzip.compress(b"one\n"))
    with pytest.raises(MissingInputError, match="no input for people"):
        find_inputs(spark, str(tmp_path))
    write_lines(tmp_path / "people.tsv", "one")
    for path in find_inputs(spark, str(tmp_path)).values():
        assert rows(read_lines(spark, path).select("line")) == [("one",)]


def test_atomic_load_writes_no_records_from_failed_file(spark, tmp_path):
    archive = [
        (1, "good", RATING_HEADER),
        (2, "bad", "t1\t1\t1"),
        (3, "good", "t2\t2\t2"),
        (5, "bad", RATING_HEADER),
        (8, "bad", ""),
    ]
    report = load_files_atomically(
        table(spark, LINE_SCHEMA, archive), RATINGS, str(tmp_path)
    )
    assert_same_rows(
        report.drop("source"), [("good", "loaded", 1, None), ("bad", "failed", 0, 5)]
    )
    assert rows(spark.read.parquet(str(tmp_path / "ratings.parquet"))) == [
        ("t2", 2.0, 2, "good")
    ]


def test_file_name_filter_prunes_other_files(spark, tmp_path):
    write_lines(tmp_path / "a b.tsv", "wanted")
    (tmp_path / "c.tsv.gz").write_bytes(b"not a gzip file")
    df = read_lines(spark, str(tmp_path))
    assert rows(df.filter(df.file_name.isin("a b.tsv", "d.tsv"))) == [
        ("a b.tsv", "wanted")
    ]


def test_resume_after_crash_before_commit_loads_each_line_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    write_lines(input_dir / "crew.tsv", "t1\tn1\t\\N")
    write_lines(input_dir / "people.tsv", "n1")
    write_lines(input_dir / "titles.tsv")
    for i in range(3):
        write_lines(input_dir / f"ratings-{i}.tsv", *[f"t{i}\t5\t1"] * 2, "broken")

    def create_loader():
        return ResumableLoad(spark, str(input_dir), str(tmp_path / "out"))

    assert create_loader().run(max_files=3) == 3
    with pytest.raises(Stopped), crash_at_write("finished_files"):
        create_loader().run()
    assert create_loader().records(RATINGS).count() == 2
    assert rows(Catalog(spark, str(tmp_path / "out")).ratings) == [("t0", 5.0, 1)] * 2
    with pytest.raises(Stopped), crash_at_write(
        "finished_files", from_batch=2, afterwards=True
    ):
        create_loader().run(files_per_batch=1)
    assert create_loader().run() == 0
    expected = [("crew_lines", "crew.tsv", 1, 0), ("people_lines", "people.tsv", 0, 1)]
    expected += [("rating_lines", f"ratings-{i}.tsv", 2, 1) for i in range(3)]
    assert_same_rows(create_loader().summary(), expected)

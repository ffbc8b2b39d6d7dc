from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelyard.session import default_settings
from reelyard.storage import buckets
from reelyard.storage.buckets import BucketLayout
from reelyard.storage.folders import publishing, publishing_together, write_table
from reelyard.storage.retention import find_superseded_folders
from reelyard.storage.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    store,
)
from reelyard.storage.tables import (
    KeyedTable,
    CompactedLog,
    StaticTable,
    VersionedTable,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    get_physical_plan,
    rows,
    settings,
    table,
)

SCHEMA = "key string, value int"


def get_parent_folder(url: str) -> Path:
    return Path(urlparse(url).path).parent


def get_input_folder(df) -> Path:
    return get_parent_folder(df.inputFiles()[0])


def test_overwrite_is_atomic_and_backs_up_previous_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(table(spark, SCHEMA, [("old", 1)]), path)
    with pytest.raises(Stopped), publishing(spark, path) as staging_dir:
        table(spark, SCHEMA, [("lost", 2)]).write.parquet(staging_dir)
        raise Stopped
    assert rows(spark.read.parquet(path)) == [("old", 1)]
    assert rows(write_table(table(spark, SCHEMA, [("new", 3)]), path)) == [("new", 3)]
    (backup_dir,) = tmp_path.glob("_replaced/*/table")
    assert rows(spark.read.parquet(str(backup_dir))) == [("old", 1)]


def test_multi_table_publish_is_all_or_nothing(spark, tmp_path):
    write_table(table(spark, SCHEMA, [("old", 1)]), str(tmp_path / "one"))
    with pytest.raises(OSError), publishing_together(
        spark, str(tmp_path), ["one", "two"]
    ) as staging_dir:
        table(spark, SCHEMA, [("new", 2)]).write.parquet(f"{staging_dir}/one")
    assert rows(spark.read.parquet(str(tmp_path / "one"))) == [("old", 1)]


def test_partitioned_write_preserves_null_partition_and_column_order(spark, tmp_path):
    records = [(1990, "a"), (None, "b")]
    df = table(spark, "decade int, name string", records)
    assert_same_rows(write_table(df, str(tmp_path / "table"), ["decade"]), records)
    assert len(list((tmp_path / "table").glob("decade=*"))) == 2


def test_scratch_table_is_stored_in_checkpoint_dir_until_discarded(spark):
    scratch = store(table(spark, SCHEMA, [("a", 1), ("b", 2)]), total=F.sum("value"))
    folder = get_input_folder(scratch.rows)
    assert scratch.figures == {"total": 3}
    assert folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    scratch.discard()
    assert not folder.exists()


def test_scratch_scope_discards_only_its_own_tables(spark):
    outer_dir = get_input_folder(materialize(spark.range(1)))
    with scratch_scope() as retain:
        inner_dir = get_input_folder(materialize(spark.range(1)))
        retained_dir = get_input_folder(retain(store(spark.range(1))))
    assert outer_dir.exists() and retained_dir.exists() and not inner_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "1", "reelyard.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("reelyard.example") == "on"
    assert spark.conf.get("reelyard.example", None) is None


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(spark, tmp_path):
    log = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert rows(log.read_all()) == []
    log.write(0, table(spark, SCHEMA, [("a", 0)]))
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_text("half a file")
    assert log.next_batch() == 1 and rows(log.read_latest()) == [("a", 0)]
    log.write(1, table(spark, SCHEMA, [("b", 1)]))
    log.write(1, table(spark, SCHEMA, [("c", 1)]))
    assert_same_rows(log.read_all(), [("a", 0), ("c", 1)])
    assert rows(log.read_latest(before=1)) == [("a", 0)]


@pytest.mark.parametrize("fold_every", [2, 16])
def test_keyed_table_reads_same_rows_with_and_without_compaction(
    spark, tmp_path, fold_every
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], fold_every=fold_every
    )
    keyed_table.upsert(0, table(spark, SCHEMA, [("a", 9), ("b", 9), ("c", 9)]))
    keyed_table.upsert(1, table(spark, SCHEMA, [("a", 1)]))
    deletes_df = table(spark, SCHEMA, [("b", 9), ("c", 9)])
    keyed_table.upsert(2, table(spark, SCHEMA, [("c", 2)]), deletes_df)
    assert_same_rows(keyed_table.read(), [("a", 1), ("c", 2)])
    assert_same_rows(keyed_table.read(before=1), [("a", 9), ("b", 9), ("c", 9)])


def test_precedence_columns_override_batch_order(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], precedence=["value"]
    )
    keyed_table.upsert(0, table(spark, SCHEMA, [("a", 5), ("b", None)]))
    keyed_table.upsert(1, table(spark, SCHEMA, [("a", 4), ("b", 4)]))
    assert_same_rows(keyed_table.read(), [("a", 5), ("b", 4)])


def test_log_compaction_reduces_folders_scanned(spark, tmp_path):
    path = str(tmp_path / "a log")
    log = CompactedLog(
        spark, path, SCHEMA, BucketLayout(spark, path, ["key"]), fold_every=2
    )
    records = [("ab"[batch_id % 2], batch_id) for batch_id in range(7)]
    for batch_id, record in enumerate(records):
        log.write(batch_id, table(spark, SCHEMA, [record]))
    for before in (0, 3, 4, 7):
        assert_same_rows(log.read(before), records[:before])
    assert len({Path(file).parent for file in log.read(7).inputFiles()}) == 3
    assert_same_rows(
        log.read(7, wanted=table(spark, SCHEMA, [("b", 0), ("c", 0)])), records[1::2]
    )


def test_key_lookup_prunes_buckets_and_does_not_shuffle_table(spark, tmp_path):
    records = [(str(i), i) for i in range(200)]
    StaticTable(spark, str(tmp_path), SCHEMA, "key").start_from(
        table(spark, SCHEMA, records)
    )
    for file in tmp_path.glob("batch=0/*.parquet"):
        if "7" not in pq.read_table(file)["key"].to_pylist():
            file.write_text("damaged on purpose")
    read_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, read_conf):
        reopened_table = StaticTable(spark, str(tmp_path), SCHEMA, "key")
        matched_df = reopened_table.find(table(spark, SCHEMA, [("7", 0)]))
        assert get_physical_plan(matched_df).count(
            "Exchange"
        ) == 1 and "Sort" not in get_physical_plan(matched_df)
        assert rows(matched_df) == [("7", 7)]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(("bucket_count", "shuffles"), [("8", 0), ("3", 1)])
def test_batch_keys_are_shuffled_only_when_bucket_counts_differ(
    spark, tmp_path, bucket_count, shuffles
):
    static_table = StaticTable(spark, f"{tmp_path}/static", SCHEMA, "key")
    path = f"{tmp_path}/keyed"
    with settings(spark, {"spark.sql.shuffle.partitions": bucket_count}):
        static_table.start_from(
            table(spark, SCHEMA, [(key, 1) for key in (*"abcdef", "", None)])
        )
    keyed_table = KeyedTable(
        spark, path, SCHEMA, ["key"], buckets=BucketLayout(spark, path, ["key"])
    )
    keyed_table.upsert(
        0, table(spark, SCHEMA, [(key, 0) for key in (*"aaez", "", None)])
    )
    keyed_table.upsert(1, table(spark, SCHEMA, []))
    matched_df = static_table.find(keyed_table.keys_of(0))
    assert get_physical_plan(matched_df).count("Exchange") == shuffles
    assert_same_rows(matched_df, [("a", 1), ("e", 1), ("", 1)])
    assert rows(static_table.find(keyed_table.keys_of(1))) == []


def test_hot_key_is_sharded_across_buckets_and_lookup_returns_all_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_SHARD", 10)
    log = CompactedLog(
        spark,
        str(tmp_path),
        SCHEMA,
        BucketLayout(spark, str(tmp_path), ["key"], ["value"]),
    )
    hot_rows = [("hot", i) for i in range(1000)]
    log.write(0, table(spark, SCHEMA, [*hot_rows[:900], ("cold", 0)]))
    log.write(1, table(spark, SCHEMA, hot_rows[900:]))
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("*/*.parquet"))
        < 300
    )
    assert_same_rows(log.read(2, wanted=table(spark, SCHEMA, hot_rows[:2])), hot_rows)


def test_superseded_folders_exclude_those_needed_for_reads_or_restarts(spark, tmp_path):
    versioned_table = VersionedTable(spark, f"{tmp_path}/versions", SCHEMA)
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ["key"], fold_every=2)
    log = CompactedLog(spark, f"{tmp_path}/log", SCHEMA, fold_every=2)
    for batch_id in (0, 1, 2, 3):
        for write in (versioned_table.write, keyed_table.upsert, log.write):
            write(batch_id, table(spark, SCHEMA, [("a", batch_id)]))
    versioned_table.write(3, table(spark, SCHEMA, []))
    superseded_folders = find_superseded_folders(spark, str(tmp_path))
    assert [folder.partition(f"{tmp_path}/")[2] for folder in superseded_folders] == [
        *(
            f"{name}/batch={batch_id}"
            for name in ("keyed/changes", "log")
            for batch_id in (0, 1)
        ),
        *(f"versions/{name}" for name in ("_replaced", "batch=0", "batch=1")),
    ]
    for read in (versioned_table.read_latest, keyed_table.read, log.read):
        required_folders = {
            get_parent_folder(file)
            for before in (3, 4)
            for file in read(before).inputFiles()
        }
        assert required_folders.isdisjoint(
            Path(urlparse(folder).path) for folder in superseded_folders
        )

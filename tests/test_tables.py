"""Tests for table sinks and shared storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import get_data_dir, rows, get_scan_metrics
from touchline import storage
from touchline.session import configure
from touchline.sinks import clustering
from touchline.sinks import table as table_module
from touchline.sinks.table import Table
from touchline.sources.tables import read_table


@pytest.fixture
def pairs(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key int, value string"
    ).coalesce(1)


def test_upsert_replaces_all_rows_for_affected_keys_only(spark, output, pairs):
    table = Table(spark, output, ["key"])
    table.upsert(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    before_df = table.read()
    table.upsert(pairs((1, "new"), (4, "added")), scope=pairs((1, None), (3, None)))

    assert rows(Table(spark, output, ["key"]).read()) == [
        (1, "new"),
        (2, "c"),
        (4, "added"),
    ]
    assert rows(before_df) == [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    assert rows(table.rows_of(pairs((1, None), (4, None)).select("key"))) == [
        (1, "new"),
        (4, "added"),
    ]
    assert rows(table.rows_of(pairs().select("key"))) == []
    with pytest.raises(ValueError, match="keys"):
        Table(spark, output).read()


def test_failed_write_is_not_visible_to_readers(spark, output, pairs):
    table = Table(spark, output, ["key"])
    table.upsert(pairs((1, "a")))
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            pairs((1, "b"), (2, "c")).selectExpr(
                "key", "if(key = 2, raise_error('lost'), value) AS value"
            )
        )
    assert rows(table.read()) == [(1, "a")]
    table.upsert(pairs((2, "c")))
    assert rows(table.read()) == [(1, "a"), (2, "c")]


def test_compaction_limits_batches_read_without_deleting_files(
    spark, output, pairs, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_BATCHES", 4)
    table = Table(spark, output, ["key"])
    for batch_index in range(4):
        table.upsert(pairs((batch_index % 2, str(batch_index))))
    assert rows(table.read()) == [(0, "2"), (1, "3")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert len(list(Path(output).iterdir())) == 5


def test_small_upsert_does_not_compact_large_table(spark, output, pairs, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_BATCHES", 2)
    table = Table(spark, output, ["key"])
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS key", "sha1(string(id)) AS value")
    )
    table.upsert(pairs((1, "changed")))
    assert len(list(Path(output).iterdir())) == 2


def test_clustered_lookup_of_low_and_high_keys_prunes_files_and_rows(spark, output):
    table = Table(spark, output, ["snapshot_id", "manager_id"], clustered=True)
    table.upsert(
        spark.range(600_000).selectExpr(
            "if(id < 200000, 0, id % 200) AS snapshot_id", "id AS manager_id"
        )
    )
    lookup_keys = [(0, 77), (199, 200_199)]
    result_df = table.rows_of(
        spark.createDataFrame(lookup_keys, "snapshot_id bigint, manager_id bigint")
    )
    assert sorted(result_df.collect()) == lookup_keys

    files_scanned, rows_scanned = get_scan_metrics(
        result_df, "numFiles", "numOutputRows"
    )
    assert files_scanned <= len(table.read().inputFiles()) // 4
    assert rows_scanned <= 100_000


def test_clustered_lookup_of_scattered_snapshots_scans_under_ten_percent(spark, output):
    key_schema = "snapshot_id bigint, endpoint string"
    row_count = 70_000 * 12
    table = Table(spark, output, ["snapshot_id", "endpoint"], clustered=True)
    table.upsert(
        spark.range(row_count).selectExpr(
            "id % 70000 AS snapshot_id", "'entry/' || id div 70000 AS endpoint"
        )
    )
    lookup_keys = sorted(
        (id, f"entry/{entry}")
        for id in Random(1).sample(range(70_000), 350)
        for entry in (id % 7, 9)
    )
    late_keys = [(lookup_keys[-1][0], "late")]
    table.upsert(spark.createDataFrame(late_keys, key_schema))

    result_df = Table(spark, output, table.keys, clustered=True).rows_of(
        spark.createDataFrame(lookup_keys + late_keys, key_schema)
    )
    assert sorted(result_df.collect()) == lookup_keys + late_keys
    assert get_scan_metrics(result_df, "numOutputRows")[0] < row_count / 10


@pytest.mark.parametrize(("terms", "cells"), [(100, 1000), (2, 1000), (2, 3)])
def test_clustered_lookup_handles_edge_case_keys_at_any_filter_granularity(
    spark, output, monkeypatch, terms, cells
):
    monkeypatch.setattr(clustering, "MOST_TERMS", terms)
    monkeypatch.setattr(clustering, "MOST_CELLS", cells)
    edge_case_strings = ["", "it's", "a\\", "${x}", "\uffff", "😀"]
    stored_rows = [
        (id, text)
        for id in (-(2**63), -1, 0, 7, 2**63 - 1)
        for text in edge_case_strings
    ]
    table = Table(spark, output, ["key", "value"], clustered=True)
    table.upsert(spark.createDataFrame(stored_rows, "key bigint, value string"))
    lookup_df = spark.createDataFrame(
        [*stored_rows[::4], (7, None), (None, ""), (8, "")], "key bigint, value string"
    )
    assert rows(table.rows_of(lookup_df)) == sorted(stored_rows[::4])


def test_scratch_tables_are_deleted_and_saved_tables_persist(spark, pairs):
    with storage.scratch_tables(spark) as save:
        scratch_df = save(pairs((1, "a")))
        (scratch_file,), saved_df = scratch_df.inputFiles(), storage.saved(scratch_df)
    assert not storage.glob(spark, scratch_file)
    assert rows(saved_df) == [(1, "a")]


def test_read_table_does_not_modify_session_config(spark):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    read_table(new_session, get_data_dir("sf0.001"), "teams").count()
    assert new_session.conf.getAll == original_conf


def test_unwritten_table_does_not_exist_and_raises_on_read(spark, output):
    assert not Table(spark, output).exists()
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def make_stub_session(master, settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_checkpoint_dir_or_local_default():
    assert (
        storage.get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    assert storage.get_shared_folder(make_stub_session("local[2]", {})).startswith(
        "file:"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_stub_session(master, {}))


def test_configure_preserves_user_settings(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert configure(spark).conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"

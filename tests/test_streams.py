"""Streaming tests for out-of-order files, restarts and failures in the middle of a micro-batch."""

import uuid
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    get_data_dir,
    make_records,
    make_response,
    rows,
    run_concurrently,
    fail_after_upsert,
    table,
)
from touchline.plans import get_query_catalogue, sql
from touchline.session import CLUSTER_SETTINGS
from touchline.sinks.table import Table
from touchline.sources.responses import ATTEMPT_KEY, DOCUMENT_KEY
from touchline.sources.schemas import TABLES
from touchline.sources.tables import stream_table
from touchline.streaming import crawl, game

# Stream name -> (source table, table whose upsert is followed by one injected failure).
STREAMS = {
    "stream_response_intake": ("payloads", "documents"),
    "stream_crawl_progress": ("payloads", "collection_facts"),
    "stream_fetch_health": ("payloads", "fetch_health"),
    "stream_outages": ("payloads", "failures"),
    "stream_league_table": ("fixtures", "standings"),
    "stream_price_changes": ("players", "player_sightings"),
    "stream_manager_totals": ("manager_gameweeks", "current_results"),
    "stream_captain_leaders": ("picks", "captain_counts"),
}


class StreamSourceDir:
    """A table directory used as a streaming file source."""

    def __init__(self, folder, name):
        self.folder, self.name = str(folder), name
        Path(folder, f"{name}.parquet").mkdir()

    def deliver(self, records):
        arrow_table = (
            make_arrow_table(self.name, records)
            if isinstance(records, list)
            else records
        )
        staging_path = Path(self.folder, f"{self.name}.parquet", ".arriving")
        pq.write_table(arrow_table, staging_path)
        staging_path.rename(staging_path.with_name(f"{uuid.uuid4().hex}.parquet"))

    def stream(self, spark):
        return stream_table(spark, self.folder, self.name, files_per_batch=1)


@pytest.fixture(scope="module")
def disturbed_runs(spark, tmp_path_factory):
    """Run each stream three times, adding a shuffled third of its rows each time. Inject a failure into the second run."""
    sample_dir = get_data_dir("sf0.001")
    source_dirs = {}
    for name, (source_table, _) in STREAMS.items():
        folder = tmp_path_factory.mktemp(name)
        for static_table in TABLES.keys() - {source_table}:
            (folder / f"{static_table}.parquet").symlink_to(
                f"{sample_dir}/{static_table}.parquet"
            )
        source_dirs[name] = StreamSourceDir(folder, source_table)

    def run_stream(run_index, name):
        source_dir = source_dirs[name]
        all_rows = pq.read_table(f"{sample_dir}/{source_dir.name}.parquet")
        splits = np.array_split(np.random.default_rng(13).permutation(len(all_rows)), 3)
        duplicate_indices = splits[max(run_index - 1, 0)][::4]
        source_dir.deliver(all_rows.take([*splits[run_index], *duplicate_indices]))
        return get_query_catalogue()[name](
            spark, source_dir.folder, f"{source_dir.folder}/output"
        )

    first_runs = run_concurrently(spark, STREAMS, partial(run_stream, 0))
    with fail_after_upsert(*[failure_table for _, failure_table in STREAMS.values()]):
        failed_runs = run_concurrently(spark, STREAMS, partial(run_stream, 1))
    return (
        first_runs,
        failed_runs,
        run_concurrently(spark, STREAMS, partial(run_stream, 2)),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_arrival_order_restarts_and_replays(
    disturbed_runs, name
):
    first_run, failed_run, last_run = (runs[name] for runs in disturbed_runs)
    first_run.result()
    with pytest.raises(StreamingQueryException, match="Stopped"):
        failed_run.result()
    assert_matches_sql(
        last_run.result().toArrow(), get_data_dir("sf0.001"), sql.load_statement(name)
    )


def test_late_arriving_lower_attempt_replaces_stored_body(spark, tmp_path, output):
    source_dir = StreamSourceDir(tmp_path, "payloads")
    pipeline = crawl.response_intake(source_dir.stream(spark), output)
    source_dir.deliver(
        [
            make_response("fixtures/", "[3]", attempt=3),
            make_response("fixtures/", None, attempt=4, status=None),
        ]
    )
    assert rows(
        pipeline.catch_up(), "kept_attempt body_bytes attempts failures last_status"
    ) == [(3, 3, 2, 1, None)]
    # The truncated body is synthetic test data.
    source_dir.deliver(
        [
            make_response("fixtures/", "[1", attempt=1),
            make_response("fixtures/", '"é"', attempt=2),
        ]
    )
    assert rows(
        pipeline.catch_up(), "kept_attempt body_bytes attempts failures last_status"
    ) == [(2, 4, 4, 2, None)]
    assert rows(
        Table(spark, f"{output}/bodies", DOCUMENT_KEY).read(), "attempt body"
    ) == [(2, '"é"')]
    quarantine_df = Table(spark, f"{output}/quarantine", ATTEMPT_KEY).read()
    assert rows(quarantine_df, "attempt reason body") == [
        (1, "bad_json", "[1"),
        (4, "http_status", None),
    ]


def test_stream_reads_partition_columns(spark, tmp_path, output):
    results_df = table(
        "manager_gameweeks",
        [{"snapshot_id": 5, "manager_id": 7, "gw": 1, "fetched_at": at(0)}],
    )
    results_df.write.partitionBy("snapshot_id").json(
        f"{tmp_path}/manager_gameweeks.jsonl"
    )
    pipeline = game.manager_totals(
        stream_table(spark, str(tmp_path), "manager_gameweeks"), output
    )
    assert rows(pipeline.catch_up(), "snapshot_id manager_id gameweeks") == [(5, 7, 1)]


def test_late_failure_merges_two_outages(spark, tmp_path, output):
    def make_failures(*seconds):
        return [
            make_response(f"entry/{second}/", None, status=503, fetched_at=at(second))
            for second in seconds
        ]

    source_dir = StreamSourceDir(tmp_path, "payloads")
    pipeline = crawl.outages(source_dir.stream(spark), output)
    source_dir.deliver(make_failures(0, 1, 2, 3, 4, 24, 25, 26, 27, 28, 38.001))
    assert rows(pipeline.catch_up()) == [
        (1, at(0), at(4), 5, 5),
        (1, at(24), at(28), 5, 5),
    ]
    source_dir.deliver(make_failures(14))
    assert rows(pipeline.catch_up()) == [(1, at(0), at(28), 11, 11)]


def test_late_player_record_retracts_price_change_with_cluster_state_store(
    spark, setting, tmp_path, output
):
    for key, value in CLUSTER_SETTINGS.items():
        setting(key, value)
    snapshots_df = table(
        "snapshots",
        make_records("snapshot_id season_id captured_at", (1, 1, at(0)), (2, 1, at(9))),
    )
    source_dir = StreamSourceDir(tmp_path, "players")
    pipeline = game.price_changes(source_dir.stream(spark), snapshots_df, output)
    source_dir.deliver(
        make_records("snapshot_id id ord now_cost", (1, 7, 0, 50), (2, 7, 0, 53))
    )
    assert rows(pipeline.catch_up()) == [(2, 7, 1, at(9), 50, 53, 3)]
    source_dir.deliver(make_records("snapshot_id id ord now_cost", (2, 7, 1, None)))
    assert rows(pipeline.catch_up()) == []


def test_running_stream_drops_only_rows_behind_watermark(spark, tmp_path, output):
    source_dir = StreamSourceDir(tmp_path, "payloads")
    pipeline = crawl.fetch_health(
        source_dir.stream(spark),
        output,
        length="1 hour",
        every="1 hour",
        lateness="2 hours",
    )
    query = pipeline.follow("0 seconds")
    try:
        for attempt, hours in enumerate([(0, 9), (0, 8)], start=1):
            source_dir.deliver(
                [
                    make_response(
                        f"entry/{hour}/", "{}", attempt, fetched_at=at(3600 * hour)
                    )
                    for hour in hours
                ]
                * 2
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(pipeline.table.read(), "window_start attempts") == [
        (at(3600 * hour), 1) for hour in (0, 8, 9)
    ]


@pytest.fixture(scope="module")
def started_empty(spark, tmp_path_factory):
    """Run each stream twice on an empty source directory."""
    folders = {name: tmp_path_factory.mktemp(name) for name in STREAMS}

    def run_stream_twice(name):
        folder = folders[name]
        source_table = STREAMS[name][0]
        for static_table in TABLES.keys() - {source_table}:
            (folder / f"{static_table}.parquet").symlink_to(
                f"{get_data_dir('sf0.001')}/{static_table}.parquet"
            )
        StreamSourceDir(folder, source_table)
        return [
            get_query_catalogue()[name](
                spark, str(folder), f"{folder}/output"
            ).toArrow()
            for _ in range(2)
        ]

    return run_concurrently(spark, STREAMS, run_stream_twice)


@pytest.mark.parametrize("name", STREAMS)
def test_empty_source_returns_no_rows_with_expected_schema(started_empty, name):
    for actual in started_empty[name].result():
        assert_matches_sql(
            actual, get_data_dir("sf0.001"), f"{sql.load_statement(name)} LIMIT 0"
        )


def test_micro_batch_rewrites_only_outages_adjacent_to_new_failures(
    spark, tmp_path, output
):
    def make_failures(seconds):
        return [
            make_response(f"entry/{second}/", None, status=503, fetched_at=at(second))
            for second in seconds
        ]

    source_dir = StreamSourceDir(tmp_path, "payloads")
    pipeline = crawl.outages(source_dir.stream(spark), output)
    source_dir.deliver(
        make_failures(
            [
                *range(0, 501, 10),
                *range(512, 1003, 10),
                1022,
                1032,
                1042,
                1052,
                *range(9000, 9005),
            ]
        )
    )
    pipeline.catch_up()
    source_dir.deliver(make_failures([1012]))
    assert rows(pipeline.catch_up(), "started_at ended_at failures") == [
        (at(0), at(500), 51),
        (at(512), at(1052), 55),
        (at(9000), at(9004), 5),
    ]
    rewritten_df = spark.read.parquet(str(max(Path(output, "outages").glob("batch=*"))))
    assert set(rows(rewritten_df, "started_at")) == {(at(512),)}

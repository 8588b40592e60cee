"""Tests for incremental refresh with deliveries that correct earlier ones. All responses are synthetic."""

import json
from types import SimpleNamespace

import pytest

from tests.support import (
    Stopped,
    payloads,
    make_response,
    rows,
    run_concurrently,
    fail_before_upsert,
)
from tests.test_publish import make_crawl, list_parquet_files
from touchline.cli import main
from touchline.jobs.refresh import refresh
from touchline.sinks.published import QUARANTINE, PublishedTables

INITIAL_DELIVERY = [
    *make_crawl(1),
    *make_crawl(2),
    *make_crawl(3),
    *make_crawl(4, second_team=1),
    make_response("unknown/", None, 1, 500, snapshot_id=5),
]


def make_corrected_delivery():
    """Build a corrected version of the initial delivery.

    Snapshot 1 has a different score and loses its picks, snapshot 2 only gains redundant or failed
    attempts, and snapshot 6 is new.
    """
    corrected_fixtures = [
        {
            "event": 1,
            "team_h": 1,
            "team_a": 2,
            "team_h_score": 4,
            "team_a_score": 1,
            "finished": True,
        }
    ]
    overrides = {
        (1, "fixtures/"): {"body": json.dumps(corrected_fixtures)},
        (1, "entry/7/event/1/picks/"): {"status": 404},
    }
    return [
        *(
            row | overrides.get((row["snapshot_id"], row["endpoint"]), {})
            for row in reversed(INITIAL_DELIVERY)
        ),
        make_response("fixtures/", [], attempt=2, snapshot_id=2),
        make_response("entry/8/", None, status=503, snapshot_id=2),
        make_response("bootstrap-static/", {"total_players": 900}, snapshot_id=6),
    ]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Load the initial delivery, interrupt the corrected one before it commits, then retry it."""
    output = str(tmp_path_factory.mktemp("tables"))
    first_report = rows(refresh(payloads(*INITIAL_DELIVERY), output))
    with fail_before_upsert("manifest"), pytest.raises(Stopped):
        refresh(payloads(*make_corrected_delivery()), output)
    tables_after_failure = PublishedTables(spark, output)
    second_report = rows(refresh(payloads(*make_corrected_delivery()), output))
    return SimpleNamespace(
        output=output,
        first=first_report,
        stopped=tables_after_failure,
        second=second_report,
    )


def test_report_lists_changes_for_each_delivery(refreshed):
    totals = (None, 1, 1, 6, 3)
    assert refreshed.first == [
        *((id, "added", 6, *totals) for id in (1, 2, 3, 4)),
        (5, "added", 0, None, None, 0, 0, 0),
    ]
    assert refreshed.second == [
        (1, "replaced", 2, None, 1, 5, 6, 0),
        *((id, "kept", 0, *totals) for id in (2, 3, 4)),
        (5, "kept", 0, None, None, 0, 0, 0),
        (6, "added", 1, 900, None, 0, 0, 0),
    ]


def test_reader_is_isolated_from_uncommitted_and_later_deliveries(refreshed):
    league_df, picks_df = (
        refreshed.stopped.table(name).filter("snapshot_id = 1")
        for name in ("league_table", "picks")
    )
    assert (rows(league_df, "position team"), picks_df.count()) == (
        [(1, "BBB"), (2, "AAA")],
        2,
    )


def test_unchanged_snapshots_are_not_rebuilt_but_new_failures_are_quarantined(
    spark, refreshed
):
    fixtures_df = spark.read.parquet(f"{refreshed.output}/fixtures")
    assert rows(fixtures_df.groupBy("snapshot_id").count()) == [
        (1, 3),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    quarantined_df = (
        PublishedTables(spark, refreshed.output)
        .table(QUARANTINE)
        .filter("snapshot_id = 2")
    )
    assert rows(quarantined_df, "endpoint") == [("element-summary/2/",), ("entry/8/",)]


def test_incremental_refresh_matches_full_load_for_every_table(
    spark, refreshed, tmp_path
):
    refresh(payloads(*make_corrected_delivery()), str(tmp_path))
    readers = PublishedTables(spark, refreshed.output), PublishedTables(
        spark, str(tmp_path)
    )
    table_names = {folder.name for folder in tmp_path.iterdir()} - {"manifest"}
    futures = run_concurrently(
        spark,
        table_names,
        lambda name: [rows(reader.table(name)) for reader in readers],
    )
    assert len(table_names) == 16
    for name in table_names:
        incremental_rows, full_load_rows = futures[name].result()
        assert incremental_rows == full_load_rows != [], name
    assert {row[0] for row in futures["league_table"].result()[0]} == {1, 2, 3}


def test_redelivering_same_responses_writes_nothing(spark, refreshed, tmp_path):
    files_before = list_parquet_files(refreshed.output)
    payloads(*make_corrected_delivery()[::-1], *make_crawl(3)).filter(
        "snapshot_id < 4"
    ).write.parquet(f"{tmp_path}/payloads.parquet")
    main(["refresh", str(tmp_path), refreshed.output, "--save", f"{tmp_path}/report"])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert rows(report_df) == [
        (id, "kept", 0, *totals) for id, _, _, *totals in refreshed.second[:3]
    ]
    assert list_parquet_files(refreshed.output) == files_before


def test_delivery_with_nothing_to_rebuild_writes_only_metadata_and_quarantine(output):
    refresh(payloads(*make_crawl(1)), output)
    files_before = list_parquet_files(output)
    report_df = refresh(
        payloads(*make_crawl(1), make_response("fixtures/", [], attempt=2)), output
    )
    assert rows(report_df, "action goals") == [("kept", 1)]
    assert {
        file.parents[1].name for file in list_parquet_files(output) - files_before
    } == {"manifest", "document_digests", QUARANTINE}

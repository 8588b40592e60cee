"""Tests for interrupted, resumed and repeated publish runs. All responses are synthetic."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import Stopped, payloads, make_response, rows, fail_before_upsert
from touchline.jobs.publish import publish
from touchline.plans import ingestion, league, managers, players
from touchline.sinks.published import (
    PublishRun,
    due_runs,
    compute_fingerprints,
    read_published,
)

EXPECTED_ROW_COUNTS = {
    "teams": 2,
    "players": 2,
    "gameweeks": 1,
    "fixtures": 1,
    "appearances": 2,
    "player_history": 2,
    "managers": 1,
    "manager_gameweeks": 1,
    "picks": 2,
    "league_table": 2,
    "difficulty_grid": 2,
    "opponent_grid": 2,
    "player_names": 2,
    "next_deadline": 1,
    "quarantined_responses": 1,
}


def make_crawl(snapshot_id, second_team=2):
    """Build the responses for one snapshot, with a malformed summary for player 2."""
    bootstrap = {
        "teams": [
            {"id": 1, "short_name": "AAA"},
            {"id": second_team, "short_name": "BBB"},
        ],
        "elements": [{"id": 1, "team": 1}, {"id": 2, "team": 2}],
        "events": [{"id": 1, "is_next": True, "deadline_time": "2024-08-01T00:00:00Z"}],
    }
    bodies = {
        "bootstrap-static/": bootstrap,
        "fixtures/": [
            {
                "event": 1,
                "team_h": 1,
                "team_a": 2,
                "team_h_score": 0,
                "team_a_score": 1,
                "finished": True,
            }
        ],
        "element-summary/1/": {"history": [{"gw": 1, "total_points": 6}, {"gw": 2}]},
        "element-summary/2/": "<html>",
        "entry/7/": {"id": 7, "squad_name": "Seven"},
        "entry/7/history/": {
            "current": [{"gw": 1, "points": 3}, {"gw": 1, "points": 13}]
        },
        "entry/7/event/1/picks/": {
            "entry_history": {"transfers": 2},
            "picks": [
                {"slot": 1, "player_id": 1, "multiplier": 2},
                {"slot": 2, "player_id": 3, "multiplier": 1},
            ],
        },
    }
    return [
        make_response(endpoint, body, snapshot_id=snapshot_id)
        for endpoint, body in bodies.items()
    ]


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_publish_recovers_from_interruption_and_ingests_late_responses(spark, output):
    def count_by_snapshot(name):
        return dict(
            rows(read_published(spark, output, name).groupBy("snapshot_id").count())
        )

    initial_responses = [*make_crawl(1), *make_crawl(2, second_team=1)]
    manifest = rows(publish(payloads(*initial_responses), output))
    assert manifest == [
        (1, 2, 2, 1, 1, 2, 1, "partial"),
        (2, 2, 2, 1, 1, 2, 1, "refused"),
    ]
    assert rows(read_published(spark, output, "refused_snapshots")) == [
        (2, "repeated_team_id")
    ]
    assert rows(read_published(spark, output, "league_table"), "position team") == [
        (1, "BBB"),
        (2, "AAA"),
    ]

    updated_df = payloads(
        *initial_responses,
        *make_crawl(3),
        make_response("element-summary/2/", {"history": [{"gw": 1}]}, attempt=2),
    )
    with fail_before_upsert("manifest"), pytest.raises(Stopped):
        publish(updated_df, output)
    assert count_by_snapshot("teams") == count_by_snapshot("player_history") == {1: 2}
    input_files = read_published(spark, output, "teams").inputFiles()
    assert len({Path(file).parent for file in input_files if "run=" in file}) == 1
    assert rows(read_published(spark, output, "picks"), "transfers") == [(2,), (2,)]

    manifest = rows(publish(updated_df, output), "snapshot_id history_rows state")
    assert manifest == [(1, 3, "complete"), (2, 2, "refused"), (3, 2, "partial")]
    assert count_by_snapshot("player_history") == {1: 3, 3: 2}
    assert {
        name: count_by_snapshot(name)[3] for name in EXPECTED_ROW_COUNTS
    } == EXPECTED_ROW_COUNTS
    assert spark.read.parquet(f"{output}/refused_snapshots").count() == 1

    files_before = list_parquet_files(output)
    assert (
        rows(publish(updated_df, output), "snapshot_id history_rows state") == manifest
    )
    assert list_parquet_files(output) == files_before


def test_failure_in_second_backlog_run_keeps_first_run_committed(spark, output):
    backlog_df = payloads(*make_crawl(5), *make_crawl(6), *make_crawl(70))
    original_commit = PublishRun.commit
    committed = []

    def commit_once(run, entries):
        if committed:
            raise Stopped
        committed.append(original_commit(run, entries))

    with mock.patch.object(PublishRun, "commit", commit_once), pytest.raises(Stopped):
        publish(backlog_df, output, responses_per_run=14)
    assert rows(
        read_published(spark, output, "teams").select("snapshot_id").distinct()
    ) == [(5,), (6,)]
    assert rows(
        publish(backlog_df, output, responses_per_run=14), "snapshot_id team_rows"
    ) == [(5, 2), (6, 2), (70, 2)]
    assert len(list(Path(output, "teams").iterdir())) == 3
    assert read_published(spark, output, "teams").count() == 6


@pytest.mark.parametrize("job", [ingestion.snapshot_publish, ingestion.gameweek_review])
def test_analyses_run_on_ingested_tables(spark, tmp_path, output, job):
    payloads(*make_crawl(1)).write.parquet(f"{tmp_path}/payloads.parquet")
    job(spark, str(tmp_path), output)
    assert rows(league.team_form(spark, output), "team_id form") == [(1, "L"), (2, "W")]
    assert rows(players.player_form(spark, output), "player_id gw points") == [
        (1, 1, 6),
        (1, 2, 0),
    ]
    assert rows(
        managers.squad_scores(spark, output), "manager_id gw score reported_points"
    ) == [(7, 1, 12, 13)]


def test_rerunning_review_overwrites_only_the_reprocessed_snapshot(
    spark, tmp_path, output
):
    unlisted_response = make_response(
        "element-summary/3/", {"history": [{"gw": 1, "total_points": 50}]}
    )
    late_response = make_response(
        "element-summary/2/",
        {"history": [{"gw": 1, "total_points": 9}]},
        attempt=2,
        snapshot_id=2,
    )
    payloads(
        *make_crawl(1), unlisted_response, *make_crawl(2, second_team=1)
    ).write.parquet(f"{tmp_path}/first/payloads.parquet")
    payloads(*make_crawl(2, second_team=1), late_response).write.parquet(
        f"{tmp_path}/second/payloads.parquet"
    )
    squad_stats = (1, 12.0, 7, "Seven", 13.0)
    for folder, top_player in (("first", 1), ("second", 2)):
        review = rows(ingestion.gameweek_review(spark, f"{tmp_path}/{folder}", output))
        assert review == [
            (1, 1, 1, 1, *squad_stats),
            (2, 1, 1, top_player, *squad_stats),
        ]


def test_corrected_body_replaces_snapshot_despite_equal_counts_attempts_and_timestamps(
    spark, tmp_path, output
):
    for folder, ids in (("first", [1]), ("corrected", [1, 2])):
        bootstrap = make_response(
            "bootstrap-static/", {"events": [{"id": id} for id in ids]}
        )
        payloads(bootstrap, *make_crawl(2)).write.parquet(
            f"{tmp_path}/{folder}/payloads.parquet"
        )
        review_df = ingestion.gameweek_review(spark, f"{tmp_path}/{folder}", output)
        assert rows(review_df, "snapshot_id gw") == [*((1, id) for id in ids), (2, 1)]
    assert (
        spark.read.parquet(f"{output}/gameweeks").filter("snapshot_id = 2").count() == 1
    )
    with pytest.raises(ValueError, match="not written by publish"):
        publish(payloads(), output)


def test_fingerprint_ignores_order_and_duplicates_but_detects_changed_responses():
    first = make_response("entry/1/", "{}")
    second = make_response("entry/2/", "")
    changes = [
        {"body": " "},
        {"body": None},
        {"status": 500},
        {"status": None},
        {"attempt": 2},
        {"endpoint": "x"},
    ]
    swapped = [first | {"body": ""}, second | {"body": "{}"}]
    deliveries = [
        [first, second],
        [second, first, second],
        [first],
        swapped,
        *([first, second | change] for change in changes),
    ]
    payloads_df = payloads(
        *[
            row | {"snapshot_id": id}
            for id, delivery in enumerate(deliveries)
            for row in delivery
        ]
    )
    fingerprints = [
        fingerprint
        for _, fingerprint in rows(
            compute_fingerprints(payloads_df), "snapshot_id fingerprint"
        )
    ]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(fingerprints) - 1
    )


@pytest.mark.parametrize("count", [1, 10])
def test_unordered_backlog_is_scanned_twice_regardless_of_run_count(
    spark, output, count
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    backlog_df = (
        payloads(*[row for id in range(40) for row in make_crawl(id)])
        .orderBy(F.rand(1))
        .coalesce(1)
    )
    with due_runs(
        backlog_df.mapInArrow(count_rows, backlog_df.schema),
        output,
        "test",
        280 // count,
    ) as runs:
        counts_per_run = [
            dict(rows(run.payloads.groupBy("snapshot_id").count())) for run in runs
        ]
        assert [list(counts) for counts in counts_per_run] == [
            [id for (id,) in rows(run.snapshots, "snapshot_id")] for run in runs
        ]
    assert [item for counts in counts_per_run for item in counts.items()] == [
        (id, 7) for id in range(40)
    ]
    assert (len(runs), rows_read.value) == (count, 2 * 280)
    assert max(map(len, counts_per_run)) <= 40 // count + 1

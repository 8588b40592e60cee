"""Tests for batch job idempotency, failure recovery and late-arriving data. All responses are synthetic."""

import pytest

from tests.support import (
    Stopped,
    at,
    extra_as_json,
    make_records,
    payloads,
    make_response,
    rows,
    squad,
    fail_before_upsert,
    table,
)
from touchline.functions.endpoints import PICKS, SUMMARY
from touchline.jobs import intake, loads, merges, screening
from touchline.sinks.table import Table


def summary(player_id, points, attempt=1):
    history = [{"total_points": total_points} for total_points in points]
    return make_response(f"element-summary/{player_id}/", {"history": history}, attempt)


def test_ingest_upserts_only_new_documents_and_lower_attempts(output):
    assert rows(intake.ingest_responses(payloads(), output)) == []
    initial_df = payloads(
        make_response("fixtures/", " [1] ", attempt=3),
        make_response("entry/1/", "{}", attempt=2),
    )
    for _ in range(2):
        ingested_df = intake.ingest_responses(initial_df, output)
        assert rows(ingested_df, "kind attempt body") == [
            ("fixtures", 3, " [1] "),
            ("profile", 2, "{}"),
        ]
    late_df = payloads(
        make_response("fixtures/", "[2]", attempt=1),
        make_response("entry/1/", "[]", attempt=5),
        make_response("x", "1"),
    )
    ingested_df = intake.ingest_responses(late_df, output)
    assert rows(ingested_df, "kind attempt body") == [
        ("fixtures", 1, "[2]"),
        ("other", 1, "1"),
        ("profile", 2, "{}"),
    ]
    assert all("/kind=" in file for file in ingested_df.inputFiles())


def test_quarantine_preserves_raw_body(spark, output):
    for _ in range(2):
        intake.quarantine_responses(
            payloads(
                make_response("fixtures/", "[{ "), make_response("entry/1/", "{}")
            ),
            output,
        )
    assert rows(Table(spark, f"{output}/quarantine").read(), "reason body") == [
        ("bad_json", "[{ ")
    ]


def test_rejected_snapshots_are_reported_and_excluded(spark, output, caplog):
    payloads_df = payloads(
        make_response("bootstrap-static/", {"teams": [{"id": 1}]}),
        make_response(
            "bootstrap-static/", {"teams": [{"id": 1}, {"id": 1}]}, snapshot_id=2
        ),
    )
    [teams_df] = intake.get_validated_lists(payloads_df, output, "teams")
    assert rows(teams_df, "snapshot_id id") == [(1, 1)]
    assert rows(Table(spark, f"{output}/refused_snapshots").read()) == [
        (2, "repeated_team_id")
    ]
    assert "refused snapshots: 1" in caplog.text


def test_reloading_snapshot_overwrites_only_its_own_rows(output):
    def make_bootstrap(snapshot_id, team_ids, gameweek_ids):
        body = {
            "teams": [{"id": id} for id in team_ids],
            "events": [{"id": id} for id in gameweek_ids],
        }
        return make_response("bootstrap-static/", body, snapshot_id=snapshot_id)

    loads.load_lists(
        payloads(make_bootstrap(1, [1, 2], [1]), make_bootstrap(2, [3], [4])),
        output,
        "teams",
        "gameweeks",
    )
    tables = loads.load_lists(
        payloads(make_bootstrap(1, [7], [])), output, "teams", "gameweeks"
    )
    assert rows(tables["teams"], "snapshot_id id") == [(1, 7), (2, 3)]
    assert rows(tables["gameweeks"], "snapshot_id id") == [(2, 4)]


def test_loading_picks_and_profiles_is_idempotent(spark, output):
    payloads_df = payloads(
        make_response(
            "entry/7/event/2/picks/", {"picks": [{"player_id": 5}, {"player_id": 5}]}
        ),
        make_response("entry/7/", {"squad_name": "Reds"}),
    )
    for _ in range(2):
        assert rows(loads.load_picks(payloads_df, output), "gw ord player_id") == [
            (2, 0, 5),
            (2, 1, 5),
        ]
        assert rows(
            loads.load_profiles(payloads_df, output), "manager_id squad_name"
        ) == [(7, "Reds")]
    assert (
        spark.read.parquet(f"{output}/picks").count()
        == Table(spark, f"{output}/picks", PICKS.keys).read().count()
    )


def test_resumed_history_collection_matches_uninterrupted_run(spark, output):
    initial = [
        summary(1, [1, 2]),
        summary(2, [3, 4, 5], attempt=2),
        summary(3, [6], attempt=2),
    ]
    payloads_df = payloads(
        *initial,
        summary(1, [99], attempt=2),
        summary(2, [7]),
        summary(3, []),
        summary(4, [None, 8]),
    )
    loads.collect_histories(payloads(*initial), output)
    with fail_before_upsert("progress"), pytest.raises(Stopped):
        loads.collect_histories(payloads_df, output)

    for _ in range(2):
        progress = rows(
            loads.collect_histories(payloads_df, output),
            "player_id attempt history_rows points",
        )
        assert progress == [(1, 1, 2, 3), (2, 1, 1, 7), (3, 1, 0, 0), (4, 1, 2, 8)]
        history_df = Table(spark, f"{output}/history", SUMMARY.keys).read()
        assert rows(history_df, "player_id total_points") == [
            (1, 1),
            (1, 2),
            (2, 7),
            (4, None),
            (4, 8),
        ]


def test_combine_histories_preserves_extra_fields_and_reports_missing_histories(
    spark, output, caplog
):
    payloads_df = payloads(
        make_response(
            "bootstrap-static/",
            {"elements": [{"id": 1}, {"id": 1}, {"id": 2}, {"id": 2}, {}]},
        ),
        make_response(
            "element-summary/1/", {"history": [{"gw": 3, "saves": 4, "player_id": 99}]}
        ),
        summary(9, [1]),
    )
    combined_df = extra_as_json(loads.combine_histories(payloads_df, output))
    assert rows(combined_df, "player_id gw extra") == [(1, 3, '{"saves":4}')]
    assert rows(Table(spark, f"{output}/players_without_history").read()) == [(1, 2)]
    assert "players without history: 1" in caplog.text


@pytest.fixture
def snapshots():
    records = make_records(
        "snapshot_id season_id captured_at",
        (1, 1, at(10)),
        (2, 1, at(20)),
        (3, 1, at(0)),
        (4, 1, at(10)),
    )
    return table("snapshots", records)


def test_merge_keeps_latest_snapshot_and_is_idempotent(output, snapshots):
    columns = "snapshot_id manager_id country"
    existing = make_records(
        columns, (1, 1, "A"), (1, 2, None), (1, 3, "A"), (1, 4, "A")
    )
    incoming = make_records(
        columns,
        (2, 1, None),
        (2, 2, None),
        (3, 3, "B"),
        (4, 4, "B"),
        (3, 5, "B"),
        (9, 6, "B"),
    )
    for _ in range(2):
        merges.MANAGER_DIRECTORY.start_from(
            table("managers", existing), snapshots, output
        )
        directory_df = merges.MANAGER_DIRECTORY.merge(
            table("managers", incoming), snapshots, output
        )
        assert rows(directory_df, "manager_id snapshot_id country action") == [
            (1, 2, None, "updated"),
            (2, 2, None, "confirmed"),
            (3, 1, "A", "kept"),
            (4, 1, "A", "kept"),
            (5, 3, "B", "inserted"),
        ]


def test_merge_into_empty_table_inserts_last_record_per_match(output, snapshots):
    fixtures_df = table("fixtures", make_records("id event", (1, 5), (1, 6), (None, 7)))
    assert rows(
        merges.MATCH_STATES.merge(fixtures_df, snapshots, output), "id event action"
    ) == [(1, 6, "inserted")]


def test_late_arriving_snapshot_corrects_adjacent_scd2_versions(output, snapshots):
    def load(*observations):
        players_df = table(
            "players", make_records("snapshot_id id now_cost", *observations)
        )
        versions_df = merges.update_player_versions(players_df, snapshots, output)
        return rows(
            versions_df, "player_id version now_cost valid_from valid_to sightings"
        )

    unchanged_row = (2, 1, None, at(0), None, 1)
    assert load((3, 1, 50), (2, 1, 50), (3, 2, None)) == [
        (1, 1, 50, at(0), None, 2),
        unchanged_row,
    ]
    assert load((1, 1, 55)) == [
        (1, 1, 50, at(0), at(10), 1),
        (1, 2, 55, at(10), at(20), 1),
        (1, 3, 50, at(20), None, 1),
        unchanged_row,
    ]


def test_squad_validation_writes_each_pick_to_exactly_one_table(spark, output):
    players_df = table("players", [{"id": id} for id in range(15)])
    violations_df = screening.validate_squads(
        table("picks", (squad(1, range(15)) + squad(2, range(4))) * 2),
        players_df,
        output,
    )
    assert rows(violations_df) == [(1, 2, 1, "size")]
    assert rows(Table(spark, f"{output}/clean_picks").read()) == rows(
        table("picks", squad(1, range(15)))
    )
    quarantined_df = (
        Table(spark, f"{output}/quarantined_picks").read().drop("broken_rules")
    )
    assert rows(quarantined_df) == rows(table("picks", squad(2, range(4))))

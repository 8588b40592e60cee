"""Check that no single task holds the players of every snapshot. All API responses are synthetic."""

import pytest

from tests.scaling.support import get_shuffle_task_counts
from tests.support import (
    make_records,
    payloads,
    get_physical_plan,
    recorded_plans,
    make_response,
    rows,
    table,
)
from touchline.jobs import loads
from touchline.operators import histories, partitions
from touchline.sinks.table import Table
from touchline.sources import season

MAX_ID = 10**18 - 1
LISTED_HISTORIES = [(1, 1, 1), (1, MAX_ID, 1), (2, 2, 2)]


@pytest.fixture(autouse=True)
def everything_looks_small(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1g")
    setting("spark.sql.adaptive.autoBroadcastJoinThreshold", "1g")


@pytest.fixture
def stored():
    player_ids_by_snapshot = {
        1: [1, 1, 3, 4, 0, -1, None, MAX_ID, MAX_ID + 1],
        2: ["2", 3],
    }
    summary_keys = [
        (1, player_id)
        for player_id in (1, 1, 2, "03", 0, -1, "null", MAX_ID, MAX_ID + 1)
    ] + [(2, 1), (2, 2), (3, 1)]
    return payloads(
        *[
            make_response(
                "bootstrap-static/",
                {
                    "elements": [
                        {"id": player_id} for player_id in player_ids_by_snapshot[n]
                    ]
                },
                snapshot_id=n,
            )
            for n in player_ids_by_snapshot
        ],
        *[
            make_response(
                f"element-summary/{player_id}/", {"history": [{"gw": n}]}, snapshot_id=n
            )
            for n, player_id in summary_keys
        ],
        make_response("element-summary/4/", {"history": []}),
    )


def test_finds_histories_and_players_without_history_without_broadcast(
    spark, stored, output
):
    with recorded_plans(spark) as plans:
        result = loads.combine_histories(stored, output)
    assert rows(result, "snapshot_id player_id gw") == LISTED_HISTORIES
    players_without_history = Table(spark, f"{output}/players_without_history").read()
    assert rows(players_without_history) == [
        (1, -1),
        (1, 0),
        (1, 3),
        (1, MAX_ID + 1),
        (2, 3),
    ]
    assert ["Broadcast" in plan for plan in plans[None]] == [False, False]


def test_summary_join_shuffles_only_the_player_side(spark, stored, output, monkeypatch):
    monkeypatch.setattr(partitions, "BYTES_PER_TASK", 8)
    [num_tasks] = get_shuffle_task_counts(
        histories.select_history_documents(stored), "snapshot_id", "endpoint"
    )
    with recorded_plans(spark) as plans:
        loads.combine_histories(stored, output)
    assert num_tasks >= 20 and len(plans[None]) == 2
    for plan in plans[None]:
        planner_exchanges = "\n".join(
            line for line in plan.splitlines() if "ENSURE_REQUIREMENTS" in line
        )
        assert (
            get_shuffle_task_counts(planner_exchanges, "snapshot_id", "endpoint").count(
                num_tasks
            )
            == 1
        )


def test_extracts_all_fields_without_broadcasting_players(spark, stored):
    with recorded_plans(spark) as plans:
        result = histories.extract_history_with_all_fields(
            histories.select_history_documents(stored),
            season.extract_player_ids(stored),
        )
    assert rows(result, "snapshot_id player_id gw") == LISTED_HISTORIES
    assert "LeftSemi" in plans[None][0] and "Broadcast" not in plans[None][0]


def test_joins_appearances_to_listed_players_without_broadcast():
    appearance_keys = [
        (snapshot_id, player_id)
        for snapshot_id in (1, 2)
        for player_id in (*range(9), None)
        for _ in range(2)
    ]
    listed_players = table(
        "players",
        make_records(
            "snapshot_id id", (1, 0), (1, 1), (1, 1), (1, None), (2, 2), (3, 3)
        ),
    )
    result = histories.filter_to_listed_players(
        table("appearances", make_records("snapshot_id player_id", *appearance_keys)),
        listed_players,
    )
    assert rows(result, "snapshot_id player_id") == [
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
    ]
    assert "Broadcast" not in get_physical_plan(result)
    assert len(get_shuffle_task_counts(result, "snapshot_id", "player_id")) == 2

"""Test named queries against hand-computed results on small tables. All rows are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    at,
    make_records,
    make_response,
    rows,
    run_concurrently,
    squad,
)
from touchline.plans import get_query_catalogue

TEAMS = make_records("id short_name", (2, "BBB"), (1, "AAA"), (3, "CCC"))
GAMEWEEKS = make_records("id is_next", (5, False), (6, True), (7, True))
FIXTURES = make_records(
    "id event team_h team_a team_h_score team_a_score finished team_h_difficulty team_a_difficulty",
    (1, 4, 1, 2, 2, 0, True, 2, 4),
    (2, 5, 2, 1, 1, 1, True, 2, None),
    (3, 5, 1, 9, None, 3, True, 1, 1),
    (4, 6, 2, 1, 5, 0, False, 5, 2),
    (5, 10, 1, 2, None, None, None, 3, None),
    (6, 11, 3, 1, None, None, False, 1, 1),
)
SNAPSHOTS = make_records(
    "snapshot_id season_id captured_at", (1, 1, at(9)), (2, 1, at(0))
)
STALE_CAPTURE = [
    {**FIXTURES[0], "snapshot_id": 2, "team_h_score": 0, "team_a_score": 7}
]
PLAYERS = make_records(
    "id team element_type now_cost web_name first_name second_name",
    (7, 2, 4, 99, "Old", "Old", "Entry"),
    (7, 1, 3, 50, "Ann", "Ann", "Lee"),
    (8, 2, 3, 100, "Bo", "Bo", None),
    (9, 3, 3, 40, "Cy", "Cy", "Ray"),
)
APPEARANCES = 2 * make_records(
    "player_id ord fixture_id gw opponent_team was_home minutes_played goals_scored total_points",
    (7, 0, 1, 4, 2, True, 180, 1, 10),
    (7, 1, 2, 5, 2, False, 90, 2, 2),
    (7, 2, 0, 1, 3, True, 0, 0, 3),
    (8, 0, 1, 4, 1, False, 270, None, 30),
    (9, 0, 2, 5, 2, None, 269, 1, 6),
)
RESULTS = make_records(
    "manager_id gw points transfers transfers_cost chip fetched_at",
    (1, 1, 99, 1, 0, "wildcard", at(0)),
    (1, 1, 40, 0, 0, None, at(1)),
    (1, 2, 70, 0, 4, "wildcard", at(1)),
    (2, 1, 50, 0, None, None, at(1)),
    (2, 2, 16, 0, 0, None, at(1)),
    (3, 1, 60, 0, 0, "wildcard", at(1)),
    (4, 2, None, 0, 0, "wildcard", at(1)),
    (4, 3, 30, 2, 8, "bench_boost", at(1)),
)
CRAWL = [
    make_response(
        "bootstrap-static/",
        {
            "elements": [{"id": 7}, {"id": 7}, {"id": 8}],
            "game_settings": {"budget": 1000},
        },
    ),
    make_response("element-summary/7/", {"detail": "Updating"}),
    *[make_response("element-summary/7/", {"history": [{}, {}]}, attempt=4)] * 2,
    make_response("element-summary/8/", {"history": []}, status=500),
    make_response("element-summary/9/", {"history": [{}]}),
    make_response(
        "entry/5/history/", {"current": [{"gw": gw} for gw in (0, 1, 2, 2, 3, 4)]}
    ),
    make_response("entry/5/event/1/picks/", {"picks": []}),
    make_response("entry/5/event/2/picks/", None, status=None),
    make_response("entry/5/event/2/picks/", {"detail": "Not found"}, attempt=3),
    make_response("entry/5/event/4/picks/", {"picks": []}, snapshot_id=2),
    make_response(
        "bootstrap-static/",
        {"elements": [{"id": 7}], "game_settings": {"cup": None}},
        2,
        snapshot_id=2,
    ),
    make_response("element-summary/7/", {"history": []}, attempt=6, snapshot_id=2),
]

# Query name -> (input tables, columns to compare, *expected rows).
EXAMPLES = {
    "home_away_tables": (
        {"fixtures": FIXTURES, "teams": TEAMS},
        "venue position team gp w d l gf ga pts",
        ("A", 1, "AAA", 1, 0, 1, 0, 1, 1, 1),
        ("A", 2, "CCC", 0, 0, 0, 0, 0, 0, 0),
        ("A", 3, "BBB", 1, 0, 0, 1, 0, 2, 0),
        ("H", 1, "AAA", 2, 1, 0, 1, 2, 3, 3),
        ("H", 2, "BBB", 1, 0, 1, 0, 1, 1, 1),
        ("H", 3, "CCC", 0, 0, 0, 0, 0, 0, 0),
    ),
    "upcoming_difficulty": (
        {"fixtures": FIXTURES, "teams": TEAMS, "gameweeks": GAMEWEEKS},
        "ease_rank team next_gw matches home_matches mean_difficulty",
        (1, "AAA", 6, 2, 1, 2.5),
        (2, "BBB", 6, 2, 1, 5.0),
        (3, "CCC", 6, 0, 0, None),
    ),
    "difficulty_calibration": (
        {"fixtures": FIXTURES + STALE_CAPTURE, "snapshots": SNAPSHOTS},
        "venue difficulty sides wins draws losses points_per_match mean_goals clean_sheet_share",
        ("A", "4", 1, 0, 0, 1, 0.0, 0.0, 0.0),
        ("A", "all", 2, 0, 1, 1, 0.5, 0.5, 0.0),
        ("A", "unknown", 1, 0, 1, 0, 1.0, 1.0, 0.0),
        ("H", "2", 2, 1, 1, 0, 2.0, 1.5, 0.5),
        ("H", "all", 2, 1, 1, 0, 2.0, 1.5, 0.5),
        ("all", "2", 2, 1, 1, 0, 2.0, 1.5, 0.5),
        ("all", "4", 1, 0, 0, 1, 0.0, 0.0, 0.0),
        ("all", "all", 4, 1, 2, 1, 1.25, 1.0, 0.25),
        ("all", "unknown", 1, 0, 1, 0, 1.0, 1.0, 0.0),
    ),
    "stream_league_table": (
        {"fixtures": FIXTURES + STALE_CAPTURE, "snapshots": SNAPSHOTS},
        "position team_id gp w d l gd pts",
        (1, 1, 3, 1, 1, 1, -1, 4),
        (2, 2, 2, 0, 1, 1, -2, 1),
        (3, 9, 1, 0, 0, 1, 3, 0),
        (4, 3, 0, 0, 0, 0, 0, 0),
    ),
    "best_value_players": (
        {"appearances": APPEARANCES, "players": PLAYERS},
        "element_type value_rank name now_cost points points_per_unit",
        (3, 1, "Bo", 100, 30, 3.0),
        (3, 2, "Ann", 50, 15, 3.0),
    ),
    "points_conceded": (
        {"appearances": APPEARANCES, "players": PLAYERS, "teams": TEAMS},
        "team element_type matches lines points points_per_line hauls soft_rank",
        ("AAA", 3, 1, 1, 30, 30.0, 1, 1),
        ("BBB", 3, 2, 3, 18, 6.0, 1, 2),
    ),
    "player_outlook": (
        {
            "players": PLAYERS,
            "teams": TEAMS,
            "gameweeks": GAMEWEEKS,
            "fixtures": FIXTURES,
            "appearances": APPEARANCES,
        }
        | {
            "picks": squad(1, [7, 7, 8], gw=5)
            + squad(2, [7], gw=5)
            + squad(3, [9], gw=4)
        },
        "player_id name now_cost recent_points matches mean_difficulty ownership",
        (7, "Ann Lee (AAA)", 50, 12, 1, 2.0, 1.0),
        (8, None, 100, 30, 1, 5.0, 0.5),
        (9, "Cy Ray (CCC)", 40, 6, 0, None, 0.0),
    ),
    "history_reconciliation": (
        {"fixtures": FIXTURES + STALE_CAPTURE, "appearances": APPEARANCES},
        "fixture_id was_home score lines player_goals problem",
        (1, True, 2, 1, 1, "too_few"),
        (2, False, 1, 1, 2, "too_many"),
        (2, True, 1, 0, 0, "no_lines"),
        (3, False, 3, 0, 0, "no_lines"),
        (3, True, None, 0, 0, "no_score"),
    ),
    "chip_returns": (
        {"manager_gameweeks": RESULTS},
        "chip uses peak_gw compared mean_points mean_baseline",
        ("bench_boost", 1, 3, 0, None, None),
        ("wildcard", 3, 2, 2, 65.0, 30.5),
    ),
    "manager_retention": (
        {"manager_gameweeks": RESULTS},
        "cohort_gw gw cohort_size active retention",
        (1, 1, 3, 3, 1.0),
        (1, 2, 3, 1, 1 / 3),
        (1, 3, 3, 0, 0.0),
        (2, 2, 1, 1, 1.0),
        (2, 3, 1, 1, 1.0),
    ),
    "mini_league_standings": (
        {
            "manager_gameweeks": RESULTS,
            "managers": [
                {
                    "manager_id": manager,
                    "squad_name": f"S{manager}",
                    "leagues": [{"id": id} for id in leagues],
                }
                for manager, leagues in 2
                * [*enumerate([[10, 10], [10], [], [10, None], [11], [11]], start=1)]
            ],
        },
        "league_id squad_name total_points members league_rank behind",
        (10, "S1", 106, 3, 1, 0),
        (10, "S2", 66, 3, 2, 40),
        (10, "S4", 22, 3, 3, 84),
        (11, "S5", 0, 2, 1, 0),
        (11, "S6", 0, 2, 1, 0),
    ),
    "stream_captain_leaders": (
        {
            "players": PLAYERS,
            "picks": 2
            * [
                pick
                for manager, captain in enumerate([8, 8, 9, 7, 6])
                for pick in squad(manager, [captain, 1])
            ],
        },
        "gw captain_rank player_id name captains",
        (1, 1, 8, "Bo", 2),
        (1, 2, 6, None, 1),
        (1, 3, 7, "Ann", 1),
    ),
    "retry_report": (
        {"payloads": CRAWL},
        "snapshot_id endpoints attempts first_try recovered never most_attempts mean_wait_seconds",
        (1, 7, 9, 4, 2, 1, 2, 2.5),
        (2, 3, 3, 3, 0, 0, 1, None),
    ),
    "missing_picks": (
        {"payloads": CRAWL},
        "snapshot_id manager_id gw endpoint next_attempt",
        (1, 5, 2, "entry/5/event/2/picks/", 4),
        (1, 5, 3, "entry/5/event/3/picks/", 1),
        (1, 5, 4, "entry/5/event/4/picks/", 1),
    ),
    "game_settings": (
        {"payloads": CRAWL},
        "snapshot_id setting value",
        (1, "budget", "1000"),
        (2, "cup", None),
    ),
    "stream_crawl_progress": (
        {"payloads": CRAWL},
        "snapshot_id listed fetched missing history_rows completed_at",
        (1, 2, 1, 1, 2, None),
        (2, 1, 1, 0, 0, at(6)),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folders = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def run_query(name):
        tables, columns, *_ = EXAMPLES[name]
        for table_name, records in tables.items():
            pq.write_table(
                make_arrow_table(table_name, records),
                folders[name] / f"{table_name}.parquet",
            )
        return rows(get_query_catalogue()[name](spark, str(folders[name])), columns)

    return run_concurrently(spark, EXAMPLES, run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == list(EXAMPLES[name][2:])

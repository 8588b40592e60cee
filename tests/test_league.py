"""Tests for standings, schedules and deadlines, using a small league with hand-computed expected results."""

import pytest

from tests.support import at, make_records, rows, table
from touchline.operators import calendar, changes, quality, schedule, standings

TEAMS = make_records(
    "id short_name", (3, "CCC"), (1, "AAA"), (2, "BBB"), (4, "DDD"), (5, "EEE")
)
FIXTURES = make_records(
    "id event team_h team_a team_h_score team_a_score finished team_h_difficulty team_a_difficulty",
    (1, 1, 1, 2, 3, 2, True, 2, 4),
    (2, 1, 3, 4, 1, 0, True, 2, 3),
    (3, 2, 3, 1, 1, 1, True, 4, 3),
    (4, 2, 2, 4, 2, None, True, 2, 2),
    (5, 3, 9, 4, 0, 1, True, 3, 1),
    (6, 3, 2, 1, 1, 0, False, 4, 2),
    (7, 3, 1, 3, None, None, False, 3, 4),
    (8, None, 4, 1, None, None, None, 5, 2),
)
GAMEWEEKS = make_records("id is_next", (1, None), (3, True), (2, True), (4, False))


@pytest.fixture
def league():
    return table("fixtures", FIXTURES), table("teams", TEAMS)


def test_league_table_breaks_ties_by_list_order_and_includes_teams_without_matches(
    league,
):
    assert rows(standings.league_table(*league).drop("snapshot_id")) == [
        (1, 3, 2, 1, 1, 0, 2, 1, 1, 4, "CCC"),
        (2, 1, 2, 1, 1, 0, 4, 3, 1, 4, "AAA"),
        (3, 4, 3, 1, 0, 2, 1, 3, -2, 3, "DDD"),
        (4, 2, 2, 0, 0, 2, 4, 3, 1, 0, "BBB"),
        (5, 5, 0, 0, 0, 0, 0, 0, 0, 0, "EEE"),
    ]


def test_league_table_is_isolated_per_snapshot(league):
    other_fixtures = [
        {**fixture, "snapshot_id": 2, "team_a_score": 9} for fixture in FIXTURES
    ]
    other_teams = [{**team, "snapshot_id": 2} for team in TEAMS]
    combined_df = standings.league_table(
        table("fixtures", FIXTURES + other_fixtures),
        table("teams", TEAMS + other_teams),
    )
    assert rows(combined_df.filter("snapshot_id = 1")) == rows(
        standings.league_table(*league)
    )


def test_difficulty_grid_width_matches_longest_schedule(league):
    assert rows(schedule.difficulty_grid(*league, slots=None).drop("snapshot_id")) == [
        ("AAA", 5, 2, 3, 3, 2, 2, None),
        ("BBB", 3, 4, 2, 4, None, None, None),
        ("CCC", 3, 2, 4, 4, None, None, None),
        ("DDD", 4, 3, 2, 1, 5, None, None),
        ("EEE", 0, None, None, None, None, None, None),
    ]


def test_opponent_grid_puts_extra_fixtures_in_overflow_column(league):
    assert rows(
        schedule.opponent_grid(*league, slots=2), "team slot_1 slot_2 further"
    ) == [
        ("AAA", "BBB (H)", "CCC (A)", "CCC (H),BBB (A),DDD (A)"),
        ("BBB", "AAA (A)", "DDD (H)", "AAA (H)"),
        ("CCC", "DDD (H)", "AAA (H)", "AAA (A)"),
        ("DDD", "CCC (A)", "BBB (A)", ",AAA (H)"),
        ("EEE", None, None, None),
    ]


def test_schedule_merges_teams_with_duplicate_names():
    teams_df = table(
        "teams", make_records("id short_name", (1, "TWO"), (2, "TWO"), (3, None))
    )
    assert rows(
        schedule.build_team_schedule(table("fixtures", FIXTURES[:3]), teams_df),
        "team slot opponent",
    ) == [
        ("TWO", 1, "TWO (H)"),
        ("TWO", 2, "TWO (A)"),
        ("TWO", 3, None),
    ]


def test_standings_forward_fill_blank_gameweeks(league):
    standings_df = standings.build_standings_by_gameweek(*league)
    assert rows(
        standings_df.filter("team_id IN (2, 4)"),
        "team_id gw gp pts gd position movement",
    ) == [
        (2, 1, 1, 0, -1, 4, None),
        (2, 2, 2, 0, 1, 3, 1),
        (2, 3, 2, 0, 1, 4, -1),
        (4, 1, 1, 0, -1, 5, None),
        (4, 2, 2, 0, -3, 5, 0),
        (4, 3, 3, 3, -2, 3, 2),
    ]


def test_team_form_and_streaks():
    goals_by_result = {"W": 2, "D": 1, "L": 0}
    fixtures = [
        {
            "event": event,
            "team_h": 1,
            "team_a": 9,
            "team_h_score": goals_by_result[result],
            "team_a_score": 1,
            "finished": True,
        }
        for event, result in enumerate("WWWDWLLWDD")
    ]
    form_df = standings.team_form(
        table("fixtures", reversed(fixtures)), table("teams", TEAMS[1:3])
    )
    assert rows(form_df) == [(1, 1, "LLWDD", 5, 2, 3, 5), (1, 2, "", 0, 0, 0, 0)]


def test_each_season_uses_only_its_latest_snapshot_with_fixtures():
    snapshots = make_records(
        "snapshot_id season_id competition_id captured_at",
        (2, 7, 1, at(0)),
        (1, 7, 1, at(5)),
    )
    snapshots += make_records(
        "snapshot_id season_id competition_id captured_at", (3, 7, 1, at(9))
    )
    fixtures_df = table(
        "fixtures", [FIXTURES[0], {**FIXTURES[0], "snapshot_id": 2, "team_h_score": 0}]
    )
    teams_df = table(
        "teams",
        [
            {**team, "snapshot_id": snapshot_id}
            for team in TEAMS[1:3]
            for snapshot_id in (1, 2, 3)
        ],
    )
    tables = fixtures_df, teams_df, table("snapshots", snapshots)
    assert rows(standings.build_all_time_table(*tables)) == [
        (1, "AAA", 1, 1, 3, 1, 1, 1),
        (1, "BBB", 1, 1, 0, -1, 2, 2),
    ]
    assert rows(standings.compute_head_to_head(*tables), "team gp w gf ga") == [
        ("AAA", 1, 1, 3, 2),
        ("BBB", 1, 0, 2, 3),
    ]


def test_next_gameweek_is_first_flagged_with_no_fallback():
    gameweeks_df = table(
        "gameweeks",
        make_records(
            "snapshot_id id is_next deadline_time",
            (1, 3, True, "to be set"),
            (1, 2, True, "2024-08-01T00:00:00Z"),
            (2, 1, False, "2024-08-01T00:00:00Z"),
            (3, 1, True, "2024-08-01T02:00:00+02:00"),
        ),
    )
    assert rows(calendar.get_next_gameweek(gameweeks_df)) == [(1, 3), (3, 1)]
    assert rows(calendar.next_deadline(gameweeks_df), "snapshot_id deadline") == [
        (1, None),
        (3, at(0)),
    ]


def test_kickoffs_are_as_of_joined_to_latest_deadline():
    deadlines = make_records(
        "id deadline_time",
        (1, "2024-08-01T00:00:00"),
        (2, "2024-08-01T01:00:00+01:00"),
        (3, None),
    )
    kickoffs = make_records(
        "event kickoff_time", (None, at(-1)), (2, at(0)), (1, at(5400)), (1, None)
    )
    assert rows(
        calendar.check_kickoff_deadlines(
            table("fixtures", kickoffs), table("gameweeks", deadlines)
        )
    ) == [
        (1, 0, None, None, None, False),
        (1, 1, 2, 2, 0.0, False),
        (1, 2, 1, 2, 1.5, True),
    ]


def test_blank_and_double_gameweeks(league):
    result_df = schedule.find_blank_double_gameweeks(
        *league, table("gameweeks", GAMEWEEKS)
    )
    assert rows(result_df.filter("team_id = 1"), "gw matches kind unscheduled") == [
        (3, 2, "double", 1),
        (4, 0, "blank", 1),
    ]
    assert result_df.filter("team_id = 5 AND kind = 'blank'").count() == len(GAMEWEEKS)


def test_rotation_pairs_cover_blank_gameweeks_and_difficult_fixtures(league):
    assert rows(
        schedule.find_rotation_pairs(*league, table("gameweeks", GAMEWEEKS)).drop(
            "snapshot_id"
        )
    ) == [
        (1, 2, 8, 8),
        (2, 1, 8, 10),
        (3, 1, 8, 10),
        (4, 1, 8, 12),
        (5, 1, 8, 12),
    ]


def test_validation_counts_violations_per_check(league):
    fixtures_df, teams_df = league
    players_df = table("players", make_records("id team", (1, 1), (1, None), (2, 9)))
    gameweeks_df = table("gameweeks", [*GAMEWEEKS, {"snapshot_id": 2, "id": 1}])
    assert rows(
        quality.validate_snapshots(teams_df, players_df, gameweeks_df, fixtures_df)
    ) == [
        (1, 0, 1, 0, 2, 1, 1, 1, 2, False),
        (2, 0, 0, 0, 0, 0, 0, 0, 0, True),
    ]


def test_change_detection_orders_snapshots_by_capture_time_not_id():
    columns = "snapshot_id id event finished team_h_score"
    earlier = make_records(
        columns,
        (9, 1, 1, True, None),
        (9, 2, 1, None, None),
        (9, 3, 2, False, 0),
        (9, 4, 2, True, 1),
    )
    later = make_records(
        columns,
        (4, 1, 1, True, 2),
        (4, 2, 3, True, 0),
        (4, 3, None, False, 1),
        (4, 5, None, True, 1),
    )
    snapshots_df = table(
        "snapshots",
        make_records("snapshot_id season_id captured_at", (9, 1, at(0)), (4, 1, at(1))),
    )
    assert rows(
        changes.detect_fixture_changes(table("fixtures", earlier + later), snapshots_df)
    ) == [
        (4, 1, "score_corrected", 9, 1, 1),
        (4, 2, "finished", 9, 1, 3),
        (4, 2, "rescheduled", 9, 1, 3),
        (4, 3, "postponed", 9, 2, None),
        (4, 4, "removed", 9, 2, None),
        (4, 5, "added", 9, None, None),
    ]

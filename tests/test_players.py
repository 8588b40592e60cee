from itertools import combinations
from random import Random

from tests.support import at, make_records, rows, table
from touchline.operators import linking, players
from touchline.rules import MIN_STARTERS, MAX_STARTERS


def test_name_lookups_use_latest_record_even_when_null():
    players_df = table(
        "players",
        make_records(
            "id team web_name first_name second_name",
            (10, 9, "Old", "Ana", "Old"),
            (10, 1, "New", "Ana", "Núñez"),
            (11, 1, "Known", "Bo", "Known"),
            (11, 1, None, None, "Known"),
            (12, 9, " Lost ", "Cy", "Lost"),
            (None, 1, "Nobody", "No", "Body"),
        ),
    )
    teams_df = table("teams", [{"id": 1, "short_name": "AAA"}])
    assert rows(players.build_short_name_lookup(players_df), "id name") == [
        (10, "New"),
        (11, None),
        (12, " Lost "),
    ]
    assert rows(players.build_full_name_lookup(players_df, teams_df), "id name") == [
        (10, "Ana Núñez (AAA)"),
        (11, None),
        (12, None),
    ]


def test_season_totals_ignore_duplicates_and_malformed_expected_goals():
    appearances = make_records(
        "player_id ord minutes_played total_points expected_goals",
        (1, 0, 90, 5, "0.25"),
        (1, 0, 90, 5, "0.25"),
        (1, 1, 90, None, "1"),
        (1, 2, None, -1, "1e3"),
        (2, 0, 0, 1, "0.5\n"),
    )
    totals_df = players.compute_season_totals(
        table("appearances", appearances), table("players"), table("teams")
    )
    assert rows(
        totals_df, "player_id name played total_points points_per_90 expected_goals"
    ) == [
        (1, None, 2, 4, 2.0, 1.25),
        (2, None, 0, 1, None, None),
    ]


def test_form_averages_per_match_over_gameweek_window():
    appearances = make_records(
        "gw total_points price",
        (1, 6, 50),
        (2, 1, 52),
        (2, 2, None),
        (4, None, None),
        (6, None, 51),
    )
    form_df = players.compute_form(
        table(
            "appearances",
            [{"player_id": 1, **appearance} for appearance in appearances],
        )
    )
    assert rows(form_df, "gw points season_points form price price_change") == [
        (1, 6, 6, 6.0, 50, None),
        (2, 3, 9, 3.0, 52, 2),
        (4, 0, 9, 3.0, None, None),
        (6, 0, 9, None, 51, -1),
    ]


def test_best_eleven_matches_exhaustive_search():
    rng = Random(1)
    element_types = dict(
        enumerate([1, 1, 2, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 3, 4, 4, 4, 4])
    )
    points = {
        gw: {player_id: rng.randint(-2, 15) for player_id in element_types}
        for gw in range(1, 6)
    }
    points[6] = {
        player_id: 1
        for player_id, element_type in element_types.items()
        if element_type != 4
    }

    def is_legal_lineup(lineup):
        positions = [element_types[player_id] for player_id in lineup]
        return all(
            MIN_STARTERS[position]
            <= positions.count(position)
            <= MAX_STARTERS[position]
            for position in MAX_STARTERS
        )

    legal_lineups = list(filter(is_legal_lineup, combinations(element_types, 11)))
    expected = [
        (gw, max(sum(map(points[gw].get, lineup)) for lineup in legal_lineups))
        for gw in range(1, 6)
    ]
    appearances = [
        {"player_id": id, "gw": gw, "total_points": score}
        for gw in points
        for id, score in points[gw].items()
    ]
    players_df = table(
        "players", make_records("id element_type", *element_types.items())
    )
    best_eleven_df = players.select_best_eleven(
        table("appearances", appearances), players_df
    )
    assert rows(best_eleven_df.select("gw", "eleven_points").distinct()) == expected


def test_linking_allows_edit_distance_one_and_prefers_exact_match():
    snapshots = make_records(
        "snapshot_id season_id competition_id start_year captured_at",
        (1, 11, 1, 2023, at(0)),
        (2, 12, 1, 2024, at(0)),
        (3, 21, 2, 2023, at(0)),
    )
    names_by_snapshot = {
        1: ["Ana Nunez", "Ana Nunes", "Bo Lind", "Bo Linde", "Иван Петров", "Cy Marsh"],
        2: ["ANA Núñez", "Bo Linda", "Иван Петрв", "Cy Masrh", "Di Other"],
        3: ["Di Other"],
    }
    player_records = [
        {
            "snapshot_id": snapshot_id,
            "id": id,
            "first_name": name.split()[0],
            "second_name": name.split()[1],
        }
        for snapshot_id in names_by_snapshot
        for id, name in enumerate(names_by_snapshot[snapshot_id], start=1)
    ]
    links_df = linking.link_players_across_seasons(
        table("players", [*player_records, {"snapshot_id": 2, "id": 6}]),
        table("snapshots", snapshots),
    )
    assert rows(links_df.filter("season_id = 12").drop("season_id")) == [
        (1, 11, 1, 0, 1),
        (2, 11, 3, 1, 2),
        (3, 11, 5, 1, 1),
        (4, None, None, None, 0),
        (5, None, None, None, 0),
        (6, None, None, None, 0),
    ]

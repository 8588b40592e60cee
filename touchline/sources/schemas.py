"""Schemas for API records and stored tables, defined as mappings of field name to Spark type."""

from collections.abc import Mapping

TEAM = {"id": "bigint", "short_name": "string", "name": "string"}
PLAYER_NAME = {
    "id": "bigint",
    "team": "bigint",
    "web_name": "string",
    "first_name": "string",
    "second_name": "string",
}
PLAYER = {
    **PLAYER_NAME,
    "element_type": "int",
    "now_cost": "int",
    "status": "string",
    "news": "string",
}
GAMEWEEK = {"id": "bigint", "is_next": "boolean", "deadline_time": "string"}
ELEMENT_TYPE = {"id": "bigint", "singular_name": "string", "squad_select": "int"}
FIXTURE = {
    "id": "bigint",
    "event": "bigint",
    "kickoff_time": "timestamp",
    "team_h": "bigint",
    "team_a": "bigint",
    "team_h_score": "bigint",
    "team_a_score": "bigint",
    "finished": "boolean",
    "team_h_difficulty": "bigint",
    "team_a_difficulty": "bigint",
}

APPEARANCE = {
    "fixture_id": "bigint",
    "gw": "bigint",
    "opponent_team": "bigint",
    "was_home": "boolean",
    "minutes_played": "int",
    "goals_scored": "int",
    "assists": "int",
    "total_points": "int",
    "price": "int",
    "expected_goals": "string",
}
PLAYED_MATCH = {**APPEARANCE, "tackles": "int"}
UPCOMING_MATCH = {
    "fixture_id": "bigint",
    "gw": "bigint",
    "opponent_team": "bigint",
    "is_home": "boolean",
    "difficulty": "int",
}
PLAYER_SEASON = {
    "season_name": "string",
    "minutes_played": "int",
    "total_points": "int",
}

MANAGER = {
    "squad_name": "string",
    "country": "string",
    "favourite_team": "bigint",
    "joined_time": "timestamp",
}
LEAGUE = {"id": "bigint", "name": "string", "league_type": "string"}
GAMEWEEK_RESULT = {
    "gw": "bigint",
    "points": "int",
    "transfers": "int",
    "transfers_cost": "int",
}
MANAGER_SEASON = {"season_name": "string", "points": "int"}
CHIP = {"gw": "bigint", "chip": "string"}
PICK = {
    "slot": "int",
    "player_id": "bigint",
    "multiplier": "int",
    "is_captain": "boolean",
    "is_vice_captain": "boolean",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert ``fields`` to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


# Every table also has snapshot_id as its first column. ord is a record's index in its source JSON array.
TABLES = {
    "snapshots": {
        "season_id": "bigint",
        "competition_id": "bigint",
        "start_year": "int",
        "captured_at": "timestamp",
    },
    "payloads": {
        "endpoint": "string",
        "attempt": "int",
        "status": "int",
        "body": "string",
        "fetched_at": "timestamp",
        "stored_at": "timestamp",
    },
    "teams": {**TEAM, "ord": "int"},
    "players": {**PLAYER, "ord": "int"},
    "gameweeks": {**GAMEWEEK, "ord": "int"},
    "fixtures": {"ord": "int", **FIXTURE},
    "appearances": {"player_id": "bigint", "ord": "int", **APPEARANCE},
    "managers": {
        "manager_id": "bigint",
        **MANAGER,
        "leagues": f"array<struct<{to_ddl(LEAGUE)}>>",
    },
    "manager_gameweeks": {
        "manager_id": "bigint",
        **GAMEWEEK_RESULT,
        "chip": "string",
        "fetched_at": "timestamp",
    },
    "picks": {"manager_id": "bigint", "gw": "bigint", **PICK},
}

# These tables are only used for transfer planning, so a data folder may omit them.
OPTIONAL_TABLES = {
    "wallets": {
        "manager_id": "bigint",
        "next_gw": "bigint",
        "bank": "int",
        "free_transfers": "int",
    },
    "holdings": {
        "manager_id": "bigint",
        "player_id": "bigint",
        "purchase_price": "int",
    },
}


def get_table_schema(name: str) -> str:
    """Return the DDL schema string for a stored table."""
    return to_ddl({"snapshot_id": "bigint", **(TABLES | OPTIONAL_TABLES)[name]})

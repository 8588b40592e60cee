"""Streaming jobs that maintain league and fantasy game tables from typed rows.

Streaming state tracks the latest record regardless of arrival order. Rankings and comparisons,
which a stream cannot update incrementally, are then recomputed for the affected groups.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import changes, managers, ownership, standings
from touchline.operators.selection import (
    CAPTURE_ORDER,
    get_latest_records,
    net_points,
    with_snapshot_metadata,
)
from touchline.operators.squads import GAMEWEEK_KEY, MANAGER_KEY, SQUAD_KEY
from touchline.sinks.table import Table
from touchline.streaming.feed import StreamingTableWriter


def league_table(
    fixtures: DataFrame, snapshots: DataFrame, output_folder: str
) -> StreamingTableWriter:
    """Maintain each season's league table in ``standings``, retracting results that a later snapshot corrects."""
    spark = fixtures.sparkSession
    fixture_key = ["season_id", "id"]
    latest_fixtures = get_latest_records(
        with_snapshot_metadata(fixtures, snapshots), fixture_key, *CAPTURE_ORDER, "ord"
    )
    fact_table = Table(
        spark, f"{output_folder}/current_fixtures", fixture_key, clustered=True
    )
    return StreamingTableWriter.deriving(
        latest_fixtures,
        fact_table,
        Table(spark, f"{output_folder}/standings", ["season_id"]),
        standings.season_table,
    )


def price_changes(
    players: DataFrame, snapshots: DataFrame, output_folder: str
) -> StreamingTableWriter:
    """Maintain player price changes in ``price_changes``. Late-arriving snapshots are ordered by capture time."""
    spark = players.sparkSession
    fact_table = Table(
        spark,
        f"{output_folder}/player_sightings",
        [*changes.SEASON_PLAYER_KEY, "snapshot_id"],
        clustered=True,
    )
    target_table = Table(
        spark, f"{output_folder}/price_changes", changes.SEASON_PLAYER_KEY
    )
    return StreamingTableWriter.deriving(
        changes.player_sightings(players, snapshots),
        fact_table,
        target_table,
        changes.price_changes,
    )


def manager_totals(
    manager_gameweeks: DataFrame, output_folder: str
) -> StreamingTableWriter:
    """Maintain each manager's season total in ``manager_totals`` as results and corrections arrive."""
    spark = manager_gameweeks.sparkSession
    latest_results = manager_gameweeks.groupBy(*SQUAD_KEY).agg(
        F.max_by("points", "fetched_at").alias("points"),
        F.max_by(net_points(), "fetched_at").alias("net_points"),
        F.expr(
            "count(points) > 0 AND (count(points) < count(*) OR min(points) < max(points))"
        ).alias("corrected"),
    )
    fact_table = Table(
        spark, f"{output_folder}/current_results", SQUAD_KEY, clustered=True
    )
    return StreamingTableWriter.deriving(
        latest_results,
        fact_table,
        Table(spark, f"{output_folder}/manager_totals", MANAGER_KEY),
        managers.season_totals,
    )


def captain_leaders(
    picks: DataFrame, players: DataFrame, output_folder: str
) -> StreamingTableWriter:
    """Maintain each gameweek's three most-captained players in ``captain_leaders``."""
    spark = picks.sparkSession
    captain_key = [*GAMEWEEK_KEY, "player_id"]
    captain_counts = (
        picks.filter("is_captain")
        .select(*captain_key, "manager_id")
        .dropDuplicates()
        .groupBy(*captain_key)
        .agg(F.count("*").alias("captains"))
    )
    fact_table = Table(
        spark, f"{output_folder}/captain_counts", captain_key, clustered=True
    )
    target_table = Table(spark, f"{output_folder}/captain_leaders", GAMEWEEK_KEY)
    return StreamingTableWriter.deriving(
        captain_counts,
        fact_table,
        target_table,
        partial(ownership.captain_leaders, players=players),
    )

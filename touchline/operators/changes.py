"""Change detection between a season's captures, and selection of records to upsert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import true_condition_names
from touchline.operators.selection import (
    CAPTURE_ORDER,
    get_latest_records,
    deduplicate_players,
    with_snapshot_metadata,
)

SEASON_PLAYER_KEY = ["season_id", "player_id"]
VERSIONED_COLUMNS = ["web_name", "team", "now_cost", "status"]


def player_sightings(players: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per player per known capture. Also supports a streaming ``players`` DataFrame."""
    return deduplicate_players(with_snapshot_metadata(players, snapshots)).select(
        *SEASON_PLAYER_KEY, *CAPTURE_ORDER, *VERSIONED_COLUMNS
    )


def player_versions(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's name, team, price and availability within a season.

    A version is valid until an observation differs. Absence from a capture does not close a version,
    and reverting to earlier values starts a new one.
    """
    player_window = Window.partitionBy(*SEASON_PLAYER_KEY).orderBy(*CAPTURE_ORDER)
    unbounded_window = player_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = F.struct(*VERSIONED_COLUMNS)
    version_starts = sightings.withColumns(
        {
            "begins": ~values.eqNullSafe(F.lag(values).over(player_window)),
            "sightings_left": F.count("*").over(unbounded_window)
            - F.row_number().over(player_window)
            + 1,
        }
    ).filter("begins")
    return version_starts.select(
        *SEASON_PLAYER_KEY,
        F.row_number().over(player_window).cast("bigint").alias("version"),
        *VERSIONED_COLUMNS,
        F.col("captured_at").alias("valid_from"),
        F.lead("captured_at").over(player_window).alias("valid_to"),
        (
            F.col("sightings_left")
            - F.lead("sightings_left", default=0).over(player_window)
        ).alias("sightings"),
    )


def price_changes(sightings: DataFrame) -> DataFrame:
    """Return observations whose price differs from the last known price, with the cumulative change for the season."""
    player_window = Window.partitionBy(*SEASON_PLAYER_KEY).orderBy(*CAPTURE_ORDER)
    return (
        sightings.filter("now_cost IS NOT NULL")
        .select(
            "snapshot_id",
            "player_id",
            "season_id",
            F.col("captured_at").alias("changed_at"),
            F.lag("now_cost").over(player_window).alias("old_cost"),
            F.col("now_cost").alias("new_cost"),
            (
                F.col("now_cost").cast("bigint")
                - F.first("now_cost").over(player_window)
            ).alias("season_change"),
        )
        .filter("old_cost <> new_cost")
    )


def detect_fixture_changes(fixtures: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Detect fixtures added, removed, postponed, rescheduled, finished or corrected between consecutive captures."""
    season_window = Window.partitionBy("season_id").orderBy(*CAPTURE_ORDER)
    snapshot_pairs = (
        with_snapshot_metadata(fixtures.select("snapshot_id").distinct(), snapshots)
        .select(
            "snapshot_id",
            F.lag("snapshot_id").over(season_window).alias("previous_snapshot_id"),
        )
        .filter("previous_snapshot_id IS NOT NULL")
    )
    states = get_latest_records(fixtures, ["snapshot_id", "id"], "ord").selectExpr(
        "snapshot_id",
        "id AS fixture_id",
        "struct(event, finished IS TRUE AS finished, struct(team_h_score, team_a_score) AS score) AS new",
    )
    after = states.join(snapshot_pairs, "snapshot_id")
    before = states.toDF("previous_snapshot_id", "fixture_id", "old").join(
        snapshot_pairs, "previous_snapshot_id"
    )
    changes = true_condition_names(
        added=F.expr("old IS NULL"),
        removed=F.expr("new IS NULL"),
        postponed=F.expr(
            "new IS NOT NULL AND new.event IS NULL AND old.event IS NOT NULL"
        ),
        rescheduled=F.expr(
            "old IS NOT NULL AND new.event IS NOT NULL AND new.event IS DISTINCT FROM old.event"
        ),
        finished=F.expr("new.finished AND NOT old.finished"),
        score_corrected=F.expr(
            "new.finished AND old.finished AND new.score <> old.score"
        ),
    )
    return after.join(
        before, ["snapshot_id", "previous_snapshot_id", "fixture_id"], "full"
    ).select(
        "snapshot_id",
        "fixture_id",
        F.explode(changes).alias("change"),
        "previous_snapshot_id",
        F.col("old.event").alias("old_event"),
        F.col("new.event").alias("new_event"),
    )


def get_records_to_upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the ``incoming`` records to upsert into ``existing``. Both inputs must have one row per key.

    ``action`` is 'inserted' for a new key. A record that was captured strictly later is 'updated'
    if any of ``compare_columns`` differs and 'confirmed' otherwise. Stale records are dropped.
    """
    values = F.struct(*compare_columns)
    existing_values = existing.select(
        *keys, F.col("captured_at").alias("held_since"), values.alias("held")
    )
    action = (
        F.when(F.col("held").isNull(), "inserted")
        .when(F.col("held") == values, "confirmed")
        .otherwise("updated")
    )
    return (
        incoming.join(existing_values, list(keys), "left")
        .filter("held IS NULL OR captured_at > held_since")
        .select(*incoming.columns, action.alias("action"))
    )

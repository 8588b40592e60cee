"""Deduplicate records that were repeated, corrected or captured more than once.

Deduplication uses aggregations rather than window functions, so duplicates can be dropped before the
shuffle and unused columns are pruned at the scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.partitions import repartition_by_rows

# Sort key for a season's captures. Snapshot IDs alone are not chronological.
CAPTURE_ORDER = ["captured_at", "snapshot_id"]


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def get_latest_records(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    return df.groupBy(*keys).agg(
        *[agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys]
    )


def deduplicate_players(players: DataFrame) -> DataFrame:
    """Deduplicate players by snapshot and ``player_id``, keeping the last entry in the source list."""
    valid_players = players.filter(F.col("id").isNotNull()).withColumnRenamed(
        "id", "player_id"
    )
    return get_latest_records(valid_players, ["snapshot_id", "player_id"], "ord")


def get_listed_teams(teams: DataFrame) -> DataFrame:
    """Return the ``team_id``, short name (``team``) and list position (``team_ord``) of teams with a non-null ID."""
    return teams.filter("id IS NOT NULL").selectExpr(
        "snapshot_id", "id AS team_id", "short_name AS team", "ord AS team_ord"
    )


def deduplicate_appearances(appearances: DataFrame) -> DataFrame:
    """Deduplicate history rows by snapshot, player and list position. A match listed at two positions is kept twice.

    The result is partitioned by player into bounded-size tasks, so grouping by player needs no further shuffle.
    """
    return repartition_by_rows(appearances, "snapshot_id", "player_id").dropDuplicates(
        ["snapshot_id", "player_id", "ord"]
    )


def current_results(manager_gameweeks: DataFrame) -> DataFrame:
    """Return the latest fetched result per manager and gameweek, with ``net_points`` after transfer costs."""
    results = get_latest_records(
        manager_gameweeks, ["snapshot_id", "manager_id", "gw"], "fetched_at"
    )
    return results.withColumn("net_points", net_points())


def net_points() -> Column:
    """Return gameweek points minus transfer costs, treating nulls as 0."""
    return F.expr("coalesce(points, 0L) - coalesce(transfers_cost, 0L)")


def with_snapshot_metadata(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each row's season, competition and capture time, dropping rows with no matching snapshot."""
    return df.join(snapshots, "snapshot_id")


def filter_to_latest_capture(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep rows from each season's latest capture present in ``df``, to avoid double-counting a season."""
    nonempty_snapshots = snapshots.join(
        df.select("snapshot_id").distinct(), "snapshot_id", "left_semi"
    )
    return with_snapshot_metadata(
        df, get_latest_records(nonempty_snapshots, ["season_id"], *CAPTURE_ORDER)
    )

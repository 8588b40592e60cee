"""Plan every manager's transfers and captains for the upcoming gameweeks.

Spark forecasts each player's points per gameweek and validates each wallet's squad. Managers are then
split into shards of bounded size, and each shard is planned with vectorized operations against its
snapshot's player pool.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions.columns import array_count, alias_columns, coalesce_zero
from touchline.models.transfer_search import (
    SLOT_TYPES,
    PlayerPool,
    find_best_plans,
    lineup_points,
)
from touchline.operators.matches import TEAM_KEY, explode_fixture_sides
from touchline.operators.players import PLAYER_KEY
from touchline.operators.selection import deduplicate_appearances, deduplicate_players
from touchline.operators.skew import (
    explode_shards,
    adaptive_lookup_join,
    compute_shard_counts,
    assign_shards,
    repartition_and_group,
)
from touchline.operators.squads import MANAGER_KEY
from touchline.storage import checkpoint

MANAGERS_PER_SHARD = 100

_HORIZON_KEY = ["snapshot_id", "next_gw"]
_PLAN_SCHEMA = pa.schema(
    {
        "snapshot_id": pa.int64(),
        "manager_id": pa.int64(),
        "gw": pa.int64(),
        "player_ids": pa.list_(pa.int64()),
        "captain_id": pa.int64(),
        "transfers": pa.int32(),
        "transfers_cost": pa.int32(),
        "bank": pa.int64(),
        "forecast_points": pa.float64(),
        "hold_points": pa.float64(),
    }
)


class TransferPlanResult(NamedTuple):
    """The transfer ``plans`` and the rejected wallets (``left_out``), each with a rejection ``reason``."""

    plans: DataFrame
    left_out: DataFrame


def transfer_plan(
    wallets: DataFrame,
    holdings: DataFrame,
    players: DataFrame,
    appearances: DataFrame,
    fixtures: DataFrame,
    gameweeks: DataFrame,
    weeks: int = 5,
    managers_per_shard: int = MANAGERS_PER_SHARD,
) -> TransferPlanResult:
    """Return each wallet's post-transfer squad for every listed gameweek in the ``weeks`` starting at its ``next_gw``.

    A transfer swaps two players of the same type, both with a known team and price. It must leave a
    non-negative ``bank`` and at most three players from the incoming player's team. The selling price includes
    half of any price rise, rounded down, and all of any fall. Transfers beyond the free allowance cost points.

    ``forecast_points`` covers the best starting eleven and its captain, before ``transfers_cost``.
    ``hold_points`` is the same forecast with no transfers. Summed over all weeks and net of costs, a plan never
    scores below that baseline. The search is heuristic, so plans are not guaranteed to be optimal.

    A wallet is rejected with the reason 'no_holdings', 'unknown_player' (unlisted or without a valid type),
    'wrong_shape' (invalid squad composition), or 'no_gameweeks' (nothing to plan).
    """
    listed_players = checkpoint(
        deduplicate_players(players).selectExpr(
            *PLAYER_KEY, "team AS team_id", "element_type", "now_cost"
        )
    )
    horizons = checkpoint(_build_horizons(wallets, gameweeks, weeks))
    manager_states = checkpoint(
        _build_manager_states(wallets, holdings, listed_players, horizons)
    )
    valid_managers = manager_states.where("reason IS NULL")
    shard_counts = compute_shard_counts(valid_managers, managers_per_shard)
    pool = _build_player_pool(listed_players, appearances, fixtures, horizons)
    replicated_pool = pool.join(shard_counts, "snapshot_id").select(
        *pool.columns, explode_shards(F.col("shards")).alias("shard")
    )
    manager_shards = repartition_and_group(
        assign_shards(valid_managers, shard_counts), *_HORIZON_KEY, "shard"
    )
    cogrouped = manager_shards.cogroup(
        repartition_and_group(
            replicated_pool.toDF(*replicated_pool.columns), *_HORIZON_KEY, "shard"
        )
    )
    plans = cogrouped.applyInArrow(_plan_shard, from_arrow_schema(_PLAN_SCHEMA))
    formatted_plans = plans.withColumn(
        "player_ids",
        F.array_join(F.sort_array("player_ids").cast("array<string>"), ","),
    )
    return TransferPlanResult(
        formatted_plans,
        manager_states.where("reason IS NOT NULL").select(*MANAGER_KEY, "reason"),
    )


def _build_horizons(wallets: DataFrame, gameweeks: DataFrame, weeks: int) -> DataFrame:
    """Return the listed gameweeks to plan (``gws``) for each distinct snapshot and ``next_gw`` in ``wallets``."""
    horizon_starts = wallets.select(*_HORIZON_KEY).distinct()
    horizon_gameweeks = horizon_starts.join(gameweeks, "snapshot_id").where(
        (F.col("id") - F.col("next_gw")).between(0, weeks - 1)
    )
    return horizon_gameweeks.groupBy(*_HORIZON_KEY).agg(
        F.sort_array(F.collect_set("id")).alias("gws")
    )


def _build_manager_states(
    wallets: DataFrame,
    holdings: DataFrame,
    listed_players: DataFrame,
    horizons: DataFrame,
) -> DataFrame:
    """Return each wallet with its ``squad`` sorted by player type, selling prices, and any rejection ``reason``."""
    current_price = F.col("now_cost").cast("bigint")
    selling_price = coalesce_zero(
        F.least(current_price, F.floor((current_price + F.col("purchase_price")) / 2))
    )
    squad = F.sort_array(
        F.collect_set(
            F.struct("element_type", "player_id", selling_price.alias("proceeds"))
        )
    )
    squads = (
        adaptive_lookup_join(holdings, listed_players, PLAYER_KEY, "left")
        .groupBy(*MANAGER_KEY)
        .agg(squad.alias("squad"))
    )
    squad_types = F.col("squad.element_type")
    expected_types = F.lit(SLOT_TYPES.tolist())
    rejection_reason = (
        F.when(F.isnull("squad"), "no_holdings")
        .when(F.size(F.array_except(squad_types, expected_types)) > 0, "unknown_player")
        .when(squad_types != expected_types, "wrong_shape")
        .when(F.isnull("gws"), "no_gameweeks")
    )
    manager_states = adaptive_lookup_join(
        wallets.distinct().join(squads, MANAGER_KEY, "left"),
        horizons,
        _HORIZON_KEY,
        "left",
    )
    return manager_states.withColumn("reason", rejection_reason).drop("gws")


def _build_player_pool(
    listed_players: DataFrame,
    appearances: DataFrame,
    fixtures: DataFrame,
    horizons: DataFrame,
) -> DataFrame:
    """Return each player's ``forecast`` for each horizon's ``gws``: their mean points times their team's match count."""
    mean_points = (
        deduplicate_appearances(appearances)
        .groupBy(*PLAYER_KEY)
        .agg(F.avg("total_points").alias("mean"))
    )
    schedules = (
        explode_fixture_sides(fixtures)
        .groupBy(*TEAM_KEY)
        .agg(F.collect_list("event").alias("events"))
    )

    def forecast_points(gw: Column) -> Column:
        return coalesce_zero(
            F.col("mean") * array_count("events", lambda event: event == gw)
        )

    is_tradable = F.isnotnull("team_id") & F.isnotnull("now_cost")
    pool_columns = alias_columns(
        element_type=coalesce_zero(F.when(is_tradable, F.col("element_type"))),
        now_cost=coalesce_zero("now_cost"),
        forecast=F.transform("gws", forecast_points),
    )
    enriched_players = (
        listed_players.join(horizons, "snapshot_id")
        .join(mean_points, PLAYER_KEY, "left")
        .join(schedules, TEAM_KEY, "left")
    )
    return checkpoint(
        enriched_players.select(
            *_HORIZON_KEY, "gws", "player_id", "team_id", *pool_columns
        )
    )


def _plan_shard(positions: pa.Table, players: pa.Table) -> pa.Table:
    if not len(positions):
        return _PLAN_SCHEMA.empty_table()
    players = players.sort_by("player_id")
    pool = PlayerPool.of(players)
    player_ids = players["player_id"].to_numpy()
    gws = players["gws"][0].as_py()
    owned_ids, selling_prices = _extract_squad_fields(
        positions, "player_id", "proceeds"
    )
    initial_squads = np.searchsorted(player_ids, owned_ids)
    prices = np.tile(pool.prices, (len(positions), 1))
    np.put_along_axis(prices, initial_squads, selling_prices, axis=1)
    bank, free_transfers = (
        positions[name].fill_null(0).to_numpy().astype(np.int64)
        for name in ("bank", "free_transfers")
    )
    plans = find_best_plans(
        pool,
        initial_squads,
        bank + selling_prices.sum(axis=1),
        np.maximum(free_transfers, 0),
        prices,
    )

    captain_slots = pool.forecast[plans.squads, np.arange(len(gws))[:, None]].argmax(
        axis=2, keepdims=True
    )
    captain_ids = player_ids[np.take_along_axis(plans.squads, captain_slots, axis=2)]
    value_columns = (
        captain_ids,
        plans.transfers,
        plans.costs,
        plans.banks,
        plans.points,
        lineup_points(pool.forecast[initial_squads.T]),
    )
    key_columns = [
        np.repeat(positions[name].to_numpy(), len(gws)) for name in MANAGER_KEY
    ]
    squads = list(player_ids[plans.squads].reshape(-1, len(SLOT_TYPES)))
    return pa.table(
        [*key_columns, gws * len(positions), squads, *map(np.ravel, value_columns)],
        schema=_PLAN_SCHEMA,
    )


def _extract_squad_fields(
    positions: pa.Table, *field_names: str
) -> Iterator[np.ndarray]:
    squad_slots = pc.list_flatten(positions["squad"])
    return (
        pc.struct_field(squad_slots, name).to_numpy().reshape(len(positions), -1)
        for name in field_names
    )

"""Score, validate and compare squads. A squad is the picks for one snapshot, manager and gameweek.

Each squad comes from one small document, so it is collected into a single row and processed as an array.
"""

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import (
    array_count,
    array_sum,
    bind_once,
    is_true,
    alias_columns,
    coalesce_zero,
)
from touchline.operators.players import PLAYER_KEY, aggregate_gameweek_points
from touchline.operators.selection import current_results, deduplicate_players
from touchline.operators.skew import SaltingPlan, adaptive_lookup_join
from touchline.rules import (
    MIN_STARTERS,
    GOALKEEPER,
    SQUAD_POSITION_QUOTAS,
    SQUAD_SIZE,
    NUM_STARTERS,
    MAX_PLAYERS_PER_TEAM,
)
from touchline.sources.schemas import PICK

MANAGER_KEY = ["snapshot_id", "manager_id"]
SQUAD_KEY = [*MANAGER_KEY, "gw"]
GAMEWEEK_KEY = ["snapshot_id", "gw"]


def collect_player_sets(picks: DataFrame) -> DataFrame:
    """Return one row per squad with its distinct ``players`` in ascending order."""
    return picks.groupBy(*SQUAD_KEY).agg(
        F.sort_array(F.collect_set("player_id")).alias("players")
    )


def collect_squad_picks(picks: DataFrame, *columns: str) -> DataFrame:
    """Collect each squad's picks into ``places``: distinct structs of slot and ``columns``, sorted by slot."""
    return picks.groupBy(*SQUAD_KEY).agg(
        F.sort_array(F.collect_set(F.struct("slot", *columns))).alias("places")
    )


def build_player_map(
    df: DataFrame, group_keys: list[str], value: Column | str
) -> DataFrame:
    """Return one row per group with a ``by_player`` map from ``player_id`` to ``value``."""
    return df.groupBy(*group_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("player_id", value))).alias(
            "by_player"
        )
    )


def filter_picks_by_gameweeks(picks: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Filter picks to the given ``snapshot_id`` and ``gw`` pairs."""
    return adaptive_lookup_join(
        picks, gameweeks.select(*GAMEWEEK_KEY), GAMEWEEK_KEY, "left_semi"
    )


def get_latest_gameweeks(df: DataFrame) -> DataFrame:
    """Return the maximum ``gw`` for each snapshot."""
    return df.groupBy("snapshot_id").agg(F.max("gw").alias("gw"))


def get_current_squads(picks: DataFrame) -> DataFrame:
    """Return the player sets for each snapshot's latest gameweek with picks."""
    return collect_player_sets(
        filter_picks_by_gameweeks(picks, get_latest_gameweeks(picks))
    )


def scores(
    picks: DataFrame, appearances: DataFrame, manager_gameweeks: DataFrame
) -> DataFrame:
    """Compute each squad's score before substitutions, alongside the points reported by the game.

    ``captain_regret`` is the points of the squad's top scorer minus those of its captain. Each
    gameweek's points are joined as a single map to avoid shuffling individual pick rows.
    """
    squads = collect_squad_picks(picks, "player_id", "multiplier", "is_captain")
    reported = current_results(manager_gameweeks).select(
        *SQUAD_KEY, F.col("points").alias("reported_points")
    )
    captain = F.get(F.filter("places", lambda pick: pick["is_captain"]), 0)
    metrics = alias_columns(
        score=sum_pick_points(),
        bench_points=array_sum(
            "places",
            lambda pick: F.when(coalesce_zero(pick["multiplier"]) == 0, pick["points"]),
        ),
        captain_points=captain["points"],
        captain_regret=F.array_max("places.points") - captain["points"],
    )
    scored = with_pick_points(
        squads.join(reported, SQUAD_KEY, "left"),
        aggregate_gameweek_points(appearances),
        SaltingPlan(picks),
    )
    return scored.select(*SQUAD_KEY, *metrics, "reported_points")


def with_pick_points(
    squads: DataFrame, points: DataFrame, salting_plan: SaltingPlan
) -> DataFrame:
    """Add the player's gameweek ``points`` to each pick in ``places``, defaulting to 0."""
    joined = salting_plan.join(
        squads, build_player_map(points, GAMEWEEK_KEY, "points"), GAMEWEEK_KEY, "left"
    )
    return _enrich_picks(
        joined,
        lambda pick, player_points: pick.withField(
            "points", coalesce_zero(player_points)
        ),
    )


def sum_pick_points() -> Column:
    """Sum the points of the picks in ``places``, weighted by their multipliers."""
    return array_sum("places", lambda pick: pick["multiplier"] * pick["points"])


def _with_player_entries(squads: DataFrame) -> DataFrame:
    """Replace the ``by_player`` map with ``entries``: its value for each pick in ``places``, or null if missing."""

    def lookup_entry(pick: Column) -> Column:
        return F.try_element_at("by_player", pick["player_id"])

    # Unroll the lookups: each is a linear scan of the map, much slower inside a lambda than with codegen.
    size = F.array_size("places")
    unrolled = F.array(*[lookup_entry(F.get("places", i)) for i in range(SQUAD_SIZE)])
    entries = F.when(size <= SQUAD_SIZE, F.slice(unrolled, 1, size)).otherwise(
        F.transform("places", lookup_entry)
    )
    return squads.withColumn("entries", entries).drop("by_player")


def _enrich_picks(
    squads: DataFrame, enrich: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each pick with ``enrich(pick, entry)``, where ``entry`` is its ``by_player`` value or null."""
    enriched_picks = F.zip_with("places", "entries", enrich)
    # The generator blocks predicate pushdown, so each pick is looked up once rather than once per filter.
    return (
        _with_player_entries(squads)
        .withColumn("places", F.explode(F.array(enriched_picks)))
        .drop("entries")
    )


def _collect_squads_with_player_map(
    picks: DataFrame, columns: list[str], players: DataFrame
) -> DataFrame:
    """Collect picks into squads and join each snapshot's ``players`` rows as the ``by_player`` map.

    Picks are shuffled as whole squads, never as individual rows.
    """
    attributes = F.struct(*[name for name in players.columns if name not in PLAYER_KEY])
    player_maps = build_player_map(players, ["snapshot_id"], attributes)
    return SaltingPlan(picks).join(
        collect_squad_picks(picks, *columns), player_maps, ["snapshot_id"], "left"
    )


def _collect_enriched_squads(
    picks: DataFrame, columns: list[str], players: DataFrame
) -> DataFrame:
    """Collect picks into squads, adding each pick's ``players`` row as ``player`` (null if unmatched)."""
    joined = _collect_squads_with_player_map(picks, columns, players)
    return _enrich_picks(joined, lambda pick, player: pick.withField("player", player))


def derive_transfers(squads: DataFrame) -> DataFrame:
    """Diff a manager's complete player sets in consecutive gameweeks to find the players ``bought`` and ``sold``."""
    manager_window = Window.partitionBy(*MANAGER_KEY).orderBy("gw")
    return (
        squads.filter(F.array_size("players") == SQUAD_SIZE)
        .withColumns(
            {
                "previous_gw": F.lag("gw").over(manager_window),
                "held": F.lag("players").over(manager_window),
            }
        )
        .filter("previous_gw = gw - 1")
        .selectExpr(
            *SQUAD_KEY,
            "array_except(players, held) AS bought",
            "array_except(held, players) AS sold",
        )
    )


def transfers(
    picks: DataFrame, appearances: DataFrame, num_gameweeks: int = 3
) -> DataFrame:
    """Return one row per player bought ('in') or sold ('out'), with their points over the next ``num_gameweeks``."""
    transferred = derive_transfers(collect_player_sets(picks)).withColumn(
        "player_id", F.explode(F.concat("bought", "sold"))
    )
    direction = F.when(F.array_contains("bought", F.col("player_id")), "in").otherwise(
        "out"
    )
    player_transfers = transferred.select(
        *SQUAD_KEY, "player_id", direction.alias("direction")
    )
    histories = appearances.groupBy(*PLAYER_KEY).agg(
        F.collect_set(F.struct("ord", "gw", "total_points")).alias("history")
    )

    def points_within_horizon(match: Column) -> Column:
        return F.when(
            (match["gw"] - F.col("gw")).between(0, num_gameweeks - 1),
            match["total_points"],
        )

    joined = SaltingPlan(picks).join(player_transfers, histories, PLAYER_KEY, "left")
    return joined.select(
        *player_transfers.columns,
        array_sum("history", points_within_horizon).alias("next_points"),
    )


def _has_every_slot() -> Column:
    return F.col("places.slot") == F.sequence(F.lit(1), F.lit(SQUAD_SIZE))


def _has_duplicate_players() -> Column:
    return F.array_size(F.array_distinct("places.player_id")) < F.array_size("places")


def checked_squads(picks: DataFrame, players: DataFrame) -> DataFrame:
    """Validate each squad, returning one row with its ``places`` and the names of any ``broken_rules``."""
    listed_players = deduplicate_players(players).select(
        *PLAYER_KEY, "team", "element_type", F.lit(True).alias("listed")
    )
    squads = _with_player_entries(
        _collect_squads_with_player_map(
            picks, [name for name in PICK if name != "slot"], listed_players
        )
    )
    size = F.array_size("places")
    teams = F.col("teams")
    types = F.col("types")

    # Expressions inside higher-order functions are interpreted rather than compiled, so the rules avoid them.
    def count_true(flags: str) -> Column:
        return size - F.array_size(F.array_remove(flags, True))

    distinct_player_teams = F.array_distinct(
        F.arrays_zip("places.player_id", "entries.team")
    )["team"]
    sorted_arrays = {
        "teams": F.sort_array(
            F.when(_has_duplicate_players(), distinct_player_teams).otherwise(
                F.col("entries.team")
            )
        ),
        "types": F.sort_array("entries.element_type"),
    }
    expected_types = F.lit(
        [
            element_type
            for element_type, quota in SQUAD_POSITION_QUOTAS.items()
            for _ in range(quota)
        ]
    )
    captain = "places.is_captain"
    vice = "places.is_vice_captain"
    captain_is_vice = F.array_position(captain, True) == F.array_position(vice, True)
    shifted_teams = F.slice(teams, MAX_PLAYERS_PER_TEAM + 1, size)
    rules = {
        "size": ~_has_every_slot(),
        "repeated_player": _has_duplicate_players(),
        "unknown_player": count_true("entries.listed") < size,
        "captain": (count_true(captain) != 1)
        | (count_true(vice) != 1)
        | captain_is_vice,
        "team_limit": F.array_contains(
            F.zip_with(
                teams, shifted_teams, lambda team, shifted_team: team == shifted_team
            ),
            True,
        ),
        "positions": (size == SQUAD_SIZE)
        & F.get(types, 0).isNotNull()
        & (types != expected_types),
    }
    violations = F.concat(
        *[
            F.when(is_violated, F.lit([name])).otherwise(F.array())
            for name, is_violated in rules.items()
        ]
    )
    return squads.withColumns(sorted_arrays).select(
        *SQUAD_KEY, "places", violations.alias("broken_rules")
    )


def compute_substitutions(
    picks: DataFrame, players: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Compute automatic substitutions for starters who did not play, in squads of fifteen known players.

    Bench players who played are tried in slot order. Each replaces the first absent starter whose
    substitution leaves a valid formation.
    """
    played_gameweeks = (
        appearances.filter("minutes_played > 0")
        .groupBy(*PLAYER_KEY)
        .agg(F.collect_set("gw").alias("played_in"))
    )
    known_players = (
        deduplicate_players(players)
        .select(*PLAYER_KEY, "element_type")
        .join(played_gameweeks, PLAYER_KEY, "left")
    )

    def to_gameweek_pick(pick: Column) -> Column:
        played = is_true(F.array_contains(pick["player"]["played_in"], F.col("gw")))
        pick_fields = alias_columns(slot=pick["slot"], player_id=pick["player_id"])
        return F.struct(
            *pick_fields,
            *alias_columns(element_type=pick["player"]["element_type"], played=played),
        )

    has_valid_types = F.forall(
        "places.player.element_type",
        lambda element_type: is_true(element_type.isin(*SQUAD_POSITION_QUOTAS)),
    )
    bench = F.filter(
        "places", lambda pick: (pick["slot"] > NUM_STARTERS) & pick["played"]
    )
    final_eleven = F.aggregate(
        bench, F.slice("places", 1, NUM_STARTERS), _apply_substitution
    )
    return (
        _collect_enriched_squads(picks, ["player_id"], known_players)
        .filter(_has_every_slot() & ~_has_duplicate_players() & has_valid_types)
        .withColumn("places", F.transform("places", to_gameweek_pick))
        .select(
            *SQUAD_KEY, "places", F.posexplode(final_eleven).alias("index", "fielded")
        )
        .filter(F.col("fielded.slot") > NUM_STARTERS)
        .selectExpr(
            *SQUAD_KEY,
            "fielded.slot AS slot_in",
            "fielded.player_id AS player_in",
            "places[index].slot AS slot_out",
            "places[index].player_id AS player_out",
        )
    )


def _apply_substitution(eleven: Column, substitute: Column) -> Column:
    """Return the lineup with its first replaceable starter, if any, swapped for ``substitute``."""
    incoming_type = substitute["element_type"]

    def is_replaceable(starter: Column) -> Column:
        outgoing_type = starter["element_type"]

        def meets_position_minimum(element_type: int) -> Column:
            current_count = array_count(
                eleven, lambda pick: pick["element_type"] == element_type
            )
            delta = (incoming_type == element_type).cast("int") - (
                outgoing_type == element_type
            ).cast("int")
            return current_count + delta >= MIN_STARTERS[element_type]

        outfield_checks = [
            meets_position_minimum(element_type)
            for element_type in MIN_STARTERS
            if element_type != GOALKEEPER
        ]
        is_valid_outfield_swap = functools.reduce(
            operator.and_,
            outfield_checks,
            (incoming_type != GOALKEEPER) & (outgoing_type != GOALKEEPER),
        )
        return ~starter["played"] & (
            (outgoing_type == incoming_type) | is_valid_outfield_swap
        )

    def replace_starter(slot: Column) -> Column:
        return F.transform(
            eleven,
            lambda pick: F.when(pick["slot"] == slot, substitute).otherwise(pick),
        )

    return bind_once(
        F.get(F.filter(eleven, is_replaceable), 0)["slot"], replace_starter
    )

"""Recommend the players each manager is most likely to transfer in next."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.columns import (
    array_count,
    bind_once,
    is_true,
    alias_columns,
    coalesce_zero,
    total,
)
from touchline.models.fitting import Forecast, fit_logistic
from touchline.operators.players import PLAYER_KEY, aggregate_gameweek_points
from touchline.operators.selection import deduplicate_players
from touchline.operators.skew import SaltingPlan, repartition_by_keys
from touchline.operators.squads import (
    GAMEWEEK_KEY,
    MANAGER_KEY,
    get_latest_gameweeks,
    collect_player_sets,
)
from touchline.rules import GOALKEEPER, MAX_PLAYERS_PER_TEAM
from touchline.storage import checkpoint

RECENT_WEEKS = 3

_FEATURES = ["recent_form", "season_form", "popularity", "goalkeeper"]


def recommend_transfers(
    picks: DataFrame, players: DataFrame, appearances: DataFrame, count: int = 10
) -> Forecast:
    """Recommend ``count`` players for each snapshot's last gameweek, per manager with a squad the week before.

    A single model, trained on all managers' earlier transfers, predicts purchase probability from form
    and ownership. Each manager gets the highest-ranked players they do not own; players from teams
    already at the squad limit are ranked last. The last gameweek is used only to evaluate hits.
    """
    manager_window = Window.partitionBy(*MANAGER_KEY).orderBy("gw")
    next_squad = F.when(
        F.lead("gw").over(manager_window) == F.col("gw") + 1,
        F.lead("players").over(manager_window),
    )
    transfers_in = F.coalesce(F.array_except(next_squad, "players"), F.array())
    squads = checkpoint(collect_player_sets(picks).withColumn("buys", transfers_in))

    player_features = checkpoint(_build_player_features(squads, players, appearances))
    training_df = player_features.filter("gw < eve").selectExpr(
        *_FEATURES, "stack(2, 1, buyers, 0, passers) AS (bought, managers)"
    )
    _, probability = fit_logistic(
        training_df, _FEATURES, F.col("bought"), weight=F.col("managers")
    )
    rankings = (
        player_features.filter("gw = eve")
        .groupBy(*GAMEWEEK_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(-probability, "player_id", "team"))
            ).alias("ranking")
        )
        .select(
            *GAMEWEEK_KEY,
            F.map_from_arrays("ranking.player_id", "ranking.team").alias("ranking"),
        )
    )
    recommendations = checkpoint(
        SaltingPlan(picks)
        .join(squads, rankings, GAMEWEEK_KEY)
        .withColumn("candidates", _rank_candidates(F.col("ranking"), F.col("players")))
        .select(
            *MANAGER_KEY,
            (F.col("gw") + 1).alias("gw"),
            F.slice("candidates", 1, count).alias("suggested"),
            F.array_intersect("buys", "candidates").alias("buys"),
            F.array_size("candidates").alias("choices"),
        )
    )
    suggestions = recommendations.select(
        *MANAGER_KEY, "gw", F.posexplode("suggested").alias("index", "player_id")
    )
    metrics = alias_columns(
        purchases=total(F.array_size("buys")),
        hits=total(F.array_size(F.array_intersect("buys", "suggested"))),
        hits_by_chance=total(
            F.array_size("buys") * F.try_divide(F.array_size("suggested"), "choices")
        ),
    )
    ranked_suggestions = suggestions.selectExpr(
        *MANAGER_KEY, "index + 1 AS suggestion_rank", "gw", "player_id"
    )
    return Forecast(ranked_suggestions, recommendations.agg(*metrics))


def _rank_candidates(ranking: Column, owned_players: Column) -> Column:
    """Return the unowned players in a ranked player-to-team map, with those from teams at the squad limit last."""

    def get_full_teams(teams: Column) -> Column:
        return F.filter(
            teams,
            lambda team: array_count(teams, lambda other: other == team)
            >= MAX_PLAYERS_PER_TEAM,
        )

    def get_eligible_players(full_teams: Column) -> Column:
        return F.map_keys(
            F.map_filter(
                ranking, lambda _, team: ~is_true(F.array_contains(full_teams, team))
            )
        )

    eligible_players = bind_once(
        bind_once(
            F.transform(owned_players, lambda player: ranking[player]), get_full_teams
        ),
        get_eligible_players,
    )
    return F.array_except(
        F.concat(eligible_players, F.map_keys(ranking)), owned_players
    )


def _build_player_features(
    squads: DataFrame, players: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Build features and next-week purchase counts per listed player and gameweek, up to the penultimate one (``eve``)."""
    cutoffs = get_latest_gameweeks(squads).selectExpr("snapshot_id", "gw - 1 AS eve")
    squad_counts = (
        squads.groupBy(*GAMEWEEK_KEY)
        .agg(F.count("*").alias("squads"))
        .join(cutoffs, "snapshot_id")
        .filter("gw <= eve")
    )
    demand = (
        squads.withColumn("held", F.array_size("players"))
        .select(
            *GAMEWEEK_KEY,
            "held",
            F.posexplode(F.concat("players", "buys")).alias("index", "player_id"),
        )
        .groupBy(*PLAYER_KEY, "gw")
        .agg(
            F.expr("count_if(index < held) AS owners"),
            F.expr("count_if(index >= held) AS buyers"),
        )
    )
    season_window = Window.partitionBy(*PLAYER_KEY).orderBy("gw")

    def log_mean_points(window: WindowSpec) -> Column:
        return F.log1p(
            F.greatest(coalesce_zero(F.avg("points").over(window)), F.lit(0))
        )

    features = alias_columns(
        recent_form=log_mean_points(season_window.rangeBetween(1 - RECENT_WEEKS, 0)),
        season_form=log_mean_points(season_window),
        popularity=F.sqrt(F.col("owners") / F.col("squads")),
        goalkeeper=is_true(F.col("element_type") == GOALKEEPER).cast("double"),
    )
    return (
        repartition_by_keys(deduplicate_players(players), "snapshot_id")
        .join(squad_counts, "snapshot_id")
        .join(demand, [*PLAYER_KEY, "gw"], "left")
        .join(aggregate_gameweek_points(appearances), [*PLAYER_KEY, "gw"], "left")
        .fillna(0, ["owners", "buyers"])
        .select(
            *PLAYER_KEY,
            "gw",
            "eve",
            "team",
            "buyers",
            F.expr("squads - owners - buyers AS passers"),
            *features,
        )
    )

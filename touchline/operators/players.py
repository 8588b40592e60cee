"""Player-level transformations: name lookups, season totals, form, value and each gameweek's best eleven."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import exact_ratio, map_lookup, alias_columns, total
from touchline.functions.names import full_name
from touchline.operators.matches import TEAM_KEY
from touchline.operators.selection import (
    deduplicate_appearances,
    deduplicate_players,
    get_listed_teams,
)
from touchline.rules import MIN_STARTERS, MAX_STARTERS, NUM_STARTERS

PLAYER_KEY = ["snapshot_id", "player_id"]

# Minimum points in a single match to count as a haul.
HAUL_POINTS = 10


def build_short_name_lookup(players: DataFrame) -> DataFrame:
    """Build a per-snapshot lookup from player id to display name."""
    return deduplicate_players(players).selectExpr(
        "snapshot_id", "player_id AS id", "web_name AS name"
    )


def build_full_name_lookup(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Build a per-snapshot lookup from player id to 'First Second (TEAM)', or null if any part is missing."""
    return with_teams(players, teams).selectExpr(
        "snapshot_id", "player_id AS id", "full_name AS name"
    )


def with_teams(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return deduplicated players with ``team_id``, the team's short name (``team``) and ``full_name``."""
    unique_players = deduplicate_players(players).withColumnRenamed("team", "team_id")
    joined = unique_players.join(get_listed_teams(teams), TEAM_KEY, "left")
    return joined.withColumn(
        "full_name", full_name("first_name", "second_name", "team")
    )


def aggregate_gameweek_points(appearances: DataFrame) -> DataFrame:
    """Sum each player's ``points`` per gameweek. Gameweeks without an appearance record are omitted."""
    return (
        deduplicate_appearances(appearances)
        .groupBy(*PLAYER_KEY, "gw")
        .agg(total("total_points").alias("points"))
    )


def aggregate_season_stats(appearances: DataFrame) -> DataFrame:
    """Sum each player's appearance stats. Expected goals are stored as strings; only plain decimals are included."""
    expected_goals = F.col("expected_goals")
    return (
        deduplicate_appearances(appearances)
        .groupBy(*PLAYER_KEY)
        .agg(
            F.count_if(F.col("minutes_played") > 0).alias("played"),
            *[
                total(name).alias(name)
                for name in (
                    "minutes_played",
                    "goals_scored",
                    "assists",
                    "total_points",
                )
            ],
            F.sum(
                F.when(
                    expected_goals.rlike(r"\A\d+(\.\d+)?\z"),
                    expected_goals.cast("double"),
                )
            ).alias("expected_goals"),
        )
    )


def compute_season_totals(
    appearances: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Enrich ``aggregate_season_stats`` with points per 90 minutes and, for listed players, name and team."""
    player_details = with_teams(players, teams).selectExpr(
        *PLAYER_KEY, "web_name AS name", "team"
    )
    return (
        aggregate_season_stats(appearances)
        .join(player_details, PLAYER_KEY, "left")
        .selectExpr(
            *PLAYER_KEY,
            "name",
            "team",
            "played",
            "minutes_played",
            "goals_scored",
            "assists",
            "total_points",
            "if(minutes_played > 0, 90 * total_points / minutes_played, NULL) AS points_per_90",
            "expected_goals",
        )
    )


def compute_form(appearances: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Compute points, running total, form and price for each player and gameweek.

    Form is the rolling average of points per match over the last ``window_weeks`` gameweeks.
    """
    weekly_stats = (
        deduplicate_appearances(appearances)
        .groupBy(*PLAYER_KEY, "gw")
        .agg(
            total("total_points").alias("points"),
            F.count("total_points").alias("scored_matches"),
            F.max_by("price", F.when(F.col("price").isNotNull(), F.col("ord"))).alias(
                "price"
            ),
        )
    )
    season_window = Window.partitionBy(*PLAYER_KEY).orderBy("gw")
    rolling_window = season_window.rangeBetween(1 - window_weeks, 0)
    preceding_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    return weekly_stats.select(
        *PLAYER_KEY,
        "gw",
        "points",
        F.sum("points").over(season_window).alias("season_points"),
        F.try_divide(
            F.sum("points").over(rolling_window),
            F.sum("scored_matches").over(rolling_window),
        ).alias("form"),
        "price",
        (
            F.col("price").cast("bigint")
            - F.last("price", ignorenulls=True).over(preceding_window)
        ).alias("price_change"),
    )


def find_best_value_players(
    appearances: DataFrame, players: DataFrame, top: int = 10, min_minutes: int = 270
) -> DataFrame:
    """Return the ``top`` players per position by points per unit of price, requiring ``min_minutes`` played."""
    priced_players = deduplicate_players(players).filter(
        "element_type IS NOT NULL AND now_cost > 0"
    )
    eligible_stats = aggregate_season_stats(appearances).filter(
        F.col("minutes_played") >= min_minutes
    )
    rank_window = Window.partitionBy("snapshot_id", "element_type").orderBy(
        exact_ratio("total_points", "now_cost").desc(),
        F.desc("total_points"),
        "player_id",
    )
    return (
        eligible_stats.join(priced_players, PLAYER_KEY)
        .withColumn("value_rank", F.row_number().over(rank_window))
        .filter(F.col("value_rank") <= top)
        .selectExpr(
            "snapshot_id",
            "element_type",
            "bigint(value_rank) AS value_rank",
            "player_id",
            "web_name AS name",
            "now_cost",
            "total_points AS points",
            "10 * total_points / now_cost AS points_per_unit",
        )
    )


def points_conceded(
    appearances: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute the fantasy points each team concedes by opponent position. Rank 1 concedes the most per appearance."""
    played_appearances = deduplicate_appearances(
        appearances.filter("minutes_played > 0 AND total_points IS NOT NULL")
    )
    player_positions = (
        deduplicate_players(players)
        .filter("element_type IS NOT NULL")
        .select(*PLAYER_KEY, "element_type")
    )
    aggregates = alias_columns(
        matches=F.count_distinct("fixture_id"),
        lines=F.count("*"),
        points=F.sum("total_points"),
        points_per_line=F.sum("total_points") / F.count("*"),
        hauls=F.count_if(F.col("total_points") >= HAUL_POINTS),
    )
    conceded = (
        played_appearances.join(player_positions, PLAYER_KEY)
        .groupBy("snapshot_id", F.col("opponent_team").alias("team_id"), "element_type")
        .agg(*aggregates)
    )
    rank_window = Window.partitionBy("snapshot_id", "element_type").orderBy(
        exact_ratio("points", "lines").desc()
    )
    return (
        conceded.join(get_listed_teams(teams), TEAM_KEY)
        .select(
            *TEAM_KEY,
            "element_type",
            "team",
            "matches",
            "lines",
            "points",
            "points_per_line",
            "hauls",
        )
        .withColumn("soft_rank", F.rank().over(rank_window).cast("bigint"))
    )


def select_best_eleven(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Select each gameweek's highest-scoring valid lineup, if one exists, ignoring budget and club limits.

    The top players in each position fill its required slots. The best remaining players fill the flex
    slots, up to each position's maximum.
    """

    def rank_within(*partition_cols: str) -> Column:
        rank_window = Window.partitionBy("snapshot_id", "gw", *partition_cols).orderBy(
            F.desc("points"), "player_id"
        )
        return F.row_number().over(rank_window)

    player_positions = deduplicate_players(players).filter(
        F.col("element_type").isin(*MAX_STARTERS)
    )
    num_flex_slots = NUM_STARTERS - sum(MIN_STARTERS.values())
    lineup_window = Window.partitionBy("snapshot_id", "gw")
    return (
        aggregate_gameweek_points(appearances)
        .join(player_positions, PLAYER_KEY)
        .withColumn("type_place", rank_within("element_type"))
        # A constant limit lets Spark prune lower-ranked rows before the shuffle.
        .filter(F.col("type_place") <= max(MAX_STARTERS.values()))
        .filter(F.col("type_place") <= map_lookup(MAX_STARTERS, "element_type"))
        .withColumn(
            "needed", F.col("type_place") <= map_lookup(MIN_STARTERS, "element_type")
        )
        .repartition("snapshot_id", "gw")
        .withColumn("open_place", rank_within("needed"))
        .filter(F.col("needed") | (F.col("open_place") <= num_flex_slots))
        .withColumns(
            {
                "chosen": F.count("*").over(lineup_window),
                "eleven_points": F.sum("points").over(lineup_window),
            }
        )
        .filter(F.col("chosen") == NUM_STARTERS)
        .select(
            "snapshot_id", "gw", "player_id", "element_type", "points", "eleven_points"
        )
    )

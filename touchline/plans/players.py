"""Queries for player identity, scoring and ownership."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import intake, loads, merges
from touchline.operators import histories, linking, ownership, player_groups, players
from touchline.sources import season
from touchline.sources.tables import read_table, read_tables
from touchline.storage import resolve_output_folder


def player_names_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's lookup from player id to display name, using stored responses."""
    return players.build_short_name_lookup(
        season.decode(read_table(spark, data_dir, "payloads"), "player_names")
    )


def player_names_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each snapshot's lookup from player id to full name with team, using stored responses."""
    payloads = read_table(spark, data_dir, "payloads")
    return players.build_full_name_lookup(
        *intake.get_validated_lists(
            payloads, resolve_output_folder(spark, output), "player_names", "teams"
        )
    )


def player_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine every listed player's match history from stored responses into one table."""
    return loads.combine_histories(
        read_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    ).drop("extra")


def player_history_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every listed player's match history with one column per field found in the data."""
    payloads = read_table(spark, data_dir, "payloads")
    return histories.extract_history_with_all_fields(
        histories.select_history_documents(payloads),
        season.extract_player_ids(payloads),
    )


def player_history_collect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load newly fetched histories into ``output`` and list those loaded so far."""
    progress = loads.collect_histories(
        read_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    )
    return progress.drop("endpoint")


def player_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a dated version history of each player's name, team, price and availability."""
    tables = read_tables(spark, data_dir, "players", "snapshots")
    return merges.update_player_versions(*tables, resolve_output_folder(spark, output))


def player_season_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each player to their previous season's record by name."""
    return linking.link_players_across_seasons(
        *read_tables(spark, data_dir, "players", "snapshots")
    )


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season totals and points per 90 minutes, with name and team."""
    return players.compute_season_totals(
        *read_tables(spark, data_dir, "appearances", "players", "teams")
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's points, rolling form and price by gameweek."""
    return players.compute_form(read_table(spark, data_dir, "appearances"))


def best_value_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten players in each position by points-to-price ratio."""
    return players.find_best_value_players(
        *read_tables(spark, data_dir, "appearances", "players")
    )


def points_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fantasy points each team concedes, by player position."""
    return players.points_conceded(
        *read_tables(spark, data_dir, "appearances", "players", "teams")
    )


def best_eleven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-scoring valid starting eleven for each gameweek."""
    return players.select_best_eleven(
        *read_tables(spark, data_dir, "appearances", "players")
    )


def player_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a transfer planning report with price, recent points, upcoming fixtures and ownership."""
    tables = read_tables(
        spark,
        data_dir,
        "players",
        "teams",
        "gameweeks",
        "fixtures",
        "appearances",
        "picks",
    )
    return ownership.player_outlook(*tables)


def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each player is owned, started and captained in each gameweek."""
    return ownership.compute_ownership(read_table(spark, data_dir, "picks"))


def approx_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct managers who have owned or captained each player."""
    return ownership.estimate_season_owners(read_table(spark, data_dir, "picks"))


def elite_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare player ownership between the top decile of managers and all other managers."""
    return ownership.compute_elite_differentials(
        *read_tables(spark, data_dir, "picks", "manager_gameweeks")
    )


def co_owned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty pairs of players most often owned together in each gameweek."""
    return ownership.find_co_owned_pairs(read_table(spark, data_dir, "picks"))


def frequent_player_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of players from current squads."""
    return player_groups.mine_frequent_player_sets(read_table(spark, data_dir, "picks"))

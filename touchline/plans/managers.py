"""Queries for managers and their squads."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import communities, managers, similarity, squads
from touchline.sources.tables import read_table, read_tables


def squad_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each squad's score from its picks, alongside the points reported by the game."""
    return squads.scores(
        *read_tables(spark, data_dir, "picks", "appearances", "manager_gameweeks")
    )


def automatic_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bench players who replace starters who did not play."""
    return squads.compute_substitutions(
        *read_tables(spark, data_dir, "picks", "players", "appearances")
    )


def manager_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each manager's transfers with the subsequent points of the players bought and sold."""
    return squads.transfers(*read_tables(spark, data_dir, "picks", "appearances"))


def similar_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of managers with identical or near-identical squads in a gameweek."""
    return similarity.find_similar_squads(read_table(spark, data_dir, "picks"))


def copied_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of managers with identical squads in a gameweek, one row per manager."""
    return similarity.find_duplicate_squads(read_table(spark, data_dir, "picks"))


def manager_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers after each gameweek."""
    return managers.rank_managers(read_table(spark, data_dir, "manager_gameweeks"))


def approx_rank_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the points needed to reach the top 50, 25, 10 and 1 percent in each gameweek."""
    return managers.estimate_rank_cutoffs(
        read_table(spark, data_dir, "manager_gameweeks")
    )


def mini_league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings of every league that managers have joined."""
    return managers.compute_league_standings(
        *read_tables(spark, data_dir, "managers", "manager_gameweeks")
    )


def league_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of managers linked by shared private leagues."""
    return communities.find_league_communities(read_table(spark, data_dir, "managers"))


def chip_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each chip is played and how its users score compared with other managers."""
    return managers.chip_returns(read_table(spark, data_dir, "manager_gameweeks"))


def manager_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute manager retention by starting-gameweek cohort."""
    return managers.compute_retention(read_table(spark, data_dir, "manager_gameweeks"))


def manager_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 10 percent sample of managers, stratified by country, for the next crawl."""
    return managers.sample(read_table(spark, data_dir, "managers"))

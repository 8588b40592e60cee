"""Streaming queries that process all available data and stop. Reruns with the same ``output`` read only new files."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.tables import read_table, stream_table
from touchline.storage import resolve_output_folder
from touchline.streaming import crawl, game


def stream_response_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate incoming responses and store each document's first usable response or its failure state."""
    feed = crawl.response_intake(
        stream_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    )
    return feed.catch_up().drop("last_attempt", "epoch")


def stream_crawl_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track how many of each snapshot's listed players have a history."""
    return crawl.crawl_progress(
        stream_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    ).catch_up()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the source's error rate and throttling in sliding ten-minute windows."""
    return crawl.fetch_health(
        stream_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    ).catch_up()


def stream_outages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect source outages from bursts of failed requests."""
    return crawl.outages(
        stream_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    ).catch_up()


def stream_league_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each season's league table as snapshots arrive."""
    fixtures = stream_table(spark, data_dir, "fixtures")
    snapshots = read_table(spark, data_dir, "snapshots")
    return game.league_table(
        fixtures, snapshots, resolve_output_folder(spark, output)
    ).catch_up()


def stream_price_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a feed of player price changes as player lists arrive."""
    players = stream_table(spark, data_dir, "players")
    snapshots = read_table(spark, data_dir, "snapshots")
    return game.price_changes(
        players, snapshots, resolve_output_folder(spark, output)
    ).catch_up()


def stream_manager_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each manager's season total as results and corrections arrive."""
    results = stream_table(spark, data_dir, "manager_gameweeks")
    return game.manager_totals(results, resolve_output_folder(spark, output)).catch_up()


def stream_captain_leaders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each gameweek's three most-captained players as squads are crawled."""
    picks = stream_table(spark, data_dir, "picks")
    players = read_table(spark, data_dir, "players")
    return game.captain_leaders(
        picks, players, resolve_output_folder(spark, output)
    ).catch_up()

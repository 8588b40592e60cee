"""Incrementally refresh published tables from deliveries of responses that may correct earlier ones."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero, total
from touchline.functions.documents import get_field
from touchline.functions.endpoints import BOOTSTRAP
from touchline.jobs.delivery import (
    SEASON_LISTS,
    ChangedSnapshots,
    deliver,
    build_league_tables,
    player_names,
)
from touchline.operators import calendar, histories
from touchline.sinks.published import RESPONSES_PER_RUN, PublishedTables, PublishRun
from touchline.sources import responses, season
from touchline.sources.tables import read_table


def refresh_from_delivery(
    spark: SparkSession,
    delivery_dir: str,
    output: str,
    responses_per_run: int = RESPONSES_PER_RUN,
) -> DataFrame:
    """Run ``refresh`` on the ``payloads`` table in ``delivery_dir``."""
    return refresh(
        read_table(spark, delivery_dir, "payloads"), output, responses_per_run
    )


def refresh(
    payloads: DataFrame, output: str, responses_per_run: int = RESPONSES_PER_RUN
) -> DataFrame:
    """Rebuild snapshots whose documents differ from those published, and return a row per delivered snapshot.

    A snapshot's ``action`` is 'added', 'replaced' or 'kept', and ``changed_documents`` counts the request paths
    whose body was added, removed or modified in any way. The control totals (see ``add_control_totals``)
    describe the currently published data.

    The typed tables include all available data. The league table, fixture grids and player names exclude
    snapshots with a missing required list or a duplicate team id. The job is idempotent: redelivering the
    same responses writes nothing.
    """
    run_names = deliver(
        payloads, output, "refresh", _build_refresh_tables, responses_per_run
    )
    published = PublishedTables(payloads.sparkSession, output)
    in_current_runs = F.col("intake_run").isin(run_names)
    status_columns = alias_columns(
        action=F.when(in_current_runs, F.col("action")).otherwise("kept"),
        changed_documents=F.when(in_current_runs, F.col("changed_documents")).otherwise(
            0
        ),
    )
    delivered_snapshots = published.entries.join(
        payloads.select("snapshot_id").distinct(), "snapshot_id"
    )
    return add_control_totals(
        delivered_snapshots.select("snapshot_id", *status_columns), published
    )


def _build_refresh_tables(run: PublishRun, changed: ChangedSnapshots) -> DataFrame:
    player_totals = responses.select_first_usable(
        changed.checked,
        BOOTSTRAP,
        total_players=get_field("doc", "total_players", "bigint"),
    )
    written_tables = run.write(
        {
            **changed.declared_tables(),
            "total_players": player_totals.select("snapshot_id", "total_players"),
        }
    )
    teams, players, gameweeks, fixtures = (
        written_tables[name] for name in SEASON_LISTS
    )

    def filter_valid_snapshots(df: DataFrame, required_list: str) -> DataFrame:
        return df.join(
            changed.lists.filter(
                F.isnull(season.get_rejection_reason("teams", required_list))
            ),
            "snapshot_id",
            "left_semi",
        )

    run.write(
        {
            **build_league_tables(
                filter_valid_snapshots(fixtures, "fixtures"),
                filter_valid_snapshots(teams, "fixtures"),
            ),
            "player_names": player_names(
                filter_valid_snapshots(players, "players"), teams
            ),
            "next_deadline": calendar.next_deadline(gameweeks),
        }
    )
    return changed.lists.select("snapshot_id")


def add_control_totals(snapshots: DataFrame, published: PublishedTables) -> DataFrame:
    """Add control totals from each kind of document to ``snapshots``, so that a sender can reconcile a delivery.

    ``total_players`` and ``next_gw`` are null if unknown. The sums of ``goals`` in finished matches, listed
    players' ``history_points`` and all picks' ``multipliers`` default to 0.
    """
    listed_appearances = histories.filter_to_listed_players(
        published.table("appearances"), published.table("players")
    )
    aggregations = {
        "goals": (
            published.table("fixtures").filter("finished"),
            total("team_h_score") + total("team_a_score"),
        ),
        "history_points": (listed_appearances, total("total_points")),
        "multipliers": (published.table("picks"), total("multiplier")),
    }
    metric_dfs = [
        published.table("total_players"),
        calendar.get_next_gameweek(published.table("gameweeks")),
    ]
    metric_dfs += [
        df.groupBy("snapshot_id").agg(agg_expr.alias(name))
        for name, (df, agg_expr) in aggregations.items()
    ]
    joined = functools.reduce(
        lambda acc, metric_df: acc.join(metric_df, "snapshot_id", "left"),
        metric_dfs,
        snapshots,
    )
    return joined.select(
        *snapshots.columns,
        "total_players",
        "next_gw",
        *[coalesce_zero(name).alias(name) for name in aggregations]
    )

"""Restartable jobs that turn stored responses into typed and derived tables, snapshot by snapshot.

The output of either job can be used directly as the data folder for the named queries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero, total
from touchline.functions.documents import array_length
from touchline.functions.endpoints import SUMMARY
from touchline.jobs.delivery import (
    SEASON_LISTS,
    ChangedSnapshots,
    deliver,
    build_league_tables,
    player_names,
)
from touchline.operators import calendar, histories
from touchline.operators.players import PLAYER_KEY
from touchline.sinks.published import RESPONSES_PER_RUN, PublishRun, get_manifest_table
from touchline.sources import responses, season

# Maps each required season list to its row count column in the manifest.
_LIST_COUNT_COLUMNS = {
    "teams": "team_rows",
    "players": "player_rows",
    "gameweeks": "gameweek_rows",
    "fixtures": "fixture_rows",
}
MANIFEST_COLUMNS = [
    "snapshot_id",
    *_LIST_COUNT_COLUMNS.values(),
    "history_rows",
    "missing_players",
    "state",
]


def publish(
    payloads: DataFrame, output: str, responses_per_run: int = RESPONSES_PER_RUN
) -> DataFrame:
    """Publish the snapshots that are new or whose documents have changed, and return the manifest.

    ``state`` is 'refused' if a list is missing or a team id is duplicated, in which case the snapshot
    appears only in the quarantine tables; 'partial' if any listed player has no history; and 'complete'
    otherwise. An interruption loses only the current run, about ``responses_per_run`` responses.
    """
    deliver(payloads, output, "publish", _build_all_tables, responses_per_run)
    return (
        get_manifest_table(payloads.sparkSession, output)
        .read()
        .select(*MANIFEST_COLUMNS)
    )


def _build_all_tables(run: PublishRun, changed: ChangedSnapshots) -> DataFrame:
    rejected_snapshots = changed.lists.filter("refusal IS NOT NULL").select(
        "snapshot_id", "refusal"
    )
    written_tables = run.write(
        {**changed.typed_tables(refusing=True), "refused_snapshots": rejected_snapshots}
    )
    teams, players, gameweeks, fixtures = (
        written_tables[name] for name in SEASON_LISTS
    )
    run.write(
        {
            **build_league_tables(fixtures, teams),
            "player_history": histories.filter_to_listed_players(
                written_tables["appearances"], players
            ),
            "player_names": player_names(players, teams),
            "next_deadline": calendar.next_deadline(gameweeks),
        }
    )
    return _build_manifest_rows(changed.lists, changed.checked)


def load_typed_tables(
    payloads: DataFrame, output: str, responses_per_run: int = RESPONSES_PER_RUN
) -> None:
    """Like ``publish``, but write only the base tables, with their declared columns, and reject no snapshots.

    Incomplete or invalid snapshots are loaded as is, so validate teams before joining on them.
    """
    deliver(payloads, output, "load", _build_typed_tables, responses_per_run)


def _build_typed_tables(run: PublishRun, changed: ChangedSnapshots) -> DataFrame:
    run.write(changed.declared_tables())
    return changed.lists.select("snapshot_id")


def _build_manifest_rows(season_lists: DataFrame, validated: DataFrame) -> DataFrame:
    listed_players = season_lists.select(
        "snapshot_id",
        F.explode(F.array_distinct(season.extract_list_ids("players"))).alias(
            "player_id"
        ),
    )
    history_lengths = responses.select_first_usable(
        validated, SUMMARY, matches=array_length("doc", "history")
    )
    coverage = (
        listed_players.join(history_lengths, PLAYER_KEY, "left")
        .groupBy("snapshot_id")
        .agg(
            *alias_columns(
                history_rows=total("matches"),
                missing_players=F.count_if(F.col("matches").isNull()),
            )
        )
    )
    state_sql = "CASE WHEN refusal IS NOT NULL THEN 'refused' WHEN missing_players > 0 THEN 'partial' ELSE 'complete' END"
    row_counts = {
        column: coalesce_zero(season.list_length(name)).cast("bigint")
        for name, column in _LIST_COUNT_COLUMNS.items()
    }
    return (
        season_lists.withColumns(row_counts)
        .join(coverage, "snapshot_id", "left")
        .fillna(0, ["history_rows", "missing_players"])
        .withColumn("state", F.expr(state_sql))
        .select(*MANIFEST_COLUMNS)
    )

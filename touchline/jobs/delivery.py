"""Steps shared by all publishing jobs: detect what a delivery changes, parse it once and decode it."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.endpoints import HISTORY, PICKS, PROFILE, SUMMARY
from touchline.operators import schedule, standings
from touchline.operators.players import PLAYER_KEY, with_teams
from touchline.operators.selection import get_earliest_records
from touchline.operators.skew import broadcast_if_small
from touchline.session import changed_setting
from touchline.sinks.published import PublishRun, due_runs
from touchline.sources import responses, schemas, season, sections
from touchline.sources.responses import ATTEMPT_KEY, DOCUMENT_KEY, is_usable
from touchline.storage import cached, checkpoint

SEASON_LISTS = ("teams", "players", "gameweeks", "fixtures")

# The JVM does not JIT-compile methods larger than this many bytes, such as those Spark generates to decode wide records.
_HUGE_METHOD_LIMIT = 8000


class ChangedSnapshots(NamedTuple):
    """The new or changed snapshots to build.

    ``checked`` holds their validated responses. ``lists`` has one row per snapshot, with its season
    lists and its rejection reason in ``refusal``.
    """

    checked: DataFrame
    lists: DataFrame

    def typed_tables(self, refusing: bool, extra: bool = True) -> dict[str, DataFrame]:
        """Return the base tables with all decoded columns, excluding rejected snapshots if ``refusing`` is set."""
        is_included = F.isnull("refusal") | F.lit(not refusing)
        summaries, profiles, manager_histories, picks = (
            responses.select_first_usable(self.checked, endpoint).join(
                self.lists.filter(~is_included), "snapshot_id", "left_anti"
            )
            for endpoint in (SUMMARY, PROFILE, HISTORY, PICKS)
        )
        return {
            "appearances": sections.section(summaries, SUMMARY, "history", extra=extra),
            "picks": sections.parse_picks(picks, extra),
            "manager_gameweeks": sections.parse_gameweek_results(manager_histories),
            "managers": sections.parse_profiles(profiles),
            **{
                name: season.entries(self.lists.filter(is_included), name, extra)
                for name in SEASON_LISTS
            },
        }

    def declared_tables(self) -> dict[str, DataFrame]:
        """Return the base tables with only their declared columns, without rejecting any snapshot."""
        tables = self.typed_tables(refusing=False, extra=False)
        return {
            name: df.select("snapshot_id", *schemas.TABLES[name])
            for name, df in tables.items()
        }


def deliver(
    payloads: DataFrame,
    output: str,
    job: str,
    build_tables: Callable[[PublishRun, ChangedSnapshots], DataFrame],
    responses_per_run: int,
) -> list[str]:
    """Write the tables of every new or changed snapshot with ``build_tables``, and return the run names.

    ``build_tables`` must return one manifest row per input snapshot. ``payloads`` must contain all
    responses for each snapshot it includes; other snapshots are left unchanged.
    """
    codegen_limit = changed_setting(
        payloads.sparkSession, "spark.sql.codegen.hugeMethodLimit", _HUGE_METHOD_LIMIT
    )
    with codegen_limit, due_runs(payloads, output, job, responses_per_run) as runs:
        for run in runs:
            body_columns = {
                "digest": F.when(is_usable(), F.sha2("body", 256)),
                "body": F.when(~is_usable(), F.col("body")),
            }
            with cached(
                responses.checked(run.payloads).withColumns(body_columns)
            ) as validated:
                accepted = get_earliest_records(
                    validated.filter(is_usable()).select(*ATTEMPT_KEY, "digest"),
                    DOCUMENT_KEY,
                    "attempt",
                )
                snapshots = run.take_in(
                    accepted, responses.get_rejected_responses(validated)
                )
                run.commit(
                    None
                    if snapshots is None
                    else build_tables(
                        run, _prepare_changed_snapshots(validated, snapshots)
                    )
                )
    return [run.name for run in runs]


def _prepare_changed_snapshots(
    validated: DataFrame, snapshots: DataFrame
) -> ChangedSnapshots:
    validated = validated.join(
        broadcast_if_small(snapshots), "snapshot_id", "left_semi"
    )
    season_lists = snapshots.join(
        season.collect_season_lists(validated, *SEASON_LISTS).hint("merge"),
        "snapshot_id",
        "left",
    )
    return ChangedSnapshots(
        validated,
        checkpoint(
            season_lists.withColumn(
                "refusal", season.get_rejection_reason(*SEASON_LISTS)
            )
        ),
    )


def build_league_tables(fixtures: DataFrame, teams: DataFrame) -> dict[str, DataFrame]:
    """Build the league table and the fixture difficulty and opponent grids."""
    return {
        "league_table": standings.league_table(fixtures, teams),
        "difficulty_grid": schedule.difficulty_grid(fixtures, teams),
        "opponent_grid": schedule.opponent_grid(fixtures, teams),
    }


def player_names(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the short and full name of each listed player."""
    return with_teams(players, teams).select(*PLAYER_KEY, "web_name", "full_name")

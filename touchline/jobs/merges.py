"""Current-state and history tables that support merging snapshots in any order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import changes
from touchline.operators.selection import (
    CAPTURE_ORDER,
    get_latest_records,
    with_snapshot_metadata,
)
from touchline.sinks.table import Table, refresh


@dataclass(frozen=True)
class CurrentStateTable:
    """A table with the most recently captured record per key. ``action`` is the last operation on each record."""

    name: str
    keys: Sequence[str]
    values: Sequence[str]
    tie_break: Sequence[str] = ()

    def start_from(self, records: DataFrame, snapshots: DataFrame, output: str) -> None:
        """Initialize the table from previously loaded records, marked 'kept', unless it already exists."""
        table = self._table(records, output)
        if not table.exists():
            table.replace(
                self._most_recent(records, snapshots).withColumn(
                    "action", F.lit("kept")
                )
            )

    def merge(self, records: DataFrame, snapshots: DataFrame, output: str) -> DataFrame:
        """Upsert the records that are new or were captured later, and return the table. Nothing is deleted."""
        table = self._table(records, output)
        incoming = self._most_recent(records, snapshots)
        existing = table.read() if table.exists() else incoming.limit(0)
        table.upsert(
            changes.get_records_to_upsert(existing, incoming, self.keys, self.values)
        )
        return table.read()

    def _table(self, records: DataFrame, output: str) -> Table:
        return Table(records.sparkSession, f"{output}/{self.name}", self.keys)

    def _most_recent(self, records: DataFrame, snapshots: DataFrame) -> DataFrame:
        timestamped = with_snapshot_metadata(records, snapshots).dropna(
            subset=self.keys
        )
        latest = get_latest_records(
            timestamped, self.keys, *CAPTURE_ORDER, *self.tie_break
        )
        return latest.select(*self.keys, *CAPTURE_ORDER, *self.values)


MATCH_STATES = CurrentStateTable(
    "match_states",
    keys=("season_id", "id"),
    values=(
        "event",
        "kickoff_time",
        "team_h",
        "team_a",
        "team_h_score",
        "team_a_score",
        "finished",
    ),
    tie_break=("ord",),
)
MANAGER_DIRECTORY = CurrentStateTable(
    "manager_directory", keys=("manager_id",), values=("squad_name", "country")
)


def update_player_versions(
    players: DataFrame, snapshots: DataFrame, output: str
) -> DataFrame:
    """Merge player lists into ``output/player_versions`` and return that table.

    Per-snapshot observations are stored alongside it, so that a late-arriving snapshot corrects the
    adjacent versions.
    """
    spark = players.sparkSession
    observations_table = Table(
        spark, f"{output}/player_sightings", ["snapshot_id", "player_id"]
    )
    versions_table = Table(
        spark, f"{output}/player_versions", changes.SEASON_PLAYER_KEY
    )
    refresh(
        observations_table,
        changes.player_sightings(players, snapshots),
        versions_table,
        changes.player_versions,
    )
    return versions_table.read()

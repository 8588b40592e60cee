"""Season calendar: the next gameweek, deadlines, and the mapping of kickoffs to gameweeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns
from touchline.functions.times import seconds_between, parse_iso_timestamp
from touchline.operators.selection import get_earliest_records


def _get_first_flagged_next(gameweeks: DataFrame) -> DataFrame:
    """Return each snapshot's first gameweek flagged ``is_next``, in list order. A finished season has none."""
    return get_earliest_records(
        gameweeks.filter("is_next"), ["snapshot_id"], "ord", "id"
    )


def get_next_gameweek(gameweeks: DataFrame) -> DataFrame:
    """Return each snapshot's ``next_gw``, omitting snapshots that have none."""
    return _get_first_flagged_next(gameweeks).selectExpr("snapshot_id", "id AS next_gw")


def next_deadline(gameweeks: DataFrame) -> DataFrame:
    """Return the ``deadline`` of each snapshot's next gameweek, or null if ``deadline_time`` cannot be parsed."""
    deadline = parse_iso_timestamp(F.col("deadline_time"))
    return _get_first_flagged_next(gameweeks).select(
        "snapshot_id", deadline.alias("deadline"), "deadline_time"
    )


def check_kickoff_deadlines(fixtures: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Match each fixture to the latest deadline at or before kickoff, and compare that gameweek with its ``event``.

    This is an as-of join. A season has only a few dozen deadlines, so they are collected into one
    array and filtered per fixture, which avoids join fan-out.
    """
    deadlines = (
        gameweeks.withColumn("deadline", parse_iso_timestamp(F.col("deadline_time")))
        .groupBy("snapshot_id")
        .agg(F.collect_list(F.struct("deadline", "id")).alias("deadlines"))
    )
    past_deadlines = F.filter(
        "deadlines", lambda gameweek: gameweek["deadline"] <= F.col("kickoff_time")
    )
    scheduled_fixtures = fixtures.filter("kickoff_time IS NOT NULL").join(
        deadlines, "snapshot_id", "left"
    )
    return scheduled_fixtures.withColumn("last", F.array_max(past_deadlines)).select(
        "snapshot_id",
        "ord",
        "event",
        *alias_columns(
            deadline_gw=F.col("last.id"),
            hours_after=seconds_between("last.deadline", "kickoff_time") / 3600,
            mismatch=~F.col("event").eqNullSafe(F.col("last.id")),
        ),
    )

"""Predict home win, draw and away win probabilities from difficulty ratings and earlier results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero
from touchline.models.fitting import Forecast, fit_logistic, compute_log_losses
from touchline.operators.matches import (
    TEAM_KEY,
    filter_scored_fixtures,
    explode_fixture_sides,
)
from touchline.operators.selection import filter_to_latest_capture
from touchline.storage import checkpoint

HOLDOUT_WEEKS = 5
NEUTRAL_DIFFICULTY = 3

# Shrink each team's goal difference per match towards zero with a prior of this many draws.
PRIOR_MATCHES = 5

OUTCOME_COLUMNS = {"H": "p_home", "D": "p_draw", "A": "p_away"}


def forecast_match_outcomes(fixtures: DataFrame, snapshots: DataFrame) -> Forecast:
    """Predict outcome probabilities for each season's last gameweeks with a multinomial model trained on earlier ones."""
    examples = checkpoint(
        _build_examples(
            filter_scored_fixtures(
                filter_to_latest_capture(fixtures, snapshots)
            ).filter("event IS NOT NULL")
        )
    )
    is_held_out = F.col("held_out")
    outcome = F.col("outcome")
    probabilities = fit_logistic(
        examples.filter(~is_held_out),
        ["ease_edge", "form_edge"],
        outcome,
        classes=len(OUTCOME_COLUMNS),
    )
    predictions = examples.withColumns(
        dict(zip(OUTCOME_COLUMNS.values(), probabilities))
    )
    metrics = compute_log_losses(
        predictions, outcome, is_held_out, list(OUTCOME_COLUMNS.values())
    )
    actual = F.get(F.lit(list(OUTCOME_COLUMNS)), outcome).alias("actual")
    return Forecast(
        predictions.filter(is_held_out).select(
            "snapshot_id", "ord", "event", actual, *OUTCOME_COLUMNS.values()
        ),
        metrics,
    )


def _build_examples(matches: DataFrame) -> DataFrame:
    """Build one example per match: its outcome and the home-minus-away differences in rating and prior-gameweek form."""
    history_window = (
        Window.partitionBy(*TEAM_KEY)
        .orderBy("event")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    form = coalesce_zero(F.sum(F.col("gf") - F.col("ga")).over(history_window)) / (
        F.count("*").over(history_window) + PRIOR_MATCHES
    )
    ease = -F.coalesce("difficulty", F.lit(NEUTRAL_DIFFICULTY)) / 2
    last_event = F.max("event").over(Window.partitionBy("snapshot_id"))

    def home_minus_away(value: Column) -> Column:
        return F.sum(F.when(F.col("was_home"), value).otherwise(-value))

    return (
        explode_fixture_sides(matches)
        .withColumns(
            {
                "form": form,
                "outcome": F.expr("int(1 - sign(team_h_score - team_a_score))"),
            }
        )
        .groupBy("snapshot_id", "ord", "event", "outcome")
        .agg(
            *alias_columns(
                ease_edge=home_minus_away(ease),
                form_edge=home_minus_away(F.col("form")),
            )
        )
        .withColumn("held_out", F.col("event") > last_event - HOLDOUT_WEEKS)
    )

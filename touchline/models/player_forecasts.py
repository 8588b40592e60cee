"""Forecast a player's points and minutes in a match from data available before its gameweek.

The last gameweeks of every snapshot are held out; a single model is trained on all remaining rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.columns import is_true, alias_columns, coalesce_zero
from touchline.models.fitting import Forecast, fit_linear, fit_logistic
from touchline.operators.players import PLAYER_KEY
from touchline.operators.selection import deduplicate_appearances, deduplicate_players
from touchline.rules import DEFENDER, GOALKEEPER, MIDFIELDER
from touchline.storage import checkpoint

HOLDOUT_WEEKS = 3
RECENT_WEEKS = 3
FULL_MATCH_MINUTES = 60

# Defaults for players with no match history or a missing price.
TYPICAL_POINTS = 2.0
TYPICAL_PRICE = 55

_ROW_KEY = [*PLAYER_KEY, "ord", "gw"]


def _build_examples(
    appearances: DataFrame, players: DataFrame, label: Column, features: list[str]
) -> DataFrame:
    """Return each appearance with its label, a ``held_out`` flag, and features from earlier gameweeks."""
    season_window = Window.partitionBy(*PLAYER_KEY).orderBy("gw")
    history_window = season_window.rangeBetween(Window.unboundedPreceding, -1)

    def smoothed_mean(
        value: Column, window: WindowSpec, prior: Column, prior_weight: float
    ) -> Column:
        total_weight = F.count(value).over(window) + prior_weight
        return (
            coalesce_zero(F.sum(value).over(window)) + prior * prior_weight
        ) / total_weight

    is_full_match = (F.col("minutes_played") >= FULL_MATCH_MINUTES).cast("int")
    has_played = (F.col("minutes_played") > 0).cast("int")
    full_match_rate = smoothed_mean(is_full_match, history_window, F.lit(0.5), 1)
    log_price = F.log(
        F.greatest(F.coalesce("price", F.lit(TYPICAL_PRICE)), F.lit(1)) / TYPICAL_PRICE
    )
    feature_exprs = {
        "regular": full_match_rate,
        "regular_lately": smoothed_mean(
            is_full_match,
            season_window.rangeBetween(-RECENT_WEEKS, -1),
            full_match_rate,
            0.25,
        ),
        "played_last_week": smoothed_mean(
            has_played, season_window.rangeBetween(-1, -1), full_match_rate, 0.01
        ),
        "mean_points": smoothed_mean(
            F.col("total_points"), history_window, F.lit(TYPICAL_POINTS), 3
        ),
        "log_price": log_price,
        "regular_price": full_match_rate * log_price,
        "at_home": F.coalesce(F.col("was_home").cast("double"), F.lit(0.5)),
        "goalkeeper": is_true(F.col("element_type") == GOALKEEPER),
        "defender": is_true(F.col("element_type") == DEFENDER),
        "midfielder": is_true(F.col("element_type") == MIDFIELDER),
    }
    cutoffs = appearances.groupBy("snapshot_id").agg(
        (F.max("gw") - HOLDOUT_WEEKS).alias("cutoff_gw")
    )
    return checkpoint(
        deduplicate_appearances(appearances)
        .join(cutoffs, "snapshot_id")
        .join(
            deduplicate_players(players).select(*PLAYER_KEY, "element_type"),
            PLAYER_KEY,
            "left",
        )
        .select(
            *_ROW_KEY,
            *alias_columns(actual=label, held_out=F.col("gw") > F.col("cutoff_gw")),
            *[feature_exprs[name].cast("double").alias(name) for name in features],
        )
    )


def _evaluate_predictions(
    examples: DataFrame, name: str, prediction: Column
) -> Forecast:
    """Return the holdout predictions, their MSE, and the MSE of a baseline that predicts the training mean."""
    is_holdout = F.col("held_out")
    label = F.col("actual").cast("double")
    holdout_label = F.when(is_holdout, label)
    metrics = alias_columns(
        scored_rows=F.count(holdout_label),
        mean_squared_error=F.avg((holdout_label - prediction) ** 2),
        baseline_mean_squared_error=F.var_pop(holdout_label)
        + (F.avg(holdout_label) - F.avg(F.when(~is_holdout, label))) ** 2,
    )
    return Forecast(
        examples.filter(is_holdout).select(*_ROW_KEY, "actual", prediction.alias(name)),
        examples.agg(*metrics),
    )


def points_forecast(appearances: DataFrame, players: DataFrame) -> Forecast:
    """Return the ``predicted`` points for each holdout appearance, using linear regression."""
    features = [
        "regular",
        "regular_lately",
        "played_last_week",
        "mean_points",
        "log_price",
        "regular_price",
        "at_home",
        "goalkeeper",
        "defender",
        "midfielder",
    ]
    examples = _build_examples(appearances, players, F.col("total_points"), features)
    return _evaluate_predictions(
        examples,
        "predicted",
        fit_linear(examples.filter("NOT held_out"), features, F.col("actual")),
    )


def minutes_forecast(appearances: DataFrame, players: DataFrame) -> Forecast:
    """Return the ``probability`` of playing at least 60 minutes for each holdout row, using logistic regression."""
    features = [
        "regular",
        "regular_lately",
        "played_last_week",
        "log_price",
        "goalkeeper",
    ]
    examples = _build_examples(
        appearances, players, F.col("minutes_played") >= FULL_MATCH_MINUTES, features
    )
    _, probability = fit_logistic(
        examples.filter("NOT held_out"), features, F.col("actual")
    )
    return _evaluate_predictions(examples, "probability", probability)

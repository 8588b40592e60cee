"""Model and optimiser queries. Trained models write their holdout metrics to ``output/model_quality``."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import (
    manager_behaviour,
    match_outcomes,
    player_forecasts,
    ratings,
    recommendations,
)
from touchline.models.best_squad import select_best_squad as choose_squad
from touchline.models.fitting import Forecast
from touchline.models.price_forecast import forecast_price_changes
from touchline.models.season_outlook import simulate_final_positions
from touchline.models.transfer_plan import transfer_plan as plan_transfers
from touchline.sinks.reports import report_metrics, report_findings
from touchline.sources.tables import read_table, read_tables
from touchline.storage import resolve_output_folder


def _report_and_get_predictions(forecast: Forecast, output: str | None) -> DataFrame:
    report_metrics(
        forecast.quality,
        resolve_output_folder(forecast.quality.sparkSession, output),
        "model_quality",
    )
    return forecast.predictions


def player_points_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast players' points in each snapshot's last three gameweeks from the earlier ones."""
    return _report_and_get_predictions(
        player_forecasts.points_forecast(
            *read_tables(spark, data_dir, "appearances", "players")
        ),
        output,
    )


def player_minutes_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that a player plays at least 60 minutes, in each snapshot's last three gameweeks."""
    return _report_and_get_predictions(
        player_forecasts.minutes_forecast(
            *read_tables(spark, data_dir, "appearances", "players")
        ),
        output,
    )


def price_change_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each player's price rise and fall probabilities for the last three gameweeks and the next one."""
    return _report_and_get_predictions(
        forecast_price_changes(*read_tables(spark, data_dir, "appearances", "picks")),
        output,
    )


def match_outcome_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict home win, draw and away win probabilities for each season's last five gameweeks."""
    return _report_and_get_predictions(
        match_outcomes.forecast_match_outcomes(
            *read_tables(spark, data_dir, "fixtures", "snapshots")
        ),
        output,
    )


def team_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast expected goals and clean-sheet probabilities for unplayed matches."""
    return ratings.forecast_goals(read_table(spark, data_dir, "fixtures"))


def season_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's final position probabilities and expected points from its remaining fixture difficulty."""
    return simulate_final_positions(*read_tables(spark, data_dir, "fixtures", "teams"))


def manager_dropout_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each manager is inactive for the next four gameweeks."""
    return _report_and_get_predictions(
        manager_behaviour.forecast_dropout(
            read_table(spark, data_dir, "manager_gameweeks")
        ),
        output,
    )


def manager_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment managers into four playing styles."""
    return manager_behaviour.segments(read_table(spark, data_dir, "manager_gameweeks"))


def transfer_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend the ten players each manager is most likely to transfer in next."""
    tables = read_tables(spark, data_dir, "picks", "players", "appearances")
    return _report_and_get_predictions(
        recommendations.recommend_transfers(*tables), output
    )


def best_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a valid fifteen-player squad within budget for each snapshot, with a near-optimal points total."""
    return choose_squad(*read_tables(spark, data_dir, "players", "appearances"))


def transfer_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Plan each manager's transfers and captains for the next five gameweeks, and report wallets without a plan."""
    table_names = (
        "wallets",
        "holdings",
        "players",
        "appearances",
        "fixtures",
        "gameweeks",
    )
    result = plan_transfers(*read_tables(spark, data_dir, *table_names))
    report_findings(
        result.left_out, resolve_output_folder(spark, output), "wallets_without_a_plan"
    )
    return result.plans

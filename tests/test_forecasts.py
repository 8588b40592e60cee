"""Test that the ML models beat a baseline on held-out rows and are free of data leakage."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import at, get_data_dir, make_records, rows, squad, table
from touchline.functions.columns import map_lookup
from touchline.models import (
    manager_behaviour,
    match_outcomes,
    player_forecasts,
    recommendations,
)
from touchline.models.price_forecast import forecast_price_changes
from touchline.sources.tables import read_table, read_tables


def read_sample_table(name):
    return pd.read_parquet(f"{get_data_dir('sf0.01')}/{name}.parquet").drop_duplicates()


def weeks_from_end():
    return F.max("gw").over(Window.partitionBy("snapshot_id")) - F.col("gw")


def override_where(df, condition, **values):
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def assert_predictions_equal(left, right, columns):
    assert rows(left.predictions, columns) == [
        pytest.approx(row) for row in rows(right.predictions, columns)
    ]


@pytest.mark.parametrize(
    ("model", "column", "target", "error_ratio"),
    [
        (
            player_forecasts.points_forecast,
            "predicted",
            lambda pdf: pdf.total_points.dropna(),
            0.97**2,
        ),
        (
            player_forecasts.minutes_forecast,
            "probability",
            lambda pdf: pdf.minutes_played.dropna() >= 60,
            0.85,
        ),
    ],
)
def test_player_forecasts_beat_training_mean_baseline(
    spark, model, column, target, error_ratio
):
    forecast = model(
        *read_tables(spark, get_data_dir("sf0.01"), "appearances", "players")
    )
    predictions = forecast.predictions.toPandas()
    history = read_sample_table("appearances")
    is_holdout = history.gw > history.groupby("snapshot_id").gw.transform("max") - 3
    assert len(predictions) == is_holdout.sum()
    assert np.isfinite(predictions[column]).all()

    mse = ((predictions[column] - predictions.actual.astype(float)) ** 2).mean()
    baseline_mse = (
        (target(history[is_holdout]) - target(history[~is_holdout]).mean()) ** 2
    ).mean()
    assert mse <= error_ratio * baseline_mse
    assert tuple(forecast.quality.first()) == pytest.approx(
        (predictions.actual.count(), mse, baseline_mse)
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (player_forecasts.points_forecast, "predicted"),
        (player_forecasts.minutes_forecast, "probability"),
    ],
)
def test_player_forecasts_have_no_leakage_from_target_or_later_gameweeks(
    spark, model, column
):
    appearances, players = read_tables(
        spark, get_data_dir("sf0.001"), "appearances", "players"
    )
    perturbed_df = override_where(
        appearances,
        weeks_from_end() < 3,
        total_points=30,
        minutes_played=1,
        goals_scored=4,
    )

    def predict_first_holdout_week(history):
        predictions = model(history, players).predictions.withColumn(
            "back", weeks_from_end()
        )
        return rows(
            predictions.where("back = 2"), f"snapshot_id player_id ord {column}"
        )

    expected = predict_first_holdout_week(appearances)
    assert expected
    assert predict_first_holdout_week(perturbed_df) == [
        pytest.approx(row) for row in expected
    ]


def test_forecasts_player_without_history_listing_or_price():
    inputs = table("appearances", [{"player_id": 1, "gw": 1}]), table("players")
    assert np.isfinite(
        player_forecasts.points_forecast(*inputs).predictions.first().predicted
    )
    assert player_forecasts.minutes_forecast(
        *inputs
    ).predictions.first().probability == pytest.approx(0.5)


def test_match_forecast_beats_class_priors_without_score_leakage(spark):
    fixtures, snapshots = read_tables(
        spark, get_data_dir("sf0.01"), "fixtures", "snapshots"
    )
    forecast = match_outcomes.forecast_match_outcomes(fixtures, snapshots)
    predictions = forecast.predictions.toPandas()
    metrics = forecast.quality.first()
    probabilities = predictions[["p_home", "p_draw", "p_away"]].to_numpy()
    assert (probabilities > 0).all()
    assert probabilities.sum(axis=1) == pytest.approx(1)
    log_loss = -np.log(
        probabilities[
            np.arange(len(probabilities)), predictions.actual.map("HDA".index)
        ]
    ).mean()
    assert len(predictions) >= 500
    assert log_loss == pytest.approx(metrics.log_loss)
    assert log_loss <= 0.98 * metrics.baseline_log_loss

    has_result = F.expr("finished AND team_h_score + team_a_score IS NOT NULL")
    last_event = F.max(F.when(has_result, F.col("event"))).over(
        Window.partitionBy("snapshot_id")
    )
    perturbed_df = override_where(
        fixtures, has_result & (F.col("event") == last_event), team_a_score=9
    )
    assert_predictions_equal(
        forecast,
        match_outcomes.forecast_match_outcomes(perturbed_df, snapshots),
        "snapshot_id ord p_home p_away",
    )


def test_price_forecast_beats_class_priors_without_target_gameweek_leakage(spark):
    appearances, picks = read_tables(
        spark, get_data_dir("sf0.01"), "appearances", "picks"
    )
    forecast = forecast_price_changes(appearances, picks)
    keys = ["snapshot_id", "player_id", "gw"]
    history = read_sample_table("appearances")
    prices = history.sort_values("ord").groupby(keys).price.last().dropna()
    last_gw = history.groupby(keys[0]).gw.max()
    examples = (
        prices.rename("previous_price")
        .reset_index()
        .eval("gw = gw + 1")
        .join(prices, on=keys)
    )
    examples["actual"] = np.sign(examples.price - examples.previous_price).map(
        {1: "rise", -1: "fall", 0: "same"}
    )
    is_holdout = examples.gw > examples.snapshot_id.map(last_gw) - 3
    columns = [*keys, "previous_price", "actual"]
    predictions = forecast.predictions.toPandas().sort_values(keys)
    assert (
        predictions[columns].fillna("").values.tolist()
        == examples[is_holdout][columns].fillna("").values.tolist()
    )

    probabilities = predictions[["p_rise", "p_fall", "p_same"]]
    assert (probabilities > 0).all(axis=None) and probabilities.sum(
        axis=1
    ).to_numpy() == pytest.approx(1)
    labeled = predictions.dropna()
    log_loss = -np.log(
        [row[f"p_{row['actual']}"] for row in labeled.to_dict("records")]
    ).mean()
    baseline_loss = -np.log(
        labeled.actual.map(examples.actual[~is_holdout].value_counts(normalize=True))
    ).mean()
    assert tuple(forecast.quality.first()) == pytest.approx(
        (len(labeled), log_loss, baseline_loss)
    )
    assert len(labeled) >= 5000 and log_loss <= 0.8 * baseline_loss

    first_holdout_gw = map_lookup((last_gw - 2).to_dict(), "snapshot_id")
    in_holdout_period = F.col("gw") >= first_holdout_gw
    is_first_week = F.col("gw") == first_holdout_gw
    perturbed_forecast = forecast_price_changes(
        override_where(appearances, in_holdout_period, total_points=30, price=7),
        override_where(picks, in_holdout_period, player_id=1),
    )
    before, after = (
        rows(result.predictions.where(is_first_week).drop("actual"))
        for result in (forecast, perturbed_forecast)
    )
    assert after == before


def test_price_forecast_uses_last_non_null_price_per_gameweek_and_leaves_gaps_unlabeled():
    prices = make_records(
        "gw price",
        (1, 50),
        (1, 51),
        (1, None),
        (2, 50),
        (3, None),
        (4, 52),
        (5, 53),
        (6, 53),
    )
    history = table("appearances", [{"player_id": 1, **row} for row in prices])
    predictions = forecast_price_changes(
        history.union(history), table("picks")
    ).predictions
    assert rows(predictions, "gw previous_price actual") == [
        (5, 52, "rise"),
        (6, 53, "same"),
        (7, 53, None),
    ]
    assert (
        rows(predictions, "p_rise p_fall p_same")
        == [pytest.approx((0.25, 0.5, 0.25))] * 3
    )


def test_dropout_forecast_ranks_idle_managers_first_without_leakage_past_cutoff(spark):
    results = read_table(spark, get_data_dir("sf0.01"), "manager_gameweeks")
    forecast = manager_behaviour.forecast_dropout(results)
    predictions = forecast.predictions.toPandas()
    idle, active = (
        predictions.probability[predictions.idle == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(idle[:, None] - active).mean() + 1) / 2
    assert min(len(idle), len(active)) >= 100
    assert auc >= 0.8
    assert forecast.quality.first().auc == pytest.approx(auc, abs=0.005)

    perturbed_df = override_where(
        results, weeks_from_end() < 4, transfers=3, chip="wildcard", points=0
    )
    assert_predictions_equal(
        forecast,
        manager_behaviour.forecast_dropout(perturbed_df),
        "snapshot_id manager_id probability",
    )


def test_segment_inertia_is_close_to_best_kmeans_restart(spark):
    segments = manager_behaviour.segments(
        read_table(spark, get_data_dir("sf0.01"), "manager_gameweeks")
    ).toPandas()
    features = segments[
        ["mean_points", "mean_transfers", "mean_cost", "chip_rate"]
    ].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroids(labels):
        return np.array(
            [scaled[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels):
        return (
            (
                scaled
                - compute_centroids(labels)[np.unique(labels, return_inverse=True)[1]]
            )
            ** 2
        ).sum()

    def run_kmeans(centroids):
        for _ in range(40):
            labels = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(labels)
        return labels

    rng = np.random.default_rng(9)
    assert len(segments) >= 500
    assert set(segments.segment) == {0, 1, 2, 3}
    assert compute_inertia(segments.segment) <= 1.25 * min(
        compute_inertia(run_kmeans(rng.choice(scaled, 4))) for _ in range(100)
    )


def test_identical_managers_share_a_segment_and_short_histories_are_excluded():
    week_counts = {1: 5, 2: 6, 3: 4}
    results = [
        {"manager_id": id, "gw": gw, "fetched_at": at(0)}
        for id in week_counts
        for gw in range(week_counts[id])
    ]
    segments_df = manager_behaviour.segments(table("manager_gameweeks", results))
    assert rows(segments_df, "manager_id mean_points segment") == [
        (1, 0.0, 0),
        (2, 0.0, 0),
    ]

    results += [
        {"manager_id": 4, "gw": gw, "points": 50, "fetched_at": at(0)}
        for gw in range(5)
    ]
    segment_by_id = dict(
        rows(
            manager_behaviour.segments(table("manager_gameweeks", results)),
            "manager_id segment",
        )
    )
    assert segment_by_id[1] == segment_by_id[2] != segment_by_id[4]


def test_recommendations_beat_random_baseline_without_last_gameweek_leakage(spark):
    picks, players, appearances = read_tables(
        spark, get_data_dir("sf0.01"), "picks", "players", "appearances"
    )
    forecast = recommendations.recommend_transfers(picks, players, appearances)
    recommended = defaultdict(list)
    for snapshot_id, manager_id, _, gw, player_id in rows(forecast.predictions):
        recommended[snapshot_id, manager_id, gw].append(player_id)

    squads = (
        read_sample_table("picks")
        .groupby(["snapshot_id", "manager_id", "gw"])
        .player_id.agg(set)
        .to_dict()
    )
    player_pools = read_sample_table("players").groupby("snapshot_id").id.agg(set)
    last_gw = read_sample_table("picks").groupby("snapshot_id").gw.max()
    expected_keys = {
        (snapshot, manager, gw + 1)
        for snapshot, manager, gw in squads
        if gw + 1 == last_gw[snapshot]
    }
    assert recommended.keys() == expected_keys
    metrics = np.zeros(3)
    for (snapshot_id, manager_id, gw), player_ids in recommended.items():
        candidates = player_pools[snapshot_id] - squads[snapshot_id, manager_id, gw - 1]
        bought = candidates & squads.get((snapshot_id, manager_id, gw), set())
        assert len(player_ids) == len(candidates.intersection(player_ids)) == 10
        metrics += (
            len(bought),
            len(bought.intersection(player_ids)),
            len(bought) * 10 / len(candidates),
        )
    purchases, hits, baseline_hits = metrics
    assert purchases >= 300
    assert hits >= 2 * baseline_hits
    assert tuple(forecast.quality.first()) == pytest.approx(metrics)

    perturbed_df = override_where(picks, weeks_from_end() == 0, player_id=F.col("slot"))
    perturbed_forecast = recommendations.recommend_transfers(
        perturbed_df, players, appearances
    )
    assert rows(perturbed_forecast.predictions) == rows(forecast.predictions)


def test_recommends_all_candidates_in_small_pool_and_ranks_teams_at_limit_last():
    players = table(
        "players",
        make_records(
            "id team", (1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (5, 2), (6, None)
        ),
    )
    picks = table("picks", squad(1, [1, 2, 3, 99], gw=1) + squad(2, [1], gw=2))
    forecast = recommendations.recommend_transfers(picks, players, table("appearances"))
    assert rows(forecast.predictions) == [
        (1, 1, 1, 2, 5),
        (1, 1, 2, 2, 6),
        (1, 1, 3, 2, 4),
    ]

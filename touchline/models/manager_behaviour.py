"""Model manager behaviour: predict dropout and cluster managers by playing style."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import array_count, alias_columns, coalesce_zero
from touchline.models.fitting import Forecast, fit_logistic
from touchline.operators.managers import has_activity
from touchline.operators.selection import current_results
from touchline.operators.skew import SaltingPlan
from touchline.operators.squads import MANAGER_KEY
from touchline.session import run_concurrently
from touchline.storage import cached, checkpoint

IDLE_WEEKS = 4

# Default number of probability bins used to compute the AUC.
PROBABILITY_BINS = 100_000


def forecast_dropout(
    manager_gameweeks: DataFrame,
    idle_weeks: int = IDLE_WEEKS,
    num_bins: int = PROBABILITY_BINS,
) -> Forecast:
    """Predict the ``probability`` that a manager makes no transfer and plays no chip in a snapshot's last ``idle_weeks``.

    The model trains on earlier gameweeks of the same seasons whose ``idle_weeks`` label window ends at
    or before the cutoff, which prevents leakage from after the cutoff. The reported AUC groups
    probabilities into ``num_bins`` equal-width bins and treats those in the same bin as tied.
    """
    cutoffs = manager_gameweeks.groupBy("snapshot_id").agg(
        (F.max("gw") - idle_weeks).alias("cutoff_gw")
    )
    activity_history = (
        current_results(manager_gameweeks)
        .groupBy(*MANAGER_KEY)
        .agg(
            *alias_columns(
                present=F.collect_list("gw"),
                active=F.collect_list(F.when(has_activity(), F.col("gw"))),
            )
        )
    )
    managers = checkpoint(
        SaltingPlan(manager_gameweeks)
        .join(activity_history, cutoffs, ["snapshot_id"])
        .filter("array_min(present) <= cutoff_gw")
    )

    as_of_gw = F.col("now")
    first_gw = F.array_min("present")
    active_gws = F.filter("active", lambda gw: gw <= as_of_gw)
    features = {
        "silence": F.log1p(as_of_gw - F.coalesce(F.array_max(active_gws), first_gw)),
        "activity": (F.array_size(active_gws) + 0.5) / (as_of_gw - first_gw + 2),
        "tenure": F.log1p(as_of_gw - first_gw),
    }
    features_and_label = {
        **features,
        "idle": array_count("active", lambda gw: (gw - as_of_gw).between(1, idle_weeks))
        == 0,
    }
    train_df = managers.withColumn("now", F.explode("present")).filter(
        as_of_gw + idle_weeks <= F.col("cutoff_gw")
    )
    _, idle_probability = fit_logistic(
        train_df.withColumns(features_and_label), list(features), F.col("idle")
    )
    test_df = managers.withColumn("now", F.col("cutoff_gw")).withColumns(
        features_and_label
    )
    predictions = test_df.select(
        *MANAGER_KEY, "cutoff_gw", "idle", idle_probability.alias("probability")
    )
    return Forecast(predictions, _compute_auc(predictions, num_bins))


def _compute_auc(predictions: DataFrame, num_bins: int) -> DataFrame:
    """Compute the ROC ``auc``: the probability that an idle manager ranks above an active one (0.5 for random scores)."""
    bin_counts = predictions.groupBy(
        F.floor(F.col("probability") * num_bins).alias("bin")
    ).agg(*alias_columns(idle=F.count_if("idle"), active=F.count_if(~F.col("idle"))))

    def accumulate_bin(acc: Column, current_bin: Column) -> Column:
        concordant_pairs = acc["ahead"] + current_bin["idle"] * (
            acc["active"] + current_bin["active"] / 2
        )
        return F.struct(
            *alias_columns(
                active=acc["active"] + current_bin["active"], ahead=concordant_pairs
            )
        )

    sorted_bins = F.sort_array(F.collect_list(F.struct("bin", "idle", "active")))
    concordant_pairs = F.aggregate(
        sorted_bins,
        F.struct(*alias_columns(active=F.lit(0.0), ahead=F.lit(0.0))),
        accumulate_bin,
    )["ahead"]
    auc = F.try_divide(concordant_pairs, F.sum("idle").cast("double") * F.sum("active"))
    return bin_counts.agg(
        *alias_columns(
            idle_managers=F.sum("idle"), active_managers=F.sum("active"), auc=auc
        )
    )


def segments(
    manager_gameweeks: DataFrame,
    num_segments: int = 4,
    min_weeks: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Cluster the managers of all snapshots into ``num_segments`` playing styles using k-means on standardised features.

    k-means can converge to a poor local optimum, so the best of ``num_runs`` initialisations is used.
    """
    features = {
        "mean_points": F.avg(coalesce_zero("points")),
        "mean_transfers": F.avg(coalesce_zero("transfers")),
        "mean_cost": F.avg(coalesce_zero("transfers_cost")),
        "chip_rate": F.count("chip") / F.count("*"),
    }
    managers = checkpoint(
        current_results(manager_gameweeks)
        .groupBy(*MANAGER_KEY)
        .agg(*alias_columns(weeks=F.count("*"), **features))
        .filter(F.col("weeks") >= min_weeks)
        .drop("weeks")
    )
    # MLlib's k-means fails with fewer distinct points than clusters.
    num_segments = len(managers.select(*features).distinct().take(num_segments))
    if num_segments < 2:
        return managers.withColumn("segment", F.lit(0))
    assembled = VectorAssembler(inputCols=list(features), outputCol="habits").transform(
        managers
    )
    scaler = StandardScaler(inputCol="habits", outputCol="features", withMean=True).fit(
        assembled
    )
    with cached(scaler.transform(assembled)) as scaled:
        estimators = [
            KMeans(k=num_segments, seed=seed, tol=0.02, predictionCol="segment")
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            scaled.sparkSession,
            [partial(estimator.fit, scaled) for estimator in estimators],
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*managers.columns, "segment")

"""Fit MLlib models and return them in forms that score rows without leaving the JVM."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import repartition_by_keys
from touchline.session import run_concurrently
from touchline.storage import checkpoint

RIDGE_PENALTY = 1e-4

# Default number of grid steps per unit used to bin the features of a logistic model.
GRID_STEPS = 10

# Each tree leaf must hold at least MIN_LEAF_FRACTION of the examples and at least MIN_LEAF_EXAMPLES.
TREE_DEPTH = 7
MIN_LEAF_FRACTION = 0.001
MIN_LEAF_EXAMPLES = 100
# This fraction of each class prior is added to the predicted probability, so that it is never 0.
TREE_SMOOTHING = 0.005


class Forecast(NamedTuple):
    """A model's predictions for held-out rows and a single row of evaluation metrics."""

    predictions: DataFrame
    quality: DataFrame


def fit_linear(examples: DataFrame, features: Sequence[str], target: Column) -> Column:
    """Fit least squares in one pass over the examples with a non-null ``target`` and return the prediction column."""
    labelled = examples.select(
        _to_feature_array(features).alias("features"),
        target.cast("double").alias("label"),
    ).dropna()
    estimator = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    model = estimator.fit(
        _vectorize_features(
            labelled.unionByName(_build_prior_examples(examples, len(features), 2))
        )
    )
    return _weighted_sum(features, model.coefficients.toArray(), model.intercept)


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    classes: int = 2,
    weight: Column | None = None,
    grid_steps: int | None = GRID_STEPS,
) -> list[Column]:
    """Fit a logistic regression and return a probability column for each class 0, 1, ... of ``target``.

    Features should span at most a few units. Examples are first binned on a grid with ``grid_steps`` per
    unit and aggregated to their mean per cell and label. The solver iterates over these aggregates, whose
    count plateaus as the input grows. Without a grid, only identical examples are merged and the fit is exact.
    """
    weight = F.lit(1) if weight is None else weight
    grid_cell = F.struct(
        *[F.rint(F.col(name) * grid_steps) if grid_steps else name for name in features]
    )
    feature_means = [
        F.try_divide(F.sum(weight * F.col(name)), F.sum(weight)).alias(name)
        for name in features
    ]
    aggregated = (
        examples.groupBy(grid_cell.alias("cell"), target.cast("double").alias("label"))
        .agg(F.sum(weight).alias("weight"), *feature_means)
        .filter("label IS NOT NULL AND weight > 0")
        .select(_to_feature_array(features).alias("features"), "label", "weight")
    )
    prior = _build_prior_examples(examples, len(features), classes).withColumn(
        "weight", F.lit(1)
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-5
    )
    model = estimator.fit(
        _vectorize_features(checkpoint(aggregated.unionByName(prior)))
    )
    logits = [
        _weighted_sum(features, *row)
        for row in zip(model.coefficientMatrix.toArray(), model.interceptVector)
    ]
    # Clip the logits to keep every probability strictly between 0 and 1.
    exp_logits = [
        F.exp(F.greatest(F.least(logit, F.lit(15)), F.lit(-15))) for logit in logits
    ]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    probability_columns: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds strictly positive ``probability_columns`` for classes 0, 1, ... of ``target``.

    One regression tree is fitted per class, because MLlib's classifier would merge leaves that predict the same
    class and lose the probabilities of rare classes. Identical examples are aggregated and sorted first, so the
    trees do not depend on input order or partitioning.
    """
    aggregated = examples.groupBy(
        _to_feature_array(features).alias("features"),
        target.cast("double").alias("label"),
    ).count()
    prior = _build_prior_examples(
        examples, len(features), len(probability_columns)
    ).withColumn("count", F.lit(1))
    aggregated = checkpoint(
        repartition_by_keys(
            aggregated.dropna().unionByName(prior), "features"
        ).sortWithinPartitions(*aggregated.columns)
    )
    class_indicators = {
        name: (F.col("label") == label).cast("double")
        for label, name in enumerate(probability_columns)
    }
    class_counts = aggregated.agg(
        *[F.sum(F.col("count") * indicator) for indicator in class_indicators.values()]
    ).first()
    min_weight_fraction = min(
        max(MIN_LEAF_FRACTION, MIN_LEAF_EXAMPLES / sum(class_counts)), 0.49
    )
    tree_params = {
        "maxDepth": TREE_DEPTH,
        "maxBins": 64,
        "minWeightFractionPerNode": min_weight_fraction,
        "seed": 0,
    }

    def fit_class_tree(name: str) -> Transformer:
        estimator = DecisionTreeRegressor(
            weightCol="count", predictionCol=name, **tree_params
        )
        return estimator.fit(
            _vectorize_features(aggregated.withColumn("label", class_indicators[name]))
        )

    trees = PipelineModel(
        run_concurrently(
            examples.sparkSession,
            [partial(fit_class_tree, name) for name in probability_columns],
        )
    )
    smoothed_scores = {
        name: F.col(name) + TREE_SMOOTHING * count / sum(class_counts)
        for name, count in zip(probability_columns, class_counts)
    }

    def add_probabilities(df: DataFrame) -> DataFrame:
        predictions = trees.transform(
            _vectorize_features(df.withColumn("features", _to_feature_array(features)))
        )
        return predictions.select(
            *df.columns,
            *[
                (score / sum(smoothed_scores.values())).alias(name)
                for name, score in smoothed_scores.items()
            ],
        )

    return add_probabilities


def compute_log_losses(
    predictions: DataFrame,
    target: Column,
    is_held_out: Column,
    probability_columns: Sequence[str],
) -> DataFrame:
    """Compute the held-out log loss of the model and of a baseline that predicts the training class frequencies."""

    def class_frequency(condition: Column, label: int) -> Column:
        return F.avg(F.when(condition, (target == label).cast("int")))

    baseline_loss = sum(
        -class_frequency(is_held_out, label)
        * F.log(class_frequency(~is_held_out, label))
        for label in range(len(probability_columns))
    )
    return predictions.agg(
        F.count(F.when(is_held_out, target)).alias("scored_rows"),
        F.avg(
            F.when(is_held_out, -F.log(F.get(F.array(*probability_columns), target)))
        ).alias("log_loss"),
        baseline_loss.alias("baseline_log_loss"),
    )


def _build_prior_examples(
    df: DataFrame, num_features: int, num_labels: int
) -> DataFrame:
    """Build one all-zero example per label, so the fit stays well-defined with little data or a missing class."""
    labels = df.sparkSession.range(num_labels, numPartitions=1)
    return labels.selectExpr(
        f"array_repeat(0D, {num_features}) AS features", "double(id) AS label"
    )


def _to_feature_array(features: Sequence[str]) -> Column:
    return F.array(*features).cast("array<double>")


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Build the linear predictor, rounding coefficients to six decimals so task completion order does not affect it."""
    bias, *coefficients = (round(float(value), 6) for value in (intercept, *weights))
    return sum(
        (
            F.col(name) * coefficient
            for name, coefficient in zip(features, coefficients)
        ),
        F.lit(bias),
    )

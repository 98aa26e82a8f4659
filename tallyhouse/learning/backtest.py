"""Shared utilities for prediction jobs: backtest results, the error metric and pooled linear regression."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schema import DOUBLE
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Predictions and actuals for a holdout period, with their evaluation metrics in `scores`."""

    predictions: DataFrame
    scores: Mapping[str, float | None]

    def reported(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the `backtest_scores` mart with (`score_name`, `score`) rows and return the predictions."""
        score_structs = (
            F.struct(F.lit(name), F.lit(value).cast(DOUBLE))
            for name, value in self.scores.items()
        )
        scores_df = warehouse.spark.range(1, numPartitions=1).select(
            F.inline(F.array(*score_structs))
        )
        warehouse.replace_table(
            f"{warehouse.marts}.backtest_scores", scores_df.toDF("score_name", "score")
        )
        log.info("%s.backtest_scores now holds %s", warehouse.marts, dict(self.scores))
        return self.predictions


def score(predictions_df: DataFrame, **metrics: Column) -> Backtest:
    """Evaluate predictions using the named aggregate expressions."""
    scores = predictions_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).first()
    return Backtest(predictions_df, scores.asDict())


def root_mean_squared_log_error(predicted_col: str, actual_col: str) -> Column:
    """Aggregate: return the RMSE of ln(1 + count), which weights small and large locations equally."""
    return F.sqrt(F.avg(F.pow(F.log1p(predicted_col) - F.log1p(actual_col), 2)))


def valid_increment(dataset: str) -> Column:
    """Return a raw row's increment, or null if it is a correction or a cumulative total recounted after a null."""
    increment = F.col(f"new_{dataset}")
    running_total = F.col(f"cumulative_{dataset}")
    return F.when(
        (increment == 0) | ((increment > 0) & ~increment.eqNullSafe(running_total)),
        increment,
    )


def build_training_set(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    """Assemble the `features` and `label` columns expected by Spark ML estimators."""
    return (
        VectorAssembler(inputCols=[*feature_cols], outputCol="features")
        .transform(df)
        .select("features", label.cast("double").alias("label"))
    )


def linear_formula(
    intercept: float, weights: Sequence[float], feature_cols: Sequence[str]
) -> Column:
    """Convert a fitted linear model to a column expression.

    Weights are rounded to six decimal places because later digits depend on task completion order.
    """
    terms = (
        F.col(name) * round(float(weight), 6)
        for name, weight in zip(feature_cols, weights)
    )
    return sum(terms, start=F.lit(round(intercept, 6)))


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Fit a linear regression on `label` and return its prediction expression, or `fallback` if `train_df` is empty."""
    if train_df.isEmpty():
        return fallback
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        build_training_set(train_df, feature_cols, label)
    )
    return linear_formula(model.intercept, model.coefficients, feature_cols)

"""Predict which reported counts are unreliable from past corrections and restatements."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import max_date_subquery
from tallyhouse.learning.backtest import (
    Backtest,
    linear_formula,
    score,
    build_training_set,
)
from tallyhouse.operators.reports import get_first_and_last_reports
from tallyhouse.operators.skew import SkewAwareLookup
from tallyhouse.schema import SERIES_KEY, SERIES_DAY_KEY
from tallyhouse.sources.scratch import checkpoint

_PERIOD_DAYS = 28
# Prior pseudo-counts that smooth each series' correction rate.
_PRIOR_CORRECTIONS = 0.5
_PRIOR_DAYS = 60
_RISK_FEATURES = ("log_rate", "log_days")

# Histogram bin width for revision factors, on a log scale.
_FACTOR_STEP = 1e-4


def score_correction_risk(raw_df: DataFrame) -> Backtest:
    """Predict each series' risk of a correction in the table's last 28 days from its earlier history.

    Each earlier 28-day period is a training example, with features computed from the history before it.
    The evaluation metric is ROC AUC.
    """
    # Track each period's days in a bitmask so that duplicate rows are not counted twice.
    day_bit = F.expr(f"shiftleft(1, age % {_PERIOD_DAYS})")
    periods_df = (
        raw_df.withColumn("age", F.date_diff(max_date_subquery(raw_df), "obs_date"))
        .groupBy(*SERIES_KEY, F.floor(F.col("age") / _PERIOD_DAYS).alias("periods_ago"))
        .agg(
            F.bit_count(F.bit_or(day_bit)).alias("days"),
            F.bit_count(
                F.bit_or(F.when(F.col("is_data_correction"), day_bit).otherwise(0))
            ).alias("corrections"),
        )
    )
    history_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.desc("periods_ago"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = F.sum("days").over(history_window) + _PRIOR_DAYS
    corrections = F.sum("corrections").over(history_window) + _PRIOR_CORRECTIONS
    examples_df = checkpoint(
        periods_df.withColumns(
            {
                "was_corrected": F.col("corrections") > 0,
                "log_rate": F.log(corrections / days),
                "log_days": F.log(days),
            }
        ).dropna(subset=[*_RISK_FEATURES])
    )
    risk = _fit_risk(examples_df.filter("periods_ago > 0"))
    predictions_df = examples_df.filter("periods_ago = 0").select(
        *SERIES_KEY, "was_corrected", risk.alias("risk")
    )
    return Backtest(
        predictions_df, {"area_under_roc": _compute_roc_auc(predictions_df)}
    )


def nowcast_revisions(
    reports_df: DataFrame, test_days: int = 7, min_observations: int = 5
) -> Backtest:
    """Predict the final case totals for the most recent days from their first published values.

    Some countries consistently underreport at first. Each country's initial counts are scaled
    by the factor that minimizes absolute error on its earlier days. The baseline
    uses the initial counts unchanged.
    """
    observations_df = checkpoint(
        get_first_and_last_reports(
            reports_df.filter(F.col("dataset") == "confirmed")
        ).select(
            *SERIES_DAY_KEY,
            F.col("first.cumulative_count").alias("first_count"),
            F.col("last.cumulative_count").alias("final_count"),
        )
    )
    is_test = F.date_diff(max_date_subquery(observations_df), "obs_date") < test_days
    factor_lookup = SkewAwareLookup(
        _compute_revision_factors(observations_df.filter(~is_test), min_observations),
        ["country_region"],
    )
    test_df = observations_df.filter(is_test).filter(
        "first_count >= 0 AND final_count >= 0"
    )
    predictions_df = factor_lookup.join(test_df, "left").select(
        *observations_df.columns,
        (F.col("first_count") * F.coalesce("factor", F.lit(1.0))).alias(
            "predicted_count"
        ),
    )
    return score(
        checkpoint(predictions_df),
        model_error=F.avg(F.abs(F.col("predicted_count") - F.col("final_count"))),
        baseline_error=F.avg(F.abs(F.col("first_count") - F.col("final_count"))),
    )


def _fit_risk(examples_df: DataFrame) -> Column:
    """Fit the probability of a correction, deriving it from the historical rate unless both classes are present."""
    if not _has_both_classes(examples_df):
        return -F.expm1(-_PERIOD_DAYS * F.exp("log_rate"))
    train_df = build_training_set(examples_df, _RISK_FEATURES, F.col("was_corrected"))
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
    return 1 / (
        1 + F.exp(-linear_formula(model.intercept, model.coefficients, _RISK_FEATURES))
    )


def _compute_roc_auc(predictions_df: DataFrame) -> float | None:
    if not _has_both_classes(predictions_df):
        return None
    labelled_df = predictions_df.withColumn(
        "label", F.col("was_corrected").cast("double")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)


def _has_both_classes(df: DataFrame) -> bool:
    return bool(df.agg(F.min("was_corrected") != F.max("was_corrected")).first()[0])


def _compute_revision_factors(
    observations_df: DataFrame, min_observations: int
) -> DataFrame:
    """Estimate each country's median final-to-first count ratio from a histogram, weighted by the first count."""
    bin_index = F.round(
        F.log(F.col("final_count") / F.col("first_count")) / _FACTOR_STEP
    )
    histogram_df = (
        observations_df.filter("first_count > 0 AND final_count > 0")
        .groupBy("country_region", bin_index.alias("step"))
        .agg(
            F.sum(F.col("first_count").cast("double")).alias("weight"),
            F.count("*").alias("cells"),
        )
    )
    country_window = Window.partitionBy("country_region")
    reaches_median = 2 * F.sum("weight").over(country_window.orderBy("step")) >= F.sum(
        "weight"
    ).over(country_window)
    return (
        histogram_df.withColumn(
            "eligible",
            reaches_median & (F.sum("cells").over(country_window) >= min_observations),
        )
        .filter("eligible")
        .groupBy("country_region")
        .agg(F.exp(F.min("step") * _FACTOR_STEP).alias("factor"))
    )

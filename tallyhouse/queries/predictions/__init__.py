"""Queries that fit models. Those with a held-out period store their scores in `<query>_marts.backtest_scores`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import (
    change_points,
    corrections,
    curves,
    forecasts,
    reproduction,
)
from tallyhouse.sources.tables import read_raw, read_reports
from tallyhouse.sources.warehouse import Warehouse


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' week-ahead forecast and actual cases for the final week."""
    return forecasts.forecast_cases(read_raw(spark, data_dir)).reported(
        Warehouse.for_job(spark, "case_forecast")
    )


def deaths_from_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's deaths in the last four weeks from lagged cases, and return predictions and actuals."""
    return forecasts.predict_deaths(read_raw(spark, data_dir)).reported(
        Warehouse.for_job(spark, "deaths_from_cases")
    )


def correction_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' predicted correction risk for the last four weeks, with the actual outcome."""
    backtest = corrections.score_correction_risk(read_raw(spark, data_dir))
    return backtest.reported(Warehouse.for_job(spark, "correction_risk"))


def revision_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual revised values of the most recent initial reports."""
    backtest = corrections.nowcast_revisions(read_reports(spark, data_dir))
    return backtest.reported(Warehouse.for_job(spark, "revision_nowcast"))


def similar_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five nearest neighbours by outbreak curve similarity."""
    return curves.find_similar_series(read_raw(spark, data_dir))


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into at most six clusters by outbreak curve shape."""
    return curves.cluster_by_curve_shape(read_raw(spark, data_dir))


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each series' growth, ignoring weekday noise, backlogs and corrections."""
    return change_points.detect_change_points(read_raw(spark, data_dir))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's daily reproduction number with a 95% interval."""
    return reproduction.estimate_reproduction_numbers(
        read_raw(spark, data_dir), read_reports(spark, data_dir)
    )

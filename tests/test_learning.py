"""Tests for the fitted models: holdout accuracy, data leakage and parameter recovery on simulated epidemics."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import max_date_subquery, week_start
from tallyhouse.learning.change_points import detect_change_points
from tallyhouse.learning.corrections import nowcast_revisions, score_correction_risk
from tallyhouse.learning.curves import cluster_by_curve_shape
from tallyhouse.learning.forecasts import forecast_cases, predict_deaths
from tallyhouse.learning.reproduction import (
    ReproductionParams,
    estimate_reproduction_numbers,
)
from tallyhouse.queries import predictions
from tallyhouse.schema import CELL_KEY, COUNT_REPORTS_SCHEMA
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_raw, read_reports
from tests.builders import day, make_raw_table, table

WEEKDAY_FACTORS = [1.3, 1.2, 1.1, 1.1, 1.0, 0.8, 0.5]


def rmsle(predicted, actual) -> float:
    return np.sqrt(np.mean((np.log1p(predicted) - np.log1p(actual)) ** 2))


def replace_where(df, condition, **updates: str):
    """Overwrite the given columns with SQL expressions in rows that match the condition."""
    columns = {
        name: F.when(F.col("hit"), F.expr(expr)).otherwise(F.col(name))
        for name, expr in updates.items()
    }
    return materialize(
        df.withColumn("hit", condition).withColumns(columns).drop("hit"), "altered"
    )


def assert_no_leakage(original, perturbed, key_size: int) -> None:
    """Assert that two backtests have the same predictions (last column) despite different actuals."""
    original_rows, perturbed_rows = (
        sorted(backtest.predictions.collect()) for backtest in (original, perturbed)
    )
    assert [row[:key_size] for row in original_rows] == [
        row[:key_size] for row in perturbed_rows
    ]
    assert [row[key_size:-1] for row in original_rows] != [
        row[key_size:-1] for row in perturbed_rows
    ]
    assert [row[-1] for row in original_rows] == pytest.approx(
        [row[-1] for row in perturbed_rows], rel=1e-9
    )


def simulate_cumulative_counts(daily_means, seed: int = 0) -> list[int]:
    """Simulate cumulative Poisson counts with day-of-week seasonality."""
    means = np.asarray(daily_means) * np.resize(WEEKDAY_FACTORS, len(daily_means))
    return np.random.default_rng(seed).poisson(means).cumsum().tolist()


def simulate_renewal_epidemic(r_values: list[float]) -> list[float]:
    weights = ReproductionParams().serial_weights()
    cases = [300.0] * len(weights)
    for r in r_values:
        cases.append(
            r
            * sum(
                weight * past_cases
                for weight, past_cases in zip(weights, reversed(cases))
            )
        )
    return cases[len(weights) :]


def test_case_forecast_beats_previous_week_baseline_without_leakage(spark, medium_dir):
    raw = read_raw(spark, medium_dir)
    backtest = forecast_cases(raw)
    pdf = backtest.predictions.toPandas()
    errors = [
        rmsle(pdf[name], pdf.actual_cases)
        for name in ("predicted_cases", "previous_cases")
    ]
    assert errors[0] < errors[1]
    assert list(backtest.scores.values()) == pytest.approx(errors)
    is_test = F.date_diff(max_date_subquery(raw), "obs_date") < 7
    assert_no_leakage(
        backtest,
        forecast_cases(
            replace_where(raw, is_test, new_confirmed="99", cumulative_confirmed="1")
        ),
        2,
    )


def test_death_predictions_beat_constant_baseline_without_leakage(spark, medium_dir):
    raw = read_raw(spark, medium_dir)
    backtest = predict_deaths(raw)
    pdf = backtest.predictions.toPandas()
    assert backtest.scores["model_error"] == pytest.approx(
        rmsle(pdf.predicted_deaths, pdf.actual_deaths)
    )
    assert backtest.scores["model_error"] <= 0.7 * np.std(np.log1p(pdf.actual_deaths))
    age = F.date_diff(max_date_subquery(raw), week_start("obs_date"))
    perturbed = replace_where(
        replace_where(raw, age < 28, new_deaths="50", cumulative_deaths="1"),
        age < 7,
        new_confirmed="99",
    )
    assert_no_leakage(backtest, predict_deaths(perturbed), 2)


def test_correction_risk_ranks_corrected_series_higher_without_leakage(
    spark, medium_dir
):
    raw = read_raw(spark, medium_dir)
    backtest = score_correction_risk(raw)
    pdf = backtest.predictions.toPandas()
    margins = np.subtract.outer(
        pdf.risk[pdf.was_corrected].to_numpy(), pdf.risk[~pdf.was_corrected].to_numpy()
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert pdf.risk.between(0, 1).all() and auc >= 0.7
    assert backtest.scores["area_under_roc"] == pytest.approx(auc, abs=0.005)
    is_test = F.date_diff(max_date_subquery(raw), "obs_date") < 28
    assert_no_leakage(
        backtest,
        score_correction_risk(replace_where(raw, is_test, is_data_correction="true")),
        2,
    )


def test_nowcast_beats_first_report_baseline_without_leakage(spark, medium_dir):
    reports = read_reports(spark, medium_dir).where("dataset = 'confirmed'")
    backtest = nowcast_revisions(reports)
    pdf = backtest.predictions.toPandas()
    errors = [
        (pdf[name] - pdf.final_count).abs().mean()
        for name in ("predicted_count", "first_count")
    ]
    assert errors[0] < errors[1]
    assert list(backtest.scores.values()) == pytest.approx(errors)
    is_revision = F.expr(
        f"rank() OVER (PARTITION BY {', '.join(CELL_KEY)} ORDER BY published_at, report_id) > 1"
    )
    is_test = F.date_diff(max_date_subquery(reports), "obs_date") < 7
    perturbed = replace_where(
        reports, is_test & is_revision, cumulative_count="3 * cumulative_count"
    )
    assert_no_leakage(backtest, nowcast_revisions(perturbed), 3)


def test_curve_clustering_is_scale_invariant(spark):
    shapes = {"Early": [1] * 14, "Late": [0] * 7 + [1] * 7}
    totals = {
        (name, str(scale)): [scale * count for count in shapes[name]]
        for name in shapes
        for scale in (1, 70)
    }
    assignments = {
        (row.country_region, row.cluster_no)
        for row in cluster_by_curve_shape(make_raw_table(spark, totals)).collect()
    }
    assert len(assignments) == len({cluster_no for _, cluster_no in assignments}) == 2


def test_change_points_are_detected_near_true_dates(spark):
    means = 100 * np.exp(np.cumsum([0.06] * 50 + [-0.06] * 50 + [0.05] * 50))
    raw = make_raw_table(
        spark,
        {
            ("Aria", str(seed)): simulate_cumulative_counts(means, seed)
            for seed in range(10)
        },
    )
    actual = sorted(detect_change_points(raw).collect())
    assert [row.change_kind for row in actual] == ["peak", "trough"] * 10
    assert all(
        abs((row.change_date - day(offset)).days) <= 4
        for row, offset in zip(actual, [50, 100] * 10)
    )


def test_change_points_ignore_seasonality_backlogs_gaps_and_corrections(spark):
    totals = {}
    for seed in range(10):
        steady = simulate_cumulative_counts(200 * np.exp(0.01 * np.arange(150)), seed)
        steady[40:49], steady[70:74] = [steady[39]] * 9, [None] * 4
        totals["Aria", str(seed)] = steady[:100] + [
            count - 9000 for count in steady[100:]
        ]
    assert detect_change_points(make_raw_table(spark, totals)).collect() == []


def test_recovers_true_reproduction_number_despite_reporting_errors(spark):
    cases = simulate_renewal_epidemic([1.3] * 50 + [0.8] * 50)
    north, south = simulate_cumulative_counts(cases, 1), simulate_cumulative_counts(
        cases, 2
    )
    restated = [
        (1, datetime(2024, 6, 1), "confirmed", "North", "Aria", day(35), north[35])
    ]
    # Inject a typo (fixed by the restated report), a stalled total, a correction and a five-day lag in one province.
    north[35], north[70:73] = 10 * north[35], [north[69]] * 3
    south = south[:80] + [count - 5000 for count in south[80:95]]
    raw = make_raw_table(spark, {("Aria", "North"): north, ("Aria", "South"): south})
    estimates = {
        row.report_date: row
        for row in estimate_reproduction_numbers(
            raw, table(spark, COUNT_REPORTS_SCHEMA, restated)
        ).collect()
    }
    for offset, true_r in [
        *((offset, 1.3) for offset in range(25, 50)),
        *((offset, 0.8) for offset in range(57, 100)),
    ]:
        assert estimates[day(offset)].r_mean == pytest.approx(true_r, abs=0.06)
        assert (
            estimates[day(offset)].r_lower
            < true_r
            < estimates[day(offset)].r_upper
            < 1.3 * true_r
        )
    assert estimates[day(99)].coverage == pytest.approx(0.5, abs=0.05)


def test_start_of_reporting_is_not_treated_as_growth(spark):
    raw = make_raw_table(
        spark, {("Aria", "North"): [0] * 40 + simulate_cumulative_counts([200] * 60)}
    )
    estimates = estimate_reproduction_numbers(
        raw, table(spark, COUNT_REPORTS_SCHEMA, [])
    ).collect()
    assert estimates and all(row.r_lower < 1 < row.r_upper for row in estimates)
    assert detect_change_points(raw).collect() == []


@pytest.mark.parametrize("factor", [0.8, 1.2])
def test_single_outlier_does_not_affect_trend_or_reproduction_number(spark, factor):
    totals = [100 * (offset + 1) for offset in range(120)]
    totals[60] = round(factor * totals[60])
    raw = make_raw_table(spark, {("Aria", "North"): totals})
    estimates = estimate_reproduction_numbers(
        raw, table(spark, COUNT_REPORTS_SCHEMA, [])
    ).collect()
    assert len(estimates) > 90 and all(
        row.r_lower < 1 < row.r_upper for row in estimates
    )
    assert detect_change_points(raw).collect() == []


def test_end_of_outbreak_yields_single_change_point(spark):
    raw = make_raw_table(
        spark, {("Aria", "North"): [500 * min(offset + 1, 60) for offset in range(120)]}
    )
    assert [
        (row.change_date, row.change_kind)
        for row in detect_change_points(raw).collect()
    ] == [(day(60), "drop")]


@pytest.mark.parametrize("last_change", [0, 1, -1])
def test_reproduction_number_drops_when_province_total_plateaus(spark, last_change):
    north = [100 * (offset + 1) for offset in range(80)]
    south = [900 * min(offset + 1, 50) for offset in range(80)]
    south[-1] += last_change
    raw = make_raw_table(spark, {("Aria", "North"): north, ("Aria", "South"): south})
    estimates = {
        row.report_date: row
        for row in estimate_reproduction_numbers(
            raw, table(spark, COUNT_REPORTS_SCHEMA, [])
        ).collect()
    }
    assert estimates[day(56)].r_upper < 0.25
    assert [
        estimates[day(offset)].estimated_cases for offset in (56, 60, 79)
    ] == pytest.approx([100] * 3, abs=0.1)


def test_backtest_scores_are_written_to_table(spark, medium_dir):
    pdf = predictions.case_forecast(spark, medium_dir).toPandas()
    errors = [
        rmsle(pdf[name], pdf.actual_cases)
        for name in ("predicted_cases", "previous_cases")
    ]
    assert [
        row.score
        for row in spark.table("case_forecast_marts.backtest_scores").collect()
    ] == pytest.approx(errors)

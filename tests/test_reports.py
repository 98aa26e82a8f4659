"""Tests for audits and reports using hand-computed examples, including edge cases and non-default parameters."""

from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import (
    mortality,
    periods,
    repairs,
    revisions,
    spread,
    value_history,
)
from tallyhouse.analytics.snapshot_changes import (
    find_conflicting_cells,
    diff_latest_snapshots,
)
from tallyhouse.functions.measures import latest_non_null
from tallyhouse.operators.daily import get_confirmed_totals, aggregate_daily_totals
from tallyhouse.operators.marts import build_country_mart, staging
from tallyhouse.quality import series_audits
from tallyhouse.schema import (
    CELL_KEY,
    CLEAN_TABLE_SCHEMA,
    COUNT_REPORTS_SCHEMA,
    POPULATIONS_SCHEMA,
    SERIES_KEY,
    SNAPSHOT_FILES_SCHEMA,
    SOURCE_HEADER,
)
from tallyhouse.sources.tables import read_raw
from tests.builders import make_clean_row, day, make_raw_table, table
from tests.compare import assert_same_rows


@pytest.fixture
def series(spark):
    """Return a factory that builds a raw table from the cumulative totals of a single series."""
    return lambda *totals: make_raw_table(spark, {("Aria", "North"): totals})


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 1, 2, hour)


def make_cell_reports(spark, *hours_and_counts: tuple):
    cell_key = ("deaths", "North", "Aria", day(0))
    reports = [
        (n, timestamp_at_hour(hour), *cell_key, count)
        for n, (hour, count) in enumerate(hours_and_counts)
    ]
    return table(spark, COUNT_REPORTS_SCHEMA, reports)


def downloads(spark, *feeds_and_contents: tuple):
    """Build a table of snapshot files in arrival order. Each content string starts with the header's date labels."""
    header_prefix = ",".join(SOURCE_HEADER)
    files = [
        (n, feed, "deaths", timestamp_at_hour(n), f"{header_prefix},{content}")
        for n, (feed, content) in enumerate(feeds_and_contents)
    ]
    return table(spark, SNAPSHOT_FILES_SCHEMA, files)


def test_gaps_exclude_leading_and_trailing_missing_days(series):
    gaps = series_audits.find_gaps(series(None, 1, None, None, 4, None))
    assert_same_rows(gaps.drop(*SERIES_KEY), [(day(2), day(3), 2)])


def test_stall_requires_min_dates_and_positive_total_and_spans_gaps(series):
    stalls = series_audits.find_stalled_totals(
        series(0, 0, 0, 5, 5, None, 5, 4, 4, 9, 9, 9), min_dates=3
    )
    assert_same_rows(
        stalls.drop(*SERIES_KEY),
        [(day(3), day(6), 3, 5, -1), (day(9), day(11), 3, 9, None)],
    )


def test_spike_must_strictly_exceed_five_times_median(series):
    spikes = series_audits.find_spikes(series(*accumulate([10] * 6 + [900, 50, 51])))
    assert_same_rows(spikes.drop(*SERIES_KEY), [(day(8), 51.0, 10.0)])


def test_total_recounted_after_null_is_reported_with_excess(spark):
    totals = enumerate([5, None, 9])
    rows = [
        make_clean_row(obs_date=day(n), cumulative_confirmed=count, new_confirmed=count)
        for n, count in totals
    ]
    mismatches = series_audits.find_increment_mismatches(
        table(spark, CLEAN_TABLE_SCHEMA, rows)
    )
    assert_same_rows(mismatches.drop(*SERIES_KEY), [(day(2), 9, 9.0, 5.0, True)])


def test_increments_on_null_totals_and_duplicate_rows_are_mismatches_but_not_recounts(
    spark,
):
    counts_by_province = {
        "North": [(0, 5, 5), (1, None, 7), (2, 9, 4)],
        "South": [(0, 5, 5), (1, 10, 5), (1, 10, 5)],
    }
    rows = [
        make_clean_row(
            province_state=province,
            obs_date=day(offset),
            cumulative_confirmed=count,
            new_confirmed=new,
        )
        for province, observations in counts_by_province.items()
        for offset, count, new in observations
    ]
    mismatches = series_audits.find_increment_mismatches(
        table(spark, CLEAN_TABLE_SCHEMA, rows)
    ).drop("country_region")
    assert_same_rows(
        mismatches,
        [
            ("North", day(1), None, 7.0, 7.0, False),
            ("South", day(1), 10, 10.0, 5.0, False),
        ],
    )


def test_isotonic_fit_pools_decrease_with_previous_total(series):
    assert [
        row[-1]
        for row in sorted(
            repairs.fit_isotonic_totals(series(5, 10, None, 7, 12)).collect()
        )
    ] == [5, 8.5, 8.5, 12]


@pytest.mark.parametrize(
    ("totals", "cases", "bases"),
    [
        (
            (0, 4, 4, None, 10, 12, 14, 13, 15, 15),
            [0, 4, 2, 2, 2, 2, 2, None, 2, 0],
            "not_started opening spread spread spread counted counted correction counted pending",
        ),
        (
            (1000, 1010, 101, 1030, 1040),
            [1000, 10, 10, 10, 10],
            "opening counted spread spread counted",
        ),
        (
            (0, 0, 50, 50, 50),
            [0, 0, 50, 0, 0],
            "not_started not_started opening pending pending",
        ),
        ((50, *[60] * 9), [50, 10, *[0] * 8], "opening counted" + " held" * 8),
        ((9, 9, None, 5), [9, 0, None, None], "opening held correction correction"),
    ],
)
def test_smoothing_assigns_cases_and_basis_to_every_day(series, totals, cases, bases):
    smoothed = sorted(
        repairs.smooth_daily_cases(get_confirmed_totals(series(*totals))).collect()
    )
    assert [row.report_date for row in smoothed] == [
        day(offset) for offset in range(len(totals))
    ]
    assert ([row.cases for row in smoothed], [row.basis for row in smoothed]) == (
        cases,
        bases.split(),
    )


def test_smoothed_cases_cover_date_range_and_sum_to_last_total(spark, medium_dir):
    totals = aggregate_daily_totals(
        read_raw(spark, medium_dir), ["cumulative_confirmed"]
    )
    num_days = F.date_diff(F.max("report_date"), F.min("report_date")) + 1
    last_total = latest_non_null("cumulative_confirmed", "report_date")
    num_corrections = F.count_if(F.col("basis") == "correction")
    spans = totals.groupBy(*SERIES_KEY).agg(
        num_days.alias("days"), last_total.alias("last")
    )
    smoothed = repairs.smooth_daily_cases(totals).groupBy(*SERIES_KEY)
    sums = smoothed.agg(
        F.count("*").alias("rows"),
        F.sum("cases").alias("cases"),
        num_corrections.alias("falls"),
    )
    for row in spans.join(sums, [*SERIES_KEY], "left").collect():
        assert row.rows == row.days
        assert row.falls or row.cases == pytest.approx(row.last)


def test_doubling_time_uses_latest_total_at_most_half_of_current(series):
    doubling_times = spread.compute_doubling_times(
        series(60, 100, 150, None, 200, 0, 101)
    )
    expected = [
        (day(1), 100, 0, None),
        (day(2), 150, 1, 2),
        (day(4), 200, 3, 3),
        (day(6), 101, 5, 1),
    ]
    assert_same_rows(doubling_times.drop(*SERIES_KEY), expected)


def test_incidence_window_is_not_extended_by_gaps(spark, series):
    populations = table(
        spark,
        POPULATIONS_SCHEMA,
        [("North", "Aria", size) for size in (None, 1000, 2000)],
    )
    incidence = spread.compute_incidence(series(4, 6, *[None] * 5, 7), populations)
    expected = [
        (day(0), 4.0, 1, 2000, 200.0),
        (day(1), 6.0, 2, 2000, 300.0),
        (day(7), 3.0, 2, 2000, 150.0),
    ]
    assert_same_rows(incidence.drop(*SERIES_KEY), expected)


def test_growth_fit_recovers_exact_doubling(series):
    fit = spread.fit_monthly_growth(
        series(*accumulate(3 * 2**offset - 1 for offset in range(7)))
    )
    assert_same_rows(fit.drop(*SERIES_KEY), [(day(0), 7, 3.0, 2.0)])


@pytest.mark.parametrize(
    ("min_days", "expected"), [(9, [(day(10), day(18), day(12), 30.0, 30.0)]), (10, [])]
)
def test_wave_peak_is_first_day_at_maximum(series, min_days, expected):
    waves = spread.detect_waves(
        series(*accumulate([0] * 10 + [10] * 3 + [0] * 30)), min_days
    )
    assert_same_rows(waves.drop("country_region"), expected)


def test_lag_correlation_is_one_at_true_lag(spark):
    cases = [3, 9, 4, 1, 8, 2, 7, 5, 6, 0]
    rows = [
        make_clean_row(obs_date=day(n), new_confirmed=new, new_deaths=cases[n - 2])
        for n, new in enumerate(cases)
    ]
    lags = mortality.compute_lag_correlations(
        build_country_mart(staging(table(spark, CLEAN_TABLE_SCHEMA, rows))),
        max_lag_days=10,
    ).collect()
    assert [(row.lag_days, row.pair_count) for row in lags if row.correlation == 1] == [
        (2, 8)
    ]
    assert sorted(row.lag_days for row in lags if row.correlation is None) == [8, 9, 10]


def test_top_province_share_denominator_includes_all_provinces(spark):
    raw = make_raw_table(
        spark, {("Aria", "b"): [4], ("Aria", "a"): [4], ("Aria", "c"): [2]}
    )
    assert_same_rows(
        periods.get_top_provinces(raw, count=1), [("Aria", day(0), 1, "a", 4.0, 0.4)]
    )


@pytest.mark.parametrize(
    ("hour", "expected"), [(0, []), (1, [(1, 5, True)]), (2, [(0, None, False)])]
)
def test_as_of_totals_include_reports_published_at_cutoff(spark, hour, expected):
    assert_same_rows(
        revisions.get_totals_as_of(
            make_cell_reports(spark, (2, None), (1, 5)), timestamp_at_hour(hour)
        ).drop(*CELL_KEY),
        expected,
    )


def test_version_history_records_reverts_and_skips_repeated_or_superseded_values(spark):
    history = value_history.build_version_history(
        make_cell_reports(spark, (1, 5), (2, 9), (2, 5), (3, None), (4, None), (5, 5))
    )
    assert_same_rows(
        history.drop(*CELL_KEY),
        [
            (1, 5, timestamp_at_hour(1), timestamp_at_hour(3)),
            (2, None, timestamp_at_hour(3), timestamp_at_hour(5)),
            (3, 5, timestamp_at_hour(5), None),
        ],
    )


def test_snapshot_diff_skips_malformed_files_and_ignores_formatting(spark):
    # The malformed header is synthetic.
    contents = [
        "1/1/24,1/2/24\n,Aria,0,0,1,2\n,Gone,0,0,7",
        "Notes",
        '01/01/24,1/2/24\n,"Aria",5,5,1.0,3',
    ]
    changes = diff_latest_snapshots(
        downloads(spark, *((1, content) for content in contents))
    )
    expected = [
        ("Aria", day(1), "restated", 2, 3),
        ("Gone", day(0), "removed", 7, None),
    ]
    expected += [("Gone", day(1), "removed", None, None)]
    assert_same_rows(changes.drop("feed_id", "dataset", "province_state"), expected)


def test_feed_conflicts_use_canonical_names_and_ignore_missing_totals(spark):
    lines = {1: ",US,0,0,1,2", 2: ",United States,0,0,,5", 3: ",US,0,0,1,5"}
    files = downloads(
        spark, *((feed, f"1/1/24,1/2/24\n{line}") for feed, line in lines.items())
    )
    assert_same_rows(
        find_conflicting_cells(files),
        [("deaths", "United States", "Unspecified", day(1), 3, 2, 1, 5, 2)],
    )

"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tallyhouse.queries import audits, feeds, outbreaks, warehouse
from tests.compare import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "count"),
    [
        (feeds.date_header_check, 0),
        (warehouse.country_daily, 2),
        (audits.stalled_totals, 2),
        (outbreaks.case_death_lag, 2),
        (outbreaks.outbreak_waves, 2),
    ],
)
def test_number_of_shuffles(spark, small_dir, query, count):
    assert count_shuffles(get_physical_plan(query(spark, small_dir))) == count


def test_top_provinces_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 5, Partial" in get_physical_plan(
        outbreaks.top_provinces(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [outbreaks.doubling_time, audits.monotone_totals, audits.evened_daily_cases],
)
def test_series_transforms_avoid_python_udfs_and_extra_shuffles(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Python" not in plan and count_shuffles(plan) == 2


def test_case_smoothing_avoids_window_functions(spark, small_dir):
    assert "Window" not in get_physical_plan(
        audits.evened_daily_cases(spark, small_dir)
    )

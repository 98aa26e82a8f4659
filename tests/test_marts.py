"""Tests for the staging and mart models, their data tests and the dashboard queries."""

import pytest
from tallyhouse.operators.marts import build_country_mart, build_global_mart, staging
from tallyhouse.schema import CLEAN_TABLE_SCHEMA, COUNTRY_MART_SCHEMA, MEASURES
from tests.builders import make_clean_row, day, make_raw_table, table
from tests.compare import assert_same_rows


def make_country_mart(spark, totals):
    return build_country_mart(staging(make_raw_table(spark, totals)))


def test_staging_zero_fills_measures_but_not_coordinates_and_drops_extra_columns(spark):
    raw = table(
        spark,
        CLEAN_TABLE_SCHEMA,
        [make_clean_row(latitude=None, **dict.fromkeys(MEASURES))],
    ).selectExpr("*", "1 AS extra")
    assert_same_rows(
        staging(raw), [(day(0), "Aria", "North", None, 2.0, 0, 0, 0.0, 0.0, False)]
    )


def test_province_correction_flags_country_even_when_total_increases(spark):
    mart = make_country_mart(
        spark,
        {("Aria", "North"): [3, 2], ("Aria", "South"): [0, 5], ("Borea", "East"): [0]},
    )
    assert mart.schema.simpleString() == COUNTRY_MART_SCHEMA.simpleString()
    assert_same_rows(
        mart,
        [
            (day(0), "Aria", 3, 0, 3.0, 0.0, False, 0.0, 3.0),
            (day(1), "Aria", 7, 0, 4.0, 0.0, True, 0.0, 3.5),
            (day(0), "Borea", 0, 0, 0.0, 0.0, False, None, 0.0),
        ],
    )


def test_rolling_average_spans_seven_rows_regardless_of_date_gaps(spark):
    totals = [count for n in range(1, 9) for count in (sum(range(n + 1)), None)]
    latest = (
        make_country_mart(spark, {("Aria", "North"): totals})
        .orderBy("report_date")
        .tail(1)[0]
    )
    assert latest.new_confirmed_7day_avg == 5

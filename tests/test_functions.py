"""Tests for column expressions and array helpers, using hand-computed cases and brute-force references."""

import csv
import io
from datetime import date, datetime
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import text_values
from tallyhouse.functions.dates import hour_start, week_start
from tallyhouse.functions.measures import median_of_sorted, rate_pct
from tallyhouse.functions.sequences import (
    isotonic_fit,
    places_of_last_half,
    places_of_slips,
)
from tests.builders import table

# The malformed inputs are synthetic.
PARSER_CASES = {
    text_values.parse_decimal: {
        **{" -12.5 ": -12.5, "+7": 7.0, "007": 7.0},
        **dict.fromkeys(
            ["", ".5", "5.", "1e3", "NaN", "1,5", "\t5", "5\n", "٥", "9" * 19]
        ),
    },
    text_values.parse_whole_number: {
        **{"3.0": 3, " -4 ": -4, "9" * 18: 10**18 - 1},
        **dict.fromkeys(["", "12.5", "3.", "0x1", "9" * 19]),
    },
    text_values.parse_flag: {
        "TRUE": True,
        " fAlSe ": False,
        **dict.fromkeys(["", "t", "yes", "1", "falſe"]),
    },
    text_values.parse_iso_date: {
        **{"2024-02-29": date(2024, 2, 29), " 2024-03-01 23:59:59 ": date(2024, 3, 1)},
        **dict.fromkeys(
            ["2023-02-29", "2024-3-1", "2024-03-01 24:00:00", "2024-03-01T00:00:00"]
        ),
    },
    text_values.parse_date_label: {
        **{
            "12/31/68": date(2068, 12, 31),
            "1/1/69": date(1969, 1, 1),
            "02/29/00": date(2000, 2, 29),
        },
        **dict.fromkeys(["Notes", "2/30/20", "1/22/2020", " 1/1/20", "13/1/20", ""]),
    },
}


def evaluate(spark, func, data_type: str, values) -> list:
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(func(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", PARSER_CASES)
def test_parsers_accept_only_expected_format(spark, setting, parser, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    inputs = [*PARSER_CASES[parser], None]
    assert dict(zip(inputs, evaluate(spark, parser, "string", inputs))) == {
        **PARSER_CASES[parser],
        None: None,
    }


def test_parse_whole_numbers_matches_scalar_parser(spark):
    lines = [["1", "20"], ["1", ""], ["3.0", " 4", "x"], ["9" * 19], []]
    parsed = evaluate(spark, text_values.parse_whole_numbers, "array<string>", lines)
    assert parsed == [[1, 20], [1, None], [3, 4, None], [None], []]


def test_rate_pct_rounds_half_away_from_zero(spark):
    pairs = [(part, 200_000) for part in range(-2000, 2001)] + [
        (1, 3),
        (7, 2),
        (2**62, 2**62 + 1),
    ]
    rates = table(spark, "part long, whole long", pairs).withColumn(
        "rate", rate_pct(F.col("part"), F.col("whole"))
    )
    for part, whole, rate in rates.collect():
        thousandths = int(Fraction(100_000 * abs(part), whole) + Fraction(1, 2))
        assert rate == (thousandths if part >= 0 else -thousandths) / 1000


def test_rate_pct_is_exact_at_all_magnitudes_and_avoids_negative_zero(spark):
    magnitudes = [
        1,
        3,
        *(2**power + offset for power in (20, 34, 36, 53, 62) for offset in (-1, 0, 1)),
    ]
    pairs = [
        (sign * part, whole)
        for part in magnitudes
        for whole in magnitudes
        for sign in (1, -1)
    ]
    rates = table(spark, "part long, whole long", pairs).withColumn(
        "rate", rate_pct(F.col("part"), F.col("whole"))
    )
    for part, whole, rate in rates.collect():
        thousandths = int(Fraction(100_000 * abs(part), whole) + Fraction(1, 2))
        assert repr(rate) == repr(
            float(thousandths if part >= 0 else -thousandths) / 1000
        )


def test_rate_pct_is_null_unless_denominator_is_positive(spark):
    assert (
        evaluate(spark, lambda whole: rate_pct(F.lit(1), whole), "long", [0, -1, None])
        == [None] * 3
    )


def test_median_of_even_odd_and_empty_arrays(spark):
    assert evaluate(
        spark, median_of_sorted, "array<double>", [[1, 2, 9], [1, 2, 3, 9], []]
    ) == [2, 2.5, None]


def test_week_start_is_monday_before_and_after_epoch(spark):
    days = [date(1969, 12, 29), date(1970, 1, 4), date(1970, 1, 5)]
    assert evaluate(spark, week_start, "date", days) == [days[0], days[0], days[2]]


def test_hour_start_is_unaffected_by_dst_gap(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    assert evaluate(
        spark, hour_start, "timestamp_ntz", [datetime(2024, 3, 10, 2, 30)]
    ) == [datetime(2024, 3, 10, 2)]


def random_totals() -> list[list[int]]:
    """Generate short series with frequent or rare decreases and many ties, plus one long series."""
    rng = Random(0)
    noisy_series = [
        [rng.randrange(bound) for _ in range(rng.randrange(13))]
        for bound in (4, 50, 2**62) * 100
    ]
    delta_series = (
        [rng.choices([0, 9, -20], [4, 9, 1])[0] for _ in range(size)]
        for size in [30] * 50 + [70]
    )
    return noisy_series + [
        [abs(value) for value in accumulate(deltas)] for deltas in delta_series
    ]


def test_isotonic_fit_matches_max_min_formula(spark):
    for values, fitted in zip(
        random_totals(), evaluate(spark, isotonic_fit, "array<long>", random_totals())
    ):
        prefix_sums, indices = [0, *accumulate(values)], range(len(values))
        means = {
            (a, b): Fraction(prefix_sums[b + 1] - prefix_sums[a], b + 1 - a)
            for a in indices
            for b in indices[a:]
        }
        expected = [
            max(
                min(means[start, end] for end in indices[i:])
                for start in indices[: i + 1]
            )
            for i in indices
        ]
        assert fitted == pytest.approx([float(value) for value in expected], rel=1e-15)


def test_last_half_indices_match_backward_search(spark):
    for values, actual in zip(
        random_totals(),
        evaluate(spark, places_of_last_half, "array<long>", random_totals()),
    ):
        expected = [
            max((j for j in range(i) if 2 * values[j] <= value), default=None)
            for i, value in enumerate(values)
        ]
        assert actual == expected


def test_distinguishes_transient_outliers_from_permanent_corrections(spark):
    outlier_cases = {
        (1000, 1010, 101, 1030, 1040): [2],
        (1000, 1010, 0, 0, 1040, 1050): [2, 3],
        (1000, 1010, 10200, 1030, 1040): [2],
        (0, 0, 1000, 1010, 101, 1030): [4],
        (100, 110, 0, 110, 110): [2],
        (1000, 1100, 1200, 1190, 1290, 1390): [],
        (1000, 1100, 1200, 700, 800, 900, 1000, 1100, 1200, 1300): [],
        (5, 4): [],
        (): [],
    }
    assert evaluate(
        spark, places_of_slips, "array<long>", [*map(list, outlier_cases)]
    ) == [*outlier_cases.values()]

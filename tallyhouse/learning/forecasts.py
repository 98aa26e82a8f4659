"""Weekly case and death forecasts, each using one model pooled across all locations and past weeks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import max_date_subquery, week_start
from tallyhouse.functions.measures import clamp_non_negative, coalesce_zero
from tallyhouse.learning.backtest import (
    Backtest,
    fit_linear,
    root_mean_squared_log_error,
    valid_increment,
    score,
)
from tallyhouse.operators.skew import SkewAwareLookup
from tallyhouse.schema import SERIES_KEY
from tallyhouse.sources.scratch import checkpoint

_COUNTRY_WEEK_KEYS = ("country_region", "weeks_ago")

# Prior pseudo-counts that smooth each country's case fatality ratio.
_PRIOR_CASES = 200
_PRIOR_DEATHS = 3


def forecast_cases(raw_df: DataFrame) -> Backtest:
    """Forecast each series' cases in the table's last seven days from the preceding weeks.

    Features are the series' recent weekly levels, excluding corrections and recounts, and country-level
    growth, which reveals a trend change sooner than a single noisy series. The baseline repeats the
    previous week.
    """
    weekly_df = checkpoint(
        raw_df.withColumn(
            "weeks_ago", F.floor(F.date_diff(max_date_subquery(raw_df), "obs_date") / 7)
        )
        .groupBy(*SERIES_KEY, "weeks_ago")
        .agg(
            clamp_non_negative(F.sum("new_confirmed")).alias("actual_cases"),
            (7 * F.avg(valid_increment("confirmed"))).alias("level"),
        )
    )
    examples_df = checkpoint(
        SkewAwareLookup(
            _build_country_growth_features(weekly_df), _COUNTRY_WEEK_KEYS
        ).join(_build_series_features(weekly_df))
    )
    output_cols = [*SERIES_KEY, "previous_cases", "actual_cases"]
    feature_cols = [
        name for name in examples_df.columns if name not in (*output_cols, "weeks_ago")
    ]
    log_prediction = fit_linear(
        examples_df.filter("weeks_ago > 0"),
        feature_cols,
        F.log1p("actual_cases"),
        F.col("level_1"),
    )
    predictions_df = examples_df.filter("weeks_ago = 0").select(
        *output_cols, _log1p_to_count(log_prediction).alias("predicted_cases")
    )
    return score(
        predictions_df,
        model_error=root_mean_squared_log_error("predicted_cases", "actual_cases"),
        baseline_error=root_mean_squared_log_error("previous_cases", "actual_cases"),
    )


def predict_deaths(raw_df: DataFrame, test_weeks: int = 4) -> Backtest:
    """Predict each country's deaths in the table's last `test_weeks` calendar weeks from lagged weekly cases.

    Cases are scaled by the country's running case fatality ratio, which is computed from training
    weeks only. The baseline is the best constant prediction.
    """
    weekly_df = (
        raw_df.withColumn("week_start", week_start("obs_date"))
        .withColumn(
            "weeks_ago",
            F.floor(F.date_diff(max_date_subquery(raw_df), "week_start") / 7),
        )
        .groupBy(*_COUNTRY_WEEK_KEYS, "week_start")
        .agg(
            clamp_non_negative(F.sum("new_confirmed")).alias("cases"),
            clamp_non_negative(F.sum("new_deaths")).alias("actual_deaths"),
            F.sum(valid_increment("confirmed")).alias("ordinary_cases"),
            F.sum(valid_increment("deaths")).alias("ordinary_deaths"),
        )
    )
    is_training = F.col("weeks_ago") >= test_weeks
    features = _build_death_features(is_training)
    examples_df = checkpoint(weekly_df.withColumns(features))
    log_prediction = fit_linear(
        examples_df.filter(is_training),
        [*features],
        F.log1p("actual_deaths"),
        F.col("expected_2"),
    )
    predictions_df = examples_df.filter(~is_training).select(
        "country_region",
        "week_start",
        "actual_deaths",
        _log1p_to_count(log_prediction).alias("predicted_deaths"),
    )
    return score(
        predictions_df,
        model_error=root_mean_squared_log_error("predicted_deaths", "actual_deaths"),
        baseline_error=F.stddev_pop(F.log1p("actual_deaths")),
    )


def _build_series_features(weekly_df: DataFrame) -> DataFrame:
    """Build features from four weekly lags, imputing missing levels. Drops weeks whose previous week has no row."""
    previous_cases = _lag_by_weeks("actual_cases", SERIES_KEY, 1)
    lagged_levels = [_lag_by_weeks("level", SERIES_KEY, lag) for lag in range(1, 5)]
    filled_levels = [F.coalesce(lagged_levels[0], lagged_levels[1], previous_cases)]
    for level in lagged_levels[1:]:
        filled_levels.append(F.coalesce(level, filled_levels[-1]))
    features = {
        f"level_{lag}": F.log1p(level)
        for lag, level in enumerate(filled_levels, start=1)
    }
    features |= {
        f"mean_of_{span}": F.log1p(sum(filled_levels[:span]) / span) for span in (2, 3)
    }
    # A zero-case week in an active series indicates a stale total, so a backlog is likely to follow.
    features["held_back"] = F.when(
        filled_levels[0] == 0, features["mean_of_3"]
    ).otherwise(0)
    examples_df = weekly_df.withColumns({"previous_cases": previous_cases, **features})
    return examples_df.filter(F.col("previous_cases").isNotNull()).drop("level")


def _build_country_growth_features(weekly_df: DataFrame) -> DataFrame:
    country_df = weekly_df.groupBy(*_COUNTRY_WEEK_KEYS).agg(
        F.log1p(F.avg("level")).alias("level")
    )
    levels = [_lag_by_weeks("level", ["country_region"], lag) for lag in (1, 2, 3)]
    return country_df.select(
        *_COUNTRY_WEEK_KEYS,
        *(
            coalesce_zero(levels[lag - 1] - levels[lag]).alias(f"country_growth_{lag}")
            for lag in (1, 2)
        ),
    )


def _build_death_features(is_training: Column) -> dict[str, Column]:
    country_window = Window.partitionBy("country_region").orderBy(F.desc("weeks_ago"))
    history_window = country_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_training_history(column: str) -> Column:
        return coalesce_zero(
            F.sum(F.when(is_training, F.col(column))).over(history_window)
        )

    fatality_ratio = (sum_training_history("ordinary_deaths") + _PRIOR_DEATHS) / (
        sum_training_history("ordinary_cases") + _PRIOR_CASES
    )
    lagged_cases = [
        _lag_by_weeks("cases", ["country_region"], lag) for lag in (1, 2, 3)
    ]
    cases = {
        str(lag): coalesce_zero(F.coalesce(count, *lagged_cases))
        for lag, count in enumerate(lagged_cases, start=1)
    }
    # A single week may include a recounted cumulative total; the minimum and median rarely do.
    cases |= {
        name: F.sort_array(F.array(*cases.values()))[index]
        for index, name in enumerate(("least", "middle"))
    }
    return {
        f"expected_{name}": F.log1p(fatality_ratio * count)
        for name, count in cases.items()
    }


def _lag_by_weeks(column: str, partition_cols: Sequence[str], weeks: int) -> Column:
    """Return the column's value exactly `weeks` weeks earlier, or null if the partition has no row for that week."""
    return F.max(column).over(
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc("weeks_ago"))
        .rangeBetween(-weeks, -weeks)
    )


def _log1p_to_count(log_count: Column) -> Column:
    """Invert ln(1 + count), clamping the result to the non-negative bigint range."""
    return F.least(clamp_non_negative(F.expm1(log_count)), F.lit(2.0**63))

"""Preview how a refresh would change the published country mart, without overwriting anything."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.measures import holds, coalesce_zero
from tallyhouse.schema import COUNTRY_MART_SCHEMA, MEASURES, DOUBLE

_KEY = ["report_date", "country_region"]
_COMPARED_COLUMNS = sorted(set(COUNTRY_MART_SCHEMA.names) - set(_KEY))
_BEFORE_AFTER_COLUMNS = {
    "rate_pct": "case_fatality_rate_pct",
    "7day_avg": "new_confirmed_7day_avg",
}


def diff_marts(
    published: DataFrame, refreshed: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return the country-days `added` or `changed` in the refreshed mart, with the delta for each measure.

    Comparisons are null-safe, and doubles within `tolerance` are treated as equal. A day with no new report
    can still change, through its increment or its 7-day average.
    """
    old, new = F.col("published"), F.col("refreshed")

    def has_changed(name: str) -> Column:
        is_close = (
            F.abs(new[name] - old[name]) <= tolerance
            if COUNTRY_MART_SCHEMA[name].dataType == DOUBLE
            else F.lit(False)
        )
        return ~(new[name].eqNullSafe(old[name]) | holds(is_close))

    changed_columns = F.concat_ws(
        ",", *(F.when(has_changed(name), name) for name in _COMPARED_COLUMNS)
    )
    columns = {
        "change_kind": F.when(old.isNull(), "added").otherwise("changed"),
        "changed_columns": F.when(old.isNotNull(), changed_columns),
        **{f"{name}_change": new[name] - coalesce_zero(old[name]) for name in MEASURES},
    }
    for label, name in _BEFORE_AFTER_COLUMNS.items():
        columns |= {f"published_{label}": old[name], f"refreshed_{label}": new[name]}
    before = published.select(*_KEY, F.struct(*_COMPARED_COLUMNS).alias("published"))
    after = refreshed.select(*_KEY, F.struct(*_COMPARED_COLUMNS).alias("refreshed"))
    return (
        after.join(before, _KEY, "left")
        .select(*_KEY, *alias_columns(columns))
        .filter("changed_columns IS DISTINCT FROM ''")
    )

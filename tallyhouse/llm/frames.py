"""DataFrame helpers shared by the corpus operators. None of them shuffles a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.operators.skew import null_safe_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_OVERSAMPLING, _SPARE_ROWS = 2, 20


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(name, F.lit(""))


def utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, treating null as the empty string."""
    return text_or_empty(name).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, prefixed with underscores until it does not collide with a column of `df`."""
    return (
        unique_column_name(df, f"_{name}")
        if name in map(str.lower, df.columns)
        else name
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, evaluate_once(struct))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate like `groupBy(keys).agg(aggregates)`, for results that are joined to a table with skewed keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle.
    Grouping by a struct prevents the join from reusing the aggregate's partitioning.
    """
    grouped_df = df.groupBy(F.struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped_df.select("_keys.*", *grouped_df.columns[1:])


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    segment: Column,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each group, ordered by (`segment`, `order_by`).

    Each segment is summed separately. Only the segment totals are combined, to compute each starting offset.
    """
    keys = [*group_cols, "_stretch"]
    df = df.withColumn("_stretch", segment)
    group_window = Window.partitionBy(*group_cols).orderBy("_stretch")
    segment_totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    segment_offsets = segment_totals.select(
        *keys, (F.sum("_total").over(group_window) - F.col("_total")).alias("_start")
    )
    segment_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col("_start") + F.sum(value).over(segment_window) - value
    return (
        null_safe_join(df, segment_offsets, keys)
        .withColumn(output_col, prefix_sum)
        .drop("_stretch", "_start")
    )


def hash_sample(
    df: DataFrame, size: int, group: str | None = None, max_groups: int = 1
) -> DataFrame:
    """Sample up to `size` distinct rows, overall or per `group`, by taking those with the smallest hashes.

    Adds `group_rows`, the group's approximate distinct row count, and `place`, the row's 1-based rank.
    The counts are used to pre-filter, so only about twice the requested number of rows is shuffled. `group` must
    name a string column without nulls. Raises `ValueError` if it has more than `max_groups` distinct values.
    """
    hashed_df = df.withColumn(
        "_draw", F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / float(1 << 53)
    )
    hashed_df = hashed_df.withColumn("_group", F.col(group) if group else F.lit(""))
    counts = dict(
        hashed_df.groupBy("_group")
        .agg(F.approx_count_distinct("_draw"))
        .take(max_groups + 1)
    )
    if len(counts) > max_groups:
        raise ValueError(f"{group} has more than {max_groups} values")
    group_sizes = F.map_from_arrays(
        F.lit([*counts]).cast("array<string>"),
        F.lit([*counts.values()]).cast("array<long>"),
    )
    sized_df = hashed_df.withColumn("group_rows", group_sizes[F.col("_group")])
    candidates = sized_df.filter(
        F.col("_draw") * F.col("group_rows") <= _OVERSAMPLING * size + _SPARE_ROWS
    )
    return top_n_per_group(
        candidates.distinct(), ["_group"], ["_draw", *df.columns], size, "place"
    ).drop("_draw", "_group")

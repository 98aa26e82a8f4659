"""Export the raw table for consumers outside the warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.functions.dates import date_array
from tallyhouse.operators.daily import BLOCK_DAYS, block_start, build_day_blocks
from tallyhouse.operators.ordering import with_row_index
from tallyhouse.operators.reshape import date_label
from tallyhouse.schema import (
    DATASETS,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SOURCE_HEADER,
    TOTALS,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.wide_csv import CSV_FORM


def export_ordered(raw: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `ordered.parquet` in `output_dir` with totals sorted by country, province and date, and read it back.

    Reading the files in name order yields the rows in order of their contiguous `row_index`.
    `raw` must be a stored Parquet table: the position in the source file breaks ties between duplicate
    rows, so that heavy duplication is spread across tasks, deterministically on every retry.
    """
    columns = [*SERIES_DAY_KEY, *TOTALS]
    salted = raw.select(*columns, F.expr("_metadata.row_index div 4096 AS stretch"))
    indexed = with_row_index(
        salted, [F.asc_nulls_last(name) for name in salted.columns], "row_index"
    )
    output_df = indexed.select("row_index", *columns)
    path = f"{output_dir}/ordered.parquet"
    output_df.write.parquet(path, mode="overwrite")
    return raw.sparkSession.read.schema(output_df.schema).parquet(path)


def export_wide(raw: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `confirmed.csv` and `deaths.csv` in `output_dir` with one row per series and one column per date.

    Returns each row's `cells` as written, and the number of non-null cells. Only the header dates
    are collected to the driver, and two-digit years limit those to one century.
    """
    dates = sorted(day for (day,) in raw.select("obs_date").distinct().collect())
    header = [*SOURCE_HEADER[:2], *map(date_label, dates)]
    wide_rows = materialize(_build_wide_rows(raw, dates), "wide-lines")
    for dataset in DATASETS:
        cell_exprs = (f"{dataset}[{i}]" for i in range(len(dates)))
        output_df = wide_rows.selectExpr(
            "province_state", "country_region", *cell_exprs
        ).toDF(*header)
        output_df.write.options(**CSV_FORM).csv(
            f"{output_dir}/{dataset}.csv", mode="overwrite"
        )
    return wide_rows.unpivot([*SERIES_KEY], [*DATASETS], "dataset", "counts").select(
        "dataset",
        *SERIES_KEY,
        F.array_join(F.col("counts").cast("array<string>"), ",", "").alias("cells"),
        F.size(F.array_compact("counts")).alias("filled_cells"),
    )


def _build_wide_rows(raw: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build one row per series, with an array per dataset holding a total or null for each of `dates`."""
    block_starts = sorted(set(map(block_start, dates)))
    offsets = {start: i * BLOCK_DAYS for i, start in enumerate(block_starts)}
    indices_sql = ", ".join(
        str(offsets[block_start(day)] + (day - block_start(day)).days) for day in dates
    )

    def flatten_blocks(total_col: str) -> Column:
        null_block = F.array_repeat(F.lit(None), BLOCK_DAYS)
        blocks = F.transform(
            date_array(block_starts),
            lambda start: F.coalesce(F.col("blocks")[start][total_col], null_block),
        )
        return F.flatten(blocks)

    return (
        build_day_blocks(raw, SERIES_KEY, **dict.fromkeys(TOTALS, "max"))
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("block_start", F.struct(*TOTALS)))
            ).alias("blocks")
        )
        .select(
            *SERIES_KEY,
            *(
                evaluate_once(flatten_blocks(name)).alias(dataset)
                for dataset, name in zip(DATASETS, TOTALS)
            ),
        )
        .selectExpr(
            *SERIES_KEY,
            *(
                f"transform(array({indices_sql}), place -> {name}[place]) AS {name}"
                for name in DATASETS
            ),
        )
    )

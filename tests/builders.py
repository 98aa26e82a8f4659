"""Builders for small test DataFrames and files. All names and counts in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tallyhouse.schema import CLEAN_TABLE_SCHEMA, SOURCE_HEADER


def day(offset: int) -> date:
    """Return the date `offset` days after 2024-01-01, which is a Monday."""
    return date(2024, 1, 1) + timedelta(offset)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(
    spark: SparkSession, schema_or_ddl: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_table(
    spark: SparkSession, totals: Mapping[tuple[str, str], Sequence[int | None]]
) -> DataFrame:
    """Build raw rows from cumulative confirmed counts per (country, province), from day 0. `None` skips a day."""
    rows = []
    for (country, province), counts in totals.items():
        previous = 0
        for offset, count in enumerate(counts):
            if count is not None:
                rows.append(
                    (
                        province,
                        country,
                        1.0,
                        2.0,
                        count,
                        day(offset),
                        0,
                        count - previous,
                        count < previous,
                        0,
                    )
                )
                previous = count
    return table(spark, CLEAN_TABLE_SCHEMA, rows)


def make_clean_row(**changes) -> tuple:
    """Build a clean-table row from defaults that pass validation, overridden by `changes`."""
    defaults = dict(
        zip(
            CLEAN_TABLE_SCHEMA.names,
            ("North", "Aria", 1.0, 2.0, 10, day(0), 1, 10.0, False, 1.0),
        )
    )
    return tuple({**defaults, **changes}.values())

"""Read input tables from a data directory that contains one `<table>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schema

# Schemas are inferred for tables not listed here: the wide snapshots and the candidate rows.
_TABLE_SCHEMAS = {
    "location_daily": schema.CLEAN_TABLE_SCHEMA,
    "count_reports": schema.COUNT_REPORTS_SCHEMA,
    "snapshot_files": schema.SNAPSHOT_FILES_SCHEMA,
    "populations": schema.POPULATIONS_SCHEMA,
    "country_aliases": schema.COUNTRY_ALIASES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(_TABLE_SCHEMAS[name])
        if name in _TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_wide_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the wide-format snapshot of each dataset."""
    return {
        dataset: read_table(spark, data_dir, f"{dataset}_wide")
        for dataset in schema.DATASETS
    }


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table, which is expected to hold one validated row per series and day."""
    return read_table(spark, data_dir, "location_daily")


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of cumulative counts published after the raw table was loaded."""
    return read_table(spark, data_dir, "count_reports")

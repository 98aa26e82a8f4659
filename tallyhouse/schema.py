"""Keys, measures and table schemas shared by all jobs.

A *series* is one province of one country. A *cell* is the total of one dataset for one series
and day; sources publish it, and may later revise it, through *reports*.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

DATASETS = ("confirmed", "deaths")
TOTALS = ("cumulative_confirmed", "cumulative_deaths")
INCREMENTS = ("new_confirmed", "new_deaths")
MEASURES = (*TOTALS, *INCREMENTS)

SERIES_KEY = ("country_region", "province_state")
SERIES_DAY_KEY = (*SERIES_KEY, "obs_date")
CELL_KEY = ("dataset", *SERIES_DAY_KEY)
COORDINATES = ("latitude", "longitude")
LOCATION = ("province_state", "country_region", *COORDINATES)

# Header names of the four location columns in the source CSV files.
SOURCE_HEADER = ("Province/State", "Country/Region", "Lat", "Long")


class SchemaError(ValueError):
    """Raised when a table's columns do not match the schema a job expects."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def validate_dataset(name: str) -> str:
    """Return `name` if it is a known dataset, and raise `ValueError` otherwise."""
    if name not in DATASETS:
        raise ValueError(
            f"{name!r} is not a dataset; choose from {', '.join(DATASETS)}"
        )
    return name


CLEAN_TABLE_SCHEMA = build_schema(
    province_state=STRING,
    country_region=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    cumulative_confirmed=LONG,
    obs_date=DATE,
    cumulative_deaths=LONG,
    new_confirmed=DOUBLE,
    is_data_correction=BOOLEAN,
    new_deaths=DOUBLE,
)

COUNTRY_MART_SCHEMA = build_schema(
    report_date=DATE,
    country_region=STRING,
    cumulative_confirmed=LONG,
    cumulative_deaths=LONG,
    new_confirmed=DOUBLE,
    new_deaths=DOUBLE,
    had_data_correction=BOOLEAN,
    case_fatality_rate_pct=DOUBLE,
    new_confirmed_7day_avg=DOUBLE,
)

GLOBAL_MART_SCHEMA = build_schema(
    report_date=DATE,
    global_cumulative_confirmed=LONG,
    global_cumulative_deaths=LONG,
    global_new_confirmed=DOUBLE,
    global_new_deaths=DOUBLE,
    countries_reporting=LONG,
)

COUNT_REPORTS_SCHEMA = build_schema(
    report_id=LONG,
    published_at=TIMESTAMP_NTZ,
    dataset=STRING,
    province_state=STRING,
    country_region=STRING,
    obs_date=DATE,
    cumulative_count=LONG,
)

SNAPSHOT_FILES_SCHEMA = build_schema(
    file_id=LONG, feed_id=LONG, dataset=STRING, landed_at=TIMESTAMP_NTZ, csv_text=STRING
)
POPULATIONS_SCHEMA = build_schema(
    province_state=STRING, country_region=STRING, population=LONG
)
COUNTRY_ALIASES_SCHEMA = build_schema(raw_name=STRING, canonical_name=STRING)

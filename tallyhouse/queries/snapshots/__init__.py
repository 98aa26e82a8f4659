"""Queries over the two wide snapshots, including the end-to-end daily refresh."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tallyhouse.quality.snapshot_audits import (
    find_key_conflicts,
    find_unknown_countries,
)
from tallyhouse.schema import (
    CLEAN_TABLE_SCHEMA,
    COUNTRY_MART_SCHEMA,
    GLOBAL_MART_SCHEMA,
    LOCATION,
)
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table, read_wide_tables
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

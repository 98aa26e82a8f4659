"""Queries for individual dashboard panels and the full page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyhouse.functions.dates import max_date_subquery
from tallyhouse.operators.marts import build_country_mart, build_global_mart, staging
from tallyhouse.queries.warehouse import country_daily
from tallyhouse.sources.tables import read_raw

"""Location audits for the wide snapshots. Run these before joining the confirmed and deaths snapshots."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.schema import COORDINATES, DATASETS, SERIES_KEY


def find_key_conflicts(locations_df: DataFrame) -> DataFrame:
    """Find series whose join keys would split the series, duplicate its rows or drop a measure.

    Expects the output of `operators.locations.with_raw_names`. A valid series has exactly one row
    per dataset, one spelling and one coordinate pair.
    """
    counts = {
        **{
            f"{dataset}_rows": F.count_if(F.col("dataset") == dataset)
            for dataset in DATASETS
        },
        "spellings": F.count_distinct(F.struct("raw_province", "raw_country")),
        "coordinate_pairs": F.count_distinct(F.struct(*COORDINATES)),
    }
    series_df = locations_df.groupBy(*SERIES_KEY).agg(*alias_columns(counts))
    return series_df.filter((F.least(*counts) != 1) | (F.greatest(*counts) != 1))


def find_unknown_countries(
    locations_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Find countries missing from `reference_df`, suggesting an alias where the normalized names match."""
    country_counts_df = (
        locations_df.dropna(subset=["country_region"])
        .groupBy("country_region")
        .agg(F.count("*").alias("source_rows"))
    )
    known_df = reference_df.select("country_region").distinct()
    suggestions_df = known_df.groupBy(_normalize_country_name().alias("loose")).agg(
        F.min("country_region").alias("suggestion")
    )
    unknown_df = country_counts_df.join(known_df, "country_region", "anti")
    return (
        unknown_df.withColumn("loose", _normalize_country_name())
        .join(suggestions_df, "loose", "left")
        .drop("loose")
    )


def _normalize_country_name() -> Column:
    """Remove spaces and asterisks from the country name and lowercase ASCII letters only."""
    return F.translate("country_region", ascii_uppercase + " *", ascii_lowercase)

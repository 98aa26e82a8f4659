"""Read a table of downloaded CSV files, in which each row holds a whole file as `csv_text`.

Each file has its own header, so there is no common schema. Files are parsed in the scan stage
using built-in expressions (see `sources.lines`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.functions.csv_text import data_lines, header_line, split_fields
from tallyhouse.functions.measures import holds
from tallyhouse.functions.text_values import parse_date_label
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.operators.skew import SkewAwareLookup
from tallyhouse.schema import SOURCE_HEADER
from tallyhouse.sources.lines import as_cells, as_histories

FEED_DATASET_KEY = ("feed_id", "dataset")
LANDING_ORDER = ("landed_at", "file_id")

_NUM_LOCATION_FIELDS = len(SOURCE_HEADER)


def get_latest_file_ids(files: DataFrame, num_files: int = 1) -> DataFrame:
    """Return the `file_id` and `recency` rank (1 = latest) of the latest `num_files` files per feed and dataset.

    Only file metadata is shuffled; use `select_files_by_id` to get the contents.
    """
    metadata = files.select(*FEED_DATASET_KEY, *LANDING_ORDER)
    latest = top_n_per_group(
        metadata,
        FEED_DATASET_KEY,
        [F.desc(name) for name in LANDING_ORDER],
        num_files,
        "recency",
    )
    return latest.select("file_id", "recency")


def select_files_by_id(files: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Return the files with the given IDs. File contents are not shuffled unless the ID set is very large."""
    return SkewAwareLookup(file_ids, ["file_id"]).join(files)


def with_header(files: DataFrame) -> DataFrame:
    """Parse each file's header into date `labels`, parsed `dates` and a validation error (`problem`), if any."""
    with_fields = files.withColumn(
        "_fields", evaluate_once(split_fields(header_line(F.col("csv_text"))))
    )
    with_labels = with_fields.withColumn(
        "labels", F.slice("_fields", _NUM_LOCATION_FIELDS + 1, F.size("_fields"))
    )
    header_error = (
        F.when(
            F.slice("_fields", 1, _NUM_LOCATION_FIELDS) != F.lit(list(SOURCE_HEADER)),
            "wrong_header",
        )
        .when(F.size("dates") == 0, "no_dates")
        .when(F.size(F.array_compact("dates")) < F.size("dates"), "bad_date")
        .when(F.size(F.array_distinct("dates")) < F.size("dates"), "repeated_date")
    )
    with_dates = with_labels.withColumn(
        "dates", evaluate_once(F.transform("labels", parse_date_label))
    )
    return with_dates.withColumn("problem", header_error).drop("_fields")


def parse_header_labels(files: DataFrame) -> DataFrame:
    """Return each header field after the fourth, with its parsed date and whether it duplicates an earlier date."""
    labels = with_header(files).select(
        "file_id", "dates", F.posexplode("labels").alias("place", "label")
    )
    obs_date = F.col("dates")[F.col("place")]
    return labels.select(
        "file_id",
        (F.col("place") + _NUM_LOCATION_FIELDS + 1).alias("field_no"),
        "label",
        obs_date.alias("obs_date"),
        holds(F.array_position("dates", obs_date) <= F.col("place")).alias("is_repeat"),
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that this module's readers skip, with the reason in `problem`."""
    return (
        with_header(files)
        .filter(F.col("problem").isNotNull())
        .select("file_id", *FEED_DATASET_KEY, "problem")
    )


def read_cells(files: DataFrame) -> DataFrame:
    """Parse readable files into one typed row per line and date, with the file metadata columns first."""
    return as_cells(_parse_lines(files))


def read_histories(files: DataFrame) -> DataFrame:
    """Parse readable files into one history per line, with the file metadata columns first."""
    return as_histories(_parse_lines(files))


def _parse_lines(files: DataFrame) -> DataFrame:
    metadata_cols = [name for name in files.columns if name != "csv_text"]
    fields = F.explode(F.transform(data_lines(F.col("csv_text")), split_fields))
    return (
        with_header(files)
        .filter("problem IS NULL")
        .select(*metadata_cols, "dates", fields.alias("fields"))
    )

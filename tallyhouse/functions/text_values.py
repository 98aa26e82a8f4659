"""Strict parsers for string columns.

Spark's built-in casts are too lenient for data validation (`1e3`, `NaN`, `yes`, `2024-1`), so each
parser first matches the entire string against a regex. Malformed input returns null, with ANSI
mode on or off. Leading and trailing spaces are ignored, except in date labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that publishers use for missing values.
NULL_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

_DECIMAL_PATTERN = r"\A *[+-]?\d{1,18}(?:\.\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d{1,18}(?:\.0+)? *\z"
_DIGIT_LINES_PATTERN = r"\A(?:\d{1,18}+\n)*+\d{1,18}\z"
_BOOLEAN_PATTERN = r"(?i)\A *(?:true|false) *\z"
_ISO_DATE_PATTERN = (
    r"\A *(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *\z"
)
_DATE_LABEL_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d\d)\z"


def null_if_missing(text: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace empty strings and null markers with null."""
    return F.when(~text.isin("", *null_markers), text)


def parse_decimal(text: Column) -> Column:
    """Parse an optional sign, up to 18 digits and an optional fractional part as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a number as an exact bigint. Any fractional part must be all zeros."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_whole_numbers(fields: Column) -> Column:
    """Apply `parse_whole_number` to each field. The common digits-only case needs just one regex match and one cast."""
    is_digits_only = F.array_join(fields, "\n").rlike(_DIGIT_LINES_PATTERN)
    return F.when(is_digits_only, fields.try_cast("array<bigint>")).otherwise(
        F.transform(fields, parse_whole_number)
    )


def parse_flag(text: Column) -> Column:
    """Parse `true` or `false` as a boolean, ignoring ASCII case."""
    return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, discarding an optional valid `HH:mm:ss` suffix."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN),
        F.substring(F.ltrim(text), 1, 10).try_cast("date"),
    )


def parse_date_label(label: Column) -> Column:
    """Parse a header label such as `1/22/20` as a date. Years 69 to 99 map to the 1900s, the rest to the 2000s."""
    century = F.when(F.substring(label, -2, 2) >= "69", "19").otherwise("20")
    reordered = F.regexp_replace(label, _DATE_LABEL_PATTERN, "$3-$1-$2")
    return F.when(
        label.rlike(_DATE_LABEL_PATTERN), F.concat(century, reordered).try_cast("date")
    )

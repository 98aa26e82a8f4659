"""Document fingerprints that ignore paragraph order and can be updated without rereading the document.

Each paragraph is hashed to a vector of signed 16-bit integers. A fingerprint is the sum of these vectors
modulo 2**32: a homomorphic hash of the multiset of paragraphs. Inserting a paragraph adds its vector and
deleting one subtracts it. The sums have enough headroom to also estimate the overlap between two multisets.

All functions return built-in column expressions, and all except `aggregate_fingerprints` are row-wise.
Duplicate rows get equal values, an empty table stays empty, and other columns are unaffected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 64

_MODULUS = 1 << 32
_HEX_DIGITS = 8


def fingerprint(text: Column) -> Column:
    """Hash a text's paragraphs (non-empty lines) into an array of `LANES` sums. Null or empty text gives all zeros."""

    def add_digest(acc: Column, digest: Column) -> Column:
        return F.transform(
            acc, lambda total, lane: total + F.shiftright(F.xxhash64(lane, digest), 48)
        )

    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    return F.aggregate(
        digests,
        F.array_repeat(F.lit(0).cast("long"), LANES),
        add_digest,
        _apply_modulus,
    )


def add_paragraphs(sums: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after inserting the given text's paragraphs anywhere in the document."""
    return _apply_modulus(
        F.zip_with(sums, fingerprint(paragraphs), lambda total, delta: total + delta)
    )


def remove_paragraphs(sums: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after deleting one occurrence of each of the given text's paragraphs."""
    return _apply_modulus(
        F.zip_with(sums, fingerprint(paragraphs), lambda total, delta: total - delta)
    )


def aggregate_fingerprints(sums: Column) -> Column:
    """Aggregate the fingerprints of a group, such as a source or a whole corpus, into one covering all its paragraphs.

    The result does not depend on how paragraphs are distributed across documents and files. Each task computes
    a partial aggregate, so groups can be any size. Null fingerprints are ignored, and empty input gives all zeros.
    """
    lane_sums = (
        F.sum(sums[lane].cast("decimal(20)")) % _MODULUS for lane in range(LANES)
    )
    return F.array(*(F.coalesce(total.cast("long"), F.lit(0)) for total in lane_sums))


def estimate_similarity(left_sums: Column, right_sums: Column) -> Column:
    """Estimate the fraction of paragraphs that two documents share, from 0 to 1.

    The result is 1 if and only if the fingerprints are equal. Unrelated documents almost always score below 0.25.
    """

    def squared_norm(sums: Column) -> Column:
        signed = F.transform(
            sums,
            lambda total: F.pmod(total + _MODULUS // 2, F.lit(_MODULUS))
            - _MODULUS // 2,
        )
        return F.aggregate(signed, F.lit(0.0), lambda acc, x: acc + x * x)

    squared_distance = squared_norm(
        F.zip_with(left_sums, right_sums, lambda left, right: left - right)
    )
    return F.greatest(
        1
        - squared_distance
        / F.greatest(squared_norm(left_sums) + squared_norm(right_sums), F.lit(1.0)),
        F.lit(0.0),
    )


def to_hex(sums: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(sums, lambda total: F.lpad(F.hex(total), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(text: Column) -> Column:
    """Parse a fingerprint from the output of `to_hex`."""
    lanes = F.regexp_extract_all(text, F.lit("." * _HEX_DIGITS), 0)
    return F.transform(lanes, lambda digits: F.conv(digits, 16, 10).cast("long"))


def _apply_modulus(sums: Column) -> Column:
    return F.transform(sums, lambda total: total.bitwiseAND(_MODULUS - 1))

"""Prune hot LSH buckets, where a template or long shared passage groups documents that are not near duplicates.

These documents are too similar to distinguish by signature and too numerous to compare pairwise. They are
distinguished by their rare shingles instead (the prefix and positional filters of Xiao et al., 2008).

Sort all shingles by ascending frequency. The shingles in a set that precede the first one shared with another
set are in the union but not the intersection. Their count, divided by the count of the remaining shingles, is
the set's *excess*. Two sets can reach Jaccard similarity `t` only if their excesses sum to at most `(1 - t) / t`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.llm.frames import aggregate_for_skew_join
from tallyhouse.llm.steps import Materializer

_SET_COLUMNS = ["doc_id", "set_hash", "set_size"]
# Tolerance so that rounding errors do not prune pairs exactly at the threshold.
_EPSILON = 1e-9


def prune_hot_buckets(
    members: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    max_doc_freq: int,
    materialize: Materializer,
) -> DataFrame:
    """Return pruned (doc_id, bucket) assignments in which near duplicates that shared a bucket still share one.

    `shingle_sets` has the `doc_id` and distinct `shingles` of each member's text. A shingle is rare if it occurs
    in at most `max_doc_freq` of these sets, and each shared rare shingle becomes its own bucket. Documents stay
    in their original buckets only if they could reach the threshold through common shingles alone.
    """
    rare_shingles = materialize(
        _find_rare_shingles(materialize(shingle_sets), max_doc_freq)
    )
    shared_shingles = rare_shingles.select(
        "*", F.posexplode("shared").alias("place", "bucket")
    )
    shingle_buckets = shared_shingles.select(
        "doc_id", "bucket", _remaining_excess(F.col("place")).alias("excess")
    )
    excess_after_rare = rare_shingles.select(
        "doc_id", _remaining_excess(F.size("shared")).alias("excess")
    )

    max_excess = (100 - percent) / percent + _EPSILON
    candidates = materialize(
        shingle_buckets.unionByName(members.join(excess_after_rare, "doc_id")).filter(
            F.col("excess") <= max_excess
        )
    )
    bucket_min_excess = aggregate_for_skew_join(
        candidates, ["bucket"], F.min("excess").alias("least")
    )
    pruned_df = candidates.join(bucket_min_excess, "bucket").filter(
        F.col("excess") + F.col("least") <= max_excess
    )
    return materialize(pruned_df.select("doc_id", "bucket"))


def _find_rare_shingles(shingle_sets: DataFrame, max_doc_freq: int) -> DataFrame:
    """Count the shingles unique to each set (`private`) and list its other rare ones (`shared`), rarest first."""
    keyed_df = shingle_sets.withColumns(
        {"set_hash": F.xxhash64("shingles"), "set_size": F.size("shingles")}
    )
    exploded_df = keyed_df.select(*_SET_COLUMNS, F.explode("shingles").alias("shingle"))
    doc_freqs = aggregate_for_skew_join(
        exploded_df, ["shingle"], F.count("*").alias("holders")
    )
    rare_shingles = exploded_df.join(
        doc_freqs.filter(F.col("holders") <= max_doc_freq), "shingle"
    )
    shared = F.collect_list(
        F.when(F.col("holders") > 1, F.struct("holders", "shingle"))
    )
    aggregates = {
        "private": F.count_if(F.col("holders") == 1),
        "shared": F.sort_array(shared)["shingle"],
    }
    return (
        keyed_df.select(_SET_COLUMNS)
        .unionByName(rare_shingles, allowMissingColumns=True)
        .groupBy(_SET_COLUMNS)
        .agg(*alias_columns(aggregates))
    )


def _remaining_excess(n_skipped: Column) -> Column:
    """Return a set's excess after skipping its private shingles and `n_skipped` shared ones, or null if none remain."""
    n_unshared = F.col("private") + n_skipped
    return F.try_divide(n_unshared, F.col("set_size") - n_unshared)

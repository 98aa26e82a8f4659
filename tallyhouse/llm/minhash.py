"""Near-duplicate detection with MinHash.

1. Compute a signature for each document's set of word shingles: its minimum under many universal hash
   functions. Documents with identical sets are deduplicated to one representative.
2. Split each signature into LSH bands, and bucket the documents that match on a band. Prune hot buckets
   by removing members that cannot reach the similarity threshold there (`crowds`).
3. Compare full signatures within each bucket. The connected components are candidate clusters.
4. Compare full shingle sets within each cluster. The connected components are near-duplicate groups.

The last step rules out false positives. The number of bands and the signature match threshold are derived from
the caller's accepted false negative rate. Buckets and clusters are never capped or expanded into pairs (`tiles`).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.batches import chunk_by_bytes, rolling_hashes, find_run_starts
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.crowds import prune_hot_buckets
from tallyhouse.llm.frames import (
    aggregate_for_skew_join,
    utf8_bytes,
    with_struct_fields,
)
from tallyhouse.llm.steps import Materializer, interim_steps, materialize_to_parquet
from tallyhouse.llm.tiles import find_spanning_edges

# Near duplicates share at least this many bands, subject to the accepted false negative rate.
_SHARED_BANDS = 3
_SHINGLES_PER_BATCH = 256
_MAX_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Banding:
    """LSH parameters: a signature has `bands` * `rows` values, and candidates must match on `min_agreement` of them."""

    bands: int
    rows: int
    min_agreement: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Choose the shortest signature whose false negative rate at exactly `similarity` is at most `miss_rate`."""
        rows = max((rows for rows in range(1, 6) if similarity**rows >= 0.3), default=1)
        bands = next(
            n
            for n in count(_SHARED_BANDS)
            if _binomial_lower_tail(_SHARED_BANDS, n, similarity**rows) <= miss_rate / 2
        )
        n_hashes = bands * rows
        return cls(
            bands,
            rows,
            max(
                n
                for n in range(n_hashes + 1)
                if _binomial_lower_tail(n, n_hashes, similarity) <= miss_rate / 2
            ),
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
    block_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and `kept` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard similarity
    of their shingle sets is at least `percent` percent; a text shorter than a shingle forms a single shingle.
    A pair exactly at the threshold is missed with probability `miss_rate`, and more similar pairs far less often.

    Rows with null text, no words or a null `doc_id` match nothing and are kept. Duplicate rows get the
    same result. Rows with the same id but different texts are each compared, and the groups they
    represent are merged. Other columns are ignored. `block_rows` only controls how the work is partitioned.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle holds at least one word, and the similarity is above 0 and at most 100 percent"
        )
    banding = Banding.for_similarity(percent / 100, miss_rate)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with interim_steps(docs.sparkSession, "minhash") as materialize:
        sketches = materialize(_compute_sketches(texts, shingle_words, banding))
        representatives = sketches.filter("digest IS NOT NULL").groupBy(
            "digest", "buckets", "signature"
        )
        representatives = materialize(
            representatives.agg(F.min("doc_id").alias("doc_id"))
        )

        bucketed_df = materialize(_group_by_bands(representatives, block_rows))
        bucketed_df = _prune_hot_groups(
            bucketed_df, texts, shingle_words, percent, block_rows, materialize
        )
        signatures = bucketed_df.join(
            representatives.select("doc_id", F.col("signature").alias("payload")),
            "doc_id",
        )
        candidate_edges = find_spanning_edges(
            signatures,
            partial(_build_signature_comparer, banding.min_agreement),
            block_rows,
            materialize,
        )
        clusters = connected_components(candidate_edges, materialize).toDF(
            "doc_id", "group"
        )

        centralities = bucketed_df.groupBy("doc_id").agg(
            F.max("centrality").alias("centrality")
        )
        candidates = _with_shingle_sets(
            texts.join(materialize(clusters.join(centralities, "doc_id")), "doc_id"),
            shingle_words,
        )
        verified_edges = find_spanning_edges(
            candidates,
            partial(_build_jaccard_comparer, percent),
            block_rows,
            materialize,
        )

        components = connected_components(verified_edges, materialize)
        roots = representatives.select("digest", F.col("doc_id").alias("node")).join(
            components, "node", "left"
        )
        grouped_df = sketches.join(roots, "digest", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node", "doc_id").alias("component_id"),
        )
        return materialize_to_parquet(
            grouped_df.withColumn("kept", F.expr("doc_id <=> component_id")),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns, and drop duplicate rows."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, shingle_words, percent)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "anti").dropDuplicates(["doc_id", "text"])


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct shingles of a text as sorted 64-bit hashes."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = np.sort(
        rolling_hashes(word_hashes, min(shingle_words, len(word_hashes)))
    )
    return shingles[find_run_starts(shingles)]


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each shingle set's size, digest, per-band buckets and signature (one byte per MinHash value)."""
    n_hashes = banding.bands * banding.rows
    multipliers, addends, weights = np.random.default_rng(0).integers(
        1 << 64, size=(3, n_hashes), dtype=np.uint64
    )

    def compute_minhash(shingles: np.ndarray) -> np.ndarray:
        """Compute MinHash values with multiply-add-shift hashing, which is strongly universal for 32-bit keys."""
        keys = shingles >> np.uint64(32)
        min_hashes = np.full(n_hashes, np.iinfo(np.uint64).max)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            hashes = keys[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            hashes += addends
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes >> np.uint64(32)

    @F.arrow_udf(
        "n_shingles long, digest binary, buckets array<long>, signature binary"
    )
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_by_bytes(batches, _MAX_CHUNK_BYTES):
            shingle_sets = [
                hash_shingles(text, shingle_words) for text in chunk.to_pylist()
            ]
            signatures = np.stack(
                [compute_minhash(shingles) for shingles in shingle_sets]
            )
            buckets = (
                ((signatures + np.uint64(1)) * weights)
                .reshape(len(shingle_sets), -1, banding.rows)
                .sum(axis=2)
            )
            fields = {
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ),
                "buckets": pa.array(list(buckets.view(np.int64))),
                "signature": pa.array(
                    row.tobytes() for row in signatures.astype(np.uint8)
                ),
            }
            yield pa.StructArray.from_arrays(fields.values(), fields.keys())

    sketches = with_struct_fields(texts, sketch_udf(utf8_bytes())).drop("text")
    return sketches.withColumn(
        "digest", F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets whose `size` is above one. Buckets with the same members share a `group` id."""
    buckets = aggregate_for_skew_join(
        members,
        ["bucket"],
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("doc_id")).alias("group"),
    )
    return members.join(buckets.filter("size > 1"), "bucket")


def _group_by_bands(representatives: DataFrame, block_rows: int) -> DataFrame:
    """Group documents that match on a band, flagging those in at least `_SHARED_BANDS` hot buckets as `in_crowd`.

    A bucket is hot if it exceeds `block_rows`. A shared passage can fill one or two with otherwise unrelated
    documents. Unflagged documents are removed from hot buckets, since their matches also appear in another bucket.
    """
    doc_window = Window.partitionBy("doc_id")
    is_hot = F.col("size") > block_rows
    members = _find_candidate_buckets(
        representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    ).withColumns(
        {
            "centrality": F.sum("size").over(doc_window),
            "in_crowd": F.count_if(is_hot).over(doc_window) >= _SHARED_BANDS,
        }
    )
    return (
        members.filter(~is_hot | F.col("in_crowd"))
        .select("doc_id", "group", "centrality", "in_crowd")
        .distinct()
    )


def _prune_hot_groups(
    bucketed_df: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    block_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Prune groups whose members are all flagged `in_crowd`. Shingle frequencies cover only flagged documents."""

    @F.arrow_udf("array<long>")
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_by_bytes(batches, _MAX_CHUNK_BYTES):
            shingle_sets = [
                hash_shingles(text, shingle_words).view(np.int64)
                for text in chunk.to_pylist()
            ]
            yield pa.array(shingle_sets, pa.list_(pa.int64()))

    hot_members = bucketed_df.filter("in_crowd")
    exempt_groups = bucketed_df.filter("NOT in_crowd").select("group")
    if hot_members.isEmpty():
        return bucketed_df
    hot_docs = materialize(hot_members.select("doc_id", "centrality").distinct())
    shingle_sets = (
        texts.join(hot_docs, "doc_id", "semi")
        .distinct()
        .select("doc_id", shingles_udf(utf8_bytes()).alias("shingles"))
    )
    members = hot_members.join(exempt_groups, "group", "anti").selectExpr(
        "doc_id", "group AS bucket"
    )
    regrouped_df = _find_candidate_buckets(
        prune_hot_buckets(members, shingle_sets, percent, block_rows, materialize)
    )
    pruned_df = materialize(
        regrouped_df.select("doc_id", "group").join(hot_docs, "doc_id").distinct()
    )
    return (
        bucketed_df.join(exempt_groups, "group", "semi")
        .select(pruned_df.columns)
        .union(pruned_df)
    )


def _with_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("binary")
    def shingle_set_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_by_bytes(batches, _MAX_CHUNK_BYTES):
            yield pa.array(
                [
                    hash_shingles(text, shingle_words).tobytes()
                    for text in chunk.to_pylist()
                ],
                pa.binary(),
            )

    return (
        texts.distinct()
        .withColumn("payload", shingle_set_udf(utf8_bytes()))
        .drop("text")
    )


def _build_signature_comparer(
    min_agreement: int, payloads: Sequence[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
    return (
        lambda row, others: (signatures[others] == signatures[row]).sum(axis=1)
        >= min_agreement
    )


def _build_jaccard_comparer(
    percent: int, payloads: Sequence[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a Jaccard threshold check. The tile's shingles get dense ids, so intersections are mask lookups."""
    sizes = np.array([len(payload) // 8 for payload in payloads])
    shingles, shingle_ids = np.unique(
        np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    row_mask = np.zeros(len(shingles), bool)

    def meets_threshold(row: int, others: np.ndarray) -> np.ndarray:
        row_mask[shingle_sets[row]] = True
        hits = row_mask[
            np.concatenate([shingle_sets[other] for other in others.tolist()])
        ]
        row_mask[shingle_sets[row]] = False
        intersection_sizes = np.add.reduceat(
            hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64
        )
        return 100 * intersection_sizes >= percent * (
            sizes[row] + sizes[others] - intersection_sizes
        )

    return meets_threshold


def _binomial_lower_tail(successes: int, trials: int, probability: float) -> float:
    """Return P(X < successes) for X ~ Binomial(trials, probability)."""
    return sum(
        comb(trials, n) * probability**n * (1 - probability) ** (trials - n)
        for n in range(successes)
    )

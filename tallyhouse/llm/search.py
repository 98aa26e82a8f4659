"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards, both of bounded size. Each block-shard
pair is processed by one task, which multiplies them in tiles and keeps each query's top k. The partial
results are merged by tree aggregation, bounding the lists per query in any task. Nothing is broadcast.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions

_TILE_CELLS = 1 << 20
_LONG_MAX = np.iinfo(np.int64).max
_HIT_TYPE = pa.struct({"cost": pa.int64(), "vec_id": pa.int64()})
_SHARD_TOP_K_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "shard": pa.int32(), "hits": pa.list_(_HIT_TYPE)}
)


def quantize(embedding_col: str, scale: int = 256) -> Column:
    """Multiply each component by `scale` and round down. Return null if any component is null or not finite."""
    components = F.col(embedding_col).cast("array<double>")
    is_finite = F.forall(components, lambda value: F.abs(value) < float("inf"))
    clamped = F.transform(
        components,
        lambda value: F.least(F.greatest(value * scale, F.lit(-9e18)), F.lit(9e18)),
    )
    return F.when(is_finite, F.transform(clamped, lambda value: F.floor(value)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Self-matches are
    excluded, and a query gets fewer rows if there are too few candidates. Ties go to the smaller id. Rows
    with a null id, vector or component are dropped, and duplicate rows are removed. Shorter vectors are
    zero-padded, and scores are clamped to the 64-bit range.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, ceil(queries.count() / block_rows))
    num_shards = max(
        ceil(parallelism / num_blocks), ceil(candidates.count() / shard_rows)
    )
    # Block-shard pairs grow quadratically with the input, so each task processes many of them sequentially.
    num_partitions = 2 * min(
        num_blocks * num_shards,
        max(parallelism, get_shuffle_partitions(candidates.sparkSession)),
    )

    def search_shard(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        return _compute_shard_top_k(block, shard, key[1].as_py(), k)

    query_blocks = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards, num_partitions
    )
    candidate_shards = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks, num_partitions
    )
    schema = "query_id long, shard int, hits array<struct<cost: long, vec_id: long>>"
    partial_hits = query_blocks.cogroup(candidate_shards).applyInArrow(
        search_shard, schema
    )

    merged_hits = F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, k).alias(
        "hits"
    )
    while num_shards > fan_in:
        partial_hits = partial_hits.groupBy(
            "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(merged_hits)
        num_shards = ceil(num_shards / fan_in)
    hits = (
        partial_hits.groupBy("query_id")
        .agg(merged_hits)
        .select("query_id", F.posexplode("hits"))
    )
    return hits.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.cost AS score"
    )


def _partition_and_replicate(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
    num_partitions: int,
) -> GroupedData:
    """Hash each distinct valid vector into a `bucket_col` bucket and replicate it for every `replica_col` value."""
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)"
    ).distinct()
    bucketed = valid.withColumn(
        bucket_col, F.pmod(F.hash("vec_id"), F.lit(num_buckets))
    )
    replicated = bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    return replicated.repartition(num_partitions, "block", "shard").groupBy(
        "block", "shard"
    )


def _compute_shard_top_k(
    block: pa.Table, shard: pa.Table, shard_id: int, k: int
) -> pa.Table:
    """Return each query's top `k` candidates in a shard. `cost` is the negated score, so the best sort first."""
    if not len(block) or not len(shard):
        return _SHARD_TOP_K_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _to_exact_matrices(block["vector"], shard["vector"])
    tile_rows = max(1, _TILE_CELLS // len(candidates))
    tile_hits = []
    for start in range(0, len(queries), tile_rows):
        scores = np.clip(
            queries[start : start + tile_rows] @ candidates.T, -_LONG_MAX, _LONG_MAX
        ).astype(np.int64)
        eligible = query_ids[start : start + tile_rows, None] != candidate_ids
        rows, columns = np.nonzero(
            _top_k_mask(np.where(eligible, scores, -_LONG_MAX - 1), k) & eligible
        )
        tile_hits.append((start + rows, -scores[rows, columns], candidate_ids[columns]))
    rows, costs, ids = map(np.concatenate, zip(*tile_hits))
    offsets = np.searchsorted(rows, np.arange(len(queries) + 1)).astype(np.int32)
    hits = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([costs, ids], fields=list(_HIT_TYPE))
    )
    return pa.table(
        [query_ids, np.full(len(queries), shard_id, np.int32), hits],
        schema=_SHARD_TOP_K_SCHEMA,
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's `k` highest scores without sorting. Ties go to the lowest column index."""
    cutoff_idx = max(0, scores.shape[1] - k)
    cutoff = np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx, None]
    above, tied = scores > cutoff, scores == cutoff
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )


def _to_exact_matrices(*vectors: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width, using doubles if their products are exact and Python ints otherwise."""
    lengths = [pc.list_value_length(column).to_numpy() for column in vectors]
    width = max(int(column_lengths.max()) for column_lengths in lengths)
    matrices, product_bound = [], width
    for column, vector_lengths in zip(vectors, lengths):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < vector_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        matrices.append(matrix)
        product_bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    return [
        matrix.astype(float if product_bound < 1 << 53 else object)
        for matrix in matrices
    ]

"""Approximate nearest neighbours by cosine similarity, with cost linear in the number of rows.

Rows are sorted by their nearest pivots, coarse to fine, which places similar vectors close together.
The pivots are seeded random directions, so no sampling or fitting is needed. Each ordering (a *line*)
is split into equal-sized blocks, and each block is searched with one matrix multiplication. Multiple
orderings with different pivots recover neighbours separated by block boundaries. Blocks are assigned
by row number, so clusters of similar or identical vectors cannot cause skew.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.vectors import (
    as_matrix,
    find_top_matches,
    compute_pivot_codes,
)
from tallyhouse.operators.ordering import top_n_per_group, with_row_index
from tallyhouse.schema import DOUBLE, build_schema
from tallyhouse.sources.scratch import checkpoint

_PIVOTS_PER_LEVEL = (4, 16, 64, 256, 256, 256, 256)


def nearest_neighbours(
    df: DataFrame,
    key: Sequence[str],
    vector_col: str,
    count: int,
    lines: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Return `count` neighbours per row (or all, if fewer) with `rank_no`, their key as `match` and exact `similarity`.

    `vector_col` must hold unit vectors. Increasing `lines` or `block_rows` improves recall but takes longer.
    """
    if block_rows <= 2 * count:
        raise ValueError("a block must hold more than twice the number of matches")
    points = checkpoint(
        df.select(F.struct(*key).alias("own"), F.col(vector_col).alias("unit"))
    )
    num_points = max(points.count(), 1)
    encoded = points.select(
        "*", F.posexplode(_compute_sort_codes(lines)).alias("line", "code")
    )
    indexed = with_row_index(
        encoded, ["line", "code", F.xxhash64("own"), "own"], "place"
    )
    blocks_per_line = math.ceil(num_points / block_rows)
    blocks = indexed.withColumn(
        "block",
        F.expr(f"CAST(place AS DECIMAL(19)) * {blocks_per_line} div {num_points}"),
    )

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        query_idx, match_idx, similarities = find_top_matches(
            as_matrix(block["unit"].combine_chunks()), count
        )
        keys = block["own"]
        return pa.table(
            {
                "own": keys.take(query_idx),
                "match": keys.take(match_idx),
                "similarity": similarities,
            }
        )

    key_type = points.schema["own"].dataType
    block_matches = blocks.groupBy("block").applyInArrow(
        search_block, build_schema(own=key_type, match=key_type, similarity=DOUBLE)
    )
    candidates = (
        block_matches.repartition("own")
        .groupBy("own", "match")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_matches = top_n_per_group(
        candidates, ["own"], [F.desc("similarity"), "match"], count, "rank_no"
    )
    return top_matches.select("own.*", "rank_no", "match", "similarity")


def _compute_sort_codes(lines: int) -> Column:
    """Return an array with the row's sort code for each of the `lines` orderings."""

    def encode(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        codes = np.column_stack(
            [
                compute_pivot_codes(matrix, _PIVOTS_PER_LEVEL, seed=line)
                for line in range(lines)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, lines, dtype=np.int32), codes.ravel()
        )

    return F.arrow_udf(encode, "array<bigint>")("unit")

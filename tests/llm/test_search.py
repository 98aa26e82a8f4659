import random
import re

import pytest

from tallyhouse.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tallyhouse.llm.search import quantize, top_k
from tallyhouse.session import get_shuffle_partitions
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"
INT64_MAX = 2**63 - 1


def brute_force_search(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            vec_id: max(
                -INT64_MAX, min(INT64_MAX, sum(a * b for a, b in zip(query, vector)))
            )
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        top_hits = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        rows += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, start=1)]
    return rows


@pytest.mark.parametrize(
    "division", [{}, {"shard_rows": 40, "block_rows": 25, "fan_in": 2}]
)
def test_breaks_ties_by_smaller_id_regardless_of_partitioning(spark, division):
    rng = random.Random(0)
    vectors = {
        vec_id: [rng.randint(-1, 1) for _ in range(4)] for vec_id in range(-50, 250)
    }
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    result_df = top_k(vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, **division)
    assert_same_rows(
        result_df,
        brute_force_search(
            {key: vector for key, vector in vectors.items() if key % 7 == 0}, vectors, 5
        ),
    )
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_partition_count_depends_on_session_config_not_block_shard_pairs(spark):
    vectors_df = spark.range(200).selectExpr("id AS vec_id", "array(id, 1) AS vector")
    plan = get_physical_plan(
        top_k(vectors_df, vectors_df, 1, shard_rows=2, block_rows=2)
    )
    partition_counts = {
        int(count)
        for count in re.findall(
            r"hashpartitioning\(block#\d+, shard#\d+, (\d+)\)", plan
        )
    }
    assert partition_counts == {
        2 * max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    }


def test_top_k_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [2**27 + 1, 1],
        2: [2**27 + 1, 0],
        3: [],
        4: [-1],
        5: [0, 1, 9],
        6: [2**62, 2**62],
        7: [-(2**62)],
    }
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (8, None),
        (9, [1, None]),
        (None, [1, 1]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "block", "shard", "score"
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, 10),
        brute_force_search(valid_vectors, valid_vectors, 10),
    )
    assert (
        top_k(vectors_df, vectors_df.limit(0), 3).collect()
        == top_k(vectors_df.limit(0), vectors_df, 3).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [
        [0.5, -0.001],
        [],
        [3e38],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    embeddings_df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    vectors = [
        vector for (vector,) in embeddings_df.select(quantize("embedding")).collect()
    ]
    assert vectors == [[128, -1], [], [9 * 10**18], None, None, None, None]


def test_nearest_embeddings_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        nearest_embeddings(spark, medium_dir), NEAREST_EMBEDDINGS_SQL, medium_dir
    )

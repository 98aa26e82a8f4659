from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tallyhouse.llm.packing import (
    SequenceLayout,
    best_fit_decreasing,
    pack,
    write_packed,
)
from tallyhouse.llm.queries import SEQUENCE_LENGTH, packed_sequences
from tallyhouse.sources.tables import read_table
from tests.llm.corpus import with_conflicting_columns

LAYOUT = SequenceLayout(8, pad_id=99, item_type="<u2")


def make_encoded_docs(spark, rows: list[tuple]) -> DataFrame:
    encoded_rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return spark.createDataFrame(
        encoded_rows, "doc_id long, token_ids binary"
    ).coalesce(1)


def extract_segments(sequences_df: DataFrame, layout: SequenceLayout) -> list[tuple]:
    """Check each sequence's position IDs and padding, and return all segments as (doc_id, offset, ids)."""
    table, segments = sequences_df.toArrow(), []
    matrices = (
        layout.matrix(table[name].combine_chunks()).tolist()
        for name in ("input_ids", "position_ids")
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        bounds, padding = (
            list(pairwise(row["cu_seqlens"])),
            layout.length - row["n_tokens"],
        )
        assert (
            positions
            == [position for start, stop in bounds for position in range(stop - start)]
            + [0] * padding
        )
        assert ids[row["n_tokens"] :] == [layout.pad_id] * padding
        segments += zip(
            row["doc_ids"],
            row["doc_offsets"],
            (ids[start:stop] for start, stop in bounds),
            strict=True,
        )
    return segments


def reconstruct_documents(segments: list[tuple]) -> dict:
    docs = defaultdict(list)
    for doc_id, offset, ids in sorted(segments):
        assert offset == len(docs[doc_id])
        docs[doc_id] += ids
    return docs


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=None
        )
        loads.append(
            size
            + (0 if best_fit_load is None else loads.pop(loads.index(best_fit_load)))
        )
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


def test_splits_only_documents_exceeding_sequence_length(spark, folder):
    docs = {1: [1] * 5, 2: list(range(10)), 3: [3] * 3, 4: [4] * 5}
    sequences_df = write_packed(
        pack(make_encoded_docs(spark, list(docs.items())), LAYOUT), f"{folder}/packed"
    )
    layouts = [
        (row.doc_ids, row.doc_offsets, row.cu_seqlens) for row in sequences_df.collect()
    ]
    assert layouts == [
        ([2], [0], [0, 8]),
        ([1, 2], [0, 8], [0, 5, 7]),
        ([4, 3], [0, 0], [0, 5, 8]),
    ]
    assert reconstruct_documents(extract_segments(sequences_df, LAYOUT)) == docs


def test_preserves_all_tokens_with_edge_case_rows_and_small_pools(spark):
    rows = [
        (None, [1, 2]),
        (5, None),
        (6, []),
        (7, [7]),
        (7, [7]),
        (8, list(range(5000))),
    ]
    sequences_df = pack(
        with_conflicting_columns(
            make_encoded_docs(spark, rows), "input_ids", "n_tokens"
        ),
        LAYOUT,
        pool_tokens=100,
    )
    segments = extract_segments(sequences_df, LAYOUT)
    assert [segment for segment in segments if segment[0] != 8] == [
        (None, 0, [1, 2]),
        (7, 0, [7]),
        (7, 0, [7]),
    ]
    assert reconstruct_documents(
        [segment for segment in segments if segment[0] == 8]
    ) == {8: list(range(5000))}
    assert pack(make_encoded_docs(spark, []), LAYOUT).collect() == []


def test_rejects_values_that_overflow_item_type(spark):
    with pytest.raises(ValueError):
        SequenceLayout(70_000, pad_id=0, item_type="<u2")
    with pytest.raises(Exception, match="does not fit"):
        pack(make_encoded_docs(spark, [(1, [70_000])]), LAYOUT).collect()


def test_packed_sequences_contain_all_tokens_with_little_padding(
    spark, medium_dir, vocabulary, expected_ids
):
    sequences_df = packed_sequences(spark, medium_dir)
    non_empty_df = read_table(spark, medium_dir, "documents").filter("text != ''")
    docs = {doc.doc_id: expected_ids(doc.text) for doc in non_empty_df.collect()}
    assert (
        reconstruct_documents(
            extract_segments(
                sequences_df, SequenceLayout(SEQUENCE_LENGTH, vocabulary.size, "<u2")
            )
        )
        == docs
    )
    assert sum(map(len, docs.values())) > 0.99 * SEQUENCE_LENGTH * sequences_df.count()

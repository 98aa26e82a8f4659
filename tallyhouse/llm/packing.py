"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split, into full segments plus a remainder, so no tokens are
dropped and no document is split unnecessarily. Each task packs one bounded pool of segments at a
time, longest first, placing each in the open sequence with the least remaining capacity that fits it.
Pools of a thousand sequences need almost no padding, so the tokens never go through a shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import build_binary_array, unpack_binary_array
from tallyhouse.llm.bpe import ID_TYPE, Vocabulary, well_formed_text

_Tokenizer = Callable[[Iterable[pa.Array]], Iterator[pa.Array]]

_POOL_TOKENS = 1 << 21
_SEQUENCE_SCHEMA = pa.schema(
    {
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "n_tokens": pa.int32(),
    }
)


@dataclass(frozen=True)
class SequenceLayout:
    """Storage layout of a sequence: `length` elements of NumPy dtype `item_type`, padded with `pad_id`."""

    length: int
    pad_id: int
    item_type: str = "<u4"

    def __post_init__(self):
        if (
            self.length < 1
            or max(self.length - 1, self.pad_id) > np.iinfo(self.item_type).max
        ):
            raise ValueError(f"{self} cannot hold its own positions and padding")

    def matrix(self, column: pa.Array) -> np.ndarray:
        """View `input_ids` or `position_ids` of an Arrow batch as a matrix with one row per sequence."""
        return (
            unpack_binary_array(column)[1].view(self.item_type).reshape(-1, self.length)
        )


def pack(
    encoded_docs: DataFrame, layout: SequenceLayout, pool_tokens: int = _POOL_TOKENS
) -> DataFrame:
    """Pack encoded documents (`doc_id`, `token_ids`) and return one row per sequence.

    - `input_ids`, `position_ids`: one row of each matrix. Positions restart at 0 for each segment and
      are 0 for padding.
    - `cu_seqlens`: cumulative segment lengths from 0 to `n_tokens`, as expected by attention kernels.
    - `doc_ids`, `doc_offsets`: each segment's document id and token offset within that document.

    Documents with null or empty `token_ids` are skipped. Duplicate rows and null `doc_id`s are packed
    normally, and segments of equal length keep their input order. Other columns are ignored.
    """
    return _pack(encoded_docs, F.col("token_ids"), iter, layout, pool_tokens)


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    layout: SequenceLayout,
    pool_tokens: int = _POOL_TOKENS,
) -> DataFrame:
    """Tokenize and pack documents, like `bpe.encode` then `pack`, but with one Python worker per task instead of two."""
    return _pack(
        docs, well_formed_text(), vocabulary.encode_batches, layout, pool_tokens
    )


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences to a new Parquet directory, with row groups sized for a data loader, and read them back."""
    options = {"parquet.block.size": 16 << 20, "parquet.enable.dictionary": False}
    sequences.write.options(**options).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin as indices into `sizes`. Sizes must be between 1 and `capacity`."""
    bins, open_bins = [], _BinCapacityTree(capacity)
    for item_index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bin_index, free_space = open_bins.take(sizes[item_index]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item_index)
        if free_space > sizes[item_index]:
            open_bins.put(bin_index, free_space - sizes[item_index])
    return bins


class _BinCapacityTree:
    """Segment tree of open bins, indexed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, bin_index: int, free_space: int) -> None:
        self._bins[free_space].append(bin_index)
        self._refresh(free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `size` and return its index and free space, or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._leaves
        bin_index = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_index, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


class _Segment(NamedTuple):
    doc_id: int | None
    offset: int
    ids: np.ndarray


def _pack(
    docs: DataFrame,
    content: Column,
    tokenizer: _Tokenizer,
    layout: SequenceLayout,
    pool_tokens: int,
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _iter_pools(
            _iter_segments(batches, tokenizer, layout.length), pool_tokens
        ):
            bins = best_fit_decreasing(
                [len(segment.ids) for segment in pool], layout.length
            )
            yield _to_record_batch(
                [[pool[i] for i in indices] for indices in bins], layout
            )

    input_df = docs.select(F.col("doc_id").cast("long"), content.alias("content"))
    return input_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def _iter_segments(
    batches: Iterable[pa.RecordBatch], tokenizer: _Tokenizer, max_length: int
) -> Iterator[_Segment]:
    for batch in batches:
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(),
            chain.from_iterable(tokenizer([batch["content"]])),
        ):
            ids = np.frombuffer(token_ids.as_py() or b"", ID_TYPE)
            for offset in range(0, len(ids), max_length):
                yield _Segment(doc_id, offset, ids[offset : offset + max_length])


def _iter_pools(
    segments: Iterable[_Segment], pool_tokens: int
) -> Iterator[list[_Segment]]:
    pool, token_count = [], 0
    for segment in segments:
        pool.append(segment)
        token_count += len(segment.ids)
        if token_count >= pool_tokens:
            yield pool
            pool, token_count = [], 0
    if pool:
        yield pool


def _to_record_batch(
    sequences: list[list[_Segment]], layout: SequenceLayout
) -> pa.RecordBatch:
    input_ids = np.full((len(sequences), layout.length), layout.pad_id, ID_TYPE)
    position_ids = np.zeros(input_ids.shape, layout.item_type)
    position_range = np.arange(layout.length)
    cu_seqlens = [
        list(accumulate((len(segment.ids) for segment in segments), initial=0))
        for segments in sequences
    ]
    for row, segments in enumerate(sequences):
        for segment, start, stop in zip(segments, cu_seqlens[row], cu_seqlens[row][1:]):
            input_ids[row, start:stop] = segment.ids
            position_ids[row, start:stop] = position_range[: stop - start]
    if input_ids.max() > np.iinfo(layout.item_type).max:
        raise ValueError(f"token id {input_ids.max()} does not fit {layout.item_type}")
    row_offsets = np.arange(len(sequences) + 1) * layout.length
    columns = [
        build_binary_array(row_offsets, input_ids.astype(layout.item_type).ravel()),
        build_binary_array(row_offsets, position_ids.ravel()),
        cu_seqlens,
        [[segment.doc_id for segment in segments] for segments in sequences],
        [[segment.offset for segment in segments] for segments in sequences],
        [boundaries[-1] for boundaries in cu_seqlens],
    ]
    return pa.record_batch(columns, schema=_SEQUENCE_SCHEMA)

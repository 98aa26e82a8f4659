"""Byte-level BPE encoding and decoding with a given vocabulary of ranked byte strings.

Each text is pre-tokenized into pieces (see `pieces`). The distinct pieces of a batch are bucketed by length
and stored as padded matrices of byte ids. Each pass merges the leftmost lowest-ranked pair in every row and
removes rows that have no merges left. No step requires a shuffle.

Token ids are stored as one binary value per text: little-endian unsigned 32-bit integers.
"""

import heapq
import os
from array import array
from base64 import b64decode
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.llm.batches import (
    build_binary_array,
    unpack_binary_array,
    chunk_by_bytes,
)
from tallyhouse.llm.frames import text_or_empty, with_struct_fields
from tallyhouse.llm.pieces import pretokenize

ID_TYPE = np.dtype("<u4")
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Sentinel for padding in id arrays, and for out-of-vocabulary pairs in rank arrays.
_NO_RANK = np.iinfo(np.int32).max
_MAX_MATRIX_WIDTH = 256
_MAX_CHUNK_BYTES = 2 << 20


class Vocabulary:
    """A vocabulary of ranked byte strings. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairRankTable(ranks)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Defaults to the multilingual file in TOKENIZER_DIR."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a binary array of valid UTF-8 texts as token ids. Each distinct piece is encoded only once."""
        pieces = pretokenize(texts)
        distinct = pieces.values.dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return build_binary_array(
            ids.offsets.take(pieces.offsets).to_numpy(),
            ids.values.to_numpy().astype(ID_TYPE),
        )

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Apply `encode` to batches of any size, in chunks of bounded size."""
        return map(self.encode, chunk_by_bytes(batches, _MAX_CHUNK_BYTES))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each value's token ids to bytes, or to null if any id is out of vocabulary."""
        offsets, data = unpack_binary_array(encoded)
        ids = data.view(ID_TYPE)
        tokens = self._tokens.take(pa.array(ids, mask=ids >= self.size))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets // ID_TYPE.itemsize, tokens), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece into a buffer, starting at the piece's byte offset, then drop the unused slots."""
        offsets, data = unpack_binary_array(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        byte_ids = self._byte_ids[data]
        merged = np.full(len(data), _NO_RANK, np.int32)

        whole_piece_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        )
        merged[starts] = whole_piece_ids
        widths = np.where(
            whole_piece_ids == _NO_RANK, 1 << np.ceil(np.log2(lengths)).astype(int), 0
        )
        for width in np.unique(widths[(widths > 0) & (widths <= _MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            columns = np.arange(width)
            positions = starts[bucket, None] + columns
            matrix = np.where(
                columns < lengths[bucket, None],
                byte_ids.take(positions, mode="clip"),
                _NO_RANK,
            )
            for rows, ids in _merge_rows(matrix, self._pairs):
                merged[positions[rows, : ids.shape[1]][ids != _NO_RANK]] = ids[
                    ids != _NO_RANK
                ]
        for piece_idx in np.flatnonzero(widths > _MAX_MATRIX_WIDTH):
            ids = _merge_long_piece(
                byte_ids[offsets[piece_idx] : offsets[piece_idx + 1]], self._pairs
            )
            merged[starts[piece_idx] : starts[piece_idx] + len(ids)] = ids

        filled = np.flatnonzero(merged != _NO_RANK)
        return pa.ListArray.from_arrays(
            np.searchsorted(filled, offsets).astype(np.int32), merged[filled]
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full `text`, without special tokens, and add `token_ids` and `n_tokens`.

    Null or empty text produces no ids, and malformed UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so duplicates are preserved. Other columns pass through unless an output column overwrites them.
    """

    @F.arrow_udf("binary")
    def encode_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return vocabulary.encode_batches(texts)

    return _with_token_count(
        docs.withColumn("token_ids", evaluate_once(encode_udf(well_formed_text())))
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null input is treated as empty; an unknown id gives null."""

    @F.arrow_udf("binary")
    def decode_udf(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, chunk_by_bytes(ids, _MAX_CHUNK_BYTES))

    return encoded_df.withColumn(
        "decoded", decode_udf(F.coalesce("token_ids", F.lit(b"")))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    @F.arrow_udf("token_ids binary, decoded binary")
    def round_trip_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in vocabulary.encode_batches(texts):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
            )

    return _with_token_count(
        with_struct_fields(docs, round_trip_udf(well_formed_text()))
    )


def well_formed_text() -> Column:
    """Return `text` as bytes for `Vocabulary.encode`. Null becomes empty and malformed UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (F.octet_length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


class _PairRankTable:
    """A linear-probing hash table that maps a pair of adjacent token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        for (key, rank), slot in zip(
            merges.items(), self._slots(np.fromiter(merges, np.int64)).tolist()
        ):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. The result has the same shape as the inputs."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


def _merge_rows(
    ids: np.ndarray, pair_table: _PairRankTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges to a padded matrix, yielding row indices and padded ids as rows finish.

    A padding column on each side ensures that every pair has two neighbours.
    """
    row_ids, ids = np.arange(len(ids)), np.pad(
        ids, ((0, 0), (1, 1)), constant_values=_NO_RANK
    )
    ranks = pair_table.ranks(ids[:, :-1], ids[:, 1:])
    while True:
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ranks)), merge_pos]
        active = min_ranks != _NO_RANK
        yield row_ids[~active], ids[~active, 1:-1]
        if not active.any():
            return
        row_ids, ids, ranks, merge_pos, min_ranks = (
            arr[active] for arr in (row_ids, ids, ranks, merge_pos, min_ranks)
        )
        rows = np.arange(len(ids))
        before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
        ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        ids[rows, merge_pos] = min_ranks
        ranks[rows, merge_pos - 1] = pair_table.ranks(
            ids[rows, merge_pos - 1], min_ranks
        )
        ranks[rows, merge_pos] = pair_table.ranks(min_ranks, ids[rows, merge_pos + 1])


def _merge_long_piece(byte_ids: np.ndarray, pair_table: _PairRankTable) -> list[int]:
    """Apply merges in the same order as `_merge_rows`, using a heap to avoid quadratic time on long pieces."""
    ids = array("i", [_NO_RANK, *byte_ids.tolist(), _NO_RANK])
    prev_pos = array("i", range(-1, len(ids)))
    next_pos = array("i", range(1, len(ids) + 1))
    heap, rank_cache = [], {}

    def get_pair_rank(pos: int) -> int:
        pair = ids[pos], ids[next_pos[pos]]
        if pair not in rank_cache:
            rank_cache[pair] = pair_table.ranks(
                np.array(pair[:1]), np.array(pair[1:])
            ).item()
        return rank_cache[pair]

    def push_candidate(pos: int) -> None:
        if (rank := get_pair_rank(pos)) != _NO_RANK:
            heapq.heappush(heap, rank * len(ids) + pos)

    for pos in range(1, len(byte_ids)):
        push_candidate(pos)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), len(ids))
        if rank == get_pair_rank(pos):
            ids[pos], ids[next_pos[pos]] = rank, _NO_RANK
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return [token for token in ids if token != _NO_RANK]

"""Find repeated substrings within one task by merging the Burrows-Wheeler transforms (BWTs) of small shards.

Suffixes are sorted only within each shard. The BWTs are then interleaved, comparing one more symbol per
pass (Holt and McMillan, 2014). The pass at which two adjacent suffixes first differ gives the length of their
longest common prefix, or LCP (Egidi and Manzini, 2017). Those that never differ form a repeated interval.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tallyhouse.llm.batches import find_run_starts

# Each byte is encoded as its value plus one. Terminators sort first, with ties broken by string index.
END_SYMBOL = 0


def find_repeated_spans(
    strings: Sequence[bytes],
    counts: Sequence[int],
    length: int,
    shard_symbols: int = 1 << 15,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and stop of each run of `length`-byte windows that occur more than once.

    `counts` gives the number of occurrences of each input string.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    stops = np.cumsum(sizes)
    starts = stops - sizes
    symbols = concat_with_terminators(strings)
    shard_bounds = pairwise(
        [*starts[find_run_starts(starts // shard_symbols)], len(symbols)]
    )
    suffix_arrays = [
        low + build_suffix_array(symbols[low:high]) for low, high in shard_bounds
    ]

    # Every string is preceded by a terminator; the first string wraps around to the last one.
    interleave, lcp = merge(
        [symbols[positions - 1] for positions in suffix_arrays], length
    )
    positions = np.concatenate(suffix_arrays)[interleave]
    interval_starts = np.flatnonzero(lcp < length)
    occurrences = np.add.reduceat(np.repeat(counts, sizes)[positions], interval_starts)

    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[positions] = np.repeat(
        occurrences > 1, np.diff(interval_starts, append=len(positions))
    )
    is_repeated &= np.arange(len(symbols)) + length < np.repeat(stops, sizes)
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    string_idx = np.searchsorted(stops, run_starts, side="right")
    return (
        string_idx,
        run_starts - starts[string_idx],
        run_stops - 1 + length - starts[string_idx],
    )


def concat_with_terminators(strings: Sequence[bytes]) -> np.ndarray:
    """Concatenate the strings into one symbol array, with a terminator after each."""
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint16(1)
    symbols[np.cumsum([len(string) + 1 for string in strings]) - 1] = END_SYMBOL
    return symbols


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard. Each pass sorts by as many of the previous ranks as fit a 64-bit key."""
    count = len(symbols)
    terminator_counts = np.cumsum(symbols == END_SYMBOL)
    ranks = np.where(
        symbols == END_SYMBOL, terminator_counts - 1, terminator_counts[-1] + symbols
    ).astype(np.uint64)
    bits = (count + 257).bit_length()
    ranks_per_key = 64 // bits - 1
    prefix_length = 1
    positions = np.arange(count, dtype=np.uint64)
    if ranks_per_key < 2:
        raise ValueError(f"a shard of {count} symbols is too large")
    while True:
        keys = np.zeros(count, np.uint64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks
            keys <<= np.uint64(bits)
        keys = np.sort(keys | positions)
        order = (keys & np.uint64((1 << bits) - 1)).view(np.int64)
        prefixes = keys >> np.uint64(bits)
        differs = prefixes[1:] != prefixes[:-1]
        if differs.all():
            return order
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(differs)
        prefix_length *= ranks_per_key


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by the first `depth` symbols of their suffixes.

    Returns the row indices into the concatenated BWTs in merged order, and each row's LCP length with the
    previous row, capped at `depth`. Only the BWTs are read.

    Rows with equal prefixes so far form a block of the interleave, whose id is its last position. When a
    block splits, the last sub-block keeps the id and the other rows are marked as moved. Only moved rows can
    cause further splits, in the blocks of the suffixes that are one symbol longer. The cost of a pass
    therefore scales with the number of rows moved in the previous pass.
    """
    preceding_symbols = np.concatenate(bwts)
    offsets = np.cumsum([0, *map(len, bwts)])
    inverse_lf = np.concatenate(
        [offset + np.argsort(bwt, kind="stable") for offset, bwt in zip(offsets, bwts)]
    )
    row_ids = np.arange(len(preceding_symbols))
    lf_mapping = np.empty_like(inverse_lf)
    first_symbols = preceding_symbols[inverse_lf]
    lf_mapping[inverse_lf] = row_ids

    moved = np.argsort(first_symbols, kind="stable")
    run_starts = find_run_starts(
        first_symbols[moved],
        np.minimum(row_ids, np.count_nonzero(first_symbols == END_SYMBOL)),
    )
    sizes = np.diff(run_starts, append=len(moved))
    block_ids = np.empty_like(moved)
    block_starts = np.zeros_like(moved)
    lcp = np.full(len(moved), depth)
    block_ids[moved] = np.repeat(run_starts + sizes - 1, sizes)
    block_starts[run_starts + sizes - 1], lcp[run_starts] = run_starts, 0

    for prefix_length in range(1, depth):
        symbols = preceding_symbols[moved]
        moved = moved[
            np.argsort(symbols, kind="stable")[
                np.count_nonzero(symbols == END_SYMBOL) :
            ]
        ]
        if not len(moved):
            break
        rows = lf_mapping[moved]
        target_blocks = block_ids[rows]
        run_starts = find_run_starts(target_blocks, block_ids[moved])
        sizes = np.diff(run_starts, append=len(rows))
        old_ids = target_blocks[run_starts]
        # Place sub-blocks at the start of their block, before the rows whose shorter suffixes did not move.
        first_runs = find_run_starts(old_ids)
        starts = (
            block_starts[old_ids]
            + run_starts
            - np.repeat(
                run_starts[first_runs], np.diff(first_runs, append=len(run_starts))
            )
        )
        is_new = starts + sizes - 1 != old_ids
        moved = rows[np.repeat(is_new, sizes)]
        starts = starts[is_new]
        sizes = sizes[is_new]
        new_ids = starts + sizes - 1
        block_ids[moved], block_starts[new_ids], lcp[new_ids + 1] = (
            np.repeat(new_ids, sizes),
            starts,
            prefix_length,
        )
        np.maximum.at(block_starts, old_ids[is_new], new_ids + 1)
    return np.argsort(block_ids, kind="stable"), lcp

"""Pre-tokenize texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of `SPLIT_PATTERN`. Whether a match starts at a character depends only on the
neighbouring character classes, so a whole batch is split with a few vectorized operations instead of a regex search per match.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import build_binary_array, unpack_binary_array

# The split pattern used to train the public byte-level vocabularies, and its English contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Unicode's White_Space property.
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split each value of a binary array into pieces. Values must be valid UTF-8."""
    offsets, data = unpack_binary_array(texts)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    piece_offsets = char_offsets[_mark_piece_starts(code_points, is_text_start)]
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_offsets, offsets).astype(np.int32),
        build_binary_array(piece_offsets, data),
    )


def _mark_piece_starts(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a piece. Like `is_text_start`, it has a trailing end sentinel."""
    char_classes = _classify_code_points(code_points)
    is_piece_start = is_text_start.copy()
    is_space = char_classes == _SPACE
    # Consecutive characters of the same class form a piece, including one optional leading space.
    is_piece_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # The last character of a whitespace run starts a new piece, unless it ends the text.
    is_piece_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_piece_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point. Only code points present in the input are looked up."""
    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup_table[code_points] = True
    unique_code_points = np.flatnonzero(lookup_table)
    chars = pa.array(map(chr, unique_code_points), pa.string())
    class_masks = [
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
        pc.match_substring_regex(chars, _WHITE_SPACE),
    ]
    lookup_table[unique_code_points] = np.select(
        [np.array(mask, bool) for mask in class_masks],
        [_LETTER, _NUMBER, _SPACE],
        _OTHER,
    )
    return lookup_table[code_points]

import unicodedata
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bpe import ID_TYPE, Vocabulary, decode, encode, round_trip
from tallyhouse.llm.queries import token_round_trip
from tallyhouse.sources.tables import read_table
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"  \n\t''srelvdé漢🙂½\u00a0\x1c\x85",
    "the",
    "'s",
    "'ll",
    "'re",
    "'T",
    "42",
    "!?",
    "aa",
]


def unpack_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, ID_TYPE).tolist()


def encode_all(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    return [
        unpack_token_ids(ids)
        for ids in vocabulary.encode(pa.array(texts, pa.binary())).to_pylist()
    ]


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    assert encode_all(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_unicode_pretokenization_matches_tiktoken(vocabulary, expected_ids):
    characters = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn", "Co")
    ]
    text = "".join(
        f"a{character}'s 1{character}  {character}." for character in characters
    )
    assert encode_all(vocabulary, [text]) == [expected_ids(text)]


@pytest.mark.parametrize("length", [2, 255, 256, 257, 20_000])
def test_pieces_of_any_length_merge_leftmost_first(vocabulary, expected_ids, length):
    letters = "".join(filter(str.isalpha, generate_text(1, length)))[:length]
    texts = ["a" * length, " " * length + "x", "=" * length, letters]
    assert encode_all(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_piece_in_vocabulary_is_encoded_without_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    assert encode_all(Vocabulary(ranks), ["aaa", "xyz", "xyzz"]) == [
        [256, 97],
        [257],
        list(b"xyzz"),
    ]
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "twice",
        "twice",
        generate_text(2, 200_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, doc_id=[None] * len(texts)),
        "token_ids",
        "n_tokens",
        "decoded",
        "col",
    )
    result_df = decode(encode(docs_df, vocabulary), vocabulary)
    rows = result_df.collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        assert unpack_token_ids(row.token_ids) == expected_ids(row.text)
        assert (row.n_tokens, row.decoded.decode(), row.col) == (
            len(row.token_ids) // 4,
            row.text or "",
            "mine",
        )
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        decode(encode(make_documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_unknown_ids_decode_to_null_and_invalid_utf8_to_replacement_character(
    spark, vocabulary
):
    assert vocabulary.decode(
        pa.array([np.array([0, vocabulary.size], ID_TYPE).tobytes()])
    ).to_pylist() == [None]
    # Synthetic input with an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    assert (
        round_trip(malformed_df, vocabulary).select("decoded").first()[0]
        == "a\ufffd b".encode()
    )


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, small_dir, expected_ids
):
    expected = []
    for doc in read_table(spark, small_dir, "documents").collect():
        ids = np.array(expected_ids(doc.text), "<u4")
        expected.append(
            (
                doc.doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256((doc.text or "").encode()).hexdigest(),
            )
        )
    assert_same_rows(token_round_trip(spark, small_dir), expected)

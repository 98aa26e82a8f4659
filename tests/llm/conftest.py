"""Fixtures for the multilingual vocabulary and the tiktoken reference encoder."""

import os
from base64 import b64decode
from pathlib import Path

import pytest
import tiktoken

from tallyhouse.llm.bpe import MULTILINGUAL_RANKS, Vocabulary
from tallyhouse.llm.pieces import SPLIT_PATTERN


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "yardstick", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")

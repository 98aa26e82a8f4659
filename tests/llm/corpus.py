"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ta ne mo ri sa lu ko pe di va".split(),
    "bb": "sch ung keit tz ber pf ach ein lich ü".split(),
    "cc": "ция ост ени ова при ско тел ний ра до".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "é漢字🙂\u00a0\u2028\x00", "A  b\n\nC"]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long passage."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
    ).strip()


def make_documents(spark: SparkSession, texts: list, **overrides: list) -> DataFrame:
    """Build a multi-partition documents DataFrame. IDs start at 0 unless `doc_id` is provided."""
    defaults = {
        "doc_id": list(range(len(texts))),
        "text": texts,
        "lang": ["aa"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return spark.createDataFrame(
        pa.table(defaults | overrides, DOCUMENTS_SCHEMA)
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with those used by the operator under test."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("mine")))

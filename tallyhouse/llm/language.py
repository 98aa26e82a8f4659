"""Compression-based language identification.

Each language has a raw-content zstandard dictionary of sample text. A document is compressed with each
dictionary and assigned the language with the smallest output. If the margin over the runner-up is too
small, the document is rejected. Classification requires no shuffle.
"""

import string
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.llm.batches import chunk_by_bytes
from tallyhouse.llm.frames import hash_sample, utf8_bytes, with_struct_fields

UNDETERMINED = "und"

_EXCERPT_CHARS = 256
# Beyond a few kilobytes a text mostly compresses against itself, which shrinks the differences between languages.
_COMPRESSION_CHUNK_BYTES = 2048
_MAX_CHUNK_BYTES = 4 << 20
_NON_LETTERS = (string.punctuation + string.digits).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "margin": pa.float64()})


def train_dictionaries(
    labelled_df: DataFrame, excerpts: int = 1000, max_languages: int = 300
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang`, ordered from most to least common language.

    Each dictionary holds at most `excerpts` distinct excerpts of `text`, sampled by hash, so duplicates count
    once and results are deterministic. Rows with no language or no letters are ignored. Raises `ValueError`
    for more than `max_languages` languages, because every task holds all dictionaries in memory.
    """
    offset_range = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.xxhash64("text"), offset_range).cast("int") + 1, _EXCERPT_CHARS
    )
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    candidates = valid_df.select(
        "lang", evaluate_once(excerpt.cast("binary")).alias("excerpt")
    )
    sample = hash_sample(candidates, excerpts, "lang", max_languages)
    excerpts_by_lang = sample.groupBy("lang", "group_rows").agg(
        F.sort_array(F.collect_list(F.struct("place", "excerpt")))
    )
    rows = sorted(
        excerpts_by_lang.collect(), key=lambda row: (-row.group_rows, row.lang)
    )
    text_by_lang = {
        lang: b" ".join(row.excerpt for row in sampled_rows)
        for lang, _, sampled_rows in rows
    }
    return {
        lang: _normalize_text(text.decode(errors="replace"))
        for lang, text in text_by_lang.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each row's full `text` and add `lang_pred`, `margin` and `accepted`.

    The margin, from 0 to 1, is the fraction of bytes the best dictionary saves over the runner-up, or over no
    dictionary if there is only one. Ties go to the earlier dictionary, with a margin of 0. Text that is null or
    has no letters is labelled `und` and rejected, as is all text if `dictionaries` is empty. Rows are classified
    independently, so duplicates are preserved. Other columns pass through unless an output column overwrites them.
    """

    @F.arrow_udf("lang_pred string, margin double")
    def classify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = partial(
            _predict_language,
            {lang: _build_compressor(sample) for lang, sample in dictionaries.items()},
            _build_compressor(b""),
        )
        for chunk in chunk_by_bytes(batches, _MAX_CHUNK_BYTES):
            yield pa.array(
                [predict(text.decode(errors="replace")) for text in chunk.to_pylist()],
                _PREDICTION_TYPE,
            )

    is_confident = (F.col("margin") >= min_margin) & (
        F.col("lang_pred") != UNDETERMINED
    )
    return with_struct_fields(docs, classify_udf(utf8_bytes())).withColumn(
        "accepted", is_confident
    )


def _predict_language(
    compressors: Mapping[str, zstandard.ZstdCompressor],
    plain: zstandard.ZstdCompressor,
    text: str,
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    data = _normalize_text(text)
    chunks = [
        data[start : start + _COMPRESSION_CHUNK_BYTES]
        for start in range(0, len(data), _COMPRESSION_CHUNK_BYTES)
    ]
    sizes = {
        lang: sum(map(len, map(compressor.compress, chunks)))
        for lang, compressor in compressors.items()
    }
    best_lang = min(sizes, key=sizes.get)
    best_size = sizes.pop(best_lang)
    runner_up_size = (
        min(sizes.values()) if sizes else sum(map(len, map(plain.compress, chunks)))
    )
    return best_lang, max(0.0, 1 - best_size / runner_up_size)


def _normalize_text(text: str) -> bytes:
    """Normalize case and whitespace and strip digits and punctuation, which reflect genre more than language."""
    return b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that allows short matches and omits headers that would distort the sizes of short texts."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=19,
        hash_log=18,
        chain_log=18,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

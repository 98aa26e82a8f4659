"""Convert raw documents to token IDs: language identification, deduplication, source mixing and BPE encoding.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so losing an executor only requires recomputing the current stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, language, minhash, mixing, repeats
from tallyhouse.llm.queries import MAX_EPOCHS, compute_standard_targets
from tallyhouse.llm.steps import materialize_to_parquet
from tallyhouse.session import build_session
from tallyhouse.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train language dictionaries on the document labels and set `lang` to the predicted language.

    Documents with an ambiguous language, no text or no letters are dropped. A null label alone does not
    exclude a document, but if all labels are null there is nothing to train on and the result is empty.
    """
    predictions = language.identify_language(
        docs.select(COLUMNS), language.train_dictionaries(docs)
    )
    return (
        predictions.filter("accepted")
        .withColumn("lang", F.col("lang_pred"))
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of 5-word shingles. Documents without words are always kept."""
    return minhash.drop_near_duplicates(
        docs.select(COLUMNS), shingle_words=5, percent=80
    ).select(COLUMNS)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute `n_chars`.

    Documents that lose all their text are dropped. Those with nothing removed are unchanged, even if null or empty.
    """
    deduplicated = repeats.remove_duplicate_substrings(
        docs.select(COLUMNS), length=200, whole_characters=True
    )
    is_unchanged = F.size("removed") == 0
    remaining_text = F.col("kept").cast("string")
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(remaining_text),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length(remaining_text)
        ),
    }
    return (
        deduplicated.filter(is_unchanged | (remaining_text != ""))
        .withColumns(updated_columns)
        .select(COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the standard mix. Documents without words are dropped."""
    sizes = mixing.compute_document_sizes(docs)
    mixed = mixing.build_mixed_documents(
        docs.select(COLUMNS),
        mixing.mix(sizes, compute_standard_targets(sizes), MAX_EPOCHS),
    )
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as token IDs and flag whether the round trip is lossless. Null text counts as empty."""
    decoded = bpe.round_trip(docs.select(COLUMNS), bpe.Vocabulary.load())
    is_lossless = F.expr("decoded = CAST(coalesce(text, '') AS BINARY)").alias(
        "is_lossless"
    )
    return decoded.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", is_lossless
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`. Columns not in `COLUMNS` are ignored."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into token ids."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)

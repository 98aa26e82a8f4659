"""Corpus operators with their production settings, each exposed as `query(spark, data_dir)` over a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, evaluate_once
from tallyhouse.llm import (
    bpe,
    language,
    minhash,
    mixing,
    packing,
    quality,
    repeats,
    search,
    urls,
)
from tallyhouse.llm.frames import utf8_bytes
from tallyhouse.llm.steps import materialize_to_parquet
from tallyhouse.operators.skew import ensure_min_partitions, null_safe_join
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table

SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents, pack them into sequences of 2,048 16-bit ids, and write them to the shared scratch directory."""
    vocabulary = bpe.Vocabulary.load()
    layout = packing.SequenceLayout(
        SEQUENCE_LENGTH, pad_id=vocabulary.size, item_type="<u2"
    )
    sequences = packing.pack_texts(_read_documents(spark, data_dir), vocabulary, layout)
    return packing.write_packed(sequences, new_scratch_path(spark, "packed-sequences"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning checksums for verifying the token ids and the decoded text."""
    decoded_docs = bpe.round_trip(_read_texts(spark, data_dir), bpe.Vocabulary.load())
    checksums = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return decoded_docs.select("doc_id", "n_tokens", *alias_columns(checksums))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes; return each document's removal counts and a checksum of the remaining bytes."""
    deduplicated_docs = repeats.remove_duplicate_substrings(
        _read_documents(spark, data_dir), length=200
    )
    counts = {
        "n_bytes": F.octet_length(utf8_bytes()),
        "n_removed": F.octet_length(utf8_bytes()) - F.octet_length("kept"),
        "n_spans": F.size("removed"),
    }
    count_columns = alias_columns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return deduplicated_docs.select(
        "doc_id", *count_columns, F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules with one of five folds held out, then score every document."""
    is_held_out = _is_in_fold(0, of=5)
    features = quality.with_statistics(_read_texts(spark, data_dir)).select(
        "doc_id", *quality.STATISTICS
    )
    features = materialize_to_parquet(features, "text-statistics")
    rules = quality.fit_quality_rules(
        features, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_docs = quality.score_quality(features, rules, threshold=0.3)
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page based on its URL or its aliases."""
    rules = urls.build_rule_table(spark, allow=ALLOWED_URLS, block=BLOCKED_URLS)
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", evaluate_once(search.quantize("embedding"))
    )
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, along with its source's size and target."""
    sizes = mixing.compute_document_sizes(_read_documents(spark, data_dir))
    targets = compute_standard_targets(sizes)
    sampled_counts = mixing.count_sampled_words(
        sizes, mixing.mix(sizes, targets, MAX_EPOCHS)
    )
    counts_with_targets = null_safe_join(sampled_counts, targets, ["source"])
    return counts_with_targets.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 3-word shingle sets are at least 85% similar, and keep the first of each group."""
    return minhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, percent=85
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train dictionaries with one of four folds held out, then predict every document's language."""
    is_held_out = _is_in_fold(2, of=4)
    dictionaries = language.train_dictionaries(
        _read_documents(spark, data_dir).filter(~is_held_out)
    )
    predictions = language.identify_language(_read_texts(spark, data_dir), dictionaries)
    scored_docs = predictions.withColumns(
        {"held_out": is_held_out, "score": F.col("margin")}
    )
    return scored_docs.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def compute_standard_targets(sizes: DataFrame) -> DataFrame:
    """Compute source targets using cyclic weights 3, 1, 2, a budget of 1.5 times the corpus size, and at most two epochs."""
    return mixing.compute_source_targets(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `text` for workloads expensive enough to justify repartitioning a single file across all cores."""
    return ensure_min_partitions(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Folds are stable as the corpus grows; null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

"""Mix the sources of a corpus to target weights, interleaving them evenly throughout the training stream.

Each source's documents are shuffled once per epoch, concatenated, and split into blocks with a fixed word
count. The training stream is a sequence of *slots*. Slot `i` maps to the `i`-th van der Corput point, which falls
in one source's range of the cumulative weights; the source's `n`-th slot is assigned its `n`-th block. Every
source therefore meets its target exactly, and any range of slots matches the target proportions to within a few blocks.

Shuffling uses seeded hashes, so it is deterministic across reruns and task retries. No source is sorted in a single task.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, evaluate_once
from tallyhouse.llm.frames import (
    WORD_PATTERN,
    text_or_empty,
    unique_column_name,
    with_prefix_sum,
)
from tallyhouse.llm.steps import materialize_to_parquet
from tallyhouse.operators.ordering import with_row_index
from tallyhouse.operators.skew import null_safe_join
from tallyhouse.session import get_shuffle_partitions

_DOCUMENT_KEYS = ["doc_id", "source", "size"]


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size` in words (0 for null text).

    Rows are deduplicated on all three columns. Null is a valid value for both `source` and `doc_id`.
    """
    return materialize_to_parquet(
        docs.select("doc_id", "source", _word_count().alias("size")).distinct(),
        "document-sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    indexed_sources = with_row_index(
        sizes.select("source").distinct(), [F.col("source").asc_nulls_last()], "number"
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return indexed_sources.select(
        "source", weights[F.col("number") % len(weight_cycle)].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, corpus_ratio: float, max_epochs: int
) -> DataFrame:
    """Return each `source` with its `source_size` and `target` word count.

    A budget of `corpus_ratio` times the corpus size is allocated by weight. Each source is capped at
    `max_epochs` times its own size, and the excess is redistributed until no source exceeds its cap. Sources
    without a positive weight get a target of 0. Multiple weights for the same source are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    sources = materialize_to_parquet(
        null_safe_join(source_sizes, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        ),
        "source-sizes",
    )

    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * scale > cap
        remaining_budget = F.sum(
            F.col("source_size") * corpus_ratio - F.when(is_capped, cap).otherwise(0.0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        next_scale, capped_count = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight), F.count_if(is_capped)
        ).first()
        if next_scale is None or capped_count == prev_capped_count:
            return sources.select(
                "source", "source_size", F.least(weight * scale, cap).alias("target")
            )
        scale = max(scale, next_scale)
        prev_capped_count = capped_count


def schedule_blocks(targets: DataFrame, block_size: int, seed: int = 0) -> DataFrame:
    """Return each used `slot` with its `source`, `block` index within that source, and word count (`words`).

    Points use just enough bits to address every block. Slots whose points fall past the last source's
    range (fewer than half) are unused. Only the last block of a source may be partial.
    """
    quotas = targets.select(
        "source", F.round("target").cast("long").alias("quota")
    ).filter("quota > 0")
    quotas = quotas.withColumn(
        "blocks", F.expr(f"(quota + {block_size - 1}) DIV {block_size}")
    )
    num_sources, num_blocks = quotas.agg(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(0))
    ).first()
    source_hash = F.xxhash64("source", F.lit(seed))
    bucket_bits = _get_range_bucket_bits(targets)
    ranges = with_prefix_sum(
        quotas,
        [],
        F.shiftright(source_hash, 64 - bucket_bits),
        [source_hash, "source"],
        F.col("blocks"),
        "low",
    )

    # Match points to sources with a binned range join. Each bin (`cell`) overlaps two sources on average.
    num_bits = (num_blocks - 1).bit_length()
    bin_size = ceil(num_blocks / num_sources) if num_sources else 1
    binned_ranges = ranges.withColumn(
        "cell",
        F.expr(
            f"explode(sequence(low DIV {bin_size}, (low + blocks - 1) DIV {bin_size}))"
        ),
    )
    points = (
        targets.sparkSession.range(1 << num_bits)
        .toDF("slot")
        .withColumn("point", evaluate_once(_reverse_bits("slot", num_bits)))
    )
    slots = points.withColumn("cell", F.expr(f"point DIV {bin_size}")).join(
        materialize_to_parquet(binned_ranges, "source-ranges"), "cell"
    )
    slots = slots.filter("point BETWEEN low AND low + blocks - 1").select(
        "slot", "source", "quota"
    )

    bucket = F.shiftright("slot", max(0, num_bits - bucket_bits))
    ranked_slots = with_prefix_sum(
        slots, ["source"], bucket, ["slot"], F.lit(1), "block"
    )
    word_count = F.least(
        F.lit(block_size), F.col("quota") - F.col("block") * block_size
    )
    return ranked_slots.select("slot", "source", "block", word_count.alias("words"))


def mix(
    sizes: DataFrame,
    targets: DataFrame,
    max_epochs: int,
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Build the training stream, to be read in (`slot`, `position`) order.

    Each row is a span of `length` words at word offset `start` of a document (doc_id, source, size) in an `epoch`.
    Documents with no words are excluded, and each document is sampled at most `max_epochs` times.
    """
    epoch_docs = sizes.filter("size > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    doc_hash = F.xxhash64("doc_id", "epoch", F.lit(seed))
    bucket_bits = _get_range_bucket_bits(sizes)
    bucket = F.col("epoch").cast("long") * (1 << bucket_bits) + F.shiftright(
        doc_hash, 64 - bucket_bits
    )
    doc_offsets = with_prefix_sum(
        epoch_docs,
        ["source"],
        bucket,
        [doc_hash, "doc_id", "size"],
        F.col("size"),
        "offset",
    )

    overlapping_blocks = F.expr(
        f"explode(sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size}))"
    )
    slots = schedule_blocks(targets, block_size, seed)
    spans = null_safe_join(
        doc_offsets.withColumn("block", overlapping_blocks), slots, ["source", "block"]
    )
    block_start = F.col("block") * block_size
    start = F.greatest("offset", block_start)
    stop = F.least(F.expr("offset + size"), block_start + F.col("words"))
    span_columns = {
        "position": start - block_start,
        "start": start - F.col("offset"),
        "length": stop - start,
    }
    return spans.select(
        "slot", *_DOCUMENT_KEYS, "epoch", *alias_columns(span_columns)
    ).filter("length > 0")


def count_sampled_words(sizes: DataFrame, spans: DataFrame) -> DataFrame:
    """Return every document with its sampled word count (`taken`), summed across epochs."""
    zero_counts = sizes.select(*_DOCUMENT_KEYS, F.lit(0).cast("long").alias("length"))
    return (
        zero_counts.union(spans.select(zero_counts.columns))
        .groupBy(_DOCUMENT_KEYS)
        .agg(F.sum("length").alias("taken"))
    )


def build_mixed_documents(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document once per epoch in which it is sampled, preserving all columns of `docs`.

    The copy that completes a source's target is truncated after its last sampled word.
    """
    key_col = unique_column_name(docs, "document")
    length_col = unique_column_name(docs, "length")
    sampled_lengths = (
        spans.groupBy(F.struct(*_DOCUMENT_KEYS).alias(key_col), "epoch")
        .agg(F.sum("length").alias(length_col))
        .drop("epoch")
    )
    truncated_text = F.array_join(
        F.slice(_words_with_leading_whitespace(), 1, F.col(length_col).cast("int")), ""
    )
    text = F.when(F.col(length_col) < F.col(key_col)["size"], truncated_text).otherwise(
        F.col("text")
    )
    return (
        _deduplicate_with_key(docs, key_col)
        .join(sampled_lengths, key_col)
        .withColumn("text", text)
        .drop(key_col, length_col)
    )


def build_mixed_blocks(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the training stream as text: each used `slot` with its `source`, `n_words` and `passages` (doc_id, epoch, text).

    Reading in `slot` order gives the target source proportions throughout the stream. Words keep their leading
    whitespace, so concatenating a document's passages from one epoch reproduces the sampled prefix of its text.
    Input rows are deduplicated, and other columns are ignored.
    """
    span_struct = F.struct("slot", "position", "epoch", "start", "length")
    spans_by_doc = spans.groupBy(F.struct(*_DOCUMENT_KEYS).alias("document")).agg(
        F.collect_list(span_struct).alias("runs")
    )
    texts = _deduplicate_with_key(
        docs.select("doc_id", "source", "text"), "document"
    ).join(spans_by_doc, "document")

    def with_text(span: Column) -> Column:
        words = F.slice(
            "words", span["start"].cast("int") + 1, span["length"].cast("int")
        )
        return span.withField("text", F.array_join(words, ""))

    tokenized_docs = texts.withColumn(
        "words", evaluate_once(_words_with_leading_whitespace())
    )
    passages = tokenized_docs.select(
        "doc_id", "source", F.inline(F.transform("runs", with_text))
    )
    positioned_passages = F.collect_list(
        F.struct("position", F.struct("doc_id", "epoch", "text").alias("passage"))
    )
    aggregations = {
        "n_words": F.sum("length"),
        "passages": F.sort_array(positioned_passages)["passage"],
    }
    return passages.groupBy("slot", "source").agg(*alias_columns(aggregations))


def _deduplicate_with_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Add the composite key (doc_id, source, size) as `key_col` and deduplicate on it."""
    return docs.withColumn(
        key_col,
        evaluate_once(F.struct("doc_id", "source", _word_count().alias("size"))),
    ).dropDuplicates([key_col])


def _words_with_leading_whitespace() -> Column:
    """Split `text` into words, keeping leading whitespace. Each match is anchored to the end of the previous one."""
    return F.regexp_extract_all("text", F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0)


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def _reverse_bits(col_name: str, num_bits: int) -> Column:
    """Reverse the low `num_bits` bits of a column, giving its van der Corput point scaled by `2 ** num_bits`."""
    reversed_bits = (
        F.shiftleft(F.shiftright(col_name, bit) % 2, num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return sum(reversed_bits, start=F.lit(0).cast("long"))


def _get_range_bucket_bits(df: DataFrame) -> int:
    """Return the number of leading bits needed to split a source into more range buckets than shuffle partitions."""
    return get_shuffle_partitions(df.sparkSession).bit_length()

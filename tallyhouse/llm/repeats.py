"""Suffix-array deduplication: remove every passage that has an exact duplicate anywhere in a corpus.

A *window* is a substring of `length` bytes, and its *anchor* (minimizer) is the minimum hash of its byte n-grams.
Identical windows have the same anchor, so the suffixes can be partitioned by anchor without missing a match:

1. Split texts into overlapping *segments*, each covering consecutive windows that share an anchor.
2. Count the anchors. Extract segments only for anchors that occur more than once, and deduplicate
   identical segments, keeping their occurrence count.
3. In each task, merge the Burrows-Wheeler transforms of the segment shards and extract the repeated
   intervals from the result (`bwt`).
4. Handle skew: a passage that appears in many contexts gives one anchor too many segments for a task.
   Process those segments recursively as texts, using longer n-grams, up to the full window length.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import holds
from tallyhouse.llm import bwt
from tallyhouse.llm.batches import (
    unpack_binary_array,
    rolling_hashes,
    find_run_starts,
    iter_rows,
)
from tallyhouse.llm.frames import (
    aggregate_for_skew_join,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from tallyhouse.llm.steps import Materializer, interim_steps, materialize_to_parquet
from tallyhouse.operators.skew import repartition_for_expansion

# Length of the hashed n-grams at each recursion level, as a fraction of the window length.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.8, 1.0)
_WINDOWS_PER_BATCH = 1 << 16
_SEGMENTS_PER_MERGE = 1024
_SEGMENTS_PER_BATCH = 8192
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    max_anchor_segments: int = 512,
) -> DataFrame:
    """Remove from each `text` all bytes covered by a `length`-byte window that also occurs at another position.

    Adds `removed`, the maximal removed spans as (start, stop) UTF-8 byte offsets, and `kept`, the remaining
    bytes. All occurrences are removed, even if they overlap or are in the same text; windows never span two texts.
    With `whole_characters`, spans are expanded to character boundaries.

    All input rows are returned. Null text is treated as empty. Duplicate rows count as separate occurrences, and
    `doc_id` may be non-unique or null. Other columns pass through, unless a new column of the same name overwrites them.
    `max_anchor_segments` only affects how the work is partitioned.
    """
    if length < 1:
        raise ValueError("a window holds at least one byte")
    row_key = _digest(
        F.concat(F.format_string("%s ", "doc_id").cast("binary"), utf8_bytes())
    )
    texts = docs.select(
        row_key.alias("key"),
        utf8_bytes().alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )
    anchor_lengths = [max(1, round(ratio * length)) for ratio in _ANCHOR_LENGTH_RATIOS]
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    with interim_steps(docs.sparkSession, "repeats") as materialize:
        repeated_spans = _find_repeated_runs(
            texts, length, anchor_lengths, max_anchor_segments, materialize
        )
        spans_by_key = materialize_to_parquet(repeated_spans, "repeated-spans").toDF(
            key_col, spans_col
        )

    @F.arrow_udf("kept binary, removed array<struct<start: long, stop: long>>")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            rows = iter_rows([pa.record_batch(list(batch), ["data", "spans"])])
            while chunk := list(islice(rows, 1024)):
                yield pa.array(
                    [
                        _remove_spans(data, spans or [], whole_characters)
                        for data, spans in chunk
                    ],
                    _DEDUP_RESULT_TYPE,
                )

    docs_with_spans = docs.withColumn(key_col, row_key).join(
        spans_by_key, key_col, "left"
    )
    return with_struct_fields(
        docs_with_spans, remove_spans_udf(utf8_bytes(), spans_col)
    ).drop(key_col, spans_col)


def _find_repeated_runs(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    max_anchor_segments: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the maximal `runs` (start, stop) covered by repeated windows, for each text (key, data, copies) that has any."""
    anchor_length, *remaining_lengths = anchor_lengths
    segment_bounds = materialize(_locate_segments(texts, length, anchor_length))
    repeated_anchors = aggregate_for_skew_join(
        segment_bounds, ["anchor"], F.sum("hits").alias("hits")
    ).filter("hits > 1")
    candidates = segment_bounds.join(repeated_anchors, "anchor", "semi").groupBy("key")
    candidates = materialize(
        candidates.agg(F.collect_set(F.array("anchor", "start", "stop")).alias("cuts"))
    )
    occurrences = materialize(
        _extract_segments(texts.join(candidates, "key")).withColumn(
            "segment", _digest(F.col("data"))
        )
    )
    segments = materialize(
        occurrences.groupBy("anchor", "segment", "data").agg(
            F.sum("copies").alias("copies")
        )
    )

    skewed_anchors = materialize(
        segments.groupBy("anchor").count().filter(F.col("count") > max_anchor_segments)
    )
    if remaining_lengths and not skewed_anchors.isEmpty():
        skewed_segments = segments.join(skewed_anchors, "anchor", "semi").select(
            F.col("segment").alias("key"), "data", "copies"
        )
        skewed_runs = materialize(
            _find_repeated_runs(
                materialize(skewed_segments),
                length,
                remaining_lengths,
                max_anchor_segments,
                materialize,
            )
        )
        spans = materialize(
            _find_repeated_segment_spans(
                segments.join(skewed_anchors, "anchor", "anti"), length
            )
        )
        spans = spans.union(skewed_runs.select("key", F.inline("runs")))
    else:
        spans = materialize(_find_repeated_segment_spans(segments, length))
    occurrence_spans = occurrences.join(
        spans.withColumnRenamed("key", "segment"), "segment"
    )
    return _merge_overlapping_spans(
        occurrence_spans.selectExpr(
            "key", "offset + start AS start", "offset + stop AS stop"
        )
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent spans into maximal `runs`.

    With starts and stops sorted independently, a start exceeds the previous stop only at a gap between runs.
    """
    distinct_spans = F.collect_set(F.struct("start", "stop"))
    endpoints = spans.groupBy("key").agg(
        *(
            F.sort_array(distinct_spans[field]).alias(f"{field}s")
            for field in ("start", "stop")
        )
    )
    run_starts = F.filter(
        "starts", lambda start, i: ~holds(start <= F.get("stops", i - 1))
    )
    run_stops = F.filter(
        "stops", lambda stop, i: ~holds(F.get("starts", i + 1) <= stop)
    )
    runs = F.zip_with(
        run_starts,
        run_stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    return endpoints.select("key", runs.alias("runs"))


def _locate_segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return each segment's byte range in its text, its anchor, and its anchor count (`hits`) weighted by `copies`."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = unpack_binary_array(batch["data"])
            chunk_results = [
                _find_anchored_segments(
                    data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + length - 1],
                    offsets - chunk_start,
                    length,
                    anchor_length,
                )
                for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH)
            ]
            if chunk_results:
                text_indices, anchors, starts, stops, hits = map(
                    np.concatenate, zip(*chunk_results)
                )
                columns = [
                    batch["key"].take(text_indices),
                    anchors,
                    starts,
                    stops,
                    hits * batch["copies"].to_numpy()[text_indices],
                ]
                yield pa.record_batch(
                    columns, ["key", "anchor", "start", "stop", "hits"]
                )

    return texts.mapInArrow(
        find_anchors, "key binary, anchor long, start long, stop long, hits long"
    )


def _find_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Find the segments in a chunk of concatenated texts, where `offsets` gives the start of each text."""
    hashes = rolling_hashes(data, anchor_length)
    anchor_positions = _sliding_argmin(hashes, length - anchor_length + 1)
    boundaries = np.concatenate([offsets, offsets - length + 1])
    run_starts = np.union1d(
        find_run_starts(anchor_positions),
        boundaries[(boundaries >= 0) & (boundaries < len(anchor_positions))],
    )
    window_counts = np.diff(run_starts, append=len(anchor_positions))
    text_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    in_bounds = run_starts + length <= offsets[text_indices + 1]
    run_starts = run_starts[in_bounds]
    window_counts = window_counts[in_bounds]
    text_indices = text_indices[in_bounds]
    anchors = hashes[anchor_positions[run_starts]].view(np.int64)
    starts = run_starts - offsets[text_indices]

    # In periodic text, the same anchor recurs every few bytes. Merge these runs into segments of bounded size.
    group_starts = find_run_starts(text_indices, anchors, starts // length)
    hits = np.diff(group_starts, append=len(run_starts))
    stops = (starts + window_counts - 1 + length)[group_starts + hits - 1]
    return (
        text_indices[group_starts],
        anchors[group_starts],
        starts[group_starts],
        stops,
        hits,
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing only the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        keys = np.minimum(keys[:-step], keys[step:])
        current_size += step
    return (keys & index_mask).view(np.int64)


def _extract_segments(texts: DataFrame) -> DataFrame:
    """Extract the bytes of each segment listed in a text's `cuts` column."""
    column_names = ["key", "offset", "anchor", "data", "copies"]

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            (key, start, anchor, data[start:stop], copies)
            for key, data, copies, segment_bounds in iter_rows(batches)
            for anchor, start, stop in sorted(segment_bounds, key=itemgetter(1))
        )
        while chunk := list(islice(segments, _SEGMENTS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], column_names
            )

    schema = "key binary, offset long, anchor long, data binary, copies long"
    return texts.select("key", "data", "copies", "cuts").mapInArrow(slice_texts, schema)


def _find_repeated_segment_spans(segments: DataFrame, length: int) -> DataFrame:
    """Find the repeated spans (key, start, stop) in deduplicated segments, keyed by segment digest."""

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_anchor(iter_rows(batches)):
            _, digests, strings, copies = zip(*rows)
            string_indices, starts, stops = bwt.find_repeated_spans(
                strings, copies, length
            )
            yield pa.record_batch(
                [pa.array(digests).take(string_indices), starts, stops],
                ["key", "start", "stop"],
            )

    partitioned_segments = repartition_for_expansion(
        segments.select("anchor", "segment", "data", "copies"), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned_segments.mapInArrow(
        find_partition_spans, "key binary, start long, stop long"
    )


def _batch_by_anchor(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch rows without splitting an anchor across batches. The input must be sorted by anchor."""
    batch = []
    for _, segments in groupby(rows, itemgetter(0)):
        batch.extend(segments)
        if len(batch) >= _SEGMENTS_PER_MERGE:
            yield batch
            batch = []
    if batch:
        yield batch


def _remove_spans(
    data: bytes, spans: list[dict], whole_characters: bool
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove sorted `spans` from `data`, returning the remaining bytes and the spans actually removed.

    Spans that overlap or touch after expanding to character boundaries are merged.
    """
    merged_spans = []
    for start, stop in map(dict.values, spans):
        while whole_characters and start > 0 and data[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(merged_spans[-1][1], stop)
        else:
            merged_spans.append((start, stop))
    boundaries = [0, *(offset for span in merged_spans for offset in span), len(data)]
    return (
        b"".join(
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ),
        merged_spans,
    )


def _digest(data: Column) -> Column:
    """Return the SHA-256 digest of `data`, truncated to the first 128 bits."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))

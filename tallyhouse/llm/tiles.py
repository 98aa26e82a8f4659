"""Find connected members of candidate groups without materializing all pairs.

Members are compared in *tiles* of bounded size, and each tile emits only a spanning forest. A small
group fits in one tile. A large group is partitioned into blocks, and its most central member, the
*pivot*, is replicated to each. Members connected to the pivot within their block need no further
comparison with each other, so a group of near-duplicates takes linear time. Only the remaining
unmatched members are then compared against every block, so no connection is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_rows
from tallyhouse.llm.steps import Materializer

# Takes a tile's payloads and returns a function that tests which candidate rows match a probe row.
Comparer = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_BLOCK_BYTES = 8 << 20
_LINKS_PER_BATCH = 10_000


def find_spanning_edges(
    members: DataFrame, comparer: Comparer, block_rows: int, materialize: Materializer
) -> DataFrame:
    """Return edges (doc_id, root) with the same connected components as all matching pairs within the groups.

    `members` has a `group`, a `doc_id`, the binary `payload` to compare, and a `centrality` that
    is highest for the member most likely to match the others.
    """
    load = F.greatest(F.octet_length("payload") / _BLOCK_BYTES, F.lit(1 / block_rows))
    members = materialize(
        members.select("group", "doc_id", "payload", "centrality", load.alias("load"))
    )
    groups = members.groupBy("group").agg(
        _block_count().alias("blocks"), F.max_by("doc_id", "centrality").alias("pivot")
    )
    large_groups = materialize(groups.filter("blocks > 1"))

    tile_ids = F.when(_is_pivot(), _all_block_ids("blocks")).otherwise(
        F.array(F.coalesce(_hash_block_id("blocks"), F.lit(0)))
    )
    tiled = members.join(large_groups, "group", "left").withColumn(
        "tile", F.explode(tile_ids)
    )
    local_edges = materialize(
        _build_spanning_forests(
            tiled, comparer, is_probe=F.lit(True), is_target=F.lit(True)
        )
    )
    edges = local_edges.select("doc_id", "root")
    return (
        edges
        if large_groups.isEmpty()
        else edges.union(
            _link_unmatched_members(
                members.join(large_groups, "group"), local_edges, comparer, materialize
            )
        )
    )


def _link_unmatched_members(
    members: DataFrame,
    local_edges: DataFrame,
    comparer: Comparer,
    materialize: Materializer,
) -> DataFrame:
    """Compare members of large groups that are not yet connected to their pivot against all blocks.

    Connected members are relabeled with the pivot's id, so a tile links an unmatched member to them only once.
    """
    roots = local_edges.select(
        "group",
        "doc_id",
        F.col("root").alias("pivot"),
        F.col("root").alias("stands_for"),
    )
    node_id = F.coalesce("stands_for", "doc_id")
    labeled = members.join(roots, ["group", "doc_id", "pivot"], "left").withColumn(
        "block", _hash_block_id("blocks")
    )
    members = materialize(
        labeled.withColumns({"doc_id": node_id, "is_loose": node_id != F.col("pivot")})
    )
    block_counts = materialize(
        members.filter("is_loose")
        .groupBy("group")
        .agg(_block_count().alias("loose_blocks"))
    )

    def tag_tiles(tile_ids: Column, is_probe: bool) -> Column:
        return F.transform(
            tile_ids,
            lambda tile: F.struct(
                tile.alias("tile"), F.lit(is_probe).alias("is_probe")
            ),
        )

    row_offset = _hash_block_id("loose_blocks") * F.col("blocks")
    target_block = F.col("block")
    probe_tiles = tag_tiles(
        F.transform(_all_block_ids("blocks"), lambda block: row_offset + block), True
    )
    target_tiles = tag_tiles(
        F.transform(
            _all_block_ids("loose_blocks"),
            lambda probe_block: probe_block * F.col("blocks") + target_block,
        ),
        False,
    )
    assignments = F.when(
        F.col("is_loose"), F.concat(probe_tiles, target_tiles)
    ).otherwise(target_tiles)
    tiled = members.join(block_counts, "group").select("*", F.inline(assignments))
    cross_block_edges = _build_spanning_forests(
        tiled, comparer, is_probe=F.col("is_probe"), is_target=~F.col("is_probe")
    )
    return materialize(cross_block_edges.select("doc_id", "root"))


def _block_count() -> Column:
    return F.ceil(F.sum("load"))


def _is_pivot() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("pivot"))


def _hash_block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _build_spanning_forests(
    df: DataFrame, comparer: Comparer, is_probe: Column, is_target: Column
) -> DataFrame:
    """Compare each tile's probes with its targets. `root` is the pivot if reachable, else the smallest reachable id."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(iter_rows(batches), itemgetter(0, 1))
        edges = (
            edge
            for _, tile in tiles
            for edge in _build_tile_forest(list(tile), comparer)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["group", "doc_id", "root"]
            )

    role_cols = (
        is_probe.alias("is_probe"),
        is_target.alias("is_target"),
        _is_pivot().alias("is_first"),
    )
    tiles = df.select("group", "tile", "doc_id", "payload", *role_cols).repartition(
        "group", "tile"
    )
    ordered = tiles.sortWithinPartitions(
        "group", "tile", F.desc("is_first"), "doc_id"
    ).drop("is_first")
    return ordered.mapInArrow(compare_tiles, "group long, doc_id long, root long")


def _build_tile_forest(
    tile: list[tuple], comparer: Comparer
) -> list[tuple[int, int, int]]:
    (group, *_), _, ids, payloads, is_probe, is_target = zip(*tile)
    is_match = comparer(payloads)
    roots = np.arange(len(ids))
    is_pending = np.array(is_target)
    for probe in np.flatnonzero(is_probe):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[probe]))
        if len(candidates):
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[roots[probe]] = merge_mask[
                roots[candidates[is_match(probe, candidates)]]
            ] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return [
        (group, doc_id, ids[root])
        for doc_id, root in zip(ids, roots.tolist())
        if doc_id != ids[root]
    ]

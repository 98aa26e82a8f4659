"""Exact single-linkage clustering of geographic points, avoiding all-pairs comparisons in dense areas.

Points are converted to 3D Cartesian coordinates, which have no discontinuity at the poles or the
date line, and bucketed into cubes whose diagonal is the link distance. All points within a cube are
linked, so only pairs of neighbouring cubes need checking. A small sample from each cube is usually
enough. Unresolved pairs are subdivided into smaller boxes until they are resolved.
"""

import math
from functools import reduce
from itertools import count, product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.operators.skew import SkewAwareLookup
from tallyhouse.sources.scratch import checkpoint

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_BITS_PER_AXIS = 21
_POINTS_PER_BOX = 24
# Squared link distance in grid units: slightly above the cube diagonal, to absorb floating-point error.
_MAX_DISTANCE_SQUARED = 3 + 1e-6


def with_cluster_id(points: DataFrame, link_km: float, output_col: str) -> DataFrame:
    """Add a cluster ID shared by all rows connected through great-circle hops of at most `link_km`."""
    chord = 2 * math.sin(link_km / EARTH_RADIUS_KM / 2)
    radius = math.sqrt(_MAX_DISTANCE_SQUARED) / chord
    if radius >= 1 << (_BITS_PER_AXIS - 1):
        raise ValueError(f"a link distance of {link_km} km is too short")
    grid_points = checkpoint(_with_grid_coordinates(points, radius))
    components = connected_components(
        _find_linked_cubes(grid_points.select("node", *_AXES).distinct())
    )
    labelled = SkewAwareLookup(components, ["node"]).join(grid_points, "left")
    return labelled.select(
        *points.columns, F.coalesce("component", "node").alias(output_col)
    )


def _with_grid_coordinates(points: DataFrame, radius: float) -> DataFrame:
    """Add Cartesian coordinates on a sphere of `radius` grid units (cube sides), and the cube ID as `node`."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    node = reduce(
        add, (F.floor(axis) * (1 << _BITS_PER_AXIS * i) for i, axis in enumerate(_AXES))
    )
    return points.withColumns(
        {axis: coord * radius for axis, coord in zip(_AXES, unit_vector)}
    ).withColumn("node", node)


def _find_linked_cubes(points: DataFrame) -> DataFrame:
    """Return the cube pairs (`a`, `b`) that contain linked points. Each level refines only unresolved pairs."""
    links = []
    pairs = _find_neighbouring_pairs(_summarize_boxes(points, level=0))
    for level in count(1):
        evaluated = checkpoint(_evaluate_box_pairs(pairs))
        links.append(evaluated.filter("linked").select("a", "b"))
        unresolved = evaluated.filter("NOT linked")
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, links)
        pairs = unresolved.join(links[-1], ["a", "b"], "anti")
        points = checkpoint(_filter_points_in_boxes(pairs, points, level - 1))
        boxes = _summarize_boxes(points, level)
        for side in ("one", "other"):
            parent = F.transform(
                "box.index", lambda index: F.shiftright(index, 1)
            ).alias(f"{side}_index")
            pairs = pairs.join(
                boxes.select(parent, F.col("box").alias(side)), f"{side}_index"
            )


def _box_index(level: int) -> Column:
    """Return a point's box index after halving the cube side `level` times."""
    return F.array(*(F.floor(F.col(axis) * (1 << level)) for axis in _AXES))


def _filter_points_in_boxes(
    pairs: DataFrame, points: DataFrame, level: int
) -> DataFrame:
    """Keep the points that fall in any box referenced by `pairs`."""
    boxes = pairs.select(
        F.explode(F.array(F.xxhash64("one_index"), F.xxhash64("other_index"))).alias(
            "box"
        )
    )
    indexed = points.withColumn("box", F.xxhash64(_box_index(level)))
    return SkewAwareLookup(boxes.distinct(), ["box"]).join(indexed, "semi").drop("box")


def _summarize_boxes(points: DataFrame, level: int) -> DataFrame:
    """Return the bounds, point count and a sample of points for each non-empty box at `level`."""
    indexed = points.withColumn("index", _box_index(level))
    sampled = top_n_per_group(
        indexed, ["index"], [F.xxhash64(*_AXES)], _POINTS_PER_BOX, "place"
    )
    box_samples = sampled.groupBy("index").agg(
        F.collect_list(F.struct(*_AXES)).alias("points")
    )
    extents = indexed.groupBy("index").agg(
        F.min("node").alias("node"),
        F.count("*").alias("size"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    return extents.join(box_samples, "index").select(F.struct("*").alias("box"))


def _find_neighbouring_pairs(cubes: DataFrame) -> DataFrame:
    """Return candidate pairs covering all cubes at most two steps apart, using 4x4x4 blocks as the join key."""

    def block_key(shifts: tuple[int, ...]) -> Column:
        return F.array(
            *(
                F.shiftright(F.col("box.index")[axis] + shift, 2)
                for axis, shift in enumerate(shifts)
            )
        )

    nearby_blocks = F.explode(F.array(*map(block_key, product((-2, 2), repeat=3))))
    left = cubes.select(nearby_blocks.alias("block"), F.col("box").alias("one"))
    right = cubes.select(
        block_key((0, 0, 0)).alias("block"), F.col("box").alias("other")
    )
    return left.join(right, "block").filter("one.node < other.node")


def _evaluate_box_pairs(pairs: DataFrame) -> DataFrame:
    """Drop box pairs that cannot be linked, and flag whether a link was found for each remaining pair."""
    left, right = F.col("one"), F.col("other")
    gaps = [
        F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0),
        )
        for axis in _AXES
    ]
    is_linked = F.exists(
        left["points"],
        lambda p: F.exists(
            right["points"],
            lambda q: _is_within_distance([p[axis] - q[axis] for axis in _AXES]),
        ),
    )
    return (
        pairs.filter(_is_within_distance(gaps))
        .withColumn("linked", evaluate_once(is_linked))
        .filter(
            F.col("linked")
            | (F.greatest(left["size"], right["size"]) > _POINTS_PER_BOX)
        )
        .select(
            left["node"].alias("a"),
            right["node"].alias("b"),
            left["index"].alias("one_index"),
            right["index"].alias("other_index"),
            "linked",
        )
    )


def _is_within_distance(offsets: list[Column]) -> Column:
    return reduce(add, (offset * offset for offset in offsets)) <= _MAX_DISTANCE_SQUARED

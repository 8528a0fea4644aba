"""Exact proximity linking that avoids all-pairs comparison in dense areas.

Points are bucketed into cubic grid *cells*, sized so that all points in a cell are within the
search radius of each other. Neighbouring cells are linked if any pair of their points is within the
radius. One sample point per cell can confirm a link, and the bounding boxes can rule it out. The
few unresolved pairs are repeatedly subdivided into smaller boxes until either test is conclusive.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.geo import to_cartesian, chord_length
from clickmill.operators.dedup import with_duplicate_stats
from clickmill.sources.scratch import ScratchSpace, materialize

_AXES = ("x", "y", "z")
# Tile width for the neighbour search. A tile contains at most a few hundred cells.
_TILE_SIZE_IN_RADII = 4
# Boxes with at most this many points are split into individual points, larger ones into a grid.
_SMALL_BOX_POINTS = 16
_GRID_STEPS = 3


def proximity_links(points: DataFrame, metres: float) -> DataFrame:
    """Return edges ``a``, ``b`` connecting same-block points within ``metres`` (great-circle).

    ``points`` has a unique ``node``, a ``block``, and ``longitude`` and ``latitude`` in degrees.
    """
    radius = chord_length(metres)
    cell_size = radius / math.sqrt(len(_AXES))
    cell = F.struct(
        "block", *[F.floor(F.col(axis) / cell_size).alias(axis) for axis in _AXES]
    )
    points = points.select(
        "node", "block", *to_cartesian(F.col("longitude"), F.col("latitude"))
    )
    points = points.select("node", *_AXES, cell.alias("cell"), F.lit("").alias("part"))

    hubs = with_duplicate_stats(points, ["cell"], "node", [F.min("node").alias("b")])
    links = hubs.filter("b IS NOT NULL").selectExpr("node AS a", "b")
    candidates = _pair_neighbouring_cells(_build_bounding_boxes(points), radius)
    with ScratchSpace() as scratch:
        in_use = []
        while True:
            candidates = scratch.store(candidates.filter(_boxes_within(radius)))
            confirmed = scratch.store(
                candidates.filter(_samples_within(radius)).select("a", "b")
            )
            links = links.unionByName(confirmed)
            unresolved = candidates.join(confirmed, ["a", "b"], "left_anti")
            if unresolved.isEmpty():
                return materialize(links)
            points = scratch.store(_split_boxes(points, unresolved))
            scratch.free(*in_use)
            in_use = [candidates, points]
            candidates = _expand_box_pairs(unresolved, _build_bounding_boxes(points))


def _build_bounding_boxes(points: DataFrame) -> DataFrame:
    """Build a ``box`` per cell part: bounds, point count, and the lowest node with its position."""
    return (
        points.groupBy("cell", "part")
        .agg(
            F.count("*").alias("points"),
            F.min(F.struct("node", *_AXES)).alias("sample"),
            F.struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
            F.struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
        )
        .selectExpr("struct(*) AS box")
    )


def _pair_neighbouring_cells(boxes: DataFrame, radius: float) -> DataFrame:
    """Pair each cell (``one``) with every cell (``other``) in a tile its search area overlaps."""
    width = _TILE_SIZE_IN_RADII * radius
    tiled_boxes = boxes.selectExpr(
        "box AS other",
        "box.cell.block",
        *[f"floor(box.low.{axis} / {width}D) AS {axis}" for axis in _AXES],
    )
    probes = boxes.selectExpr("box AS one", "box.cell.block")
    for axis in _AXES:
        # A neighbour's low corner can be up to one radius plus one cell width below this box.
        first = f"floor((one.low.{axis} - {radius * (1 + 1 / math.sqrt(len(_AXES)))}D) / {width}D)"
        last = f"floor((one.high.{axis} + {radius}D) / {width}D)"
        probes = probes.selectExpr("*", f"explode(sequence({first}, {last})) AS {axis}")
    return (
        probes.join(tiled_boxes, ["block", *_AXES])
        .selectExpr("one.sample.node AS a", "other.sample.node AS b", "one", "other")
        .filter("a < b")
    )


def _within_distance(offsets: list[str], radius: float) -> Column:
    return F.expr(" + ".join(f"pow({offset}, 2)" for offset in offsets)) <= radius**2


def _samples_within(radius: float) -> Column:
    return _within_distance(
        [f"one.sample.{axis} - other.sample.{axis}" for axis in _AXES], radius
    )


def _boxes_within(radius: float) -> Column:
    gap_template = (
        "greatest(0D, one.low.{0} - other.high.{0}, other.low.{0} - one.high.{0})"
    )
    return _within_distance([gap_template.format(axis) for axis in _AXES], radius)


def _split_boxes(points: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Return the points in unresolved boxes, with their child box appended to the ``part`` path."""
    boxes = unresolved.selectExpr("inline(array(one, other))").drop("sample").distinct()
    bucket_template = (
        "floor(nvl(try_divide({0} - low.{0}, high.{0} - low.{0}), 0) * {1})"
    )
    grid = ", ".join(bucket_template.format(axis, _GRID_STEPS) for axis in _AXES)
    child_id = f"IF(points <= {_SMALL_BOX_POINTS}, concat_ws(' ', x, y, z), concat_ws(' ', {grid}))"
    return points.join(boxes, ["cell", "part"]).selectExpr(
        "node", *_AXES, "cell", f"concat(part, '/', {child_id}) AS part"
    )


def _expand_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each pair of boxes into all pairs of their child boxes."""
    children = child_boxes.selectExpr(
        "box", "box.cell", "regexp_replace(box.part, '/[^/]*$', '') AS part"
    )
    for side in ("one", "other"):
        parents = pairs.select("*", f"{side}.cell", f"{side}.part").drop(side)
        joined = parents.join(children, ["cell", "part"])
        pairs = joined.drop("cell", "part").withColumnRenamed("box", side)
    return pairs

"""Near-duplicate detection for embeddings, using an exact metric range join.

A cosine similarity threshold corresponds to a fixed radius on the unit sphere. Pivots sampled from
each label partition its vectors into Voronoi cells, and a vector's *home* cell is that of its
nearest pivot. If two vectors within the radius have different home cells, then by the triangle
inequality their distances to the boundary between those cells sum to at most the radius, so one of
them is within half the radius of it. Each vector is therefore *replicated* to every cell whose
boundary is that close (the ``visits`` column). Each cell then independently joins its home vectors
(the build side) with its home vectors and replicas (the probe side).

Identical vectors are deduplicated and counted before the join. Large cells are split into tiles of
bounded size, and a tile emits only a count and one edge per vector instead of all pairs. Tiles are
large, to amortize the shuffle over many comparisons, and are processed in small blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.batches import arrow_schema, lengths_to_offsets, from_lists
from clickmill.llm.frames import (
    PassthroughColumns,
    SaltedJoiner,
    join_lookup_table,
    with_group_representatives,
)
from clickmill.sources.scratch import ScratchSpace

# Tolerance above any rounding error in a distance, so that no required replica is missed.
_SLACK = 1e-7
_BLOCK_PAIRS = 1 << 20
_PLACED = (
    "space BIGINT, node BIGINT, weight BIGINT, vector {}, home INT, visits ARRAY<INT>"
)
_TALLIES = "node BIGINT, links BIGINT, linked BIGINT"


def with_embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    tile_rows: int = 8192,
    max_pivots: int = 4096,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Adds ``n_links`` (the number of directly linked rows), ``component_id`` (the smallest ``vec_id``
    in the connected component) and ``kept`` (whether that is the row's own id). About two pivots
    are sampled per ``tile_rows`` vectors of a label, up to about ``max_pivots``. Neither setting
    affects the result.

    Rows with a null label, or with a vector that is null, empty, zero or has a null or non-finite
    element, are never linked, nor are vectors of different lengths. Each row is a separate vector,
    even with a duplicate or null id. A component with only null ids has a null ``component_id``.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be a cosine")
    if tile_rows < 1 or max_pivots < 1:
        raise ValueError("Tiles and pivots must be counted in positive numbers")
    passthrough = PassthroughColumns(vectors, "vec_id", "embedding", "label")
    # Keep float32 vectors as they are through the shuffles; tasks upcast them afterwards.
    is_float32 = dict(passthrough.rows.dtypes)["embedding"] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    dedup_key = F.struct(F.xxhash64("label", vector), F.xxhash64(vector, "label"))
    df = passthrough.rows.withColumn("key", F.when(is_valid, dedup_key))

    with ScratchSpace() as scratch:
        points = scratch.store(
            df.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(
                F.first("label").alias("label"),
                F.first(vector).alias("vector"),
                F.count("*").alias("weight"),
                F.min("vec_id").cast("long").alias("first_id"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        assignments = scratch.store(
            _place(points, threshold, tile_rows, max_pivots, scratch)
        )
        tile_results = scratch.store(
            _join_cells(assignments, threshold, tile_rows, scratch)
        )
        link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = points.select("node", "key", "first_id").join(
            link_counts, "node", "left"
        )
        edges = tile_results.selectExpr("node AS a", "linked AS b")
        components = with_group_representatives(nodes, edges, "key", scratch)
        df = SaltedJoiner(df, "key", "vec_id").receive(
            components.select("key", "links", "component_id")
        )

    df = df.withColumns(
        {
            "n_links": F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)"),
            "component_id": F.coalesce("component_id", "vec_id"),
        }
    )
    df = df.withColumn("kept", F.expr("vec_id <=> component_id"))
    return passthrough.restore(df, "n_links", "component_id", "kept")


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a float64 matrix, each scaled by a power of two to avoid overflow."""
    values = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    values = values.astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _cosine_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``left`` with their cosine similarities to all rows of ``right``."""
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    block_size = max(1, _BLOCK_PAIRS // len(right))
    for start in range(0, len(left), block_size):
        block = slice(start, start + block_size)
        yield block, left[block] @ right.T / np.outer(left_norms[block], right_norms)


def _place(
    points: DataFrame,
    threshold: float,
    tile_rows: int,
    max_pivots: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each vector a ``space`` (label and length), ``home`` cell and ``visits`` cells."""
    half_radius = math.sqrt(2 - 2 * threshold) / 2
    schema_ddl = _PLACED.format(dict(points.dtypes)["vector"])
    schema = arrow_schema(schema_ddl)

    def assign_chunk(chunk: pa.Table, pivots: pa.Table) -> pa.Table:
        if not len(chunk):
            return schema.empty_table()
        assignments = _assign_cells(
            _to_scaled_matrix(chunk),
            _to_scaled_matrix(pivots.sort_by("node")),
            half_radius,
        )
        home_cells, replica_counts, replica_cells = map(
            np.concatenate, zip(*assignments)
        )
        replica_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(replica_counts), replica_cells
        )
        return pa.table(
            [*chunk.select(schema.names[:4]).columns, home_cells, replica_lists],
            schema=schema,
        )

    points = points.withColumn("length", F.size("vector"))
    spaces = points.groupBy("label", "length").agg(
        F.expr("count(*) AS vectors"),
        F.expr("min(key) AS first_pivot"),
        F.expr(f"least(ceil(2 * count(*) / {tile_rows}), {max_pivots}) AS pivots"),
        F.expr(f"ceil(count(*) / {tile_rows}) AS chunks"),
    )
    spaces = scratch.store(spaces.withColumn("space", F.monotonically_increasing_id()))
    points = join_lookup_table(points, spaces, ["label", "length"])
    sampled = points.filter(
        "key = first_pivot OR pmod(xxhash64(key), vectors) < pivots - 1"
    )
    pivots = scratch.store(sampled.select("space", "chunks", "node", "vector"))
    pivots = pivots.withColumn("chunk", F.expr("explode(sequence(0, chunks - 1))"))
    points = points.selectExpr(
        *schema.names[:4], "pmod(xxhash64(key), chunks) AS chunk"
    )
    cogrouped = points.groupBy("space", "chunk").cogroup(
        pivots.groupBy("space", "chunk")
    )
    return cogrouped.applyInArrow(assign_chunk, schema_ddl)


def _assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, half_radius: float
) -> Iterator[tuple]:
    """Yield the home cells, replica counts and flattened replica cells of each block of vectors."""
    pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    for _, cosines in _cosine_blocks(vectors, pivots):
        home_cells = cosines.argmax(axis=1)
        pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
        # Distance to a boundary is the cosine difference divided by the distance between pivots.
        near_boundary = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= half_radius * pivot_distances + _SLACK
        )
        near_boundary[np.arange(len(home_cells)), home_cells] = False
        yield home_cells, near_boundary.sum(axis=1), np.nonzero(near_boundary)[1]


def _join_cells(
    assignments: DataFrame, threshold: float, tile_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each vector's link count (``links``) and component root (``linked``) per tile."""
    schema = arrow_schema(_TALLIES)

    def join_tile(build: pa.Table, probe: pa.Table) -> pa.Table:
        if not len(build) or not len(probe):
            return schema.empty_table()
        combined = pa.concat_tables(
            side.select(["node", "weight"]) for side in (build, probe)
        )
        nodes, first_indices, local_ids = np.unique(
            combined["node"].to_numpy(), True, True
        )
        weights = combined["weight"].to_numpy()[first_indices].astype(np.float64)
        link_counts = np.zeros(len(nodes))
        roots = np.arange(len(nodes))
        for rows, columns, adjacency in _adjacency_blocks(build, probe, threshold):
            build_ids = local_ids[rows]
            probe_ids = local_ids[len(build) + columns]
            link_counts[build_ids] += adjacency @ weights[probe_ids]
            link_counts[probe_ids] += weights[build_ids] @ adjacency
            roots = _merge_components(roots, build_ids, probe_ids, adjacency)
        return pa.table([nodes, link_counts, nodes[roots]], schema=schema).filter(
            link_counts > 0
        )

    members = assignments.selectExpr("*", "explode(array_append(visits, home)) AS cell")
    cells = members.groupBy("space", "cell").agg(
        F.expr(f"ceil(count_if(cell = home) / {tile_rows}) AS height"),
        F.expr(f"ceil(count(*) / {tile_rows}) AS width"),
    )
    cells = scratch.store(cells.filter("height > 0"))

    build = join_lookup_table(
        assignments.selectExpr("*", "home AS cell"), cells, ["space", "cell"]
    )
    build = build.selectExpr(
        "*", "pmod(xxhash64(node), height) AS y", "explode(sequence(0, width - 1)) AS x"
    )
    probe = join_lookup_table(members, cells, ["space", "cell"]).selectExpr(
        "*", "explode(sequence(0, height - 1)) AS y", "pmod(xxhash64(node), width) AS x"
    )
    tile_keys = ["space", "cell", "x", "y"]
    # Alias the probe columns to avoid ambiguous references in the self-join.
    probe_columns = [
        F.col(name).alias(name)
        for name in [*tile_keys, "node", "weight", "vector", "home"]
    ]
    build = build.select(*tile_keys, "node", "weight", "vector", "home", "visits")
    tiles = build.groupBy(*tile_keys).cogroup(
        probe.select(*probe_columns).groupBy(*tile_keys)
    )
    return tiles.applyInArrow(join_tile, _TALLIES)


def _adjacency_blocks(
    build: pa.Table, probe: pa.Table, threshold: float
) -> Iterator[tuple]:
    """Yield build indices, probe indices and their adjacency matrix for each block.

    Each link appears once across all tiles. Without deduplication, vectors that share a home cell
    or are replicated to each other's home cells would match twice.
    """
    cell = build["home"][0].as_py()
    home_cells = probe["home"].to_numpy()
    build_nodes = build["node"].to_numpy()
    probe_nodes = probe["node"].to_numpy()
    replica_lists = build["visits"].combine_chunks()
    for block, cosines in _cosine_blocks(
        _to_scaled_matrix(build), _to_scaled_matrix(probe)
    ):
        adjacency = cosines >= threshold
        columns = np.flatnonzero(adjacency.any(axis=0))
        rows, replica_cells = from_lists(replica_lists[block])
        in_lower_cell = np.zeros((len(adjacency), cell + 1), bool)
        in_lower_cell[
            rows[replica_cells < cell], replica_cells[replica_cells < cell]
        ] = True
        is_ordered = build_nodes[block, None] < probe_nodes[columns]
        is_first_match = ~in_lower_cell[:, np.minimum(home_cells[columns], cell)]
        dedup_mask = np.where(home_cells[columns] == cell, is_ordered, is_first_match)
        yield block.start + np.arange(len(adjacency)), columns, adjacency[
            :, columns
        ] & dedup_mask


def _merge_components(
    roots: np.ndarray,
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    adjacency: np.ndarray,
) -> np.ndarray:
    """Merge a tile's components along ``adjacency`` and return each vector's union-find root.

    Each pass follows one cross-component edge per vector, which avoids enumerating all pairs in a
    dense cluster.
    """
    while (adjacency := adjacency & (roots[build_ids, None] != roots[probe_ids])).any():
        row_edges = np.column_stack([build_ids, probe_ids[adjacency.argmax(axis=1)]])[
            adjacency.any(axis=1)
        ]
        column_edges = np.column_stack(
            [build_ids[adjacency.argmax(axis=0)], probe_ids]
        )[adjacency.any(axis=0)]
        root_pairs = roots[np.concatenate([row_edges, column_edges])]
        while len(root_pairs := root_pairs[root_pairs[:, 0] != root_pairs[:, 1]]):
            np.minimum.at(roots, root_pairs.max(axis=1), root_pairs.min(axis=1))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            root_pairs = roots[root_pairs]
    return roots

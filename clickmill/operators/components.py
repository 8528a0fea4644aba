"""Connected components of a graph of linked records.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each pass merges every node into the node with the smallest hash among itself and
its neighbours, until no edges remain. A constant fraction of the nodes is eliminated on average, so
even a long chain takes a logarithmic number of passes. Adjacency lists are never collected, so
high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.operators.dedup import with_duplicate_stats
from clickmill.sources.scratch import ScratchSpace, materialize

# One pass makes a star's minimum-hash node its hub, so a second with the same seed collapses it.
_PASSES_PER_ORDER = 2


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``group_id``, the smallest node ID in the row's component, and ``group_size``.

    ``node_col`` must be unique in ``df``; ``edges`` references it in columns ``a`` and ``b``.
    """
    with ScratchSpace() as scratch:
        group_id = F.min("node").alias("group_id")
        members = with_duplicate_stats(
            components(edges, scratch), ["component"], "node", [group_id]
        )
        members = materialize(
            members.select(F.col("node").alias(node_col), "group_id", "key_rows")
        )
    return df.join(members, node_col, "left").select(
        *df.columns,
        F.coalesce("group_id", node_col).alias("group_id"),
        F.coalesce("key_rows", F.lit(1)).alias("group_size"),
    )


def components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each linked ``node`` with its ``component`` (a member's ID), stored in ``scratch``."""
    with ScratchSpace() as pass_scratch:
        mappings = []
        edges = pass_scratch.store(_canonicalize_edges(edges))
        while not edges.isEmpty():
            mapping = pass_scratch.store(
                _choose_neighbours(edges, len(mappings) // _PASSES_PER_ORDER)
            )
            contracted = pass_scratch.store(
                _canonicalize_edges(_relabel_endpoints(edges, mapping))
            )
            pass_scratch.free(edges)
            edges = contracted
            mappings.append(mapping)

        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            joined = mapping.join(
                labels.toDF("component", "final"), "component", "left"
            )
            labels = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return scratch.store(labels)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS better"
    )
    return (
        edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
        .groupBy("node")
        .agg(F.expr(f"min_by(better, xxhash64({seed}, better)) AS component"))
    )


def _relabel_endpoints(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges

"""Test the metric range join against a brute-force comparison of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from clickmill.llm import embedding_dedup
from clickmill.llm.embedding_dedup import with_embedding_groups
from tests.llm import brute_force
from tests.llm.samples import collect_and_check_columns, with_conflicting_columns
from tests.samples import make_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def make_embedding_rows() -> list[tuple]:
    """Build embedding rows that include a dense cluster, duplicates and edge cases.

    Most vectors are low-dimensional, so that many similar pairs cross cell boundaries.
    """
    rng = np.random.default_rng(7)
    rows = [(vector, 0) for vector in rng.normal(size=(250, 4)).tolist()]
    rows += [(vector, 1) for vector in rng.normal(size=(60, 3)).tolist()]
    cluster = rng.normal(size=16) + 0.2 * rng.normal(size=(90, 16))
    rows += [(vector, 1) for vector in cluster.tolist()]
    rows += [rows[0]] * 40 + [
        ([value * scale for value in rows[1][0]], 0) for scale in (3, 1e200)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows += (
        2 * [(vector, 0) for vector in invalid_vectors]
        + 2 * [(rows[2][0], None)]
        + [(rows[2][0], 9)]
    )
    rows = [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
    ]
    return rows + [
        rows[3],
        (None, *rows[4][1:]),
        (None, [1.0], 5),
        (rows[5][0], *rows[6][1:]),
    ]


def assert_matches_brute_force(spark, rows, schema, *sizing_args):
    ids = [row[0] for row in rows]
    edges = brute_force.cosine_links(rows, 0.93)
    degrees = Counter(index for edge in edges for index in edge)
    component_ids = brute_force.find_component_ids(ids, edges)
    expected = Counter(
        (vec_id, degrees[index], component_id, vec_id == component_id)
        for index, (vec_id, component_id) in enumerate(zip(ids, component_ids))
    )
    df = with_conflicting_columns(make_df(spark, rows, schema).repartition(3))
    result = collect_and_check_columns(with_embedding_groups(df, 0.93, *sizing_args))
    assert (
        Counter((r.vec_id, r.n_links, r.component_id, r.kept) for r in result)
        == expected
    )


@pytest.mark.parametrize(("tile_rows", "max_pivots"), [(1024, 1000), (16, 12)])
def test_matches_brute_force_with_single_or_multiple_cells(
    spark, tile_rows, max_pivots
):
    assert_matches_brute_force(
        spark, make_embedding_rows(), SCHEMA, tile_rows, max_pivots
    )


def test_single_precision_matches_brute_force_across_tile_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_PAIRS", 500)
    vectors = np.random.default_rng(3).normal(size=(500, 7)).astype(np.float32)
    vectors[:100] *= np.float32(1e30)
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    assert_matches_brute_force(spark, rows, SCHEMA.replace("DOUBLE", "FLOAT"), 128)


def test_empty_input_returns_no_rows(spark):
    assert with_embedding_groups(make_df(spark, [], SCHEMA)).collect() == []

"""Tests for the completeness and shuffle volume of single-edit fuzzy matching, on synthetic strings."""

import itertools
import random

import pytest

from clickmill.operators import spelling
from tests.samples import count_rows, make_df

SCHEMA = "node BIGINT, block STRING, text STRING"


def get_expected_hub_edges(rows: list[tuple]) -> set[tuple]:
    """Return the expected edges from each text to the hub of each of its deletion variants.

    Within a block, the hub is the first node whose full text equals the variant, falling back
    to the first node that produces the variant by a deletion at the same position.
    """
    hubs, candidates = {}, []
    for node, block, text in rows:
        for position in range(-1, len(text)):
            variant = text if position < 0 else text[:position] + text[position + 1 :]
            fallback_hub = hubs.setdefault((block, variant, position), node)
            candidates.append((node, block, variant, fallback_hub))
    edges = {
        (node, hubs.get((block, key, -1), fallback_hub))
        for node, block, key, fallback_hub in candidates
    }
    return {(src, dst) for src, dst in edges if src != dst}


def count_shuffle_rows_written(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return count_shuffle_rows_written(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return count_shuffle_rows_written(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    children = plan.children()
    return rows_written + sum(
        count_shuffle_rows_written(children.apply(index))
        for index in range(children.size())
    )


def test_shuffle_writes_at_most_three_records_per_text(spark):
    rng = random.Random(0)
    names = ["".join(rng.choices("abcdefgh", k=30)) for _ in range(300)]
    typos = [
        name[: index % 30] + "?" + name[index % 30 + 1 :]
        for index, name in enumerate(names)
    ]
    rows = [(node, "7", text) for node, text in enumerate(names + typos)]
    edges_df = spelling.one_edit_links(make_df(spark, rows, SCHEMA))
    assert count_rows(edges_df) == {(node + 300, node): 1 for node in range(300)}
    assert (
        0
        < count_shuffle_rows_written(edges_df._jdf.queryExecution().executedPlan())
        <= 3 * len(rows)
    )


@pytest.mark.parametrize("common_samples", [1, 12, 10**6])
def test_edges_are_independent_of_hot_key_threshold(spark, monkeypatch, common_samples):
    monkeypatch.setattr(spelling, "_COMMON_SAMPLES", common_samples)
    words = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("ab𝒳", repeat=length)
    ]
    texts = ["", "a", "a", "b", *random.Random(1).sample(words, 400)]
    texts += ["x" * 30 + word + "y" * 31 for word in texts[:150]]
    rows = [(node, str(node // 9 % 2), text) for node, text in enumerate(texts)]
    assert set(
        count_rows(spelling.one_edit_links(make_df(spark, rows, SCHEMA)))
    ) == get_expected_hub_edges(rows)


def test_texts_with_shared_prefix_are_spread_across_partitions(spark, small_tasks):
    texts_df = spark.range(2000).selectExpr(
        "id AS node",
        "'7' AS block",
        "repeat('x', 12) || left(md5(string(id DIV 2)), 8) || id % 2 AS text",
    )
    partition_sizes = count_rows(
        spelling.one_edit_links(texts_df).selectExpr("spark_partition_id()")
    ).values()
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 100

"""Tests for source mixing: the Poisson inverse CDF, source proportions and edge cases."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from clickmill.llm.mixing import mix_sources, poisson_quantile, source_rates
from tests.llm.samples import collect_and_check_columns, documents
from tests.samples import count_rows, make_df


def test_quantiles_match_poisson_distribution(spark):
    def compute_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.2, 0.5, 0.99, 1 - 1e-7)
        for mean in (0.01, 1.0, 7.5, 2e3)
    ]
    df = make_df(spark, cases, "p DOUBLE, mean DOUBLE")
    assert count_rows(
        df.withColumn("k", poisson_quantile(F.col("p"), F.col("mean")))
    ) == Counter((*case, compute_quantile(*case)) for case in cases)


def test_sources_match_target_weights_and_are_interleaved(spark):
    sizes = {"big": 6000, "small": 500, None: 1500, "tiny": 2, "unwanted": 998}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = documents(
        spark, [(doc_id, "abc", source) for doc_id, source in enumerate(sources)]
    )
    weights = {"big": 2, "small": 4, None: 3, "tiny": 1, "absent": 5}
    mixed = (
        mix_sources(docs, weights, epochs=2)
        .select("doc_id", "copy", "source")
        .collect()
    )
    assert len(set(mixed)) == len(mixed) == pytest.approx(18_000, rel=0.03)
    for subset in (mixed, mixed[:4000], mixed[-4000:]):
        shares = {
            s: n / len(subset) for s, n in Counter(row.source for row in subset).items()
        }
        assert shares == pytest.approx(
            {"big": 0.2, "small": 0.4, None: 0.3, "tiny": 0.1}, abs=0.03
        )
    sampled_ids = {row.doc_id for row in mixed if row.source == "big"}
    assert len(sampled_ids) / 6000 == pytest.approx(1 - math.exp(-0.6), abs=0.03)


def test_default_weights_scale_with_square_root_of_size(spark):
    docs = documents(spark, [(1, "é" * 4, "a"), (2, None, "b")])
    assert count_rows(source_rates(docs)).keys() == {
        ("a", 9, 0.75, 7.5 / 9),
        ("b", 1, 0.25, 2.5),
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    edge_cases = [
        (None, "a"),
        (None, None),
        (1, ""),
        (2, "long " * 200_000),
        (3, "b"),
        (3, "b"),
    ]
    docs = documents(spark, edge_cases + [(doc_id, "text") for doc_id in range(10, 60)])

    def get_sample_order(df, seed):
        rows = collect_and_check_columns(
            mix_sources(df, epochs=9, seed=seed).drop("text")
        )
        return [(row.doc_id, row.copy) for row in rows]

    baseline = get_sample_order(docs, 0)
    assert (
        baseline
        == get_sample_order(docs.repartition(7), 0)
        != get_sample_order(docs, 1)
    )
    assert {None, 1, 2} <= {doc_id for doc_id, _ in baseline}
    assert baseline.count((3, 0)) == 2


def test_empty_input_or_zero_weights_return_no_rows(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    assert mix_sources(documents(spark, [(1, "a")]), {"web": 0}).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, []), {"web": -1})

"""Tests for passage deduplication against a brute-force reference."""

import random
from collections import Counter

import pytest

from clickmill.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.samples import (
    collect_and_check_columns,
    documents,
    make_overlapping_texts,
    make_corpus_with_duplicates,
    words,
)


@pytest.mark.parametrize(("window", "shard_chars"), [(50, 1 << 19), (7, 300)])
def test_matches_brute_force_regardless_of_shard_size(spark, window, shard_chars):
    rows = make_corpus_with_duplicates(window)
    result = collect_and_check_columns(
        remove_repeated_passages(documents(spark, rows), window, shard_chars)
    )
    assert Counter(
        (r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in result
    ) == Counter(brute_force.remove_duplicate_passages(rows, window))


def test_matches_brute_force_for_duplicates_at_arbitrary_offsets(spark):
    rows = make_overlapping_texts(1, 50)
    result = remove_repeated_passages(
        documents(spark, rows), shard_chars=5000
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in result
    ) == Counter(brute_force.remove_duplicate_passages(rows, 50))


def test_reports_offsets_of_heavily_duplicated_passage(spark):
    passage = " ".join(words(random.Random(1), 60))
    rows = [(n, f"{'w ' * (n % 7)}a{n} {passage} b{n}") for n in range(300)]
    result = remove_repeated_passages(
        documents(spark, rows), shard_chars=1000
    ).collect()
    assert {row.doc_id: list(map(tuple, row.repeats)) for row in result} == {
        doc_id: [(doc_id % 7 + 1, doc_id % 7 + 61, 0)] if doc_id else []
        for doc_id in range(300)
    }


def test_detects_trailing_passage_repeated_inside_another_document(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(0, 60, 2):
        passage = words(rng, 50)
        rows.append((doc_id, " ".join(["one", *passage])))
        rows.append((doc_id + 1, " ".join(["other", *passage, *words(rng, 40)])))
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id: row.n_removed for row in result} == {
        n: 50 * (n % 2) for n in range(60)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []

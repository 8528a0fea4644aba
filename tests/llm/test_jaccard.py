"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from collections import Counter

import pytest

from clickmill.llm import jaccard
from clickmill.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    similar_pairs,
    with_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.samples import (
    collect_and_check_columns,
    documents,
    make_overlapping_texts,
    make_corpus_with_duplicates,
)
from tests.samples import count_rows


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


# The first pair shares 8 of 10 shingles and meets the threshold; the second (15 of 19) does not.
THRESHOLD_TEXTS = [
    make_numbered_words(0, 12),
    make_numbered_words(0, 14),
    make_numbered_words(20, 39),
    make_numbered_words(20, 43),
]


def test_groups_match_brute_force(spark):
    short_texts = ["Two Words", "two  words", "two words more", "Été", "été"]
    rows = make_corpus_with_duplicates(3) + list(
        enumerate(THRESHOLD_TEXTS + short_texts, 1000)
    )
    ids = [row[0] for row in rows]
    shingle_sets = [brute_force.shingles(row[1], 5) for row in rows]
    component_ids = brute_force.find_component_ids(
        ids, brute_force.jaccard_links(shingle_sets, 0.8)
    )
    assert component_ids[-9:] == [1000, 1000, 1002, 1003, 1004, 1004, 1006, 1007, 1008]
    result = collect_and_check_columns(
        with_near_duplicate_groups(documents(spark, rows))
    )
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id) for row in result
    ) == Counter(zip(ids, map(len, shingle_sets), component_ids))


def test_groups_match_brute_force_for_shifted_and_periodic_texts(spark):
    rows = make_overlapping_texts(2, 40)
    ids = [row[0] for row in rows]
    shingle_sets = [brute_force.shingles(row[1], 5) for row in rows]
    component_ids = brute_force.find_component_ids(
        ids, brute_force.jaccard_links(shingle_sets, 0.8)
    )
    assert len(set(component_ids)) < len(set(map(frozenset, shingle_sets)))
    result = with_near_duplicate_groups(documents(spark, rows))
    assert count_rows(result, "doc_id", "component_id") == Counter(
        zip(ids, component_ids)
    )


def test_pairs_match_brute_force_when_ranks_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_GROUPS", 8)
    texts = list(
        dict.fromkeys(text for _, text in make_corpus_with_duplicates(4) if text)
    )
    shingle_sets = [brute_force.shingles(text, 2) for text in texts]
    pairs = similar_pairs(
        documents(spark, list(enumerate(texts))), Similarity(0.55, 2, 7)
    )
    assert count_rows(pairs, "doc_id", "other_id", "overlap") == Counter(
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in brute_force.jaccard_links(shingle_sets, 0.55)
    )


def test_keeps_exactly_one_row_per_group(spark):
    expected = [
        (1, make_numbered_words(0, 50)),
        (2, make_numbered_words(70, 90)),
        (None, make_numbered_words(100, 150)),
    ]
    expected += [(5, None), (6, ""), (7, ""), (1, make_numbered_words(200, 250))]
    duplicates = [
        expected[0],
        (3, make_numbered_words(0, 50)),
        (None, make_numbered_words(0, 50)),
        (4, make_numbered_words(1, 52)),
    ]
    duplicates += [(8, make_numbered_words(5, 56)), expected[2], (7, "")]
    result = collect_and_check_columns(
        drop_near_duplicates(documents(spark, expected + duplicates))
    )
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert with_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(0)

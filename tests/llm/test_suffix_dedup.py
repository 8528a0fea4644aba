"""Tests for byte-level substring deduplication against a brute-force reference."""

import random
from collections import Counter

import pytest

from clickmill.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.samples import (
    collect_and_check_columns,
    documents,
    make_overlapping_texts,
    make_corpus_with_duplicates,
)


def make_threshold_rows(min_bytes: int) -> list[tuple]:
    """Build text pairs sharing just under or over ``min_bytes`` bytes, plus random 0/1 strings."""
    rng = random.Random(min_bytes)

    def make_random_text(length: int, alphabet: str = "abcdefgh") -> str:
        return "".join(rng.choices(alphabet, k=length))

    texts = [make_random_text(3 * min_bytes, "01") for _ in range(30)]
    for length in range(min_bytes - min_bytes // 8, min_bytes + 5):
        shared_text = make_random_text(length)
        texts += [
            f"{make_random_text(length % 50)}<{shared_text}>",
            f"[{shared_text}]{make_random_text(30)}",
        ]
    text_to_split = make_random_text(min_bytes + 2)
    texts += [
        text_to_split,
        text_to_split[: min_bytes // 2],
        text_to_split[min_bytes // 2 :],
    ]
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize("size", [400, 23])
def test_matches_brute_force(spark, size):
    rows = (
        make_corpus_with_duplicates(size)
        + make_threshold_rows(size)
        + make_overlapping_texts(size, size, "")
    )
    result = collect_and_check_columns(
        remove_repeated_bytes(documents(spark, rows), size)
    )
    assert Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed),
            bytes(row.kept_bytes),
        )
        for row in result
    ) == Counter(brute_force.remove_duplicate_byte_spans(rows, size))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []

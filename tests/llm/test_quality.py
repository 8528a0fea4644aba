"""Tests for text statistics against brute force, and for boilerplate removal on synthetic hosts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.quality import STATISTICS, QualityRules, evaluate_quality
from tests.llm import brute_force
from tests.llm.samples import (
    collect_and_check_columns,
    documents,
    make_corpus_with_duplicates,
    words,
)


def make_text(seed: int, num_words: int = 60) -> str:
    return " ".join(words(random.Random(seed), num_words))


def test_statistics_match_brute_force(spark):
    edge_case_texts = [
        "a b\n\na b\n \n \na b \na b",
        "a a a",
        "a a a a",
        "#*$%&|<>!",
        "ab c d a bc d",
    ]
    rows = make_corpus_with_duplicates(5) + list(
        enumerate([*edge_case_texts, make_text(1, 49), make_text(1, 50)], 1000)
    )
    result = collect_and_check_columns(evaluate_quality(documents(spark, rows)))
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert tuple(row[name] for name in STATISTICS) == brute_force.text_statistics(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        assert (row.clean_text == row.text) == (row.n_removed_lines == 0)


def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "_BROADCAST_ROWS", 0)
    boilerplate = make_text(99)
    rows = [
        (n, f"Page {n} of  9\n{make_text(n)}\n\n{boilerplate}", None) for n in range(6)
    ]
    rows[0] = (0, f" PAGE 7\tof 1 \r\n{make_text(0, 90)}\n\n{boilerplate}", None)
    rows[1] = (1, f"Page 1 of 9\n{make_text(1, 20)}\n\n{boilerplate}", None)
    rows += [rows[0]]
    rows += [
        (n, f"{make_text(n)}\n{boilerplate}", "at the limit") for n in range(10, 15)
    ]
    rows += [(n, f"{make_text(20)}\n{boilerplate}", "copies") for n in range(20, 40)]
    result = evaluate_quality(
        documents(spark, rows).withColumn("KEPT", F.lit("old"))
    ).collect()
    results_by_id = {
        row.doc_id: (row.kept, row.n_removed_lines, row.clean_text) for row in result
    }
    assert len(result) == len(rows)
    assert results_by_id[0] == (True, 2, f"{make_text(0, 90)}\n")
    assert results_by_id[1] == (False, 2, f"{make_text(1, 20)}\n")
    assert all(
        results_by_id[doc_id] == (True, 0, text) for doc_id, text, host in rows if host
    )


def test_line_removal_requires_exceeding_host_percent_threshold(spark):
    rows = [(n, f"{make_text(n)}\n{'rare' if n < 10 else 'common'}") for n in range(40)]
    result_df = evaluate_quality(
        documents(spark, rows), QualityRules(max_line_percent=25)
    )
    assert {
        row.doc_id for row in result_df.filter("n_removed_lines = 0").collect()
    } == set(range(10))


def test_removes_rare_footer_and_keeps_one_near_duplicate_on_large_host(spark):
    article = make_text(2000)
    rows = [(n, make_text(n) + "\nfooter" * (n < 8)) for n in range(1000)]
    rows += [(1000 + n, f"{article}\n{'x' * n}") for n in range(1, 7)]
    rows += [(1007, f"{article}\nlongest\nfooter")]
    result = evaluate_quality(documents(spark, rows)).filter("kept").collect()
    expected = {n: make_text(n) for n in range(1000)} | {1007: f"{article}\nlongest"}
    assert {row.doc_id: row.clean_text for row in result} == expected


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []

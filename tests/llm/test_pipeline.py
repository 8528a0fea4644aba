"""Tests for the corpus pipeline: each stage on edge cases, and end to end on the sample tables."""

import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clickmill.llm import queries
from clickmill.llm.pieces import DEFAULT_MODEL
from clickmill.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns, words
from tests.samples import make_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def make_text(seed: int, num_words: int = 80) -> str:
    return " ".join(words(random.Random(seed), num_words))


EDGE_CASE_ROWS = [
    (1, make_text(1), "en", "a", 0),
    (1, make_text(1), "en", "a", 0),
    (2, make_text(1) + " more", None, "b", None),
    (3, f"{make_text(3)} ann@mail.example", "en", None, 1),
    (4, None, None, None, None),
    (5, "", "en", "a", 0),
    (None, make_text(6, 30_000), "en", "a", 1),
]
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [1, 1, 2, 3, None],
    "near_duplicates": [1, 3, 4, 5, None],
    "personal_data": [1, 1, 2, 3, 4, 5, None],
    "sentencepiece": [1, 1, 2, 3, 4, 5, None],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    docs_df = make_df(spark, EDGE_CASE_ROWS, SCHEMA)
    result_df = materialize(stage(spark, with_conflicting_columns(docs_df), ""))
    id_counts = Counter(row.doc_id for row in result_df.select("doc_id").collect())
    if name in EXPECTED_IDS_BY_STAGE:
        assert id_counts == Counter(EXPECTED_IDS_BY_STAGE[name])
    else:
        assert id_counts[2] > 1 and id_counts[3] > 1
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_final_tokens_reflect_every_stage(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    original_texts = dict(
        queries.load(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    decoded_texts = {row.doc_id: tokenizer.decode(row.ids) for row in rows}

    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)
    assert len(rows) > len(decoded_texts) > len(original_texts) / 3
    assert all(
        len(brute_force.split(original_texts[doc_id])) >= 50 for doc_id in decoded_texts
    )
    assert not brute_force.jaccard_links(
        [brute_force.shingles(t, 5) for t in decoded_texts.values()], 0.8
    )
    assert any(
        brute_force.find_pii_spans(original_texts[doc_id]) for doc_id in decoded_texts
    )
    assert not any(brute_force.find_pii_spans(text) for text in decoded_texts.values())


@pytest.mark.parametrize(
    "query", [queries.mixed_corpus, queries.personal_data, queries.quality_verdicts]
)
def test_rule_based_plans_avoid_python_udfs_and_cross_joins(
    spark, data_root, capsys, query
):
    query(spark, str(data_root / "sf0.001")).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )

"""Tests for the full-table queries against brute force, on the sample tables plus edge-case rows."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from clickmill.llm import queries
from clickmill.llm.pieces import DEFAULT_MODEL
from clickmill.llm.quality import STATISTICS
from tests.llm import brute_force
from tests.samples import count_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "é🦩 a@b.example, +1 202 555 0147",
    "語" * 300,
    "la " * 80,
    "la " * 80,
]
EDGE_CASE_VECTORS = [
    None,
    [0.0],
    [1.0, 0.0],
    [1.0, 0.0],
    [1.0, 0.3],
    [1.0, 0.7],
    [0.0, 1.0],
]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ],
    "embeddings": [
        {"vec_id": -n, "embedding": vector, "label": 0}
        for n, vector in enumerate(EDGE_CASE_VECTORS, 1)
    ],
}


@pytest.fixture(scope="module")
def tables(data_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    for name, extra_rows in EDGE_CASE_ROWS.items():
        sample_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(extra_rows, sample_table.schema)]
        )
        pq.write_table(combined_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(tables: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def texts(tables) -> list[tuple]:
    return read_table_rows(tables, "documents", "doc_id", "text")


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assert_leading_columns_match(result_df, columns: list[str], expected) -> None:
    assert result_df.columns[: len(columns)] == columns
    assert count_rows(result_df, *columns) == Counter(expected)


def test_piece_round_trip_matches_sentencepiece(spark, tables, texts):
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text or "", add_eos=True) for doc_id, text in texts
    }
    assert_leading_columns_match(
        queries.piece_round_trip(spark, tables),
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        (
            (
                doc_id,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(tokenizer.decode(ids)),
            )
            for doc_id, ids in token_ids_by_doc.items()
        ),
    )


def test_passage_dedup_matches_brute_force(spark, tables, texts):
    assert_leading_columns_match(
        queries.passage_dedup(spark, tables),
        ["doc_id", "n_words", "n_removed", "kept_sha256"],
        (
            (*fields, digest(kept_text))
            for *fields, kept_text in brute_force.remove_duplicate_passages(texts, 50)
        ),
    )


def test_suffix_dedup_matches_brute_force(spark, tables, texts):
    expected = brute_force.remove_duplicate_byte_spans(texts, 400)
    assert_leading_columns_match(
        queries.suffix_dedup(spark, tables),
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        ((*fields, digest(kept_bytes)) for *fields, kept_bytes in expected),
    )


def test_near_duplicate_groups_match_brute_force(spark, tables, texts):
    ids = [row[0] for row in texts]
    shingle_sets = [brute_force.shingles(row[1], 5) for row in texts]
    component_ids = brute_force.find_component_ids(
        ids, brute_force.jaccard_links(shingle_sets, 0.8)
    )
    assert_leading_columns_match(
        queries.near_duplicate_groups(spark, tables),
        ["doc_id", "n_shingles", "component_id"],
        zip(ids, map(len, shingle_sets), component_ids),
    )


def test_embedding_groups_match_brute_force(spark, tables):
    rows = read_table_rows(tables, "embeddings", "vec_id", "embedding", "label")
    ids = [row[0] for row in rows]
    edges = brute_force.cosine_links(rows, 0.93)
    degrees = Counter(ids[index] for edge in edges for index in edge)
    component_ids = brute_force.find_component_ids(ids, edges)
    assert edges
    assert_leading_columns_match(
        queries.embedding_groups(spark, tables),
        ["vec_id", "n_links", "component_id", "kept"],
        (
            (vec_id, degrees[vec_id], component_id, vec_id == component_id)
            for vec_id, component_id in zip(ids, component_ids)
        ),
    )


def test_pii_counts_and_digests_match_brute_force(spark, tables, texts):
    pii_kinds = ("email", "ip", "card", "phone")

    def summarize_pii(text: str | None) -> tuple:
        spans = brute_force.find_pii_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        return *(counts[kind] for kind in pii_kinds), digest(serialized_spans)

    assert_leading_columns_match(
        queries.personal_data(spark, tables),
        ["doc_id", *(f"n_{kind}" for kind in pii_kinds), "base_sha256"],
        ((doc_id, *summarize_pii(text)) for doc_id, text in texts),
    )


def test_quality_statistics_match_brute_force(spark, tables, texts):
    stats_by_doc = {doc_id: brute_force.text_statistics(text) for doc_id, text in texts}
    assert_leading_columns_match(
        queries.quality_verdicts(spark, tables),
        ["doc_id", *STATISTICS, "base_failed"],
        (
            (doc_id, *stats, stats[0] < 50 or 2 * stats[-1] > stats[0])
            for doc_id, stats in stats_by_doc.items()
        ),
    )

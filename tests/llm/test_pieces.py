"""Tests for token encoding and offsets, compared against the sentencepiece library."""

import os
import random
from importlib.resources import files
from itertools import accumulate
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clickmill.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from tests.llm.samples import collect_and_check_columns, documents


def texts() -> list:
    rng = random.Random(10)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "▁",
        "\0",
        "\ufeff",
        "\u200b",
        "\u3000",
        "<s>",
        "</s>",
    ]
    fragments += [
        "the",
        "Über",
        "12",
        "ﬁ",
        "㍿",
        "e\u0301",
        "\u0301",
        "ｶﾞ",
        "각",
        "¨",
        "🦩",
        "\ufffd",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    return [
        None,
        "",
        " ",
        "\u200b",
        *random_texts,
        random_texts[0],
        "ab" * 30_000,
        "a longer  text\n" * 20_000,
    ]


def variant(
    output_dir: Path,
    normalization_rule: str,
    remove_extra_whitespaces: bool,
    add_dummy_prefix: bool,
    byte_fallback: bool,
) -> str:
    """Write a copy of the default model with the given normalisation settings and return its path."""
    model = ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )
    spec = model.normalizer_spec
    if normalization_rule:
        charsmap_path = (
            files("sentencepiece") / "package_data" / f"{normalization_rule}.bin"
        )
        spec.precompiled_charsmap = charsmap_path.read_bytes()
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = (
        remove_extra_whitespaces,
        add_dummy_prefix,
    )
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return str(output_dir / "variant.model")


@pytest.mark.parametrize(
    "settings",
    [
        ("", False, True, True),
        ("nmt_nfkc", True, True, True),
        ("nfkc_cf", True, False, False),
        ("nmt_nfkc", False, True, True),
    ],
)
def test_ids_spans_and_decoding_match_sentencepiece(spark, tmp_path, settings):
    model_path = variant(tmp_path, *settings)
    tokenizer = SentencePieceProcessor(model_file=model_path)
    docs_df = documents(spark, [(None, text) for text in texts()])
    rows = collect_and_check_columns(
        decode_pieces(encode_pieces(docs_df, model_path), model_path)
    )
    assert len(rows) == len(texts())
    for row in rows:
        text = row.text or ""
        expected = tokenizer.encode_as_offset_mapping(text)
        byte_offsets = [0, *accumulate(len(character.encode()) for character in text)]
        expected_spans = [
            (byte_offsets[start], byte_offsets[end])
            for start, end in expected["offsets"]
        ]
        assert row.ids == [*expected["ids"], tokenizer.eos_id()]
        assert list(zip(row.starts, row.ends))[:-1] == expected_spans
        assert row.starts[-1] == row.ends[-1]
        assert row.decoded == tokenizer.decode(row.ids)


def test_spans_are_byte_offsets_into_original_text(spark):
    docs_df = documents(spark, [(1, "Hello wörld 🦩"), (2, None)])
    row, null_text_row = (
        encode_pieces(docs_df, add_end=False).orderBy("doc_id").collect()
    )
    substrings = [
        row.text.encode()[start:end].decode()
        for start, end in zip(row.starts, row.ends)
    ]
    assert substrings == ["Hello", " w", "ör", "ld", " ", "", "", "", "🦩"]
    assert null_text_row.ids == null_text_row.starts == null_text_row.ends == []


def test_decoding_skips_null_ids(spark):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (array(264, NULL)), (array()), (NULL) AS t(ids)"
    )
    assert sorted(row.decoded for row in decode_pieces(ids_df).collect()) == [
        "",
        "",
        "a",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_handles_empty_input_and_null_text(spark, rows):
    result = decode_pieces(encode_pieces(documents(spark, rows))).collect()
    assert [(row.ids, row.decoded) for row in result] == [([2], "")] * len(rows)

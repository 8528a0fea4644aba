"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from clickmill.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.llm.samples import with_conflicting_columns
from tests.samples import count_rows, make_df


def turns(spark, rows):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    return with_conflicting_columns(make_df(spark, rows, schema).repartition(3))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_produces_expected_text_and_loss_mask(spark):
    rows = [
        (1, 1, "assistant", "é </turn> \\"),
        (1, 0, "user", "a < b"),
        (1, 2, "assistant", None),
    ]
    [row] = format_conversations(turns(spark, rows)).collect()
    assert row.text == (
        "<turn>user<text>a < b</turn>\n"
        "<turn>assistant<text>é <\\/turn> \\\\</turn>\n"
        "<turn>assistant<text></turn>\n"
    )
    loss_texts = [
        row.text.encode()[start:end].decode() for start, end in row.loss_spans
    ]
    assert loss_texts == ["é <\\/turn> \\\\", ""]


@pytest.mark.parametrize(
    ("template", "limits"),
    [
        (ChatTemplate(), ()),
        (ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>"), (3, 60)),
    ],
)
def test_adversarial_conversations_round_trip(spark, template, limits):
    rng = random.Random(9)
    fragments = [template.start, template.body, template.end]
    fragments += ["\\", "\\", "<", ">", "\n", "🦩", "\0", "$0"]
    roles = ["user", "assistant", "assistant", None, f"{template.body}\n"]
    rows = [
        (
            rng.choice([None, -1, *range(20), *[7] * 10]),
            rng.choice([None, *range(-4, 9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 9))) or None,
        )
        for _ in range(400)
    ]
    rows += [rows[0], (99, 0, "assistant", "long\\ " * 400_000)]
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    expected = set()
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        expected.add(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )

    formatted = format_conversations(turns(spark, rows), template, *limits)
    assert (
        formatted.filter("NOT part.unnumbered").count() > len(conversations)
    ) == bool(limits)
    assert (
        count_rows(
            audit_conversations(formatted, template).drop("formatted_chars")
        ).keys()
        == expected
    )


def test_splits_tied_and_duplicate_turns_into_parts(spark):
    rows = [(None, 0, "user", f"{i:03}") for i in range(300)]
    rows += [(None, None, "assistant", "same")] * 300 + [(1, 0, "user", "hi")] * 2
    formatted = format_conversations(turns(spark, rows), part_turns=20)
    *parts, short_conversation = formatted.orderBy("conv_id", "part").collect()
    parsed = [ChatTemplate().parse(part.text) for part in [*parts, short_conversation]]
    assert max(map(len, parsed)) <= 20 and len(parsed[-1]) == 2
    assert [turn for part in parsed for turn in part] == [row[2:] for row in rows]


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(format_conversations(turns(spark, []))).collect() == []


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(start="###")

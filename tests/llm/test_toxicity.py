"""Tests for toxicity scoring on synthetic documents, using invented words in place of insults."""

import random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from clickmill.llm import queries
from clickmill.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.samples import collect_and_check_columns, documents, edited, words
from tests.samples import make_df

INSULTS = ["zorgblat", "QUUXWAD", "fnördish"]


def make_sentences(rng: random.Random, count: int) -> list[str]:
    return [" ".join(words(rng, rng.randint(3, 9))) + "." for _ in range(count)]


def make_rare_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)]


def labels(spark, rows):
    return make_df(spark, rows, "doc_id BIGINT, toxic INT")


def train_and_flag_texts(
    spark, examples: list[tuple], texts: list[str], **limits
) -> set[str]:
    """Train on (text, label) examples and return the ``texts`` predicted to be toxic."""
    doc_rows, label_rows = (list(enumerate(column)) for column in zip(*examples))
    model = train_toxicity(
        documents(spark, doc_rows), labels(spark, label_rows), **limits
    )
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return {row.text for row in scored_df.filter("predicted = 1").collect()}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    doc_rows = [(None, "zorgblat"), (900, None), (901, "")]
    label_rows = [(None, 1), (900, 0), (901, None)]
    for doc_id in range(400):
        sentences = make_sentences(rng, rng.randint(1, 12))
        if doc_id % 5 == 0:
            position = rng.randint(0, len(sentences))
            sentences.insert(position, f"{words(rng, 1)[0]} {INSULTS[doc_id % 3]}!")
        doc_rows.append((doc_id, " ".join(sentences)))
        label_rows.append((doc_id, int(doc_id % 5 == 0 or doc_id == 7)))
    return train_toxicity(
        documents(spark, doc_rows + doc_rows[5:9]),
        labels(spark, label_rows + label_rows[:9]),
        300,
    )


def test_reports_offending_sentence_spans(spark, model):
    rng = random.Random(12)
    before = " ".join(make_sentences(rng, 5))
    after = "\n".join(make_sentences(rng, 5))
    text = f"{before} You quuxwad! {after}\nA FNÖRDISH one"
    [row] = collect_and_check_columns(
        score_toxicity(documents(spark, [(1, text)]), model)
    )
    assert row.predicted == 1
    assert [span.sentence for span in row.offending] == [
        "You quuxwad! ",
        "A FNÖRDISH one",
    ]
    assert all(
        text.encode()[s.start : s.end].decode() == s.sentence for s in row.offending
    )
    assert row.score >= max(span.score for span in row.offending)


def test_flags_trailing_insult_but_not_long_clean_text(spark, model):
    long_text = " ".join(make_sentences(random.Random(13), 30_000))
    rows = [
        (1, long_text),
        (2, f"{long_text} zorgblat"),
        (3, None),
        (4, ""),
        (None, "\n"),
        (4, ""),
    ]
    result = score_toxicity(documents(spark, rows), model).collect()
    assert len(result) == len(rows)
    assert {row.doc_id for row in result if row.predicted or row.offending} == {2}
    assert all(0 <= row.score <= 1 for row in result)


@pytest.mark.parametrize(
    ("edits", "limits"), [(0, {}), (5, {}), (5, {"max_bytes": 200_000})]
)
def test_duplicated_long_toxic_text_does_not_mask_other_insults(spark, edits, limits):
    rng = random.Random(14)
    clean_texts = [" ".join(make_sentences(rng, 4)) for _ in range(380)]
    toxic_texts = [
        " ".join([*make_sentences(rng, 4), INSULTS[index % 3]]) for index in range(120)
    ]
    # A third of the training rows are exact or near duplicates of one long synthetic toxic text.
    base_words = make_rare_words(rng, 1000)
    duplicates = [
        " ".join([*edited(rng, base_words, edits), INSULTS[0]]) for _ in range(200)
    ]
    examples = [(text, 0) for text in clean_texts[:320]] + [
        (text, 1) for text in toxic_texts[:80] + duplicates
    ]
    held_out_texts = [*clean_texts[320:], *toxic_texts[80:], " ".join(base_words[:200])]
    assert train_and_flag_texts(spark, examples, held_out_texts, **limits) == set(
        toxic_texts[80:]
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(15)
    insults = make_rare_words(rng, 400)
    examples = [
        (f"{insult}{'!' * count}", 1) for insult in insults for count in range(16)
    ]
    examples += [(f"{insult}?", 1) for insult in insults[:300]]
    examples += [(word, 0) for word in make_rare_words(rng, 8000)]
    assert train_and_flag_texts(spark, examples, insults + words(rng, 50)) == set(
        insults
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_score_is_near_zero_without_toxic_training_examples(spark, marks):
    docs_df = documents(spark, [(1, "zorgblat")])
    [row] = score_toxicity(
        docs_df, train_toxicity(docs_df, labels(spark, marks))
    ).collect()
    assert row.score < 0.01


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    held_out_df = scores_df.join(queries.load(spark, data_dir, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = held_out_df.select(
        F.expr("sum(predicted * toxic)"), F.sum("predicted"), F.sum("toxic")
    ).first()
    # Some documents labelled toxic were later overwritten with junk, so perfect recall is impossible.
    assert true_positives / actual_positives > 0.85
    assert true_positives / predicted_positives > 0.95

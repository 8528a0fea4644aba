"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random

from clickmill.llm.pii import BASE_RECOGNIZERS, detect_and_redact_pii
from tests.llm import brute_force
from tests.llm.samples import collect_and_check_columns, documents

CARD_NUMBER = "4111 1111 1111 1111"


def run_pii_detection(spark, texts, *options) -> list:
    rows = collect_and_check_columns(
        detect_and_redact_pii(documents(spark, list(enumerate(texts))), *options)
    )
    return sorted(rows, key=lambda row: row.doc_id)


def test_base_recognizer_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        "a@b.example",
        "x.y+z@",
        "@",
        ".",
        "-",
        " ",
        " ",
        "_",
        "é",
        "🦩",
        "\n",
        "7",
        "+",
        "(",
    ]
    fragments += [
        "192.0.2.1",
        "256.1.1.1",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
        "version ",
    ]
    fragments += [
        CARD_NUMBER,
        "4111-1111-1111-1112",
        "30569309025904",
        "+1 (202) 555-0147",
        "+44 20 79",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    for row in run_pii_detection(spark, [*texts, None, "", "plain"], BASE_RECOGNIZERS):
        assert [tuple(span)[:3] for span in row.pii] == brute_force.find_pii_spans(
            row.text
        )
        assert (row.redacted_text == row.text) == (not row.pii)


def test_additional_recognizers_use_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN: GB82WEST12345698765432.": [("iban", 1.0)],
        "IBAN: GB83WEST12345698765432.": [],
        "SSN 078-05-1120": [("ssn", 0.6)],
        "SSN 000-05-1120": [],
        "part 078-05-1120": [],
        "(202) 555-0147 is my phone": [("local_phone", 0.6)],
        "call about order 202-555-0147": [],
        f"phone {'x' * 50} 202-555-0147": [],
        "call +1 (202) 555-0147": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    actual = {
        row.text: [(s.kind, s.score) for s in row.pii]
        for row in run_pii_detection(spark, cases)
    }
    assert actual == cases


def test_iban_match_excludes_following_word(spark):
    cases = {
        "BE68 5390 0754 7034 BIC GKCCBEBB": "[IBAN] BIC GKCCBEBB",
        "AT611904300234573201 EUR 20": "[IBAN] EUR 20",
        "ES91 2100 0418 4502 0005 1332 2024": "[IBAN] 2024",
        "GB82 WEST 1234 5698 7654 32 BANK": "[IBAN] BANK",
        "BE68539007547034 BE68539007547034": "[IBAN] [IBAN]",
    }
    assert {
        row.text: row.redacted_text for row in run_pii_detection(spark, cases)
    } == cases


def test_overlapping_spans_get_one_placeholder(spark):
    cases = {
        f"é🦩 a@b.example, {CARD_NUMBER}!": "é🦩 [EMAIL], [CARD]!",
        "me@192.0.2.1.example or 192.0.2.1": "[EMAIL] or [IP]",
        "+1 202 555 0147@b.example\ufeff": "[PHONE]\ufeff",
    }
    assert {
        row.text: row.redacted_text for row in run_pii_detection(spark, cases)
    } == cases


def test_long_inputs_and_many_spans_do_not_hang_or_overflow(spark):
    long_texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "+1" + " " * 300_000,
    ]
    *no_pii_rows, long_email_row, many_ips_row = run_pii_detection(
        spark, [*long_texts, "a@b" + ".c" * 100_000, "é 192.0.2.1;" * 20_000]
    )
    assert not any(row.pii for row in no_pii_rows)
    assert long_email_row.redacted_text == "[EMAIL]"
    assert many_ips_row.redacted_text == "é [IP];" * 20_000
    assert [span.start for span in many_ips_row.pii] == list(range(2, 240_000, 12))


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert (
        detect_and_redact_pii(documents(spark, [(None, CARD_NUMBER, None)] * 2)).count()
        == 2
    )
    assert detect_and_redact_pii(documents(spark, [])).collect() == []

"""PII detection and redaction using only built-in DataFrame functions, with no shuffle.

For each PII type, a regex finds candidate spans, a validator confirms them, and context words raise
or lower their score. The patterns limit backtracking, so runtime is roughly linear in the length
of the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.arrays import let, cumulative_sums
from clickmill.llm.frames import PassthroughColumns, sanitize_text

_CONTEXT_CHARS = 40
_POSITIVE_CONTEXT_BONUS = 0.3
_NEGATIVE_CONTEXT_PENALTY = 0.2
_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, score: DOUBLE>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one ``kind`` of PII.

    Non-overlapping matches of ``pattern`` are found left to right and filtered by ``valid``. Each
    starts with the base ``score``, which increases if one of the ``hints`` appears nearby and
    decreases if one of the ``doubts`` does. ``clue`` is a prefilter regex used to skip texts.
    """

    kind: str
    pattern: str
    score: float
    hints: str
    doubts: str
    valid: Callable[[Column], Column] = F.isnotnull
    clue: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn_check(match: Column) -> Column:
    """Validate the Luhn checksum: double every second digit from the right and sum all digits."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), weight_digit)
    checksum = F.aggregate(values, F.lit(0), lambda total, value: total + value)
    return F.when(_digit_count_validator(14, 19)(match), checksum % 10 == 0)


def _passes_iban_check(match: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and A-Z read as 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    compact = F.replace(match, F.lit(" "))
    characters = F.split(F.regexp_replace(compact, "^(....)(.*)", "$2$1"), "")
    return F.length(compact).between(15, 34) & (
        F.aggregate(characters, F.lit(0), update_remainder) == 1
    )


# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the
# first. The country code is the only way to tell that the next word is not part of the IBAN.
_IBAN_FULL_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_GROUP = "(?: ?[A-Z0-9]{4})"
_IBAN_ENDINGS = [
    *(
        f"(?<=(?:{codes})..){_IBAN_GROUP}{{{count}}}"
        for count, codes in _IBAN_FULL_GROUPS.items()
    ),
    _IBAN_GROUP + "{2,7}(?: ?[A-Z0-9]{1,3})?",
]

_PHONE_POSITIVE_CONTEXT = "phone|telephone|tel|call|mobile|cell|fax"
_NUMBER_NEGATIVE_CONTEXT = "order|invoice|serial|tracking|isbn|sku"

# Distinctive enough to reach the default threshold in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        hints="email|e-mail|mail|contact",
        doubts="example|placeholder",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        hints="ip|host|server|client|address",
        doubts="version|release|section",
        valid=_is_valid_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        hints="card|credit|debit|visa|mastercard|amex",
        doubts=_NUMBER_NEGATIVE_CONTEXT,
        valid=_passes_luhn_check,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        hints=_PHONE_POSITIVE_CONTEXT,
        doubts=_NUMBER_NEGATIVE_CONTEXT,
        valid=_digit_count_validator(10, 15),
    ),
)

# The last two are prone to false positives, so they need a positive context word to reach the
# default threshold.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:" + "|".join(_IBAN_ENDINGS) + r")\b",
        0.8,
        hints="iban|account|bank|transfer",
        doubts=_NUMBER_NEGATIVE_CONTEXT,
        valid=_passes_iban_check,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        hints="ssn|social security|taxpayer",
        doubts=_NUMBER_NEGATIVE_CONTEXT,
        valid=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        hints=_PHONE_POSITIVE_CONTEXT,
        doubts=_NUMBER_NEGATIVE_CONTEXT,
    ),
)


def detect_and_redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the PII spans that score at least ``min_score`` and a redacted copy of the text.

    ``pii`` lists each span's ``kind``, ``start``, ``end`` (in code points, end exclusive) and
    ``score``, sorted by start and then by the order of ``recognizers``. Spans of different kinds
    may overlap. ``redacted_text`` replaces each span, or group of overlapping spans, with a
    placeholder such as ``[EMAIL]``, named after the first span's kind.

    Null or empty text has no spans and is returned unchanged. Rows are processed independently.
    """
    passthrough = PassthroughColumns(docs, "text")

    def scan_text(text: Column) -> Column:
        candidates = [
            _find_spans(text, recognizer, order)
            for order, recognizer in enumerate(recognizers)
        ]
        spans = F.filter(F.concat(*candidates), lambda span: span["score"] >= min_score)
        return let(
            F.sort_array(spans),
            lambda spans: build_result(
                _drop_internal_fields(spans), _redact(text, spans)
            ),
        )

    def build_result(spans: Column, text: Column) -> Column:
        return F.struct(
            spans.cast(_SPANS_TYPE).alias("pii"), text.alias("redacted_text")
        )

    prefilter = "|".join(sorted({recognizer.clue for recognizer in recognizers}))
    findings = F.when(F.col("text").rlike(prefilter), let(sanitize_text(), scan_text))
    findings = findings.otherwise(build_result(F.array(), F.col("text")))
    result_df = passthrough.rows.select("*", F.inline_outer(F.array(findings)))
    return passthrough.restore(result_df, "pii", "redacted_text")


def _find_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return the valid matches as spans with both code point and byte offsets.

    The text is split into alternating gap and match segments, whose cumulative lengths give the
    offsets.
    """

    def split_segments(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        pairs = F.zip_with(
            gaps, matches, lambda gap, match: F.array(gap, F.nvl(match, F.lit("")))
        )
        return F.flatten(pairs)

    def build_spans(segments: Column, valid_indices: Column) -> Column:
        def build_span(ends: Column, index: Column) -> Column:
            before = F.right(segments[index - 1], F.lit(_CONTEXT_CHARS))
            after = F.left(segments[index + 1], F.lit(_CONTEXT_CHARS))
            return F.struct(
                ends["chars"][index - 1].alias("start"),
                F.lit(order).alias("order"),
                ends["chars"][index].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(F.concat_ws(" ", before, after), recognizer).alias(
                    "score"
                ),
                ends["bytes"][index - 1].alias("first_byte"),
                ends["bytes"][index].alias("end_byte"),
            )

        ends = F.struct(
            cumulative_sums(
                F.transform(segments, lambda segment: F.length(segment))
            ).alias("chars"),
            cumulative_sums(
                F.transform(segments, lambda segment: F.octet_length(segment))
            ).alias("bytes"),
        )
        return let(
            ends, lambda ends: F.transform(valid_indices, lambda i: build_span(ends, i))
        )

    def locate_matches(matches: Column) -> Column:
        indices = F.transform(
            matches, lambda match, i: F.when(recognizer.valid(match), 2 * i + 1)
        )
        return let(
            F.array_compact(indices),
            lambda valid_indices: F.when(
                F.size(valid_indices) == 0, F.array()
            ).otherwise(
                let(
                    split_segments(matches),
                    lambda segments: build_spans(segments, valid_indices),
                )
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

    adjustment = _POSITIVE_CONTEXT_BONUS * has_keyword(
        recognizer.hints
    ) - _NEGATIVE_CONTEXT_PENALTY * has_keyword(recognizer.doubts)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 6)


def _drop_internal_fields(spans: Column) -> Column:
    fields = ("kind", "start", "end", "score")
    return F.transform(
        spans, lambda span: F.struct(*[span[name].alias(name) for name in fields])
    )


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing by byte because code point lookups require a scan.

    With starts and ends sorted independently, unredacted gaps occur exactly where a start is at or
    after the previous end.
    """

    def build_redacted_text(inputs: Column) -> Column:
        text_bytes, ends = inputs["data"], inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        def redact_span(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = slice_text(ends[index], span["first_byte"])
            return F.when(span["first_byte"] >= ends[index], F.concat(gap, placeholder))

        suffix = slice_text(F.element_at(ends, -1), F.length(text_bytes))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    ends = F.array_prepend(F.sort_array(spans["end_byte"]), 0)
    return let(
        F.struct(text.cast("binary").alias("data"), ends.alias("ends")),
        build_redacted_text,
    )

"""Tests for parsing and validating JSON messages."""

from collections import Counter
from clickmill.sources.documents import parse_json
from clickmill.streaming.restaurants import validate_messages
from tests.samples import at, count_rows, create_messages_df, payload

# Synthetic payloads, deliberately malformed.
INVALID_JSON_PAYLOADS = [
    '{"a":1',
    '{"a":1} tail',
    '{"a":1}{"a":2}',
    '{"a":1}]',
    "1,2",
    "503 Bad",
    "{'a':1}",
    '{"a":NaN}',
]


def test_parse_json_infers_common_schema(spark):
    messages_df = create_messages_df(
        spark,
        [
            {"a": 1, "VOID": 7},
            {"a": 2.5, "b c": {"d": [1, 2]}, "VOID": "x"},
            [{"a": 3}, {"a": 4}],
            "{oops",
            "",
        ],
    )
    parsed_df = parse_json(messages_df, "msg_value")
    assert dict(parsed_df.dtypes) == {
        "VOID": "string",
        "a": "double",
        "b c": "struct<d:array<bigint>>",
        "corrupt_record": "string",
    }
    assert count_rows(parsed_df, "a", "VOID", "corrupt_record") == Counter(
        [
            (1, "7", None),
            (2.5, "x", None),
            (3, None, None),
            (4, None, None),
            (None, None, "{oops"),
        ]
    )


def test_validation_assigns_first_matching_status(spark):
    valid_doc = {"restaurant_id": "r1", "name": "Vim"}
    type_mismatches = [
        {"borough": 1},
        {"address": []},
        {"address": "x"},
        {"address": {"zipcode": 7}},
    ]
    type_mismatches += [
        {"address": {"coord": coord}}
        for coord in (["1"], [1, "2"], [True], [[1]], 1, "[1]")
    ]
    cases = {
        "empty": [None, "", " \n\t"],
        "bad_json": INVALID_JSON_PAYLOADS,
        "bad_shape": ["503", "null", '"{}"', [valid_doc, None], [[]]],
        "missing_field": [
            {},
            [valid_doc, {"name": "Vim", "borough": 1}],
            valid_doc | {"name": ""},
            valid_doc | {"name": 1},
        ],
        "bad_type": [valid_doc | overrides for overrides in type_mismatches],
        "ok": [
            [],
            [valid_doc, valid_doc],
            valid_doc | {"Borough": 1, "cuisine": None, "address": {"coord": []}},
            '{"restaurant_id":"r","name":" ",'
            '"address":{"coord":[1,2.5,1e3,null,1e-40,0.000000000000000000000001]}}',
        ],
    }
    expected = Counter(
        (payload(value), status) for status, values in cases.items() for value in values
    )
    validated_df = validate_messages(
        create_messages_df(spark, [text for text, _ in expected])
    )
    assert count_rows(validated_df, "msg_value", "status") == expected

"""Tests for the message format. All messages are synthetic, and many are deliberately malformed."""

import json
from collections import Counter
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    make_df,
    make_message,
    post,
    collect_dicts,
    collect_tuples,
    values,
)
from threadmill.operators.dumps import parse_dump_lines
from threadmill.operators.messages import encode_posts, parse_messages
from threadmill.reports.topic import conflicts, schema_census
from threadmill.schemas import (
    ENVELOPE_SCHEMA,
    MESSAGE_SCHEMA,
    POST_COLUMNS,
    POSTS_SCHEMA,
)

STRATEGIES_BY_TYPE = {
    "string": st.text(),
    "int": st.integers(-(2**31), 2**31 - 1),
    "timestamp": st.datetimes(timezones=st.just(UTC)),
}
POST_STRATEGY = st.fixed_dictionaries(
    {
        field.name: st.none() | STRATEGIES_BY_TYPE[field.dataType.simpleString()]
        for field in POSTS_SCHEMA
    }
)


def as_topic(spark, payloads):
    return make_df(
        spark, ENVELOPE_SCHEMA, [make_message(*entry) for entry in enumerate(payloads)]
    )


def parse(spark, payloads) -> list[dict]:
    return collect_dicts(
        parse_messages(as_topic(spark, payloads), MESSAGE_SCHEMA.names).orderBy(
            "msg_offset"
        )
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(POST_STRATEGY, min_size=10))
def test_encode_parse_round_trip(spark, posts):
    parsed_df = parse_messages(encode_posts(make_df(spark, POSTS_SCHEMA, posts)))
    assert collect_dicts(parsed_df.select(*POST_COLUMNS)) == posts


def test_encoded_message_has_all_keys_in_order_and_epoch_timestamp(spark):
    record = post("é", created_utc=datetime.fromtimestamp(1738566309.25, UTC))
    (value,) = values(encode_posts(make_df(spark, POSTS_SCHEMA, [record])), "msg_value")
    expected = dict.fromkeys(POST_COLUMNS) | record | {"created_utc": 1738566309.25}
    assert list(json.loads(value.decode("utf-8")).items()) == list(expected.items())


def test_reject_reasons(spark):
    cases = {
        None: "empty",
        "": "empty",
        " ": "malformed",
        "null": "malformed",
        "not json": "malformed",
        b"\x00\xff\xfe": "malformed",
        '[{"id": "a", "text": "t"}]': "malformed",
        '{"id": "a", "text": "t"': "malformed",
        '{"id": "a", "text": "t", "upvotes": "7", "url": "cut': "malformed",
        "{}": "missing_id",
        '{"ID": "a", "text": "t"}': "missing_id",
        '{"id": "a", "title": "t"}': "missing_text",
        '{"id": "a", "text": null}': "missing_text",
        '{"id": "", "text": ""}': None,
        '{"id": "a", "text": "t", "extra": [1], "_damage": "x"}': None,
        '{"upvotes": {"id": null}, "id": "a", "text": "t"}': None,
    }
    reasons = (row["reject_reason"] for row in parse(spark, cases))
    assert dict(zip(cases, reasons, strict=True)) == cases


def test_truncated_message_parses_to_all_nulls(spark):
    (parsed,) = parse(spark, ['{"id": "a", "text": "t", "created_utc": 5, "url": "cut'])
    assert [parsed[name] for name in MESSAGE_SCHEMA.names] == [None] * len(
        MESSAGE_SCHEMA
    )


def test_distinguishes_syntax_errors_from_type_mismatches_at_any_position(spark):
    def parse_keys(text: str) -> list[str] | None:
        try:
            return list(json.JSONDecoder().raw_decode(text)[0])
        except ValueError:
            return None

    valid_json = json.dumps(
        {"upvotes": "7", "id": "a", "extra": [1, {"b": None}], "text": 'é "t"'}
    )
    truncated = [valid_json[:end] for end in range(1, len(valid_json) + 1)]
    missing_one_char = [
        valid_json[:index] + valid_json[index + 1 :]
        for index in range(1, len(valid_json))
    ]
    payloads = truncated + missing_one_char
    expected = [parse_keys(text) for text in payloads]
    is_malformed = [
        row["reject_reason"] == "malformed" for row in parse(spark, payloads)
    ]
    assert is_malformed == [keys is None for keys in expected]
    field_counts_df = (
        schema_census(as_topic(spark, payloads)).groupBy("field_name").sum("messages")
    )
    assert dict(collect_tuples(field_counts_df)) == Counter(
        key for keys in expected for key in keys or ()
    )


def test_schema_census_infers_integer_or_float_from_notation(spark):
    expected_types = {
        "7": "integer",
        "-0": "integer",
        "9" * 25: "integer",
        "9" * 50: "integer",
    }
    expected_types |= {
        "7.0": "float",
        "7e0": "float",
        "1e400": "float",
        "9" * 25 + ".0": "float",
    }
    topic_df = as_topic(
        spark, [f'{{"{number}": {number}}}' for number in expected_types]
    )
    assert (
        dict(collect_tuples(schema_census(topic_df), "field_name", "json_type"))
        == expected_types
    )


def test_invalid_count_is_null_without_affecting_other_fields(spark):
    invalid_counts = ["7", "", 7.0, 2**31, 10**30, True, [7], {"num_comments": 1}]
    rows = parse(
        spark,
        [{"upvotes": count} | post("a", num_comments=3) for count in invalid_counts],
    )
    assert {(row["upvotes"], row["id"], row["num_comments"]) for row in rows} == {
        (None, "a", 3)
    }


def test_non_string_values_in_string_field_parse_as_json_text(spark):
    payloads = ['{"id": 12}', '{"id": true}', '{"id": [1,2]}', b'{"id": "a\xffb"}']
    assert [row["id"] for row in parse(spark, payloads)] == [
        "12",
        "true",
        "[1,2]",
        "a�b",
    ]


def test_supported_timestamp_formats_parse_to_same_instant(spark):
    equivalent = [
        "1738566309.0",
        "1738566309",
        "1.738566309E9",
        '"1738566309"',
        '"2025-02-03T07:05:09Z"',
    ]
    invalid = ["1738566309000", "1e400", '"soon"', '"NaN"', "true", "[1]", "null"]
    rows = parse(
        spark, [f'{{"created_utc": {literal}}}' for literal in equivalent + invalid]
    )
    instant = datetime(2025, 2, 3, 7, 5, 9, tzinfo=UTC)
    assert [row["created_utc"] for row in rows] == [instant] * len(equivalent) + [
        None
    ] * len(invalid)


def parse_as_messages_and_dump(spark, payloads: list[str]) -> list[list[dict]]:
    lines_df = make_df(spark, "number int, raw_line string", list(enumerate(payloads)))
    return [
        parse(spark, payloads),
        collect_dicts(parse_dump_lines(lines_df).orderBy("number")),
    ]


def test_numbers_in_string_field_are_preserved_verbatim(spark):
    literals = [
        "1.10",
        "12e3",
        "12345678.5",
        "1e400",
        "2e400",
        "-0",
        "-1E-7",
        "9" * 1_200,
    ]
    literals += ['[1.10,{"a":2e3,"1.0":"7.0"}]']
    payloads = [
        f'{{"url": "x \\" 1.50", "id": {literal}, "num_comments": -3}}'
        for literal in literals
    ]
    for rows in parse_as_messages_and_dump(spark, payloads):
        assert [row["id"] for row in rows] == literals
        assert {(row["url"], row["num_comments"]) for row in rows} == {('x " 1.50', -3)}


def test_accepts_oversized_numbers_and_rejects_malformed_numbers(spark):
    fields = [f'"{key}": {"9" * 1_200}' for key in ("num_comments", "unknown")]
    fields += ['"a": 01', '"a": 1.', '"a": -', '"a": 1e', "7: 1"]
    payloads = [f'{{{field}, "id": "a", "text": "t"}}' for field in fields]
    for rows in parse_as_messages_and_dump(spark, payloads):
        assert [row["reject_reason"] for row in rows] == [None] * 2 + ["malformed"] * 5
        assert [(row["id"], row["num_comments"]) for row in rows[:2]] == [
            ("a", None)
        ] * 2


def test_fractional_seconds_are_rounded_once(spark):
    literals = ["1738566309.1234564", '"1738566309.1234564"', "1.7385663091234564e9"]
    payloads = [
        f'{{"id": "a", "text": "t", "created_utc": {literal}}}' for literal in literals
    ]
    assert {row["created_utc"].microsecond for row in parse(spark, payloads)} == {
        123_456
    }
    assert conflicts(as_topic(spark, payloads)).isEmpty()

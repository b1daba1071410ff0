"""Tests for link, text and time functions. Time tests also cover a non-UTC session time zone."""

import re
import sys
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from tests.builders import evaluate
from threadmill.functions import links, text, times
from threadmill.sources.settings import session_settings

SAMPLE_TIMESTAMP = datetime(2025, 2, 3, 7, 5, 9, tzinfo=UTC)


def assert_evaluates_to(spark, expression, data_type: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, data_type, cases), strict=True))
        == cases
    )


def test_extract_first_link(spark):
    cases = {
        "a https://x.example/1 b http://y.example/2": "https://x.example/1",
        "[s](https://x.example/1).": "https://x.example/1).",
        "xhttp://x.example": "http://x.example",
        "word " * 20_000 + "http://last.example": "http://last.example",
        "HTTPS://X.EXAMPLE": None,
        "www.x.example ftp://x.example": None,
        "https:// x.example": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, links.extract_first_link("x"), "string", cases)


def test_link_delimiters_are_exactly_the_whitespace_characters(spark):
    characters = [chr(code) for code in (*range(0x3100), 0xFEFF, sys.maxunicode)]
    extracted_links = evaluate(
        spark,
        links.extract_first_link("x"),
        "string",
        (f"http://a{c}b" for c in characters),
    )
    assert [link == "http://a" for link in extracted_links] == [
        c.isspace() for c in characters
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["http://", "https://", " "]) | st.text()), min_size=20
    )
)
def test_extract_links_matches_python_regex(spark, fragment_lists):
    bodies = ["".join(fragments) for fragments in fragment_lists]
    expected = [re.findall(r"https?://\S+", body) for body in bodies]
    assert evaluate(spark, links.extract_links("x"), "string", bodies) == expected


def test_source_link_falls_back_to_posted_link(spark):
    cases = {
        "see http://a.example": "http://a.example",
        "plain": "posted",
        None: "posted",
    }
    assert_evaluates_to(spark, links.source_link("x", lit("posted")), "string", cases)


def test_absolute_link_adds_no_slash(spark):
    cases = {"/p": "https://f.example/p", "p": "https://f.examplep", None: None}
    assert_evaluates_to(
        spark, links.absolute_link("x", "https://f.example"), "string", cases
    )


def test_extract_host(spark):
    cases = {
        "https://WWW.Site.example:8080/a": "site.example",
        "http://www.www.example?q": "www.example",
        "https://ÄB.example#top": "Äb.example",
        "https://www.": None,
        "https:///path": None,
        "HTTPS://site.example": None,
        " https://site.example": None,
        None: None,
    }
    assert_evaluates_to(spark, links.extract_host("x"), "string", cases)


def test_author_name(spark):
    assert_evaluates_to(
        spark, text.author_name("x"), "string", {"ann": "ann", "": "", None: "None"}
    )


def test_extract_distinct_terms(spark):
    cases = {
        "It's 3.5% NAÏVE, it_is 日本!": ["it", "s", "3", "5", "naïve", "is", "日本"],
        "?!": [],
    }
    assert_evaluates_to(spark, text.extract_distinct_terms("x"), "string", cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_timestamps_from_epoch_seconds_and_strings(spark, ansi):
    epoch_cases = {
        1738566309.0: SAMPLE_TIMESTAMP,
        1738566309.000001: SAMPLE_TIMESTAMP.replace(microsecond=1),
        -0.25: datetime(1969, 12, 31, 23, 59, 59, 750_000, UTC),
        1738566309000.0: None,
        1e300: None,
        None: None,
    }
    string_cases = {
        "1738566309": SAMPLE_TIMESTAMP,
        "1.738566309E9": SAMPLE_TIMESTAMP,
        "1738566309.2499996": SAMPLE_TIMESTAMP.replace(microsecond=250_000),
        "2025-02-03T07:05:09": SAMPLE_TIMESTAMP,
        "2025-02-03T07:05:09Z": SAMPLE_TIMESTAMP,
        "2025-02-03T09:05:09+02:00": SAMPLE_TIMESTAMP,
        "2025-02-03T07:05": SAMPLE_TIMESTAMP.replace(second=0),
        "2025-02-30T07:05:09": None,
        "9999-12-31T23:59:59-01:00": None,
        "1e30": None,
        "now": None,
        "": None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_evaluates_to(
            spark, times.from_epoch_seconds(col("x")), "double", epoch_cases
        )
        assert_evaluates_to(spark, times.from_text(col("x")), "string", string_cases)


def test_date_parts_are_in_utc(spark):
    date_parts = struct(
        *(func("x") for func in (times.utc_week, times.utc_date, times.utc_hour))
    )
    timestamps = [
        datetime(2025, 2, 3, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    assert [
        tuple(row.values())
        for row in evaluate(spark, date_parts, "timestamp", timestamps)
    ] == [
        (date(2025, 2, 3), date(2025, 2, 3), 0),
        (date(1969, 12, 29), date(1969, 12, 31), 23),
    ]


def test_format_utc_truncates_fractional_seconds_and_ignores_dst(spark):
    cases = {
        SAMPLE_TIMESTAMP.replace(microsecond=999_999): "2025-02-03 07:05:09 UTC",
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC): "2025-03-09 02:30:00 UTC",
        datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC): "9999-12-31 23:59:59 UTC",
        None: None,
    }
    assert_evaluates_to(spark, times.format_utc("x"), "timestamp", cases)

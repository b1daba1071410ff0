"""Tests for the indexed secret scan against a brute-force scan of every text with every rule.

All credentials in this file are fake test values and grant no access.
"""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from threadmill.llm.secret_scan import FORMAT_RULES, RULES, find_secrets
from threadmill.llm.trigrams import (
    Query,
    build_index,
    build_trigram_query,
    search_index,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
    *((rule.kind, rule.pattern, 0, 1) for rule in FORMAT_RULES),
]

# Fake values matching each credential format.
FILLER = "X" * 40
SAMPLE_SECRETS = [
    "-----BEGIN TEST PRIVATE KEY-----\nmadeup\n-----END TEST PRIVATE KEY-----",
    *(prefix + FILLER for prefix in ("ghp_", "glpat-", "xoxb-", "AIza", "sk_live_")),
    f"eyJ{FILLER}.eyJ{FILLER}.{FILLER}",
    f"authorization: Bearer {FILLER}",
    "ftp://nobody:made-up@host.example",
]
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "APIKEY",
    "secret",
    "toKen",
    "AKIA",
    "MADEUP00",
]
FRAGMENTS += ["0a1b2c", "0" * 12, "=", ": ", "'", '"', " ", "\n", "😀", "İ", "é"]


def brute_force_spans(text: str | None) -> tuple:
    spans = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return tuple((start, stop, kind) for start, _, stop, kind in sorted(spans))


def matches_trigram_query(query: Query, text: str) -> bool:
    choice_matches = (
        any(matches_trigram_query(subquery, text) for subquery in choice)
        for choice in query.choices
    )
    return all(trigram in text.lower() for trigram in query.trigrams) and all(
        choice_matches
    )


def test_matches_brute_force(spark, either_size):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(200)]
    texts += [
        "secret: token: made-up",
        "token=12345",
        "token=123456",
        "AKIA" + "X" * 15,
    ]
    texts += [
        "AKIA" + "X" * 16,
        "f" * 23,
        f"{generate_text(50_000, 1)} password=made-up",
    ]
    texts += [f"😀 {'f' * 24} " * 5_000, *SAMPLE_SECRETS, " ".join(SAMPLE_SECRETS)]
    rows = (
        make_doc_rows(texts)
        + make_edge_case_rows()
        + [(None, "token=made-up", None), (0, texts[1], None)] * 2
    )
    expected = Counter((doc_id, brute_force_spans(text)) for doc_id, text, _ in rows)
    assert {span[2] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert rows_of(find_secrets(documents(spark, rows)), "doc_id", "spans") == expected


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if not build_trigram_query(rule.pattern)] == [
        "hex"
    ]
    assert build_trigram_query(r"\bAKIA\w+") == Query(frozenset({"aki", "kia"}))


@pytest.mark.parametrize(
    "pattern", [r"\p{L}abc", "[a[bc]]def", "[a-c&&b]def", "(?iu)ask", "abc|d"]
)
def test_unindexable_pattern_yields_empty_query(pattern):
    assert not build_trigram_query(pattern)


@pytest.mark.parametrize(
    "pattern",
    [
        "ab(cd|e)?fg+hij",
        "(abc)*def(ghi)+",
        "x[^a]yz[a-b]{2,3}w",
        r"(?i)ab.cde|f\dghi",
        RULES[0].pattern,
    ],
)
@settings(max_examples=40, deadline=None, database=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert build_trigram_query(pattern)
    assert matches_trigram_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
    )


def test_saved_index_prunes_candidates(spark, tmp_path):
    docs_df = documents(
        spark, make_doc_rows(["token=made-up", "a token of thanks", "tok ken", "plain"])
    )
    build_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert (
        search_index(
            index_df, {"assign": build_trigram_query(RULES[0].pattern)}
        ).count()
        == 2
    )
    result_df = find_secrets(docs_df, index=index_df).filter("size(spans) > 0")
    assert rows_of(result_df, "doc_id", "spans") == {(0, ((0, 13, "assign"),)): 1}


def test_handles_empty_table_and_rules_without_trigrams(spark):
    assert not rows_of(find_secrets(documents(spark, [])))
    result_df = find_secrets(documents(spark, make_doc_rows(["0" * 24])), RULES[2:3])
    assert rows_of(result_df, "spans") == {(((0, 24, "hex"),),): 1}

"""Tests for the queries on full sample tables against SQL or Python reference implementations."""

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.builders import collect_dicts
from tests.llm import test_license_scan, test_mixing, test_secret_scan
from threadmill.llm import plain_sql, queries
from threadmill.llm.license_texts import TEMPLATES
from threadmill.llm.token_shards import default_tokenizer_file
from threadmill.plans.catalog import get_public_functions
from threadmill.sources.scratch import Frozen

QUERIES = [
    name for name in get_public_functions(queries) if name != "write_and_verify_tokens"
]


@pytest.fixture(scope="module")
def results(spark, data_root):
    """Yield a getter for each query's rows by ID. Queries run concurrently to avoid idle cores."""

    def run_query(name: str) -> dict[int, dict]:
        rows = collect_dicts(getattr(queries, name)(spark, str(data_root / "sf0.01")))
        rows_by_id = {next(iter(row.values())): row for row in rows}
        assert len(rows_by_id) == len(rows)
        return rows_by_id

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERIES}
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def table(data_root):
    def read_sorted_rows(name: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(
            data_root / "sf0.01" / f"{name}.parquet", columns=list(columns)
        )
        return sorted(tuple(row.values()) for row in arrow_table.to_pylist())

    return read_sorted_rows


def select_first_columns(rows_by_id: dict[int, dict], num_columns: int) -> list[tuple]:
    return sorted(tuple(row.values())[:num_columns] for row in rows_by_id.values())


@pytest.mark.parametrize(
    "name", ["repeated_passages", "jaccard_components", "quality_verdicts"]
)
def test_matches_sql(results, data_root, name):
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_root / "sf0.01/documents.parquet")).create_view(
            "documents"
        )
        expected = (
            conn.sql(getattr(plain_sql, name.upper())).to_arrow_table().to_pylist()
        )
    assert results(name) == {row["doc_id"]: row for row in expected}


def test_archiving_preserves_page_payloads(results, table):
    payloads = [
        (page_id, page.encode()) for page_id, page in table("pages", "page_id", "html")
    ]
    assert select_first_columns(results("archive_pages"), 5) == [
        (page_id, len(payload), sha256(payload).hexdigest(), "response", None)
        for page_id, payload in payloads
    ]


def test_flags_only_documents_containing_benchmark_items(results, table):
    benchmark_items = table("benchmark", "text")
    expected = [
        (doc_id, any(item in text for (item,) in benchmark_items))
        for doc_id, text in table("documents", "doc_id", "text")
    ]
    assert select_first_columns(results("benchmark_contamination"), 2) == expected


def test_main_text_matches_article_text(results, table):
    def extract_article(page: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    assert select_first_columns(results("page_main_text"), 4) == [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in table("pages", "page_id", "url", "html")
    ]


def test_token_frames_match_tokenizer_output(results, table):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    start = 0
    for doc_id, text in table("documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert select_first_columns(results("token_frames"), 4) == expected


def test_secret_spans(results, table):
    base_kinds = ("assign", "access", "hex")
    expected = []
    for doc_id, text in table("documents", "doc_id", "text"):
        spans = [
            f"{kind}:{start}:{stop}"
            for start, stop, kind in test_secret_scan.brute_force_spans(text)
        ]
        counts = (sum(span.startswith(kind) for span in spans) for kind in base_kinds)
        base_spans = ",".join(span for span in spans if span.startswith(base_kinds))
        expected.append(
            (doc_id, *counts, sha256(base_spans.encode()).hexdigest(), ",".join(spans))
        )
    assert select_first_columns(results("secret_spans"), 6) == expected


def test_each_source_meets_its_target(results, table):
    targets, _ = test_mixing.compute_targets(
        table("documents", "doc_id", "text", "source")
    )
    sampled_tokens = Counter()
    for row in results("source_mix").values():
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    assert dict(sampled_tokens) == pytest.approx(targets, rel=0.001)


def test_license_labels(results, table):
    expected = []
    for doc_id, text in table("documents", "doc_id", "text"):
        n_words, mentions, notices = test_license_scan.brute_force_licenses(
            text, TEMPLATES, 80
        )
        starts = [start for start, _ in mentions] or [None]
        labels = [
            ",".join(sorted({x[1] for x in hits}))
            for hits in (mentions, mentions + notices)
        ]
        score = max((notice[2] for notice in notices), default=0)
        expected.append(
            (doc_id, n_words, len(mentions), starts[0], starts[-1], *labels, score)
        )
    assert select_first_columns(results("license_labels"), 8) == expected


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "quality_verdicts", "secret_spans", "license_labels"],
)
def test_plans_have_no_python_operators_or_cross_joins(
    spark, data_root, results, monkeypatch, capsys, name
):
    for query_name in QUERIES:
        results(query_name)
    original_init = Frozen.__init__

    def explain_and_materialize(self, rows, **metrics):
        rows.explain()
        original_init(self, rows, **metrics)

    monkeypatch.setattr(Frozen, "__init__", explain_and_materialize)
    getattr(queries, name)(spark, str(data_root / "sf0.001")).explain()
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)

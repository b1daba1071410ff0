"""Tests for the quality rules against metrics computed in plain Python."""

from collections import Counter

from pyspark.sql.functions import length

from tests.llm.samples import (
    documents,
    replace_random_words,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    rows_of,
    split,
    sliding_windows,
)
from threadmill.llm.quality import assess_quality, filter_documents

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeat_starts = [
        i
        for i, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    passage = generate_text(15, seed=1)
    texts = [generate_text(80, seed, vocabulary=seed) for seed in range(1, 12)]
    texts += [
        generate_text(49, 2),
        generate_text(50, 3),
        "a b\n\n \na b\na b \n\n \n#*$%&|<>?",
        "a a a",
        "a a a a",
    ]
    texts += [
        f"{passage} {generate_text(30, 4)} {passage}",
        f"{passage} {generate_text(29, 4)} {passage}",
    ]
    rows = make_doc_rows(texts) + make_edge_case_rows()
    metric_rows = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text, _ in rows
    ]
    expected = Counter((*row, not row[-1]) for row in metric_rows)
    assert (
        rows_of(
            assess_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS, "kept"
        )
        == expected
    )


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, either_size
):
    menu_lines = [generate_text(20, seed) for seed in (100, 101, 102)]
    bodies = [generate_text(90, seed) for seed in range(7)]
    pages = [
        f"Page {n}  OF\t9 \n{body}\n\n" + "\n".join(menu_lines)
        for n, body in enumerate(bodies)
    ]
    mostly_boilerplate = "\n".join([*menu_lines, generate_text(30, seed=8)])
    duplicate_text = generate_text(70, seed=9)
    article = [generate_text(60, seed) for seed in (10, 11)]
    near_duplicates = [
        f"{article[0]}\n{replace_random_words(article[1], 1, seed)}"
        for seed in range(7)
    ]
    rows = make_doc_rows([*pages, mostly_boilerplate], None) + make_doc_rows(
        [*pages[:5], *[duplicate_text] * 9], "b", 10
    )
    rows += make_doc_rows(
        near_duplicates + [generate_text(50, seed) for seed in range(200, 340)],
        "c",
        100,
    )
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    filtered_df = filter_documents(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [(n, f"{body}\n") for n, body in enumerate(bodies)] + [
        row[:2] for row in rows[8:]
    ]
    assert rows_of(filtered_df, "doc_id", "text", "n_chars", "kept") == Counter(
        (doc_id, text, len(text), "theirs") for doc_id, text in expected
    )


def test_handles_empty_table(spark):
    assert not rows_of(assess_quality(documents(spark, [])))

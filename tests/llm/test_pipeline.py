"""End-to-end tests for the five pipeline stages on a corpus with injected bad rows."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.builders import append_parquet_file
from tests.conditions import losing_shuffle_outputs
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from threadmill.sources.folders import open_saved_table

BENCHMARK_ITEM = generate_text(30, seed=1_000)
BOILERPLATE = "Subscribe to our made-up letter"
CLEAN_ROWS = [(i, generate_text(100, i), "abc"[i % 3]) for i in range(60)]
BAD_ROWS_BY_STAGE = {
    "quality_rules": make_doc_rows(["too short", "again and " * 50], first_id=100),
    "near_duplicates": make_doc_rows(
        [CLEAN_ROWS[0][1], replace_random_words(CLEAN_ROWS[1][1], 1, 1)], first_id=200
    ),
    "decontamination": make_doc_rows(
        [f"{generate_text(70, 300)} {BENCHMARK_ITEM}"], first_id=300
    ),
}


def write_input_dataset(spark, input_dir: Path, rows) -> str:
    documents(spark, rows).write.parquet(str(input_dir / "documents.parquet"))
    benchmark_items = [{"item_id": 1, "text": BENCHMARK_ITEM}]
    append_parquet_file(
        input_dir / "benchmark.parquet",
        StructType.fromDDL("item_id long, text string"),
        benchmark_items,
    )
    return str(input_dir)


def read_stage_table(spark, output_dir: Path | str, stage: str):
    return spark.read.parquet(
        open_saved_table(spark, f"{output_dir}/{stage}").location()
    )


def test_each_stage_removes_its_bad_rows_despite_lost_shuffle_outputs(spark, tmp_path):
    rows = [
        (doc_id, f"{text}\n{BOILERPLATE}", source)
        for doc_id, text, source in CLEAN_ROWS
    ]
    input_dir = write_input_dataset(
        spark, tmp_path, sum(BAD_ROWS_BY_STAGE.values(), rows)
    )
    output_dir = str(tmp_path / "out")
    with losing_shuffle_outputs(spark):
        tokens_df = corpus_pipeline.run(spark, input_dir, output_dir)

    def collect_stage_rows(stage: str) -> Counter:
        return rows_of(
            read_stage_table(spark, output_dir, stage), "doc_id", "text", "source"
        )

    remaining = Counter(sum(BAD_ROWS_BY_STAGE.values(), CLEAN_ROWS))
    for stage, bad_rows in BAD_ROWS_BY_STAGE.items():
        remaining -= Counter(bad_rows)
        assert collect_stage_rows(stage) == remaining
    mixed_rows = list(collect_stage_rows("source_mix").elements())
    assert Counter(source for _, _, source in mixed_rows) == {"a": 10, "b": 20, "c": 30}
    assert rows_of(tokens_df, "doc_id") == Counter(row[:1] for row in mixed_rows)
    assert rows_of(corpus_pipeline.run(spark, input_dir, output_dir)) == rows_of(
        tokens_df
    )


@pytest.mark.parametrize(
    "rows, ids", [(make_edge_case_rows(), [-5, 9_005, 9_010, 9_010, None]), ([], [])]
)
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, tmp_path, rows, ids
):
    tokens_df = corpus_pipeline.run(
        spark, write_input_dataset(spark, tmp_path, rows), str(tmp_path / "out")
    )
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            read_stage_table(spark, tmp_path / "out", stage).dtypes
            == documents(spark, []).dtypes
        )
    clean_df = read_stage_table(spark, tmp_path / "out", "decontamination")
    assert rows_of(clean_df, "doc_id") == Counter((doc_id,) for doc_id in ids)
    mixed_df = read_stage_table(spark, tmp_path / "out", "source_mix")
    assert rows_of(tokens_df, "doc_id") == rows_of(mixed_df, "doc_id")

"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage writes its output
as Parquet for the next to read, so an interrupted run resumes after its last completed stage.

All stages except the last preserve their input columns, regardless of column names. Each handles
nulls in any column, duplicate rows and empty input. Long texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from threadmill.llm.decontamination import drop_contaminated
from threadmill.llm.jaccard import drop_near_duplicates
from threadmill.llm.mixing import cycling_weights, mix_documents
from threadmill.llm.quality import filter_documents
from threadmill.llm.queries import write_and_verify_tokens
from threadmill.llm.tables import CorpusData
from threadmill.sources import files
from threadmill.sources.folders import open_saved_table, save_table
from threadmill.sources.scratch import new_folder, releasing


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, null, repetitive and boilerplate-heavy texts.

    IDs are ignored, a null source is its own group, and duplicate rows are all kept or all dropped.
    """
    return filter_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (5-word shingles, Jaccard similarity >= 80%).

    Null IDs sort last, duplicate rows are reduced to one, and all texts without words are kept.
    """
    return drop_near_duplicates(docs, n=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, CorpusData(spark, sf_dir).benchmark())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to source weights 1, 2, 3, 1, ..., targeting the same total word count.

    Each row is sampled at most three times and keeps its ID. The null source sorts last, and rows
    without words are dropped.
    """
    return mix_documents(docs, cycling_weights(1, 2, 3))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards and read back each row's ``start``, ``n_tokens`` and checksum.

    Duplicate rows are all written. Null text encodes to just the end token, and null IDs sort last.
    If ``folder`` is omitted, the shards are temporary and last until the application ends.
    """
    return write_and_verify_tokens(docs, folder or new_folder(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Writes one table per stage to ``output_dir``, with the token files under ``shards``. Stages
    whose table is already complete are skipped. Output defaults to the shared scratch directory.
    """
    output_dir = output_dir or new_folder(spark)
    docs = CorpusData(spark, sf_dir).documents()
    for name, stage in STAGES:
        table = open_saved_table(spark, f"{output_dir}/{name}")
        if table is None:
            kwargs = {"folder": f"{output_dir}/shards"} if stage is write_tokens else {}
            with releasing():
                table = save_table(
                    stage(spark, docs, sf_dir, **kwargs), f"{output_dir}/{name}"
                )
        docs = spark.read.options(**files.STRICT_READ).parquet(table.location())
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables and the token shards"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    result_df = run(spark, args.tables, args.output)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

"""Queries that run each corpus operator on a full table and return one verifiable row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from threadmill.llm import warc
from threadmill.llm.archive import WarcArchive
from threadmill.llm.decontamination import find_benchmark_items
from threadmill.llm.expressions import split_words
from threadmill.llm.jaccard import find_similar_documents
from threadmill.llm.license_scan import find_licenses
from threadmill.llm.mixing import cycling_weights, plan_mix
from threadmill.llm.quality import assess_quality
from threadmill.llm.secret_scan import BASE_RULES, find_secrets
from threadmill.llm.site_templates import extract_main_text
from threadmill.llm.substrings import remove_repeated_passages
from threadmill.llm.tables import CorpusData
from threadmill.llm.token_shards import TokenShards, default_tokenizer_file
from threadmill.sources.scratch import new_folder


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every page as a WARC record in a content-addressed archive, and read it back."""
    archive = WarcArchive(spark, new_folder(spark))
    archive.write(warc.build_page_records(CorpusData(spark, data_dir).pages()))
    return archive.read().select(
        warc.extract_page_id(warc.header_field("head", "WARC-Record-ID")).alias(
            "page_id"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
        lower(F.hex("digest")).alias("payload_digest"),
        warc.header_field("head", "WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.header_field("head", "WARC-Refers-To")).alias(
            "refers_to"
        ),
        octet_length("record").cast("long").alias("record_bytes"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and highest similarity."""
    data = CorpusData(spark, data_dir)
    return find_benchmark_items(data.documents(), data.benchmark()).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document, and hash the remaining text."""
    return remove_repeated_passages(
        CorpusData(spark, data_dir).documents(), window=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256"),
        size("removed").cast("long").alias("n_intervals"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(CorpusData(spark, data_dir).pages())


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    docs = CorpusData(spark, data_dir).documents()
    return find_similar_documents(docs, n=4, percent=85, count_links=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag short, repetitive or mostly boilerplate documents."""
    return assess_quality(CorpusData(spark, data_dir).documents()).drop("text", "row")


def token_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back to report offsets and checksums."""
    return write_and_verify_tokens(
        CorpusData(spark, data_dir).documents(), new_folder(spark)
    )


def write_and_verify_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """Write token shards if they do not exist yet, then read back and checksum every frame."""
    shards = TokenShards(docs.sparkSession, folder)
    if not shards.exists():
        shards.write(docs, default_tokenizer_file())
    return shards.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans, with counts and a hash of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(CorpusData(spark, data_dir).documents()).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a mix with source weights 1, 2, 3, 1, ... takes from each document."""
    mix = plan_mix(CorpusData(spark, data_dir).documents(), cycling_weights(1, 2, 3))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, scored by maximum containment."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return find_licenses(CorpusData(spark, data_dir).documents()).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").cast("long").alias("first_word"),
        array_max("mentions.start").cast("long").alias("last_word"),
        format_labels("mentions.label").alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )

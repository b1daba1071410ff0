"""Tests for the array helpers and shuffle record packing used by the word-level operators."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import split
from threadmill.llm import ordered_sets, substrings
from threadmill.llm.chunks import TokenizedTexts, iter_chunks, rabin_karp, mix_bits
from threadmill.llm.parcels import BucketLayout, ShuffleSpec, plan_buckets, make_records
from threadmill.llm.staging import materialize


def simulate_shuffle(
    spec: ShuffleSpec, partitions: list[np.ndarray]
) -> dict[int, np.ndarray]:
    """Return each bucket's records after all shuffle hops, using a dict to simulate groupBy."""
    packed_tables = [spec.pack(records) for records in partitions]
    for hop in range(1, spec.buckets.hops + 1):
        rows_by_bucket = defaultdict(list)
        for row in pa.concat_tables(packed_tables).to_pylist():
            rows_by_bucket[row["bucket"]].append(row)
        records_by_bucket = {
            n: spec.unpack(pa.Table.from_pylist(rows))
            for n, rows in rows_by_bucket.items()
        }
        packed_tables = [
            spec.pack(records, hop, bucket)
            for bucket, records in records_by_bucket.items()
        ]
    return records_by_bucket


@given(st.lists(st.text(" \t\n\x0b\x1c\x85\xa0ab😀")))
def test_splits_words_only_on_ascii_whitespace(texts):
    words = TokenizedTexts.of(pa.array(texts, pa.string()))
    assert words.values.to_pylist() == [word for text in texts for word in split(text)]
    assert words.counts().tolist() == [len(split(text)) for text in texts]


def test_rolling_hashes_match_iff_windows_are_equal():
    values = np.random.default_rng(0).integers(3, size=2_000)
    starts = np.arange(len(values) - 5)
    hashes = rabin_karp(mix_bits(values), starts, starts + 6).tolist()
    windows = [tuple(values[start : start + 6]) for start in starts]
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


def test_chunking_is_independent_of_input_batch_size():
    table = pa.table({"text": ["x" * (37 * i % 500) for i in range(200)]})
    chunkings = [
        [
            chunk["text"].to_pylist()
            for chunk in iter_chunks(table.to_batches(batch_size), size=2_000)
        ]
        for batch_size in (1, 7, 200)
    ]
    assert chunkings[0] == chunkings[1] == chunkings[2]
    assert sum(chunkings[0], []) == table["text"].to_pylist()
    assert max(len("".join(chunk)) for chunk in chunkings[0]) < 2_500


def test_fan_out_is_bounded_for_any_bucket_count():
    for count in (1, 2, 512, 513, 25_000_000):
        layout = plan_buckets(count)
        assert (
            layout.fan_out <= 512
            and count <= layout.fan_out**layout.hops < 1.1 * count + 1
        )


def test_multi_hop_shuffle_colocates_equal_keys():
    record_dtype = np.dtype([("key", "<i8")])
    spec = ShuffleSpec(
        record_dtype,
        BucketLayout(3, 3),
        lambda r: mix_bits(r["key"]),
        lambda records: records,
    )
    partitions = [
        make_records(record_dtype, 500, key=np.arange(500) + 10 * n) for n in range(20)
    ]
    records_by_bucket = simulate_shuffle(spec, partitions)
    assert sum(map(len, records_by_bucket.values())) == 10_000
    assert all(
        (mix_bits(records["key"]) % 27 == n).all()
        for n, records in records_by_bucket.items()
    )


def test_passage_in_every_document_does_not_skew_buckets():
    def make_chunk(first_id: int) -> pa.RecordBatch:
        ids = np.arange(first_id, first_id + 1_000)
        return pa.record_batch(
            {"doc": ids, "variant": 0 * ids, "text": ["a b c d"] * 1_000}
        )

    layout = BucketLayout(4, 2)
    window_spec = ShuffleSpec(
        substrings._WINDOW_DTYPE,
        layout,
        substrings._fingerprint_partition_key,
        substrings._mark_repeats,
    )
    ngram_spec = ShuffleSpec(
        ordered_sets._POSTING,
        layout,
        ordered_sets._ngram_partition_key,
        ordered_sets._reroute_hot_ngrams,
    )
    for spec, build_records in (
        (window_spec, substrings._fingerprint_windows),
        (ngram_spec, ordered_sets._build_postings),
    ):
        records_by_bucket = simulate_shuffle(
            spec, [build_records(make_chunk(1_000 * i), 4) for i in range(16)]
        )
        bucket_sizes = [len(bucket) for bucket in records_by_bucket.values()]
        assert len(bucket_sizes) == 16 and max(bucket_sizes) < 1.3 * np.mean(
            bucket_sizes
        )


def test_materialize_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(2_000, numPartitions=1).selectExpr(
        "repeat(string(id), 2500) AS text"
    )
    with materialize(
        texts_df.mapInArrow(get_batch_sizes, "bytes long"), largest=F.max("bytes")
    ) as materialized:
        assert materialized.metrics["largest"] < 3 * 2**20

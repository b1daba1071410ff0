"""Tests for token shards against the tokenizer's output on full texts."""

import io
import os
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import make_df, collect_dicts
from tests.conditions import StoreUnavailableError
from tests.llm.samples import (
    documents,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    rows_of,
)
from threadmill.llm import token_shards
from threadmill.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from threadmill.llm.token_shards import TokenShards, default_tokenizer_file
from threadmill.llm.tokenizing import create_encoder
from threadmill.sources import files

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0  　'é😀-7", "  ", "the", "s", "ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def shards(spark, tmp_path) -> TokenShards:
    return TokenShards(spark, str(tmp_path / "token shards"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = create_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_round_trips_all_rows_in_doc_id_order(spark, shards, encode, end_id):
    rows = (
        make_doc_rows(generate_text(3_000, seed) for seed in range(30))[::-1]
        + make_edge_case_rows()
    )
    shards.write(
        documents(spark, rows),
        default_tokenizer_file(),
        end_id,
        shard_text_bytes=100_000,
    )
    actual = sorted(collect_dicts(shards.read()), key=lambda row: row["start"])
    token_ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in actual]
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row["doc_id"] for row in actual] == sorted_doc_ids
    assert [row["n_tokens"] for row in actual] == list(map(len, token_ids))
    assert [row["start"] for row in actual] == [
        0,
        *np.cumsum(list(map(len, token_ids)))[:-1],
    ]
    expected = [(doc_id, [*encode(text), end_id]) for doc_id, text, _ in rows]
    assert sorted(zip(sorted_doc_ids, token_ids), key=str) == sorted(expected, key=str)

    shard_paths = sorted(Path(shards.folder).rglob("tokens-*.zst"))
    compressed = io.BytesIO(b"".join(path.read_bytes() for path in shard_paths))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(shard_paths) > 3
    assert np.frombuffer(decompressed, "<u4" if end_id else "<u2").tolist() == sum(
        token_ids, []
    )


def test_decompresses_only_requested_frames(spark, shards, encode):
    rows = make_doc_rows(generate_text(200, seed) for seed in range(3))
    shards.write(documents(spark, rows), default_tokenizer_file())
    (shard_path,) = Path(shards.folder).rglob("tokens-*.zst")
    # Corrupt the first frame.
    shard_path.write_bytes(
        shard_path.read_bytes()[:60] + bytes(8) + shard_path.read_bytes()[68:]
    )
    requested_ids_df = make_df(spark, "doc_id long", [(1,), (1,), (77,), (None,)])
    start, length = (len(encode(text)) + 1 for _, text, _ in rows[:2])
    assert rows_of(shards.read(requested_ids_df), "doc_id", "start", "n_tokens") == {
        (1, start, length): 1
    }
    with pytest.raises(Exception, match="Frame 0"):
        shards.read().collect()


def test_lookup_uses_fewer_partitions_than_shards(spark, shards, encode, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARDS_PER_SUM", 3)
    rows = make_doc_rows(generate_text(200, seed) for seed in range(24))
    shards.write(
        documents(spark, rows), default_tokenizer_file(), shard_text_bytes=2_000
    )
    starts = np.cumsum([0, *(len(encode(text)) + 1 for _, text, _ in rows)])
    requested_ids = range(1, 24, 2)
    result_df = shards.read(
        make_df(spark, "doc_id long", [(doc_id,) for doc_id in requested_ids])
    )
    assert rows_of(result_df, "doc_id", "start") == {
        (doc_id, starts[doc_id]): 1 for doc_id in requested_ids
    }
    assert result_df.rdd.getNumPartitions() < len(
        list(Path(shards.folder).rglob("tokens-*.zst"))
    )


def test_seek_table_detects_corruption():
    buffer = io.BytesIO()
    random_bytes = np.random.default_rng(0).bytes(500)
    writer = FrameWriter(buffer)
    writer.add(random_bytes)
    writer.finish()
    file_bytes = buffer.getvalue()
    assert FrameReader(buffer).read(0) == random_bytes
    # Random bytes are stored uncompressed, so only the checksum can detect this corruption.
    with pytest.raises(CorruptFileError, match="checksum"):
        FrameReader(io.BytesIO(file_bytes[:100] + bytes(4) + file_bytes[104:])).read(0)
    with pytest.raises(CorruptFileError, match="seek table"):
        FrameReader(io.BytesIO(file_bytes[:-1]))


def test_empty_table_writes_empty_output_that_cannot_be_overwritten(spark, shards):
    shards.write(documents(spark, []), default_tokenizer_file())
    assert not rows_of(shards.read())
    with pytest.raises(Exception, match="already exists"):
        shards.write(documents(spark, make_doc_rows(["a"])), default_tokenizer_file())
    assert not list(Path(shards.folder).rglob("tokens-*"))


def test_failed_write_can_be_retried_and_invalid_utf8_is_replaced(
    spark, shards, encode
):
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StoreUnavailableError):
        patch.setattr(files, "make_marker", Mock(side_effect=StoreUnavailableError))
        shards.write(docs_df, default_tokenizer_file())
    shards.write(docs_df, default_tokenizer_file())
    (row,) = collect_dicts(shards.read())
    assert np.frombuffer(row["ids"], "<u4").tolist() == [*encode("a\ufffdb"), 0]

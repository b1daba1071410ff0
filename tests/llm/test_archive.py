"""Test byte-exact WARC round trips through the archive and files. All pages are synthetic."""

import gzip
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df
from tests.llm.samples import rows_of, with_conflicting_columns
from threadmill.llm import warc
from threadmill.llm.archive import WarcArchive
from threadmill.llm.warc_files import read_warc_files, write_warc_files

SHARED_PAYLOAD = "é" * 50
PAGES = [
    (7, "http://a.example/é", SHARED_PAYLOAD),
    (3, "http://a.example/b", SHARED_PAYLOAD),
    (3, "http://a.example/b", SHARED_PAYLOAD),
    (None, None, SHARED_PAYLOAD),
    (4, "http://a.example/\r\nWARC-Type: revisit", "x" * 99),
    (5, "http://a.example/c", "x" * 99),
    (6, "http://a.example/d", None),
    (8, "http://a.example/e", ""),
    (9, "http://a.example/f", "\r\n\r\nWARC/1.1\r\n😀\0" * 100_000),
]


def pages(spark, rows=PAGES):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def make_raw_warc_record(warc_type: str, block: bytes, fields: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\n{fields}content-length: {len(block)}\r\n\r\n"
    return header.encode("latin-1") + block + b"\r\n\r\n"


@pytest.fixture
def archive(spark, tmp_path) -> WarcArchive:
    return WarcArchive(spark, str(tmp_path / "an archive"))


def test_write_deduplicates_payloads_and_preserves_all_pages(
    spark, archive, either_size
):
    archive.write(warc.build_page_records(pages(spark)))
    assert archive.payloads().count() == 4
    result_df = archive.read().select(
        warc.extract_page_id(warc.header_field("head", "WARC-Record-ID")).alias(
            "page_id"
        ),
        warc.header_field("head", "WARC-Type").alias("type"),
        warc.extract_page_id(warc.header_field("head", "WARC-Refers-To")).alias(
            "refers_to"
        ),
        "payload",
        "digest",
    )
    expected = Counter()
    for page_id, _, html in PAGES:
        type_and_ref = ("revisit", 3) if page_id in (7, None) else ("response", None)
        payload = (html or "").encode()
        expected[page_id, *type_and_ref, payload, sha256(payload).digest()] += 1
    assert rows_of(result_df) == expected


def test_append_stores_only_new_payloads(spark, archive, either_size):
    new_pages = [
        (20, "http://b.example/", SHARED_PAYLOAD),
        (21, "http://b.example/n", "new"),
        (22, None, None),
    ]
    crawls = [
        warc.build_page_records(pages(spark, rows))
        for rows in (PAGES[:-1], [], new_pages)
    ]
    for records_df in crawls:
        archive.append(records_df)
    expected = [SHARED_PAYLOAD.encode(), b"x" * 99, b"", b"new"]
    assert rows_of(archive.payloads(), "payload") == Counter(
        (payload,) for payload in expected
    )
    assert rows_of(archive.read(), "head", "payload") == sum(
        map(rows_of, crawls), Counter()
    )


def test_failed_write_exposes_no_records_and_can_be_retried(spark, archive):
    records_df = warc.build_page_records(pages(spark, PAGES[:-1]))
    # Inject a failure between writing the payloads and writing the headers.
    failing_df = records_df.selectExpr(
        "CAST(raise_error('stopped') AS BINARY) AS head", "payload"
    )
    with pytest.raises(Exception, match="stopped"):
        archive.write(failing_df)
    assert archive.payloads().count() == 3 and not rows_of(archive.read())
    archive.write(records_df)
    assert archive.payloads().count() == 3
    assert rows_of(archive.read(), "head", "payload") == rows_of(records_df)


def test_filtered_read_reconstructs_only_matching_records(spark, archive, either_size):
    archive.write(warc.build_page_records(pages(spark)))
    revisits = rows_of(archive.read(where=warc.is_revisit("head")))
    assert revisits == rows_of(archive.read().filter(warc.is_revisit("head")))
    assert [payload for _, payload, _, _ in revisits] == [SHARED_PAYLOAD.encode()] * 2


def test_read_raises_if_archive_is_missing(archive):
    with pytest.raises(FileNotFoundError):
        archive.read()


def test_export_import_round_trip_preserves_records(spark, archive, tmp_path):
    archive.write(warc.build_page_records(pages(spark)))
    write_warc_files(archive.read(), str(tmp_path / "warc files"))
    imported_archive = WarcArchive(spark, str(tmp_path / "second"))
    imported_archive.write(read_warc_files(spark, str(tmp_path / "warc files")))
    assert rows_of(imported_archive.read()) == rows_of(archive.read())


def test_third_party_records_are_reconstructed_exactly(spark, archive, tmp_path):
    headers = "Content-Type: application/http\r\nWARC-Payload-Digest: sha1:AAAA\r\nX-Odd: \xff\r\n"
    originals = [
        make_raw_warc_record("warcinfo", b"software: made-up\r\n"),
        make_raw_warc_record("request", b"GET / HTTP/1.1\r\n\r\n", headers),
        make_raw_warc_record(
            "response", b"HTTP/1.1 200 OK\r\nA:  b\r\n\r\n\xff\x00body", headers
        ),
        make_raw_warc_record(
            "response", b"HTTP/1.1 404 No\r\n\r\n\xff\x00body", headers
        ),
        make_raw_warc_record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", headers),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(originals[:3]))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, originals[3:]))
    )
    archive.write(read_warc_files(spark, str(tmp_path)))
    assert rows_of(archive.read(), "record") == Counter(
        (record,) for record in originals
    )
    assert archive.payloads().count() == 3


def test_corrupt_data_fails_job(spark, archive, tmp_path):
    # Simulate corruption with a truncated file and modified payloads.
    (tmp_path / "torn.warc").write_bytes(
        make_raw_warc_record("resource", b"whole")[:-6]
    )
    with pytest.raises(Exception, match="torn"):
        read_warc_files(spark, str(tmp_path)).count()
    records_df = warc.build_page_records(pages(spark, PAGES[:1]))
    with pytest.raises(Exception, match="contradicts its declared digest"):
        corrupt_df = records_df.selectExpr("head", "X'00' AS payload")
        WarcArchive(spark, str(tmp_path / "refused")).write(corrupt_df)
    archive.write(records_df)
    for part_file in (tmp_path / "an archive" / "payloads").rglob("*.parquet"):
        table = pq.read_table(part_file)
        corrupt_payloads = pa.array([b"rot"] * len(table), pa.binary())
        pq.write_table(
            pa.table({"digest": table["digest"], "payload": corrupt_payloads}),
            part_file,
        )
        part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(Exception, match="is damaged or missing"):
        archive.read().collect()


def test_empty_archive_is_not_overwritten(spark, archive):
    archive.write(warc.build_page_records(pages(spark, [])))
    assert not rows_of(archive.read())
    with pytest.raises(Exception, match="already exists"):
        archive.write(warc.build_page_records(pages(spark, [])))

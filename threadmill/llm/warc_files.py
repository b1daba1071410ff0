"""Read and write WARC files for interoperability with crawlers and replay tools."""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from threadmill.llm.chunks import CHUNK_BYTES
from threadmill.llm.task_files import resolve_uri, new_file, open_file
from threadmill.llm.warc import BLANK_LINE, LINE_END

_RECORD_SCHEMA = pa.schema({"head": pa.binary(), "payload": pa.binary()})
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_REVISIT_TYPE_PATTERN = re.compile(rb"\r\nwarc-type:[ \t]*revisit", re.IGNORECASE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into ``head`` and ``payload`` columns.

    Each file is streamed by one task, regardless of size. A truncated or malformed record fails
    the job.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            with open_file(uri) as file:
                stream = pa.input_stream(file, "gzip" if uri.endswith(".gz") else None)
                for head, payload in _parse_records(io.BufferedReader(stream)):
                    buffer.append({"head": head, "payload": payload})
                    buffered_bytes += len(head) + len(payload or b"")
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    return files.select("_metadata.file_path").mapInArrow(
        read_partition, "head binary, payload binary"
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the ``record`` column to one ``.warc.gz`` file per task, one gzip member per record.

    The ``_manifest`` table in ``output_dir`` lists each ``file`` and its number of ``records``. It
    is committed last, and the write fails if the directory already has a manifest.
    """
    output_uri = resolve_uri(records.sparkSession, output_dir)
    export_id = uuid.uuid4().hex[:8]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"{export_id}-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        with new_file(output_uri, file_name) as file:
            for batch in chain([first_batch], batches):
                record_count += len(batch)
                for record in batch["record"]:
                    file.write(gzip.compress(record.as_py(), compresslevel=6, mtime=0))
        yield pa.record_batch({"file": [file_name], "records": [record_count]})

    manifest = records.select("record").mapInArrow(
        write_partition, "file string, records long"
    )
    manifest.write.parquet(f"{output_dir}/_manifest")


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes | None]]:
    line_end = LINE_END.encode()
    blank_line = BLANK_LINE.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {header[:40]!r}")
        while (line := stream.readline()) not in (line_end, b""):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"This WARC record is torn or has a wrong length: {header[:400]!r}"
            )
        http_header = (
            b"".join(block.partition(blank_line)[:2])
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else b""
        )
        if _REVISIT_TYPE_PATTERN.search(header):
            yield header + line_end + block, None
        else:
            yield header + line_end + http_header, block[len(http_header) :]

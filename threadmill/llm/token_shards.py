"""Tokenized documents in seekable Zstandard files, with one checksummed frame per document.

A folder contains ``<attempt>/tokens-<shard>.zst`` files and an ``index`` table that maps each
document to its file and frame. Frames store little-endian 16-bit token IDs, or 32-bit IDs if the
vocabulary requires them. Documents are sorted by ID, both across and within shards.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length, spark_partition_id
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from threadmill.llm.chunks import CHUNK_BYTES, iter_chunks
from threadmill.llm.documents import (
    DOC_KEY_COLUMNS,
    id_nulls_last,
    with_doc_key,
    valid_utf8_text,
)
from threadmill.llm.seekable import FrameReader, FrameWriter
from threadmill.llm.staging import COMPACT_WRITE_CONF
from threadmill.llm.task_files import resolve_uri, new_file, open_file
from threadmill.llm.tokenizing import Encoder, create_encoder
from threadmill.operators.joins import shuffle_partitions
from threadmill.operators.sequences import OrderedGroups, total
from threadmill.sources import files
from threadmill.sources.folders import VersionedFolder
from threadmill.sources.settings import session_settings

SHARD_TEXT_BYTES = 64 * 2**20

# A small corpus is split into more shards, down to this size, to keep all cores busy.
_SMALLEST_SHARD_BYTES = 2**20
_ROW_BYTES = 32
_ENCODED_AT_ONCE = 2 * 2**20

# Shards per task in the prefix sum of token counts. Does not affect the result.
SHARDS_PER_SUM = 4_096

_INDEX = "doc_id long, shard int, file string, frame int, n_tokens long, id_bytes int"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class TokenShards:
    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int = 0,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
    ) -> None:
        """Tokenize each ``text``, append ``eos_id`` and write the tokens in ``doc_id`` order.

        Only the driver reads the tokenizer file. Shards are renamed into place once complete and
        the index is committed last, so failed tasks and writes are safe to retry. Raises
        ``FileExistsError`` if the folder already has a committed index.

        Null or empty text yields only the EOS token, and long text is never truncated. Null IDs
        sort last, and ties are broken by text hash. Duplicate rows are all written and may span
        multiple shards. Empty input produces an empty index. Other columns are ignored.
        """
        if self.exists():
            raise FileExistsError(
                f"An index of token shards already exists in {self.folder}"
            )
        tokenizer_json = Path(tokenizer_file).read_text("utf-8")
        max_token_id = max(
            eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        eos = np.array([eos_id], "<u2" if max_token_id < 2**16 else "<u4")
        tokenizer_broadcast = self.spark.sparkContext.broadcast(tokenizer_json)
        folder_uri = resolve_uri(self.spark, self.folder)
        attempt_id = uuid.uuid4().hex[:8]
        files.make_folder(self.spark, f"{self.folder}/{attempt_id}")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first := next(batches, None)) is not None:
                encoder = create_encoder(tokenizer_broadcast.value)
                yield from _write_shard(
                    chain([first], batches), folder_uri, attempt_id, encoder, eos
                )

        with session_settings(self.spark, COMPACT_WRITE_CONF):
            self.index.replace(
                _partition_by_shard(docs, shard_text_bytes).mapInArrow(
                    write_partition, _INDEX
                )
            )
        tokenizer_broadcast.unpersist()

    @property
    def index(self) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.folder}/index", StructType.fromDDL(_INDEX)
        )

    def exists(self) -> bool:
        return self.index.version() > 0

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read all documents from the shards, or only those whose ``doc_id`` is in ``doc_ids``.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and the
        token ``ids`` as little-endian unsigned 32-bit integers. Only the requested frames are
        fetched and decompressed, and a checksum mismatch fails the job.
        """
        index = self.index.read()
        folder_uri = resolve_uri(self.spark, self.folder)
        partition_count = (index.agg(F.max("shard")).first()[0] or 0) + 1
        shard_offsets = _compute_shard_offsets(index)
        if doc_ids is not None:
            # One task per shard could launch millions of tasks to read a handful of documents.
            partition_count = min(partition_count, shuffle_partitions(index))
            requested_ids = doc_ids.select(id_nulls_last("doc_id").alias("wanted"))
            index = index.join(
                requested_ids, id_nulls_last("doc_id") == col("wanted"), "left_semi"
            )

        def read_group(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _read_shard(pa.Table.from_batches(entries), folder_uri)

        entries = index.join(shard_offsets, "shard").repartitionById(
            partition_count, "shard"
        )
        return entries.groupBy("shard").applyInArrow(read_group, _DOCUMENTS)


def _compute_shard_offsets(index: DataFrame) -> DataFrame:
    """Return each ``shard`` with its ``shard_start``, the token count of all preceding shards."""
    token_counts = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    ordered_shards = OrderedGroups([], ["shard"], floor(col("shard") / SHARDS_PER_SUM))
    return ordered_shards.preceding(token_counts, shard_start=total("tokens")).drop(
        "tokens"
    )


def _partition_by_shard(docs: DataFrame, shard_text_bytes: int) -> DataFrame:
    """Range-partition the documents into one sorted partition per shard.

    Sorting happens before tokenization so that each text is encoded only once.
    """
    keyed_docs = with_doc_key(docs).select(
        *DOC_KEY_COLUMNS, "doc_id", "text", spark_partition_id().alias("copy")
    )
    total_bytes = (
        keyed_docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    shard_count = max(
        total_bytes // shard_text_bytes + 1,
        min(cores, total_bytes // _SMALLEST_SHARD_BYTES),
    )
    # Salt the range key with the input partition ID so duplicate rows can be split across shards.
    shards = keyed_docs.repartitionByRange(shard_count, *DOC_KEY_COLUMNS, "copy")
    return shards.sortWithinPartitions(DOC_KEY_COLUMNS).select(
        "doc_id", valid_utf8_text()
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    attempt_id: str,
    encoder: Encoder,
    eos: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    file_name = f"tokens-{shard:07d}.zst"
    with new_file(f"{folder}/{attempt_id}", file_name) as file:
        writer = FrameWriter(file)
        for chunk in iter_chunks(batches, size=_ENCODED_AT_ONCE):
            token_ids, offsets = encoder.encode(chunk["text"])
            token_ids, first_frame = token_ids.astype(eos.dtype), len(writer)
            for start, stop in pairwise(offsets.tolist()):
                writer.add(token_ids[start:stop].tobytes() + eos.tobytes())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard, np.int32),
                    "file": pa.repeat(f"{attempt_id}/{file_name}", len(chunk)),
                    "frame": np.arange(first_frame, len(writer), dtype=np.int32),
                    "n_tokens": np.diff(offsets).astype(np.int64) + 1,
                    "id_bytes": np.full(len(chunk), eos.itemsize, np.int32),
                }
            )
        writer.finish()


def _read_shard(entries: pa.Table, folder: str) -> Iterator[pa.RecordBatch]:
    entries = entries.sort_by("frame")
    path, shard_start, id_bytes = (
        entries[name][0].as_py() for name in ("file", "shard_start", "id_bytes")
    )
    batch_ids = np.cumsum(entries["n_tokens"].to_numpy()) * 4 // CHUNK_BYTES
    batch_bounds = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(entries)]
    with open_file(f"{folder}/{path}") as file:
        reader = FrameReader(file)
        token_offsets = reader.content_offsets // id_bytes
        for start, stop in pairwise(batch_bounds):
            frame_indices = entries["frame"][start:stop].to_numpy()
            token_arrays = (
                np.frombuffer(reader.read(i), f"<u{id_bytes}") for i in frame_indices
            )
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"][start:stop].combine_chunks(),
                    "start": shard_start + token_offsets[frame_indices],
                    "n_tokens": token_offsets[frame_indices + 1]
                    - token_offsets[frame_indices],
                    "ids": pa.array(
                        [ids.astype("<u4").tobytes() for ids in token_arrays],
                        pa.binary(),
                    ),
                }
            )

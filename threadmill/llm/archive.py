"""A content-addressed archive of WARC records: each payload is stored once, keyed by its SHA-256."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_substr,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from threadmill.llm import warc
from threadmill.llm.staging import COMPACT_WRITE_CONF, materialize
from threadmill.operators.joins import estimate_broadcast_bytes, lookup, prefilter
from threadmill.sources import files
from threadmill.sources.folders import BatchLog
from threadmill.sources.settings import session_settings

_HEADERS_SCHEMA = StructType().add("head", "binary").add("digest", "binary")
_PAYLOADS_SCHEMA = StructType().add("digest", "binary").add("payload", "binary")


@dataclass(frozen=True)
class WarcArchive:
    """Two Parquet tables in a folder: ``payloads`` by digest, and raw record headers in ``heads``.

    Queries on URLs, dates and types only need the small headers table. Each crawl appends one batch
    to both tables, which becomes visible once committed. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def write(self, records: DataFrame) -> None:
        """Create the archive from its first crawl via ``append``. Fails if it already exists."""
        if self._heads.batch_ids():
            raise FileExistsError(f"An archive already exists in {self.folder}")
        self.append(records)

    def append(self, records: DataFrame) -> None:
        """Append records with ``head`` and ``payload`` (see ``warc``), storing only new payloads.

        Payloads are deduplicated by content, map-side first, so a hot payload is shuffled once per
        task. Only the digests of existing payloads are read. The job fails if a payload does not
        match the hexadecimal SHA-256 in its header. Duplicate records are retained, and empty input
        adds nothing. Headers are committed last, so a failed call exposes no records, and a retry
        does not duplicate payloads.
        """
        digest = _sha256("payload")
        declared_digest = _declared_sha256()
        digest_check = when(
            digest != declared_digest,
            _raise_payload_error("contradicts its declared digest"),
        )
        headers = records.select(
            "head", coalesce(digest_check, digest, declared_digest).alias("digest")
        )
        payloads = (
            records.select("payload").dropna().distinct().withColumn("digest", digest)
        )
        if self._payloads.batch_ids():
            payloads = payloads.join(
                self.payloads().select("digest"), "digest", "left_anti"
            )
        with session_settings(self.spark, COMPACT_WRITE_CONF):
            _append_batch(self._payloads, payloads)
            _append_batch(self._heads, headers)

    def heads(self) -> DataFrame:
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"There is no archive in {self.folder}")
        return self._heads.read()

    def payloads(self) -> DataFrame:
        return self._payloads.read()

    def read(self, where: Column | None = None) -> DataFrame:
        """Return each record's ``head``, full ``payload``, ``digest`` and original ``record``.

        Every payload is rehashed, and a corrupt or missing one fails the job. Only a revisit record
        may lack its payload: if the original is not in this archive, or if it was imported with
        another digest type. Headers that share a hot payload are spread across tasks to avoid skew.

        ``where`` filters records by ``head`` or ``digest``. If the matches are small enough to
        broadcast, all other payloads are dropped during the scan instead of being shuffled.
        """
        headers, payloads = self.heads(), self.payloads()
        if where is not None:
            filtered = materialize(
                headers.filter(where), bytes=2 * estimate_broadcast_bytes()
            )
            headers = filtered.rows
            payloads = prefilter(
                payloads, headers.select("digest"), filtered.metrics["bytes"]
            )
        joined = lookup(headers, payloads, ["digest"], "left")
        is_valid = coalesce(
            _sha256("payload") == col("digest"), warc.is_revisit("head")
        )
        payload = when(is_valid, col("payload")).otherwise(
            _raise_payload_error("is damaged or missing")
        )
        return joined.select("head", payload.alias("payload"), "digest").withColumn(
            "record", warc.serialize_record("head", col("payload"))
        )

    @property
    def _heads(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/heads", _HEADERS_SCHEMA)

    @property
    def _payloads(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/payloads", _PAYLOADS_SCHEMA)


def _append_batch(table: BatchLog, df: DataFrame) -> None:
    table.record(max(table.batch_ids(), default=-1) + 1, lambda: df)


def _sha256(column: str) -> Column:
    return unhex(sha2(column, 256))


def _declared_sha256() -> Column:
    declared_digest = warc.header_field("head", "WARC-Payload-Digest")
    return unhex(regexp_substr(declared_digest, lit(r"(?i)(?<=^sha256:)[0-9a-f]{64}$")))


def _raise_payload_error(reason: str) -> Column:
    record_id = warc.header_field("head", "WARC-Record-ID")
    return raise_error(format_string(f"The payload of record %s {reason}", record_id))

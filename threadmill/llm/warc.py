"""WARC 1.1 records as DataFrame rows.

Each record has binary ``head`` and ``payload`` columns. The head holds the exact bytes before the
payload: the WARC header and, if the block is an HTTP message, the HTTP header. A revisit record
holds the payload it refers to, or null if that payload is unknown.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    format_string,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring_index,
    trim,
    when,
)

from threadmill.llm.documents import id_nulls_last, null_to_empty
from threadmill.llm.staging import materialize
from threadmill.operators.joins import estimate_broadcast_bytes, lookup

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:threadmill:page"
_UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)


def build_page_records(
    pages: DataFrame,
    captured_at: datetime = _UNKNOWN_TIME,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Build one record with a UTF-8 payload for each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes the response record and the rest become revisit records. Smaller payloads
    are cheaper to repeat than to reference.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Whitespace in urls
    is percent-encoded to prevent header injection. Null ids sort last, ties are broken by url, and
    duplicate rows produce duplicate records. Other columns are ignored.
    """
    target_uri = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in " \t\r\n":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    page = struct(
        id_nulls_last("page_id").alias("order"), target_uri.alias("target"), "page_id"
    )
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
        octet_length(payload).alias("size"),
    )
    originals = materialize(
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("captures"))
        .filter("captures > 1")
        .drop("captures"),
        bytes=2 * estimate_broadcast_bytes("digest", "original.target"),
    )
    joined = lookup(
        captures, originals.rows, ["digest"], "left", originals.metrics["bytes"]
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return joined.select(
        _build_record_head(lit(date)).cast("binary").alias("head"), "payload"
    )


def header_field(head: Column | str, name: str) -> Column:
    """Return a WARC header field by case-insensitive name, or null. Ignores the HTTP header."""
    header = substring_index(decode(head, "ISO-8859-1"), BLANK_LINE, 1)
    value = trim(regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1))
    return nullif(encode(value, "ISO-8859-1").cast("string"), lit(""))


def is_revisit(head: Column | str) -> Column:
    return header_field(head, "WARC-Type").eqNullSafe("revisit")


def extract_page_id(record_id: Column) -> Column:
    """Return the page id from a record id generated by ``build_page_records``, otherwise null."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN}:(-?\d+):", 1).try_cast("long")


def serialize_record(head: Column | str, payload: Column) -> Column:
    """Serialize a record to the WARC file format."""
    body = when(is_revisit(head), lit(b"")).otherwise(payload)
    return concat(head, body, lit(BLANK_LINE.encode()))


def _build_record_head(date: Column) -> Column:
    is_duplicate = coalesce(col("page") != col("original"), lit(False))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original")),
        "WARC-Refers-To-Target-URI": col("original.target"),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": lit("length"),
    }
    fields = {
        "WARC-Type": when(is_duplicate, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page")),
        "WARC-Date": date,
        "WARC-Target-URI": col("page.target"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        **{name: when(is_duplicate, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_duplicate, 0).otherwise(col("size")),
    }
    return concat(_format_header("WARC/1.1", fields), http_header)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(BLANK_LINE))


def _record_id(page: Column) -> Column:
    """Build a deterministic record id, so references stay valid across runs and task retries."""
    capture_hash = md5(concat("digest", page["target"]))
    return format_string(f"<{_PAGE_URN}:%s:%s>", page["page_id"], capture_hash)

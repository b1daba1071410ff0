"""Document schema and key helpers shared by the operators.

A document table has an integer ``doc_id`` and a ``text`` column. IDs should be unique, but nulls
and duplicates are supported: a null ID sorts last, and rows that share an ID are distinguished by
their text.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

MAX_DOC_ID = 2**63 - 1

# Key for joining results back to the input rows. These columns are never null.
DOC_KEY_COLUMNS = ["doc", "variant"]


def id_nulls_last(col_name: str) -> Column:
    """Cast the ID column to long and replace nulls with ``MAX_DOC_ID`` so they sort last."""
    return coalesce(col(col_name).cast("long"), lit(MAX_DOC_ID))


def null_to_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD so Python can decode it."""
    return make_valid_utf8("text").alias("text")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (empty if null) and the ``DOC_KEY_COLUMNS`` for each row.

    The original columns are nested in the ``row`` struct to avoid name collisions.
    """
    return docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        null_to_empty("text").alias("text"),
        id_nulls_last("doc_id").alias("doc"),
        xxhash64(null_to_empty("text")).alias("variant"),
    )


@dataclass(frozen=True)
class Corpus:
    """Keyed documents and the statistics used to size jobs that process them."""

    rows: DataFrame
    text_bytes: int
    ids_repeat: bool

    @classmethod
    def measure(cls, docs: DataFrame) -> Self:
        """Scan the documents to compute corpus statistics.

        If IDs are unique, ``variant`` is set to 0 so it compresses to almost nothing.
        """
        keyed_docs = with_doc_key(docs)
        stats_by_id = keyed_docs.groupBy("doc").agg(
            count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
        )
        text_bytes, has_duplicate_ids = stats_by_id.agg(
            F.sum("bytes"), F.max("rows") > 1
        ).first()
        if not has_duplicate_ids:
            keyed_docs = keyed_docs.withColumn("variant", lit(0).cast("long"))
        return cls(keyed_docs, text_bytes or 0, bool(has_duplicate_ids))

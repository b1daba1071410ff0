"""Compute the per-host document frequency of parts (lines or subtrees)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from threadmill.llm.staging import materialize
from threadmill.operators.joins import estimate_broadcast_bytes, lookup
from threadmill.sources.scratch import Frozen


def find_recurring_parts(occurrences: DataFrame, max_documents: int) -> Frozen:
    """Return the ``host`` and ``part`` hashes above both thresholds, and their broadcast ``bytes``.

    Each input row records that the document with hash ``content`` contains the part. ``max_share``
    is the maximum fraction of the host's documents allowed to contain it. Documents with the same
    hash count once.

    Spark's distinct count first groups by the content hash as well, so a skewed host or part is
    spread across all tasks, each of which emits a single partial count for it.
    """
    host_counts = occurrences.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    part_counts = occurrences.groupBy("host", "part", "max_share").agg(
        count_distinct("content").alias("documents")
    )
    with (
        materialize(host_counts, bytes=estimate_broadcast_bytes("host")) as totals,
        materialize(part_counts.filter(col("documents") > max_documents)) as candidates,
    ):
        joined = lookup(
            candidates.rows, totals.rows, ["host"], table_bytes=totals.metrics["bytes"]
        )
        recurring = joined.filter("documents > max_share * host_documents").select(
            "host", "part"
        )
        return materialize(recurring, bytes=estimate_broadcast_bytes("part"))

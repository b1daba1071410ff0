"""Validate, deduplicate and insert a batch of posts from any source."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnotnull, when

from threadmill.functions.links import FORUM_URL
from threadmill.operators.dumps import parse_dump_lines
from threadmill.operators.groups import first_per_key
from threadmill.operators.joins import (
    estimate_broadcast_bytes,
    fits_broadcast,
    lookup,
    measure,
    prefilter,
)
from threadmill.operators.messages import ARRIVAL_ORDER, parse_messages
from threadmill.operators.posts import get_latest_sightings, to_posts
from threadmill.operators.rules import (
    align_to_table,
    is_accepted,
    missing_required_reason,
)
from threadmill.schemas import (
    ENVELOPE_SCHEMA,
    MESSAGE_SCHEMA,
    POST_COLUMNS,
    SUBMISSION_SCHEMA,
)
from threadmill.sources.quarantine import Quarantine
from threadmill.sources.scratch import Frozen
from threadmill.sources.tables import PostsTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load, by outcome. The four counts sum to the input row count."""

    inserted: int = 0
    repeated: int = 0
    already_stored: int = 0
    rejected: int = 0

    def __add__(self, other: Self) -> Self:
        return type(self)(*map(sum, zip(astuple(self), astuple(other), strict=True)))


def load_posts(
    batch: DataFrame,
    arrival_order: Sequence[str],
    table: PostsTable,
    quarantine: Quarantine,
) -> LoadReport:
    """Insert the first valid row, in arrival order, for each id not already in the table.

    Rows that fail validation or already have a ``reject_reason`` are quarantined first, so an
    invalid duplicate never blocks a valid row. Existing rows are never updated. Both writes are
    idempotent, so rerunning the same call after a failure at any point completes the load.
    """
    # Materialize so that the source is read and parsed once, and both writes see the same rows.
    with Frozen(
        _validate_batch(batch, arrival_order, quarantine), **build_load_metrics()
    ) as validated:
        return load_validated(
            validated.rows, validated.metrics, arrival_order, table, quarantine
        )


def validate_messages(messages: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Parse and validate a batch or stream of raw messages for ``load_validated``."""
    return _validate_batch(parse_messages(messages), ARRIVAL_ORDER, quarantine)


def build_load_metrics() -> dict[str, Column]:
    """Return the aggregate expressions for the metrics that ``load_validated`` requires."""
    return {
        "total": count("*"),
        "rejected": count("reject_reason"),
        "id_bytes": estimate_broadcast_bytes("id"),
    }


def load_validated(
    validated: DataFrame,
    metrics: Mapping[str, int],
    arrival_order: Sequence[str],
    table: PostsTable,
    quarantine: Quarantine,
) -> LoadReport:
    """Run the quarantine and table writes of ``load_posts`` on validated, materialized rows."""
    rejected_count = metrics["rejected"]
    if rejected_count:
        quarantine.add(validated.filter(~is_accepted()))
    accepted = validated.filter(is_accepted()).select(
        *dict.fromkeys((*POST_COLUMNS, *arrival_order))
    )
    inserted_count, pre_dedup_count = _insert_new(
        accepted, arrival_order, metrics["id_bytes"], table
    )
    report = LoadReport(
        inserted_count,
        pre_dedup_count - inserted_count,
        metrics["total"] - rejected_count - pre_dedup_count,
        rejected_count,
    )
    log.info("Loaded a batch: %s", report)
    return report


def load_messages(
    messages: DataFrame, table: PostsTable, quarantine: Quarantine
) -> LoadReport:
    """Load raw topic messages."""
    return load_posts(parse_messages(messages), ARRIVAL_ORDER, table, quarantine)


def import_staged(
    staged: DataFrame, table: PostsTable, quarantine: Quarantine
) -> LoadReport:
    """Load a parsed batch whose schema may differ from the table's."""
    return load_posts(staged, ["stage_id"], table, quarantine)


def scan_dumps(lines: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Quarantine malformed dump lines and return the remaining submissions, including duplicates."""
    parsed = parse_dump_lines(lines)
    log.info(
        "Set %d damaged lines aside", quarantine.add(parsed.filter(~is_accepted()))
    )
    return parsed.filter(is_accepted()).select(SUBMISSION_SCHEMA.names)


def backfill(
    lines: DataFrame,
    table: PostsTable,
    quarantine: Quarantine,
    forum_url: str = FORUM_URL,
) -> LoadReport:
    """Backfill missing posts from archived dump lines, regardless of community, rank or age."""
    posts = to_posts(parse_dump_lines(lines), forum_url)
    return load_posts(posts, ["landing_order"], table, quarantine)


def recover_quarantined(
    sightings: DataFrame, table: PostsTable, quarantine: Quarantine
) -> LoadReport:
    """Reprocess messages quarantined only for missing text, using a title where one is available.

    Prefers the message's own extra title field and falls back to the latest title in the sightings.
    No rows are removed from the quarantine, which remains an audit trail of what was published.
    """
    missing_text = quarantine.read().filter(col("reject_reason") == "missing_text")
    ids = missing_text.select("id").distinct()
    titled_sightings = prefilter(
        sightings.filter(isnotnull("title")), ids, measure(ids, "id")
    )
    latest_titles = get_latest_sightings(titled_sightings, "title").selectExpr(
        "id", "title AS sighted_title"
    )
    parsed = parse_messages(
        missing_text.select(ENVELOPE_SCHEMA.names), MESSAGE_SCHEMA.names
    ).drop("reject_reason")
    repaired = lookup(parsed, latest_titles, ["id"], "left")
    repaired = repaired.withColumn("text", coalesce("title", "sighted_title"))
    return load_posts(repaired, ARRIVAL_ORDER, table, quarantine)


def _validate_batch(
    batch: DataFrame, arrival_order: Sequence[str], quarantine: Quarantine
) -> DataFrame:
    """Return posts with their arrival columns and ``reject_reason``.

    Quarantine-only columns are null except on rejected rows.
    """
    upstream_reason_columns = (
        ["reject_reason"] if "reject_reason" in batch.columns else []
    )
    reason = coalesce(*upstream_reason_columns, missing_required_reason())
    base_columns = dict.fromkeys((*POST_COLUMNS, *arrival_order, "reject_reason"))
    quarantine_columns = (
        when(~is_accepted(), col(name)).alias(name)
        for name in quarantine.schema.names
        if name not in base_columns
    )
    return (
        align_to_table(batch)
        .withColumn("reject_reason", reason)
        .select(*base_columns, *quarantine_columns)
    )


def _insert_new(
    accepted: DataFrame, arrival_order: Sequence[str], id_bytes: int, table: PostsTable
) -> tuple[int, int]:
    """Insert new posts. Returns the inserted count and their row count before deduplication."""
    existing_ids = table.stored_ids(accepted.select("id"), id_bytes)

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["id"], arrival_order, count("*").alias("copies"))

    if fits_broadcast(id_bytes):
        # These ids are a subset of the batch's, so broadcast them to drop their rows before the shuffle.
        new_posts = deduplicate(
            accepted.join(broadcast(existing_ids), "id", "left_anti")
        )
    else:
        # Deduplicate first so that a hot key cannot skew the join.
        new_posts = deduplicate(accepted).join(existing_ids, "id", "left_anti")
    observation = Observation()
    inserted_count = table.append(
        new_posts.observe(observation, F.sum("copies").alias("copies"))
    )
    return inserted_count, observation.get["copies"] or 0

"""Jobs that update existing posts, which the insert-only load never does.

Each job computes its changes from a few narrow columns, rewrites only the files that contain a
changed post, and returns the changes. Nothing is written if there are no changes, and a failure
leaves the previous table version intact.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from threadmill.functions.links import FORUM_URL
from threadmill.functions.text import DELETED_AUTHOR, has_named_author
from threadmill.functions.times import from_epoch_seconds
from threadmill.operators.groups import first_per_key
from threadmill.operators.joins import (
    estimate_broadcast_bytes,
    broadcast_if_small,
    prefilter,
)
from threadmill.operators.messages import ARRIVAL_ORDER, get_valid_messages
from threadmill.operators.posts import (
    SIGHTING_KEY,
    fetch_wire_posts,
    get_latest_sightings,
    with_stored_time,
)
from threadmill.schemas import POST_COLUMNS
from threadmill.sources.quarantine import Quarantine
from threadmill.sources.scratch import Frozen
from threadmill.sources.tables import ParquetPostsTable

log = logging.getLogger(__name__)


class CorrectionResult:
    """Materialized change ``rows`` (``id``, ``outcome``, new values) and ``counts`` per outcome."""

    def __init__(self, df: DataFrame, outcomes: Sequence[str]):
        count_exprs = {
            outcome: count_if(col("outcome") == outcome) for outcome in outcomes
        }
        materialized = Frozen(
            df, id_bytes=estimate_broadcast_bytes("id"), **count_exprs
        )
        self.rows = materialized.rows
        self.id_bytes: int = materialized.metrics["id_bytes"]
        self.counts = {outcome: materialized.metrics[outcome] for outcome in outcomes}

    def having(self, *outcomes: str) -> DataFrame:
        return self.rows.filter(col("outcome").isin(*outcomes))

    def ids(self, *outcomes: str) -> DataFrame:
        return broadcast_if_small(self.having(*outcomes).select("id"), self.id_bytes)

    def apply(self, posts: DataFrame, *columns: str) -> DataFrame:
        """Apply non-null updates to posts. Small change sets are broadcast to avoid a shuffle."""
        new_values = self.rows.select("id", struct(*columns).alias("new"))
        return (
            posts.join(broadcast_if_small(new_values, self.id_bytes), "id", "left")
            .withColumns({name: coalesce(f"new.{name}", name) for name in columns})
            .drop("new")
        )

    def label(self, posts: DataFrame, how: str = "left") -> DataFrame:
        """Join the ``outcome`` column onto the posts."""
        outcomes = broadcast_if_small(self.rows.select("id", "outcome"), self.id_bytes)
        return posts.join(outcomes, "id", how)


def erase_authors(table: ParquetPostsTable, sightings: DataFrame) -> CorrectionResult:
    """Redact the author of posts whose latest sighting has none, with outcome ``erased``.

    The names remain in the table's superseded files until the owner expires those files.
    """
    flagged = sightings.withColumn("deleted", isnull("author"))
    deleted = get_latest_sightings(flagged, "deleted").filter("deleted")
    affected = deleted.join(
        table.read().filter(has_named_author()), "id", "left_semi"
    ).select("id", lit("erased").alias("outcome"), lit(DELETED_AUTHOR).alias("author"))
    changes = CorrectionResult(affected, ["erased"])
    if changes.counts["erased"]:
        table.revise(
            changes.ids("erased"), lambda posts: changes.apply(posts, "author")
        )
    log.info("Erased deleted authors: %s", changes.counts)
    return changes


def backfill_creation_times(
    table: ParquetPostsTable, messages: DataFrame, sightings: DataFrame
) -> CorrectionResult:
    """Backfill null creation times. The outcome is the source used, or ``none`` if none was found.

    Prefers the first message in the ``topic`` with a creation time, since a load would have used
    it. Falls back to the latest sighting in ``submissions`` with a positive creation time.
    """
    missing_time_ids = table.read().filter(isnull("created_utc")).select("id")
    with Frozen(
        missing_time_ids, id_bytes=estimate_broadcast_bytes("id")
    ) as materialized:
        ids = materialized.rows
        id_bytes = materialized.metrics["id_bytes"]
        dated_messages = get_valid_messages(messages, ["created_utc"]).filter(
            isnotnull("created_utc")
        )
        first_messages = first_per_key(
            prefilter(dated_messages, ids, id_bytes), ["id"], ARRIVAL_ORDER
        )
        dated_sightings = prefilter(
            sightings.filter(col("created_utc") > 0), ids, id_bytes
        )
        latest_sightings = get_latest_sightings(dated_sightings, "created_utc")
        source = when(isnotnull("sent"), "topic").when(isnotnull("seen"), "submissions")
        updates = (
            ids.join(
                first_messages.selectExpr("id", "created_utc AS sent"), "id", "left"
            )
            .join(
                latest_sightings.selectExpr("id", "created_utc AS seen"), "id", "left"
            )
            .select(
                "id",
                source.otherwise("none").alias("outcome"),
                coalesce("sent", from_epoch_seconds(col("seen"))).alias("created_utc"),
            )
        )
        changes = CorrectionResult(updates, ["topic", "submissions", "none"])
    if changes.counts["topic"] or changes.counts["submissions"]:
        backfilled_ids = changes.ids("topic", "submissions")
        table.revise(backfilled_ids, lambda posts: changes.apply(posts, "created_utc"))
    log.info("Repaired missing times from: %s", changes.counts)
    return changes


def merge_sightings(
    table: ParquetPostsTable,
    sightings: DataFrame,
    quarantine: Quarantine,
    forum_url: str = FORUM_URL,
) -> CorrectionResult:
    """Upsert each post's latest sighting: update the counts of existing posts and insert new ones.

    A null count in the sighting leaves the stored value unchanged. The outcomes are ``updated``,
    ``inserted``, and ``rejected`` for a new post without a title.
    """
    changes = CorrectionResult(
        _compute_merge_outcomes(table.read(), sightings),
        ["updated", "inserted", "rejected"],
    )
    if changes.counts["rejected"]:
        rejected = changes.having("rejected")
        quarantine.add(rejected.withColumn("reject_reason", lit("missing_text")))
    if changes.counts["updated"] or changes.counts["inserted"]:
        insert_keys = changes.having("inserted").select(SIGHTING_KEY)
        new_posts = with_stored_time(
            fetch_wire_posts(insert_keys, changes.id_bytes, sightings, forum_url)
        )

        def upsert_posts(posts: DataFrame) -> DataFrame:
            updated_posts = changes.apply(posts, "upvotes", "num_comments")
            return updated_posts.unionByName(new_posts.select(*POST_COLUMNS))

        table.revise(changes.ids("updated"), upsert_posts)
    log.info("Merged sightings: %s", changes.counts)
    return changes


def _compute_merge_outcomes(posts: DataFrame, sightings: DataFrame) -> DataFrame:
    flagged = sightings.withColumn("has_title", isnotnull("title"))
    latest = get_latest_sightings(flagged, "score", "num_comments", "has_title")
    counts = struct("upvotes", "num_comments")
    merged = latest.join(
        posts.select("id", counts.alias("stored")), "id", "left"
    ).withColumns(
        {
            "upvotes": coalesce("score", "stored.upvotes"),
            "num_comments": coalesce("num_comments", "stored.num_comments"),
        }
    )
    new_post_outcome = when(col("has_title"), "inserted").otherwise("rejected")
    counts_changed = ~counts.eqNullSafe(col("stored"))
    outcome = when(isnull("stored"), new_post_outcome).when(counts_changed, "updated")
    changes = merged.select(
        *SIGHTING_KEY, "upvotes", "num_comments", outcome.alias("outcome")
    )
    return changes.filter(isnotnull("outcome"))

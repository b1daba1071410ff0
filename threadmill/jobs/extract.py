"""Incremental extract: publish each feed's new top posts, then advance the watermarks."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_seconds

from threadmill.functions.links import FORUM_URL
from threadmill.operators.joins import estimate_broadcast_bytes, prefilter
from threadmill.operators.listings import Ranking, by_score, build_current_listing
from threadmill.operators.marks import is_new, with_marks
from threadmill.operators.messages import encode_posts
from threadmill.operators.posts import SIGHTING_KEY, fetch_wire_posts, with_stored_time
from threadmill.operators.rules import missing_required_reason
from threadmill.schemas import POST_COLUMNS
from threadmill.sources.marks import MarkLog
from threadmill.sources.scratch import Frozen
from threadmill.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractSettings:
    """Extract options. ``lookback_seconds`` includes late posts up to that far behind the watermark.

    A post dated more than ``max_lead_seconds`` after its own sighting is published but does not
    advance the watermark, so one bad timestamp cannot block its community.
    """

    ranking: Ranking = by_score
    lookback_seconds: float = 0
    forum_url: str = FORUM_URL
    max_lead_seconds: float | None = None


DEFAULT_SETTINGS = ExtractSettings()


def run_extract(
    sightings: DataFrame,
    feeds: DataFrame,
    topic: Topic,
    watermark_log: MarkLog,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> int:
    """Publish the listed posts newer than their community's watermark and return the count."""
    entries = select_new_entries(sightings, feeds, watermark_log.read(), settings)
    return publish_entries(entries, sightings, topic, watermark_log, settings)


def select_new_entries(
    sightings: DataFrame,
    feeds: DataFrame,
    watermarks: DataFrame,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return entries to publish. The limit precedes the watermark filter, so old posts count too."""
    listing = with_marks(
        build_current_listing(sightings, feeds, settings.ranking), watermarks
    )
    return listing.filter(is_new(settings.lookback_seconds))


def publish_entries(
    entries: DataFrame,
    sightings: DataFrame,
    topic: Topic,
    watermark_log: MarkLog,
    settings: ExtractSettings = DEFAULT_SETTINGS,
    sent_at: Column | None = None,
) -> int:
    """Publish one message per listing entry, then save the watermarks. Returns the message count.

    Delivery is at least once: after a failure between the two writes, the next run republishes the
    posts and the load deduplicates them. The reverse order would lose them. Entries are
    materialized first, so the watermarks match exactly what was published. Both writes are skipped
    if there are no new entries.
    """
    topic.create()
    with Frozen(entries, id_bytes=estimate_broadcast_bytes("id")) as materialized:
        if materialized.count:
            keys = materialized.rows.select(SIGHTING_KEY)
            id_bytes = materialized.metrics["id_bytes"]
            posts = fetch_wire_posts(keys, id_bytes, sightings, settings.forum_url)
            topic.publish(encode_posts(posts, sent_at))
            watermark_log.advance(
                _drop_future_entries(materialized.rows, settings), sent_at
            )
    log.info("Published %d posts", materialized.count)
    return materialized.count


def _drop_future_entries(entries: DataFrame, settings: ExtractSettings) -> DataFrame:
    if settings.max_lead_seconds is None:
        return entries
    lead_seconds = col("created_utc") - unix_seconds("fetched_at")
    return entries.filter(lead_seconds <= settings.max_lead_seconds)


def preview(
    sightings: DataFrame,
    feeds: DataFrame,
    watermarks: DataFrame,
    existing_posts: DataFrame,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Dry-run an extract and load, returning the posts they would insert and their ranks."""
    materialized = Frozen(
        select_new_entries(sightings, feeds, watermarks, settings).select(
            *SIGHTING_KEY, "listing_rank"
        ),
        id_bytes=estimate_broadcast_bytes("id"),
    )
    id_bytes = materialized.metrics["id_bytes"]
    existing_ids = prefilter(
        existing_posts.select("id"), materialized.rows.select("id"), id_bytes
    )
    new_entries = materialized.rows.join(existing_ids, "id", "left_anti")
    return (
        fetch_wire_posts(new_entries, id_bytes, sightings, settings.forum_url)
        .filter(missing_required_reason().isNull())
        .transform(with_stored_time)
        .select(*POST_COLUMNS, "listing_rank")
    )

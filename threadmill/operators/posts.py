"""Transform sightings (polled snapshots of submissions) into the ten-field post schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from threadmill.functions.links import FORUM_URL, absolute_link, source_link
from threadmill.functions.text import author_name
from threadmill.functions.times import from_epoch_seconds
from threadmill.operators.groups import last_per_key
from threadmill.operators.joins import fits_broadcast, prefilter
from threadmill.schemas import SIGHTINGS_SCHEMA, SUBMISSION_SCHEMA

SIGHTING_KEY = ["id", "fetched_at"]


def deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate sightings by id and poll time."""
    return sightings.dropDuplicates(SIGHTING_KEY)


def get_latest_sightings(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``fetched_at`` and the given columns from the latest sighting of each id."""
    return last_per_key(
        sightings.select(*SIGHTING_KEY, *columns), ["id"], ["fetched_at"]
    )


def to_wire_posts(submissions: DataFrame, forum_url: str = FORUM_URL) -> DataFrame:
    """Convert submissions to the published wire format, leaving times in epoch seconds.

    The title maps to ``text``, and only the first link is extracted from the body. The forum does
    not report downvotes. Columns outside the submission schema pass through unchanged.
    """
    return submissions.select(
        "id",
        col("title").alias("text"),
        author_name("author").alias("author"),
        "subreddit",
        col("score").alias("upvotes"),
        lit(0).alias("downvotes"),
        "num_comments",
        "created_utc",
        absolute_link("permalink", forum_url).alias("url"),
        source_link("selftext", "url").alias("source_url"),
        *(name for name in submissions.columns if name not in SUBMISSION_SCHEMA.names),
    )


def with_stored_time(wire_posts: DataFrame) -> DataFrame:
    """Convert ``created_utc`` from epoch seconds to the table's timestamp type."""
    return wire_posts.withColumn("created_utc", from_epoch_seconds(col("created_utc")))


def to_posts(submissions: DataFrame, forum_url: str = FORUM_URL) -> DataFrame:
    """Convert submissions to the posts table schema."""
    return with_stored_time(to_wire_posts(submissions, forum_url))


def fetch_wire_posts(
    entries: DataFrame, id_bytes: int, sightings: DataFrame, forum_url: str = FORUM_URL
) -> DataFrame:
    """Enrich entries with post fields by joining to sightings on ``id`` and ``fetched_at``.

    Sightings are first selected using a few narrow columns; this second scan reads the wide ones.
    The scan is filtered to matching rows unless the entries, sized by ``id_bytes``, are too large.
    """
    if fits_broadcast(id_bytes):
        matched_df = sightings.select(SIGHTINGS_SCHEMA.names).join(
            broadcast(entries), SIGHTING_KEY
        )
        return deduplicate_sightings(to_wire_posts(matched_df, forum_url))
    candidates = prefilter(
        sightings.select(SIGHTINGS_SCHEMA.names), entries.select(SIGHTING_KEY), id_bytes
    )
    return deduplicate_sightings(to_wire_posts(candidates, forum_url)).join(
        entries, SIGHTING_KEY
    )

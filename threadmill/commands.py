"""Job entry points that take their sources and sinks as paths or URLs.

Each public function is also a subcommand of ``python -m threadmill`` and returns the result that
the CLI prints: run metrics or a DataFrame.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from threadmill import schemas
from threadmill.jobs import corrections, exports, schedule
from threadmill.jobs import extract as extracting
from threadmill.jobs import load as loading
from threadmill.jobs import marks as marking
from threadmill.jobs.extract import DEFAULT_SETTINGS, ExtractSettings
from threadmill.jobs.reporting import ReportingTables
from threadmill.operators.groups import last_per_key
from threadmill.operators.listings import get_feed_limits
from threadmill.operators.messages import get_valid_messages
from threadmill.plans.catalog import get_named_queries
from threadmill.reports.catalog import REPORTS, get_report_inputs
from threadmill.reports.sketches import IdBloomFilter
from threadmill.sources.dumps import read_dump_files
from threadmill.sources.files import read_records, stream_parquet
from threadmill.sources.marks import MarkLog
from threadmill.sources.quarantine import Quarantine
from threadmill.sources.stores import Stores, open_table, open_topic
from threadmill.sources.tables import ParquetPostsTable
from threadmill.sources.topics import FileTopic
from threadmill.streaming.alerts import RepostAlerts
from threadmill.streaming.archive import TopicArchive
from threadmill.streaming.extract import ContinuousExtract
from threadmill.streaming.health import TopicHealth
from threadmill.streaming.lateness import LateMessages
from threadmill.streaming.latest import LatestPosts
from threadmill.streaming.load import load_topic
from threadmill.streaming.views import (
    AuthorSessions,
    DeliveryCheck,
    HostWatch,
    HourlyActivity,
)

TOPIC_VIEWS = {
    "latest-posts": LatestPosts,
    "hourly-activity": HourlyActivity,
    "hosts": HostWatch,
    "author-sessions": AuthorSessions,
    "late-messages": LateMessages,
    "health": TopicHealth,
}


def create_table(spark: SparkSession, table: str) -> dict:
    """Create the posts table if it does not exist."""
    open_table(spark, table).create()
    return {}


def extract(
    spark: SparkSession,
    sightings: str,
    feeds: str,
    topic: str,
    marks: str,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> dict:
    """Publish each feed's new top posts, then advance the watermarks."""
    inputs = _read_poll_inputs(spark, sightings, feeds)
    stores = open_topic(spark, topic), MarkLog(spark, marks)
    return {"published": extracting.run_extract(*inputs, *stores, settings)}


def load(
    spark: SparkSession, topic: str, table: str, quarantine: str, progress: str
) -> dict:
    """Load all available topic messages into the posts table, inserting only new ids."""
    stores = open_topic(spark, topic), open_table(spark, table)
    return asdict(
        load_topic(*stores, Quarantine.for_messages(spark, quarantine), progress)
    )


def run(
    spark: SparkSession,
    sightings: str,
    feeds: str,
    topic: str,
    marks: str,
    table: str,
    quarantine: str,
    progress: str,
    catch_up: bool = False,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> dict:
    """Run extract and then load, retrying a failed stage once. Use this for scheduled runs."""
    inputs = _read_poll_inputs(spark, sightings, feeds)
    stores = Stores.at(spark, topic, marks, table, quarantine, progress)
    if catch_up:
        _, totals = schedule.catch_up(*inputs, stores, settings)
    else:
        totals = schedule.run_once(*inputs, stores, settings)
    return {"published": totals.published, **asdict(totals.load)}


def preview(
    spark: SparkSession,
    sightings: str,
    feeds: str,
    marks: str,
    table: str,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Show the posts that the next run would insert, without changing any data (dry run)."""
    state = MarkLog(spark, marks).read(), open_table(spark, table).read()
    return extracting.preview(
        *_read_poll_inputs(spark, sightings, feeds), *state, settings
    )


def follow_polls(
    spark: SparkSession,
    sightings: str,
    feeds: str,
    topic: str,
    marks: str,
    state: str,
    settings: ExtractSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish new posts from the Parquet poll files that have arrived since the last run."""
    job = ContinuousExtract(
        spark, state, open_topic(spark, topic), MarkLog(spark, marks), settings
    )
    job.run(
        stream_parquet(spark, schemas.SIGHTINGS_SCHEMA, sightings),
        _read_feeds(spark, feeds),
    )
    return job.read()


def import_mark(
    spark: SparkSession, mark_file: str, community: str, marks: str
) -> dict:
    """Import one community's watermark from a JSON file."""
    return {
        "saved": marking.import_watermark(mark_file, community, MarkLog(spark, marks))
    }


def unblock_marks(spark: SparkSession, marks: str, target: str) -> dict:
    """Copy watermarks to a new directory, dropping those that were future-dated when saved."""
    watermarks = read_records(spark, schemas.MARKS_SCHEMA, marks)
    return {"kept": marking.drop_future_watermarks(watermarks, MarkLog(spark, target))}


def rebuild_marks(spark: SparkSession, topic: str, table: str, marks: str) -> dict:
    """Rebuild lost watermarks from the latest posts in the topic and the table."""
    inputs = open_topic(spark, topic).read(), open_table(spark, table).read()
    return {
        "communities": marking.rebuild_watermarks(
            *inputs, MarkLog(spark, marks)
        ).count()
    }


def import_staged(
    spark: SparkSession, staged: str, table: str, quarantine: str
) -> dict:
    """Append a batch of staged posts, enforcing the table's constraints."""
    staged_df = read_records(spark, schemas.STAGED_POSTS_SCHEMA, staged)
    quarantine_store = Quarantine.for_staged_posts(spark, quarantine)
    return asdict(
        loading.import_staged(staged_df, open_table(spark, table), quarantine_store)
    )


def scan_dumps(spark: SparkSession, dumps: str, quarantine: str) -> DataFrame:
    """Read submissions from archived JSON Lines dumps and quarantine malformed lines."""
    quarantine_store = Quarantine.for_dump_lines(spark, quarantine)
    return loading.scan_dumps(read_dump_files(spark, dumps), quarantine_store)


def backfill(
    spark: SparkSession,
    dumps: str,
    table: str,
    quarantine: str,
    forum_url: str = DEFAULT_SETTINGS.forum_url,
) -> dict:
    """Backfill missing posts from archived JSON Lines dumps."""
    lines = read_dump_files(spark, dumps)
    quarantine_store = Quarantine.for_dump_lines(spark, quarantine)
    return asdict(
        loading.backfill(lines, open_table(spark, table), quarantine_store, forum_url)
    )


def recover(spark: SparkSession, sightings: str, table: str, quarantine: str) -> dict:
    """Load quarantined messages that are missing only their text, if a title can be found."""
    stores = open_table(spark, table), Quarantine.for_messages(spark, quarantine)
    return asdict(
        loading.recover_quarantined(_read_sightings(spark, sightings), *stores)
    )


def merge_sightings(
    spark: SparkSession,
    sightings: str,
    table: str,
    quarantine: str,
    forum_url: str = DEFAULT_SETTINGS.forum_url,
) -> dict:
    """Upsert the latest sightings into a Parquet table, updating counts and inserting new posts."""
    sightings_df = _read_sightings(spark, sightings)
    quarantine_store = Quarantine.for_sightings(spark, quarantine)
    return corrections.merge_sightings(
        _open_rewritable_table(spark, table), sightings_df, quarantine_store, forum_url
    ).counts


def repair_times(spark: SparkSession, table: str, topic: str, sightings: str) -> dict:
    """Backfill missing creation timestamps in a Parquet table."""
    inputs = open_topic(spark, topic).read(), _read_sightings(spark, sightings)
    return corrections.backfill_creation_times(
        _open_rewritable_table(spark, table), *inputs
    ).counts


def erase_authors(spark: SparkSession, table: str, sightings: str) -> dict:
    """Remove deleted authors' names from a Parquet table and list superseded versions to expire."""
    posts_table = _open_rewritable_table(spark, table)
    changes = corrections.erase_authors(posts_table, _read_sightings(spark, sightings))
    return {**changes.counts, "superseded": posts_table.superseded()}


def compact_table(spark: SparkSession, table: str) -> dict:
    """Compact a Parquet table into a few large files and list superseded versions to expire."""
    posts_table = _open_rewritable_table(spark, table)
    exports.compact_table(posts_table)
    return {"location": posts_table.location(), "superseded": posts_table.superseded()}


def compact_topic(spark: SparkSession, topic: str, target: str) -> dict:
    """Compact the topic into a new directory, keeping one message per post."""
    compacted_df = exports.compact_topic(
        open_topic(spark, topic).read(), FileTopic(spark, target)
    )
    return {"kept": compacted_df.count()}


def archive_topic(spark: SparkSession, topic: str, target: str) -> dict:
    """Append the topic's new messages, unchanged, to an archive that can be read as a topic."""
    TopicArchive(spark, target).run(open_topic(spark, topic).read_stream())
    return {"location": target}


def update_reporting(spark: SparkSession, table: str, target: str) -> dict:
    """Add the table's new posts to a fact table and its community, author and link dimensions."""
    return {
        "added": ReportingTables(spark, target).extend(open_table(spark, table).read())
    }


def export(spark: SparkSession, table: str, target: str) -> dict:
    """Export the table, partitioned by creation date."""
    return {
        "location": exports.export_by_date(
            open_table(spark, table).read(), target
        ).location()
    }


def republish(spark: SparkSession, table: str, topic: str) -> dict:
    """Publish every stored post to a topic."""
    posts = open_table(spark, table).read()
    return {"published": exports.republish(posts, open_topic(spark, topic))}


def summarise_ids(spark: SparkSession, table: str, screen: str) -> dict:
    """Build and save a Bloom filter of the stored post ids."""
    bloom_filter = IdBloomFilter(spark, screen)
    bloom_filter.build(open_table(spark, table).read())
    return {"location": bloom_filter.saved.location()}


def screen_ids(spark: SparkSession, topic: str, screen: str) -> DataFrame:
    """Check which ids in the topic are definitely not stored, using only the saved Bloom filter."""
    return IdBloomFilter(spark, screen).screen(
        get_valid_messages(open_topic(spark, topic).read())
    )


def watch(spark: SparkSession, view: str, topic: str, state: str) -> DataFrame:
    """Refresh a streaming view of the topic."""
    job = TOPIC_VIEWS[view](spark, state)
    job.run(open_topic(spark, topic).read_stream())
    return job.read()


def check_delivery(
    spark: SparkSession, sightings: str, topic: str, state: str
) -> DataFrame:
    """Match newly arrived Parquet sightings to subsequent topic messages."""
    job = DeliveryCheck(spark, state)
    sightings_stream = stream_parquet(spark, schemas.SIGHTINGS_SCHEMA, sightings)
    job.run(sightings_stream, open_topic(spark, topic).read_stream())
    return job.read()


def alert_reposts(spark: SparkSession, topic: str, table: str, state: str) -> DataFrame:
    """Emit an alert for each new message whose link is already cited by a stored post."""
    job = RepostAlerts(spark, state)
    job.run(open_topic(spark, topic).read_stream(), open_table(spark, table).read())
    return job.read()


def report(
    spark: SparkSession,
    kind: str,
    sightings: str | None = None,
    feeds: str | None = None,
    marks: str | None = None,
    topic: str | None = None,
    table: str | None = None,
    commits: str | None = None,
) -> DataFrame:
    """Run a report on live stores. Only the locations of that report's inputs are required."""
    sources = {
        "sightings": (sightings, lambda: _read_sightings(spark, sightings)),
        "feeds": (feeds, lambda: _read_feeds(spark, feeds)),
        "marks": (marks, lambda: MarkLog(spark, marks).read()),
        "messages": (topic, lambda: open_topic(spark, topic).read()),
        "commits": (
            commits,
            lambda: read_records(spark, schemas.COMMITS_SCHEMA, commits),
        ),
        "posts": (table, lambda: open_table(spark, table).read()),
    }
    inputs = {}
    for name in get_report_inputs(REPORTS[kind]):
        location, read_source = sources[name]
        if location is None:
            raise ValueError(f"{kind} needs the location of the {name}")
        inputs[name] = read_source()
    return REPORTS[kind](**inputs)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a directory of forum tables without modifying them."""
    return get_named_queries()[name](spark, data_dir)


def _read_sightings(spark: SparkSession, location: str) -> DataFrame:
    return read_records(spark, schemas.SIGHTINGS_SCHEMA, location)


def _read_feeds(spark: SparkSession, location: str) -> DataFrame:
    """Read feeds, keeping the highest limit per community, as hand-edited lists may have duplicates."""
    limits = get_feed_limits(read_records(spark, schemas.FEEDS_SCHEMA, location))
    return last_per_key(limits, ["subreddit"], ["fetch_limit"])


def _read_poll_inputs(
    spark: SparkSession, sightings: str, feeds: str
) -> tuple[DataFrame, DataFrame]:
    return _read_sightings(spark, sightings), _read_feeds(spark, feeds)


def _open_rewritable_table(spark: SparkSession, location: str) -> ParquetPostsTable:
    table = open_table(spark, location)
    if not isinstance(table, ParquetPostsTable):
        raise ValueError(
            "This writes a new version of the table, which only a folder can have"
        )
    return table

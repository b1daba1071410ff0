"""Incremental views that handle arbitrarily late messages and persist across restarts.

Late messages must not be dropped, so no watermark can evict entries from Spark's state store, which
would grow without bound on the executors. These views keep their state in Parquet instead. Each
micro-batch is aggregated into facts and appended to a fact log. Partial results are computed from
the new facts and historical facts with the same keys, then appended to a result log. Reading a view
only merges the partial results.

Both logs compact older batches, so the number of directories a batch reads grows logarithmically
with the history. Compaction aggregates results and sorts facts, so a batch reads only the fact
files that overlap its range of the sort key.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.types import StructType

from threadmill.functions.links import extract_host
from threadmill.functions.text import has_named_author
from threadmill.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    period_start,
)
from threadmill.operators.groups import first_per_key
from threadmill.operators.joins import (
    HotKeys,
    estimate_broadcast_bytes,
    lookup,
    measure,
    prefilter,
)
from threadmill.operators.messages import ARRIVAL_ORDER, get_valid_messages
from threadmill.operators.sequences import (
    OrderedGroups,
    greatest,
    least,
    apply_over_groups,
    total,
)
from threadmill.schemas import INT, LONG, STRING, TIMESTAMP, schema_of
from threadmill.sources.folders import CompactingLog
from threadmill.sources.scratch import Frozen
from threadmill.streaming.runner import process_available_batches


class LiveView(ABC):
    """Base class for views that store their facts, results and checkpoint under one directory."""

    FACTS: StructType
    RESULTS: StructType
    # Facts affect each other only if they have the same value in this key column.
    KEY: str
    # Sort key. Related facts must also match on it, or be at most REACH seconds apart.
    ORDER: str
    REACH = 0

    def __init__(self, spark: SparkSession, folder: str):
        self._facts = CompactingLog(spark, f"{folder}/facts", self.FACTS, self._sort)
        self._results = CompactingLog(
            spark, f"{folder}/results", self.RESULTS, self._combine
        )
        self._progress = f"{folder}/progress"

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view over all data processed so far."""

    @abstractmethod
    def _condense(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into facts, combining duplicates map-side before the shuffle."""

    @abstractmethod
    def _conclude(self, facts_df: DataFrame) -> DataFrame:
        """Compute a batch's results from its ``is_new`` facts and at least the facts they affect."""

    @abstractmethod
    def _combine(self, results_df: DataFrame) -> DataFrame:
        """Merge the partial results of several batches into the equivalent single-batch result."""

    def _sort(self, facts_df: DataFrame) -> DataFrame:
        """Sort by ``ORDER``, breaking ties by row hash so a hot key can be split across files."""
        return facts_df.orderBy(self.ORDER, F.hash(*facts_df.columns))

    def _follow(self, stream_df: DataFrame) -> None:
        process_available_batches(stream_df, self._progress, self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_facts_df = self._facts.record(batch_id, lambda: self._condense(batch_df))
        self._results.record(
            batch_id, lambda: self._conclude(self._with_history(new_facts_df, batch_id))
        )

    def _with_history(self, new_facts_df: DataFrame, batch_id: int) -> DataFrame:
        facts_df = new_facts_df.withColumn("is_new", lit(True))
        if batch_id == 0:
            return facts_df
        history_df = self._affected(
            self._facts.read(before=batch_id), new_facts_df, batch_id
        )
        return facts_df.unionByName(history_df.withColumn("is_new", lit(False)))

    def _affected(
        self, history_df: DataFrame, new_facts_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return a superset of the historical facts affected by the new facts."""
        low = F.min(self.ORDER)
        high = F.max(self.ORDER)
        reach_micros = self.REACH * MICROS_PER_SECOND
        bound_exprs = (
            (low - reach_micros, high + reach_micros) if reach_micros else (low, high)
        )
        broadcast_bytes, *bounds = new_facts_df.agg(
            estimate_broadcast_bytes(self.KEY), *bound_exprs
        ).first()
        in_range_df = history_df.filter(col(self.ORDER).between(*bounds))
        return prefilter(in_range_df, new_facts_df.select(self.KEY), broadcast_bytes)


class HourlyActivity(LiveView):
    """Post counts and engagement totals per subreddit and creation hour.

    Each post is counted using its earliest message. If an earlier message arrives late, the post's
    previous contribution is retracted from the totals and replaced.
    """

    _FIELDS = ("subreddit", "created_utc", "upvotes", "num_comments")
    _TOTALS = ("posts", "total_upvotes", "total_comments")

    FACTS = schema_of(
        id=STRING,
        msg_timestamp=TIMESTAMP,
        msg_partition=INT,
        msg_offset=LONG,
        subreddit=STRING,
        created_utc=TIMESTAMP,
        upvotes=INT,
        num_comments=INT,
    )
    RESULTS = schema_of(
        subreddit=STRING, hour_start=TIMESTAMP, **dict.fromkeys(_TOTALS, LONG)
    )
    KEY = ORDER = "id"

    def run(self, messages_df: DataFrame) -> None:
        self._follow(get_valid_messages(messages_df, self._FIELDS))

    def read(self) -> DataFrame:
        return self._combine(self._results.read()).filter(col("posts") > 0)

    def _combine(self, results_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._TOTALS)
        return results_df.groupBy("subreddit", "hour_start").agg(*sums)

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        return first_per_key(batch_df, ["id"], ARRIVAL_ORDER)

    def _conclude(self, facts_df: DataFrame) -> DataFrame:
        message = struct(*ARRIVAL_ORDER, *self._FIELDS)
        sign = col("sign")
        return (
            facts_df.groupBy("id")
            .agg(
                F.min(message).alias("now"),
                F.min(when(~col("is_new"), message)).alias("was"),
            )
            .filter("NOT now <=> was")
            .selectExpr("stack(2, 1L, now, -1L, was) AS (sign, post)")
            .select(sign, "post.*")
            .filter(isnotnull("subreddit") & isnotnull("created_utc"))
            .groupBy("subreddit", period_start("created_utc", HOUR).alias("hour_start"))
            .agg(
                F.sum(sign).alias("posts"),
                F.sum(sign * zeroifnull("upvotes")).alias("total_upvotes"),
                F.sum(sign * zeroifnull("num_comments")).alias("total_comments"),
            )
        )


class HostWatch(LiveView):
    """Hosts linked by multiple posts within a one-day window that slides every six hours."""

    _SLIDE = 6 * HOUR

    FACTS = schema_of(id=STRING, host=STRING, micros=LONG, messages=LONG)
    RESULTS = schema_of(window_start=TIMESTAMP, host=STRING, posts=LONG, messages=LONG)
    KEY = "id"
    ORDER = "micros"
    REACH = DAY - _SLIDE

    def run(self, messages_df: DataFrame) -> None:
        slot_start = unix_micros(period_start("msg_timestamp", self._SLIDE))
        valid_df = get_valid_messages(messages_df, ["source_url"])
        host = extract_host("source_url")
        self._follow(
            valid_df.select("id", host.alias("host"), slot_start.alias("micros"))
        )

    def read(self, min_posts: int = 3) -> DataFrame:
        return self._combine(self._results.read()).filter(col("posts") >= min_posts)

    def _combine(self, results_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("posts", "messages"))
        return results_df.groupBy("window_start", "host").agg(*sums)

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        with_host_df = batch_df.filter(isnotnull("host"))
        return with_host_df.groupBy("id", "host", "micros").agg(
            count("*").alias("messages")
        )

    def _conclude(self, facts_df: DataFrame) -> DataFrame:
        day_window = window(
            timestamp_micros("micros"), f"{DAY} seconds", f"{self._SLIDE} seconds"
        )
        return (
            facts_df.groupBy(day_window, "host", "id")
            .agg(
                bool_and("is_new").alias("is_first"),
                F.sum(when(col("is_new"), col("messages"))).alias("messages"),
            )
            .filter(isnotnull("messages"))
            .groupBy(col("window.start").alias("window_start"), "host")
            .agg(
                count_if("is_first").alias("posts"), F.sum("messages").alias("messages")
            )
        )


class AuthorSessions(LiveView):
    """Per-author sessions of at least two posts, split at inactivity gaps longer than 30 minutes.

    A late post may merge two sessions, so each batch recomputes an author's sessions from the
    earliest one it can affect. Older posts are not shuffled, even for the most active authors.
    """

    _GAP = 30 * MINUTE

    FACTS = schema_of(author=STRING, id=STRING, created_utc=TIMESTAMP)
    RESULTS = schema_of(
        author=STRING, first_post=TIMESTAMP, last_post=TIMESTAMP, posts=LONG
    )
    KEY = "author"
    ORDER = "created_utc"

    def run(self, messages_df: DataFrame) -> None:
        posts_df = get_valid_messages(messages_df, ["author", "created_utc"]).select(
            self.FACTS.names
        )
        self._follow(posts_df.filter(has_named_author() & isnotnull("created_utc")))

    def read(self) -> DataFrame:
        return self._combine(self._results.read()).filter("posts > 1")

    def _combine(self, results_df: DataFrame) -> DataFrame:
        """Drop sessions contained in another session. Sessions only grow, so these are stale."""

        def drop_superseded(
            sessions_df: DataFrame, by_author: OrderedGroups
        ) -> DataFrame:
            coverage_df = by_author.preceding(
                sessions_df, covered_to=greatest("last_post")
            )
            return coverage_df.filter(
                "covered_to IS NULL OR covered_to < last_post"
            ).drop("covered_to")

        order_by = ("first_post", desc("last_post"), desc("posts"))
        return apply_over_groups(
            results_df, HotKeys.find(results_df, ["author"]), order_by, drop_superseded
        )

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def _affected(
        self, history_df: DataFrame, new_facts_df: DataFrame, batch_id: int
    ) -> DataFrame:
        lookback_start = (
            unix_micros(F.min("created_utc")) - self._GAP * MICROS_PER_SECOND
        )
        lookback_df = new_facts_df.groupBy("author").agg(
            timestamp_micros(lookback_start).alias("since")
        )
        join_on_author = partial(
            lookup, keys=["author"], table_bytes=measure(lookback_df, "author")
        )
        affected_sessions_df = join_on_author(
            self._results.read(before=batch_id), lookback_df
        ).filter("last_post >= since")
        cutoffs = Frozen(
            lookback_df.unionByName(
                affected_sessions_df.selectExpr("author", "first_post AS since")
            )
            .groupBy("author")
            .agg(F.min("since").alias("since")),
            earliest=unix_micros(F.min("since")),
        )
        earliest_cutoff = timestamp_micros(
            lit(cutoffs.metrics["earliest"]).cast("long")
        )
        recent_df = history_df.filter(col("created_utc") >= earliest_cutoff)
        return (
            join_on_author(recent_df, cutoffs.rows)
            .filter("created_utc >= since")
            .drop("since")
        )

    def _conclude(self, facts_df: DataFrame) -> DataFrame:
        # Slots are as long as the session gap, so all of an author's posts in a slot share a session.
        # The gap detection window therefore needs only one row per slot, regardless of post volume.
        slotted_df = facts_df.withColumn(
            "slot", period_number("created_utc", self._GAP)
        )
        bound_exprs = (
            F.min("created_utc").alias("first_post"),
            F.max("created_utc").alias("last_post"),
        )
        slots_df = slotted_df.groupBy("author", "slot").agg(*bound_exprs)
        sessions_df = apply_over_groups(
            slots_df, HotKeys.find(facts_df, ["author"]), ["slot"], self._numbered
        )
        return (
            lookup(slotted_df, sessions_df, ["author", "slot"])
            .groupBy("author", "session")
            .agg(
                *bound_exprs,
                count_distinct("id").alias("posts"),
                bool_or("is_new").alias("grew"),
            )
            # One post with several timestamps is not yet a session, but its range must be logged.
            .filter("grew AND (posts > 1 OR first_post < last_post)")
        )

    def _numbered(self, slots_df: DataFrame, by_author: OrderedGroups) -> DataFrame:
        """Assign each slot a ``session`` number: the author's running count of gaps over ``_GAP``."""
        gap_micros = micros_between("previous_post", "first_post")
        new_session_flag = when(
            gap_micros > self._GAP * MICROS_PER_SECOND, 1
        ).otherwise(0)
        with_previous_df = by_author.preceding(
            slots_df, previous_post=greatest("last_post")
        )
        gap_counts_df = by_author.preceding(
            with_previous_df, pauses=total(new_session_flag)
        )
        return gap_counts_df.select(
            "author", "slot", (col("pauses") + new_session_flag).alias("session")
        )


class DeliveryCheck(LiveView):
    """Counts of the messages sent for a post within one hour after each sighting of it."""

    FACTS = schema_of(id=STRING, micros=LONG, subreddit=STRING, messages=LONG)
    RESULTS = schema_of(
        id=STRING,
        fetched_at=TIMESTAMP,
        subreddit=STRING,
        messages=LONG,
        first_sent=TIMESTAMP,
    )
    KEY = "id"
    ORDER = "micros"
    REACH = HOUR

    def run(self, sightings_df: DataFrame, messages_df: DataFrame) -> None:
        sighting_events_df = sightings_df.selectExpr(
            "id", "unix_micros(fetched_at) AS micros", "subreddit"
        )
        message_events_df = get_valid_messages(messages_df).selectExpr(
            "id", "unix_micros(msg_timestamp) AS micros"
        )
        self._follow(
            sighting_events_df.unionByName(message_events_df, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        return self._combine(self._results.read())

    def _combine(self, results_df: DataFrame) -> DataFrame:
        return results_df.groupBy("id", "fetched_at", "subreddit").agg(
            F.max("messages").alias("messages"), F.min("first_sent").alias("first_sent")
        )

    def _condense(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate sightings (rows with a subreddit) and count messages per post and timestamp."""
        message_count = count_if(isnull("subreddit")).alias("messages")
        return batch_df.groupBy("id", "micros", "subreddit").agg(message_count)

    def _conclude(self, facts_df: DataFrame) -> DataFrame:
        """Count the messages for each sighting using running totals instead of a range join.

        Each sighting appears twice in its post's timeline: at the start of its one-hour window and
        just after the end. Its count is the difference in remaining messages at those two points.
        """
        reach_micros = self.REACH * MICROS_PER_SECOND
        micros = col("micros")
        instants = when(isnull("subreddit"), array(micros)).otherwise(
            array(micros, micros + reach_micros + 1)
        )
        timeline_df = facts_df.drop("is_new").withColumn("instant", explode(instants))
        # On timestamp ties, sighting rows (messages = 0) sort before message rows.
        order_by = ["instant", "messages"]
        return apply_over_groups(
            timeline_df, HotKeys.find(facts_df, ["id"]), order_by, self._read_off
        )

    @staticmethod
    def _read_off(timeline_df: DataFrame, by_post: OrderedGroups) -> DataFrame:
        sent_micros = when(isnull("subreddit"), col("micros"))
        message_count = F.max("to_come") - F.min("to_come")
        return (
            by_post.following(
                timeline_df, to_come=total("messages"), next_sent=least(sent_micros)
            )
            .filter(isnotnull("subreddit"))
            .groupBy("id", timestamp_micros("micros").alias("fetched_at"), "subreddit")
            .agg(
                message_count.alias("messages"),
                when(message_count > 0, timestamp_micros(F.min("next_sent"))).alias(
                    "first_sent"
                ),
            )
        )

"""High-water marks: the latest creation time of a community's published posts, in epoch seconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from threadmill.functions.times import MINUTE, period_number
from threadmill.operators.sequences import OrderedGroups, greatest


def with_marks(
    df: DataFrame, saved_marks: DataFrame, output_column: str = "mark"
) -> DataFrame:
    """Add each community's highest saved mark, regardless of when it was saved, or 0 if none."""
    current_marks = saved_marks.groupBy("subreddit").agg(
        F.max("last_processed").alias(output_column)
    )
    return df.join(current_marks, "subreddit", "left").fillna({output_column: 0.0})


def with_daily_marks(
    listings: DataFrame, saved_marks: DataFrame | None = None
) -> DataFrame:
    """Add the high-water ``mark`` at the start of each day's run to daily listings."""
    return _with_run_marks(
        listings, OrderedGroups(["subreddit"], ["run_date"]), saved_marks
    )


def with_poll_marks(
    listings: DataFrame, saved_marks: DataFrame | None = None
) -> DataFrame:
    """Like ``with_daily_marks``, with one run per poll and any number of polls per community."""
    minute = coalesce(period_number("fetched_at", MINUTE), lit(-(2**63)))
    polls = OrderedGroups(["subreddit"], ["fetched_at"], block=minute)
    return _with_run_marks(listings, polls, saved_marks)


def _with_run_marks(
    listings: DataFrame, runs: OrderedGroups, saved_marks: DataFrame | None
) -> DataFrame:
    """Compute the high-water marks of all runs at once, from one row per run.

    A run advances the mark to its newest published post, and the posts it skips are no newer than
    the mark. The mark is therefore the maximum creation time over all earlier listings, so runs
    need not be processed sequentially. Saved marks act as a run with a null time, which sorts first.
    """
    run_keys = [*runs.keys, *runs.order]
    creation_times = listings.select(*run_keys, "created_utc")
    if saved_marks is not None:
        saved_times = saved_marks.select(
            "subreddit", col("last_processed").alias("created_utc")
        )
        creation_times = creation_times.unionByName(
            saved_times, allowMissingColumns=True
        )
    latest_per_run = creation_times.groupBy(run_keys).agg(
        F.max("created_utc").alias("newest")
    )
    marks = runs.preceding(latest_per_run, mark=greatest("newest"))
    return listings.join(
        marks.select(*run_keys, zeroifnull("mark").alias("mark")), run_keys, "left"
    )


def is_new(lookback_seconds: Column | float = 0) -> Column:
    """Return the publish condition: the post is strictly newer than ``mark`` minus the lookback.

    Without a lookback, a late-arriving post that is listed after a newer one is never published.
    """
    return col("created_utc") > col("mark") - lookback_seconds

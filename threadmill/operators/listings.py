"""Build listings: each followed community's top-ranked posts, up to its fetch limit.

Listings contain only the columns needed for ranking, so post bodies are never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log10, rint, signum, zeroifnull

from threadmill.functions.times import utc_date
from threadmill.operators.groups import last_per_key, top_n
from threadmill.operators.joins import estimate_broadcast_bytes, lookup
from threadmill.operators.posts import SIGHTING_KEY, get_latest_sightings

DEFAULT_FETCH_LIMIT = 10

# The widely published "hot" formula: a tenfold score is equivalent to being 12.5 hours newer, with
# time measured from 8 December 2005.
HOT_EPOCH_SECONDS = 1_134_028_003
HOT_SECONDS_PER_DECADE = 45_000

RANKED_COLUMNS = ("subreddit", "score", "created_utc")

# Returns the expression used to rank sightings, in descending order.
Ranking = Callable[[], Column]


def by_score() -> Column:
    return col("score")


def by_hotness() -> Column:
    """Rank by score and recency. A null score counts as 0; a null creation time ranks last."""
    score = zeroifnull("score").cast("double")
    log_score = signum(score) * log10(greatest(F.abs(score), lit(1.0)))
    recency = (col("created_utc") - HOT_EPOCH_SECONDS) / HOT_SECONDS_PER_DECADE
    return rint((log_score + recency) * 1e7) / 1e7


RANKINGS = {"score": by_score, "hot": by_hotness}


def get_feed_limits(feeds: DataFrame) -> DataFrame:
    return feeds.select("subreddit", "fetch_limit").fillna(
        {"fetch_limit": DEFAULT_FETCH_LIMIT}
    )


def rank_sightings(
    sightings: DataFrame,
    run_keys: Sequence[str],
    limit: int,
    ranking: Ranking = by_score,
) -> DataFrame:
    """Return the top ``limit`` sightings per community and run, with their ``listing_rank``."""
    order_by = [ranking().desc_nulls_last(), "id"]
    return top_n(sightings, ["subreddit", *run_keys], order_by, limit, "listing_rank")


def get_daily_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting per id and ``run_date``, the UTC date of the poll."""
    run_date = utc_date("fetched_at").alias("run_date")
    dated = sightings.select(*SIGHTING_KEY, *RANKED_COLUMNS, run_date)
    return last_per_key(dated, ["id", "run_date"], ["fetched_at"])


def build_current_listing(
    sightings: DataFrame, feeds: DataFrame, ranking: Ranking = by_score
) -> DataFrame:
    """Build one listing per feed from each post's latest sighting."""
    return _apply_feed_limits(
        get_latest_sightings(sightings, *RANKED_COLUMNS), feeds, [], ranking
    )


def build_daily_listings(
    sightings: DataFrame, feeds: DataFrame, ranking: Ranking = by_score
) -> DataFrame:
    """Build one listing per feed and ``run_date``."""
    return _apply_feed_limits(
        get_daily_sightings(sightings), feeds, ["run_date"], ranking
    )


def build_poll_listings(
    sightings: DataFrame, feeds: DataFrame, ranking: Ranking = by_score
) -> DataFrame:
    """Build one listing per feed and poll."""
    deduplicated = sightings.select(*SIGHTING_KEY, *RANKED_COLUMNS).distinct()
    return _apply_feed_limits(deduplicated, feeds, ["fetched_at"], ranking)


def _apply_feed_limits(
    sightings: DataFrame, feeds: DataFrame, run_keys: Sequence[str], ranking: Ranking
) -> DataFrame:
    """Apply the maximum fetch limit, which Spark can push down, and then each feed's own limit."""
    limits = get_feed_limits(feeds)
    max_limit, table_bytes = limits.agg(
        F.max("fetch_limit"), estimate_broadcast_bytes("subreddit")
    ).first()
    followed = lookup(sightings, limits, ["subreddit"], table_bytes=table_bytes)
    ranked = rank_sightings(followed, run_keys, max(max_limit or 0, 1), ranking)
    return ranked.filter(col("listing_rank") <= col("fetch_limit")).drop("fetch_limit")

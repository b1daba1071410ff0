"""Scheduled pipeline runs: an extract, followed by a load if the extract succeeds."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadmill.jobs.extract import (
    DEFAULT_SETTINGS,
    ExtractSettings,
    publish_entries,
    run_extract,
)
from threadmill.jobs.load import LoadReport
from threadmill.operators.listings import build_daily_listings
from threadmill.operators.marks import is_new, with_daily_marks
from threadmill.sources.scratch import Frozen
from threadmill.sources.stores import Stores
from threadmill.streaming.load import load_topic

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 5


@dataclass(frozen=True)
class RunReport:
    published: int
    load: LoadReport


def run_once(
    sightings: DataFrame,
    feeds: DataFrame,
    stores: Stores,
    settings: ExtractSettings = DEFAULT_SETTINGS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> RunReport:
    """Run the extract and load on the latest sightings. A failed stage is retried once."""

    def extract() -> int:
        return run_extract(sightings, feeds, stores.topic, stores.marks, settings)

    return _extract_then_load(extract, stores, retry_delay)


def catch_up(
    sightings: DataFrame,
    feeds: DataFrame,
    stores: Stores,
    settings: ExtractSettings = DEFAULT_SETTINGS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> tuple[DataFrame, RunReport]:
    """Backfill the topic, watermarks and table as if run on each day of the poll history.

    All days are computed together. Each message and watermark is stamped with its poll time, so the
    load keeps the version of a post that the earliest run published. Returns the daily listings,
    with each run's starting watermark in ``mark``, and a report of the totals.
    """
    listings = Frozen(build_daily_listings(sightings, feeds, settings.ranking)).rows
    listings_with_watermarks = with_daily_marks(listings, stores.marks.read())

    def extract() -> int:
        entries = listings_with_watermarks.filter(is_new(settings.lookback_seconds))
        polled_at = col("fetched_at")
        return publish_entries(
            entries, sightings, stores.topic, stores.marks, settings, polled_at
        )

    return listings_with_watermarks, _extract_then_load(extract, stores, retry_delay)


def _extract_then_load(
    extract: Callable[[], int], stores: Stores, retry_delay: float
) -> RunReport:
    def load() -> LoadReport:
        return load_topic(
            stores.topic, stores.table, stores.quarantine, stores.progress
        )

    stores.table.create()
    published_count = _retry_once(extract, retry_delay)
    report = RunReport(published_count, _retry_once(load, retry_delay))
    log.info("Run finished: %s", report)
    return report


def _retry_once[Result](stage: Callable[[], Result], delay: float) -> Result:
    try:
        return stage()
    except Exception:
        log.exception("The %s failed; trying again in %s s", stage.__name__, delay)
    time.sleep(delay)
    return stage()

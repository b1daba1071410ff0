"""Registry of reports by name. A report's required parameters name its input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadmill.models.suggestions import suggest_communities
from threadmill.models.themes import discover_themes
from threadmill.reports import (
    authors,
    communities,
    consumers,
    headlines,
    links,
    polling,
    scores,
    sketches,
    table,
    topic,
)

Report = Callable[..., DataFrame]

REPORTS: dict[str, Report] = {
    "mark_health": polling.mark_status,
    "missed_polls": polling.missed_days,
    "unfollowed_communities": polling.unfollowed,
    "late_posts_dropped": polling.late_posts,
    "lookback_tradeoff": polling.lookback_costs,
    "fetch_limit_coverage": polling.limit_coverage,
    "listing_turnover": polling.turnover,
    "rank_by_hot_order": scores.hot_order,
    "post_score_history": scores.score_history,
    "score_growth_by_age": scores.growth_by_age,
    "message_outcome_counts": topic.outcome_counts,
    "conflicting_duplicates": topic.conflicts,
    "reconcile_source_topic_table": topic.reconcile,
    "topic_offset_gaps": topic.offset_gaps,
    "consumer_lag": consumers.lag,
    "unusual_posting_days": communities.unusual_days,
    "wire_schema_drift": topic.schema_census,
    "publish_delay_percentiles": topic.publish_delays,
    "posts_column_profile": table.column_profile,
    "stale_stored_counts": table.stale_counts,
    "community_daily_activity": communities.daily_activity,
    "top_posts_per_week": communities.weekly_digest,
    "posting_hour_profile": communities.hour_profile,
    "community_author_overlap": communities.author_overlap,
    "community_link_rank": communities.link_rank,
    "author_leaderboard": authors.leaderboard,
    "author_retention_cohorts": authors.retention,
    "link_sharing_groups": authors.sharing_groups,
    "extract_body_links": links.body_links,
    "source_host_stats": links.host_stats,
    "reposted_links": links.reposts,
    "crosspost_roots": links.crossposts,
    "trending_title_terms": headlines.trending_terms,
    "daily_author_sketches": sketches.daily_author_sketches,
    "approx_upvote_quantiles": sketches.upvote_quantiles,
    "approx_frequent_links": sketches.frequent_links,
    "recommend_communities": suggest_communities,
    "discover_title_topics": discover_themes,
}


def get_report_inputs(report: Report) -> list[str]:
    """Return a report's input table names: sightings, feeds, marks, messages, commits or posts."""
    parameters = inspect.signature(report).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]

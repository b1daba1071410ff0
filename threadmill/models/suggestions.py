"""Recommend communities to authors using item-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from threadmill.operators.groups import top_n
from threadmill.operators.joins import estimate_broadcast_bytes, lookup
from threadmill.operators.overlap import NamedSets
from threadmill.operators.sequences import add_row_numbers
from threadmill.reports.communities import build_author_sets
from threadmill.sources.scratch import Frozen, keeping_only_result

# Pseudocount added to each community's author count, to down-weight very small communities.
_SMOOTHING_AUTHORS = 5

# Weight of the popularity prior. Each community gets this value divided by its rank by size.
_POPULARITY_WEIGHT = 0.05


@keeping_only_result
def suggest_communities(
    posts: DataFrame, count: int = 5, neighbours: int = 20
) -> DataFrame:
    """Return the top ``count`` communities for each author, excluding those they have posted in.

    This is a k-nearest-neighbour model: each of an author's communities votes for its exact nearest
    ``neighbours``, weighted by the share of its authors who also post there. A small popularity
    prior adds enough of the largest communities to fill the list after excluding the author's own.

    Authors with the same communities share a profile, keyed by the digest ``taste``. Suggestions
    are computed once per profile.
    """
    communities = build_author_sets(posts)
    authors = Frozen(_with_membership_digest(communities.memberships)).rows
    profiles = Frozen(
        authors.groupBy("taste", "known").agg(F.min("author").alias("member")),
        bytes=estimate_broadcast_bytes("taste", "member"),
    )
    profile_memberships = lookup(
        communities.memberships,
        profiles.rows,
        ["member"],
        table_bytes=profiles.metrics["bytes"],
    ).select("taste", "name")

    # Sum as decimals so that the order of addition cannot break a tie.
    decimal_vote = col("vote").cast("decimal(8,7)")
    candidates = (
        _neighbour_votes(profile_memberships, communities, neighbours)
        .unionByName(_popularity_votes(profiles.rows, communities, count))
        .unionByName(
            profile_memberships.withColumn("is_own", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("taste", col("name").alias("subreddit"))
        .agg(F.sum(decimal_vote).alias("votes"), F.count("is_own").alias("own"))
        .filter(col("own") == 0)
    )
    top_candidates = top_n(
        candidates, ["taste"], [desc("votes"), "subreddit"], count, "suggestion_rank"
    )
    suggestions = lookup(authors.drop("known"), top_candidates, ["taste"])
    return suggestions.select("author", "suggestion_rank", "subreddit")


def _with_membership_digest(memberships: DataFrame) -> DataFrame:
    """Return each author's community count (``known``) and 128-bit membership digest (``taste``).

    The digest is order-independent, so a prolific author's rows are partially aggregated per task.
    """
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), "name"))) for seed in (1, 2))
    return memberships.groupBy(col("member").alias("author")).agg(
        F.count("*").alias("known"), concat_ws(" ", *hashes).alias("taste")
    )


def _neighbour_votes(
    profile_memberships: DataFrame, communities: NamedSets, neighbours: int
) -> DataFrame:
    vote = col("shared") / (col("size") + _SMOOTHING_AUTHORS)
    model = Frozen(
        communities.nearest(neighbours).select("name", "neighbour", vote.alias("vote")),
        bytes=estimate_broadcast_bytes("name", "neighbour"),
    )
    votes = lookup(
        profile_memberships, model.rows, ["name"], table_bytes=model.metrics["bytes"]
    )
    return votes.selectExpr("taste", "neighbour AS name", "vote")


def _popularity_votes(
    profiles: DataFrame, communities: NamedSets, count: int
) -> DataFrame:
    ranked_by_size, _ = add_row_numbers(communities.sizes(), [desc("size"), "name"])
    max_rank = least(col("known") + count, lit(communities.count)).cast("long") - 1
    ranks = profiles.select(
        "taste", explode(sequence(lit(0), max_rank)).alias("number")
    )
    votes = lookup(
        ranks, ranked_by_size, ["number"], table_bytes=communities.name_bytes
    )
    return votes.select(
        "taste", "name", (_POPULARITY_WEIGHT / (col("number") + 1)).alias("vote")
    )

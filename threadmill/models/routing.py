"""Predict a post's community from its headline."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    isnotnull,
    lit,
    log,
    min_by,
    struct,
    when,
)

from threadmill.functions.text import extract_distinct_terms
from threadmill.operators.joins import estimate_broadcast_bytes, lookup
from threadmill.sources.scratch import Frozen

# Pseudocount added to each word's total, to down-weight words seen only once or twice.
_SMOOTHING_COUNT = 3


@dataclass(frozen=True)
class CommunityClassifier:
    """A weighted-vote classifier in which each word votes for its most associated community.

    A vote's weight is the smoothed share of the word's occurrences in the community, times the log
    of its lift over the community's share of all posts. Common words therefore have almost no
    weight. The model is a table with one row per word, so it scales to any number of words and
    communities. Headlines with no known words fall back to the ``largest`` community.
    """

    votes: Frozen
    largest: str | None

    @classmethod
    def fit(cls, posts: DataFrame) -> Self:
        labelled = posts.filter(isnotnull("subreddit"))
        post_counts = Frozen(
            labelled.groupBy("subreddit").agg(F.count("*").alias("posts")),
            posts=F.sum("posts"),
            largest=min_by("subreddit", struct(-col("posts"), "subreddit")),
            bytes=estimate_broadcast_bytes("subreddit"),
        )
        words = labelled.select(
            "subreddit", explode(extract_distinct_terms("text")).alias("word")
        )
        word_counts = words.groupBy("word", "subreddit").count()

        count = col("count")
        total_count = F.sum("count").over(Window.partitionBy("word"))
        lift = (count / total_count) / (
            col("posts") / lit(post_counts.metrics["posts"])
        )
        # Use a decimal so that the order of addition cannot change the prediction.
        vote = (count / (total_count + _SMOOTHING_COUNT) * log(lift)).cast(
            "decimal(8,6)"
        )
        with post_counts:
            joined = lookup(
                word_counts,
                post_counts.rows,
                ["subreddit"],
                table_bytes=post_counts.metrics["bytes"],
            )
            scored = joined.select(
                "word", col("subreddit").alias("choice"), vote.alias("vote")
            )
            votes = Frozen(
                _select_top_vote(scored, ["word"]),
                bytes=estimate_broadcast_bytes("word", "choice"),
            )
        return cls(votes, post_counts.metrics["largest"])

    def predict(self, posts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``predicted_subreddit``. Other columns must form a unique key."""
        post_keys = [name for name in posts.columns if name != "text"]
        words = posts.select(
            *post_keys, explode_outer(extract_distinct_terms("text")).alias("word")
        )
        word_votes = lookup(
            words, self.votes.rows, ["word"], "left", self.votes.metrics["bytes"]
        )
        vote_totals = word_votes.groupBy(*post_keys, "choice").agg(
            F.sum("vote").alias("vote")
        )
        prediction = coalesce("choice", lit(self.largest)).alias("predicted_subreddit")
        return _select_top_vote(vote_totals, post_keys).select(*post_keys, prediction)


def _select_top_vote(votes: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's top ``choice`` by ``vote``, breaking ties by name; null if no votes."""
    sort_key = when(isnotnull("vote"), struct(-col("vote"), "choice"))
    choice = min_by("choice", sort_key)
    return votes.groupBy(keys).agg(choice.alias("choice"), F.max("vote").alias("vote"))

"""Predict whether a post becomes popular from features available at posting time."""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_size,
    avg,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from threadmill.functions.links import extract_host
from threadmill.functions.rows import evaluate_once
from threadmill.functions.text import extract_distinct_terms
from threadmill.functions.times import utc_hour
from threadmill.models.logistic import fit_sharded
from threadmill.operators.joins import estimate_broadcast_bytes, lookup
from threadmill.sources.scratch import Frozen

POPULAR_UPVOTES = 100

# Spark ML's optimiser collects one value per feature to the driver in every iteration. Above
# roughly this many features, the same model is fitted with its weights sharded across tasks.
FETCHED_TRAITS = 2**15

# L2 regularisation strength, in posts: a feature needs a few dozen posts to have much effect.
_SHRINKAGE = 8.0

# The largest value Spark accepts, used to mean no limit.
_UNLIMITED = 2**31 - 1


def is_popular() -> Column:
    return col("upvotes") >= POPULAR_UPVOTES


@dataclass(frozen=True)
class PopularityModel:
    """A logistic regression on a post's community, author, linked site, hour and words.

    ``weights`` holds the ``weight`` of every feature (``trait``) seen in training. Unless the
    training data contains both classes, it is None and the model predicts ``base_rate``.
    """

    base_rate: float
    weights: Frozen | None = None
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, posts: DataFrame, max_examples: int | None = None, tolerance: float = 1e-6
    ) -> Self:
        """Train until the relative improvement in loss falls below ``tolerance``.

        Uses all labelled posts by default. If there are more than ``max_examples``, roughly that
        many are sampled by hashing their id.
        """
        training_posts = posts.filter(isnotnull("upvotes"))
        if max_examples is not None:
            training_posts = training_posts.filter(
                pmod(xxhash64("id"), training_posts.count() + 1) <= max_examples
            )
        label = is_popular().cast("int").alias("label")
        featurized = training_posts.select(
            "id", _build_features().alias("traits"), label
        )
        with Frozen(
            featurized, rate=avg("label"), uses=F.sum(array_size("traits"))
        ) as examples:
            base_rate = examples.metrics["rate"] or 0.0
            if base_rate in (0, 1):
                return cls(base_rate)
            features = examples.rows.select(explode("traits").alias("trait"))
            feature_count = features.agg(approx_count_distinct("trait")).first()[0]
            if feature_count > FETCHED_TRAITS:
                return cls(
                    base_rate,
                    *fit_sharded(examples, feature_count, _SHRINKAGE, tolerance)
                )
            return cls(base_rate, *_fit_unsharded(examples, tolerance))

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add the probability ``p_popular``. A post's own engagement counts are never used."""
        if self.weights is None:
            return posts.withColumn("p_popular", lit(self.base_rate))
        features = posts.select("id", explode(_build_features()).alias("trait"))
        weighted = lookup(
            features,
            self.weights.rows,
            ["trait"],
            "inner",
            self.weights.metrics["bytes"],
        )
        # Sum as decimals so that the result does not depend on the order of addition.
        weight_sum = (
            F.sum(col("weight").cast("decimal(8,6)")).cast("double").alias("evidence")
        )
        log_odds = self.intercept + zeroifnull("evidence")
        scored = posts.join(weighted.groupBy("id").agg(weight_sum), "id", "left")
        return scored.select(
            *posts.columns, (1 / (1 + exp(-log_odds))).alias("p_popular")
        )


def _fit_unsharded(examples: Frozen, tolerance: float) -> tuple[Frozen, float]:
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_UNLIMITED, binary=True
    ).fit(examples.rows)
    model = LogisticRegression(
        regParam=_SHRINKAGE / examples.count,
        standardization=False,
        maxIter=_UNLIMITED,
        tol=tolerance,
        aggregationDepth=3,
    ).fit(vectorizer.transform(examples.rows))
    table = pa.table(
        {"trait": vectorizer.vocabulary, "weight": model.coefficients.toArray()}
    )
    weights = examples.rows.sparkSession.createDataFrame(table)
    return Frozen(weights, bytes=estimate_broadcast_bytes("trait")), model.intercept


def _build_features() -> Column:
    def assemble_features(words: Column) -> Column:
        categorical_features = {
            "community": col("subreddit"),
            "author": col("author"),
            "site": extract_host("source_url"),
            "hour": utc_hour("created_utc"),
            "opening": get(words, 0),
        }
        encoded = (
            concat_ws("=", lit(name), value)
            for name, value in categorical_features.items()
        )
        return concat(array(*encoded), words)

    return evaluate_once(extract_distinct_terms("text"), assemble_features)

"""Predict a post's score a day after its first sighting, where the table would leave it stale."""

from dataclasses import dataclass
from math import log1p
from operator import mul
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from threadmill.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from threadmill.operators.groups import first_per_key
from threadmill.operators.joins import lookup
from threadmill.operators.posts import SIGHTING_KEY

# Polls run roughly daily, so the first one at least this many hours later counts as the next day.
HORIZON_HOURS = 20

# Growth decays with age. The regression combines exponential decays with these time constants.
_DECAY_HOURS = (1, 4, 16, 64)
_MAX_LOG_SCORE = log1p(2**31 - 1)


def label_first_sightings(sightings: DataFrame) -> DataFrame:
    """Return each post's first scored sighting, labeled with ``later_score`` and ``later_at``.

    Both are null if the post has no scored sighting at least ``HORIZON_HOURS`` later.
    """
    scored = sightings.filter(isnotnull("score")).select(
        *SIGHTING_KEY, "score", "created_utc"
    )
    first_sightings = first_per_key(scored, ["id"], ["fetched_at"])
    label_candidates = scored.selectExpr(
        "id", "fetched_at AS later_at", "score AS later_score"
    )
    is_past_horizon = (
        micros_between("fetched_at", "later_at")
        >= HORIZON_HOURS * HOUR * MICROS_PER_SECOND
    )
    return (
        lookup(label_candidates, first_sightings, ["id"])
        .groupBy(first_sightings.columns)
        .agg(
            F.min(when(is_past_horizon, struct("later_at", "later_score"))).alias(
                "later"
            )
        )
        .select(*first_sightings.columns, "later.*")
    )


@dataclass(frozen=True)
class LaterScoreModel:
    """A linear regression of log score growth on a post's age and score when first seen.

    With no training data, it predicts an unchanged score.
    """

    coefficients: tuple[float, ...] = ()
    intercept: float = 0.0

    @classmethod
    def fit(cls, labeled_sightings: DataFrame) -> Self:
        """Fit the model to the output of ``label_first_sightings`` in a single pass."""
        examples = labeled_sightings.filter(isnotnull("later_score")).select(
            array_to_vector(array(*_build_features())).alias("features"),
            (_log_score("later_score") - _log_score("score")).alias("label"),
        )
        if examples.isEmpty():
            return cls()
        model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
        return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)

    def predict(self, sightings: DataFrame) -> DataFrame:
        """Add ``predicted_score``, using only each sighting's own columns."""
        if not self.coefficients:
            return sightings.withColumn("predicted_score", col("score").cast("double"))
        log_prediction = sum(
            map(mul, _build_features(), self.coefficients),
            _log_score("score") + self.intercept,
        )
        clipped = least(greatest(log_prediction, lit(0.0)), lit(_MAX_LOG_SCORE))
        return sightings.withColumn("predicted_score", expm1(clipped))


def _log_score(score_col: str) -> Column:
    return F.log1p(greatest(score_col, lit(0)))


def _build_features() -> list[Column]:
    has_created_time = col("created_utc") > 0
    age_hours = greatest(
        (unix_seconds("fetched_at") - col("created_utc")) / HOUR, lit(0.0)
    )
    age_features = [
        when(has_created_time, exp(-age_hours / hours)).otherwise(0.0)
        for hours in _DECAY_HOURS
    ]
    age_features.append(when(has_created_time, 0.0).otherwise(1.0))
    log_score = _log_score("score")
    return [
        log_score,
        (col("score") <= 0).cast("double"),
        *age_features,
        *(x * log_score for x in age_features),
    ]

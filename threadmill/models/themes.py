"""Unsupervised topic modelling of headlines.

Headlines are too short to provide much evidence for several themes, so the model is a mixture of
unigrams: it assumes that each headline draws all its words from one theme. The model is a table
with one row per word, so vocabulary size is unbounded. Each expectation-maximisation (EM) iteration
joins it to the words of all posts, aggregates by post to get theme responsibilities, and sums
those responsibilities by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    get,
    lit,
    ln,
    posexplode,
    transform,
    when,
)

from threadmill.functions.text import extract_distinct_terms
from threadmill.operators.groups import top_n
from threadmill.operators.joins import (
    estimate_broadcast_bytes,
    lookup,
    shuffle_partitions,
)
from threadmill.sources.scratch import Frozen

# Pseudocount added to every known word in every theme, to avoid zero probabilities.
_SMOOTHING_COUNT = 0.1

# Annealing schedule (inverse temperatures), to keep random initialisation from merging two themes.
_WARMUP_CONFIDENCE = (0.4, 0.5, 0.6, 0.7, 0.85)

# Document frequency threshold that excludes words found in only one headline. Such words carry no
# information about other headlines and would only reinforce their own headline's initial theme.
_SHARED_USES = 1.5

_MIX_TOLERANCE = 1e-3
_WORDS_PER_THEME_NAME = 8


@dataclass(frozen=True)
class ThemeModel:
    """A topic model whose ``uses`` table holds each ``word`` and its expected count per theme.

    ``names`` holds the most distinctive words of each theme.
    """

    uses: Frozen
    themes: int
    names: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls, posts: DataFrame, themes: int = 16, tolerance: float = 1e-3, seed: int = 1
    ) -> Self:
        """Run EM until the relative improvement in log-likelihood falls below ``tolerance``."""
        # Partition by post once so that each iteration shuffles only its per-word sums.
        texts = posts.select("id", "text").repartition(shuffle_partitions(posts), "id")
        headlines = _tokenize_headlines(texts).persist()
        try:
            draws = (
                f"pmod(xxhash64(word, {n}, {seed}), 65536) + 0.5D"
                for n in range(themes)
            )
            initial_scores = (
                _WARMUP_CONFIDENCE[0] * expr(f"ln(-ln(({draw}) / 65536))")
                for draw in draws
            )
            model = cls._learn(
                _explode_words(headlines).withColumn(
                    "evidence", array(*initial_scores)
                ),
                themes,
            )
            for inverse_temperature in _WARMUP_CONFIDENCE[1:]:
                model = model._improved(headlines, inverse_temperature)
            previous_loglik, model = -np.inf, model._improved(headlines, 1.0)
            while (
                loglik := model.uses.metrics["fit"] or 0
            ) - previous_loglik > tolerance * abs(loglik):
                previous_loglik, model = loglik, model._improved(headlines, 1.0)
        finally:
            headlines.unpersist()
        return replace(model, names=model._telling_words())

    def assign(self, posts: DataFrame) -> DataFrame:
        """Estimate each post's ``theme_mix``, the share of its words attributed to each theme.

        The mixture sums to 1, and ``theme`` is the zero-based index of its largest component. A
        headline without words gets a uniform mixture and a null ``theme``.
        """
        grouped = (
            self._with_evidence(_explode_words(_tokenize_headlines(posts)))
            .groupBy("id")
            .agg(
                collect_list("evidence").alias("evidence"), count("word").alias("words")
            )
        )
        mixtures = grouped.mapInArrow(
            _make_mixture_estimator(self.themes),
            "id string, theme int, mix array<double>",
        )
        return mixtures.select(
            "id",
            "theme",
            get(lit(list(self.names)), "theme").alias("theme_words"),
            get("mix", "theme").alias("theme_share"),
            col("mix").alias("theme_mix"),
        )

    def _improved(self, headlines: DataFrame, inverse_temperature: float) -> Self:
        with self.uses:
            return self._learn(
                self._with_evidence(_explode_words(headlines), inverse_temperature),
                self.themes,
            )

    @classmethod
    def _learn(cls, words: DataFrame, themes: int) -> Self:
        """Run one EM iteration from each word's per-theme log-probabilities (``evidence``)."""

        def expand_per_theme(template: str, separator: str = ", ") -> str:
            return separator.join(
                template.format(n=theme_id) for theme_id in range(themes)
            )

        odds = expand_per_theme("exp(fits[{n}] - best)")
        responsibilities = (
            words.groupBy("id", "words")
            .agg(expr(f"array({expand_per_theme('sum(evidence[{n}])')}) AS fits"))
            .filter("fits[0] IS NOT NULL")
            .withColumn("best", array_max("fits"))
            .withColumn("odds", expr(f"array({odds})"))
            .withColumn("all_odds", expr(expand_per_theme("odds[{n}]", " + ")))
            .selectExpr(
                "explode(words) AS word",
                f"array({expand_per_theme('odds[{n}] / all_odds')}) AS shares",
                "(best + ln(all_odds)) / size(words) AS fit",
            )
        )
        expected_counts = (
            responsibilities.groupBy("word")
            .agg(
                expr(f"array({expand_per_theme('sum(shares[{n}])')}) uses"),
                F.sum("fit").alias("fit"),
            )
            .withColumn(
                "is_shared", expr(expand_per_theme("uses[{n}]", " + ")) > _SHARED_USES
            )
        )
        theme_totals = {
            f"size{theme_id}": F.sum(
                when(col("is_shared"), col("uses")[theme_id] + _SMOOTHING_COUNT)
            )
            for theme_id in range(themes)
        }
        table_bytes = estimate_broadcast_bytes("word") + 8 * themes * count("*")
        return cls(
            Frozen(
                expected_counts, fit=F.sum("fit"), bytes=table_bytes, **theme_totals
            ),
            themes,
        )

    def _chances(self) -> DataFrame:
        """Return P(word | theme) as ``chances``, for words that occur in multiple headlines."""
        probabilities = (
            (col("uses")[theme_id] + _SMOOTHING_COUNT)
            / (self.uses.metrics[f"size{theme_id}"] or 1)
            for theme_id in range(self.themes)
        )
        return self.uses.rows.filter("is_shared").withColumn(
            "chances", array(*probabilities)
        )

    def _with_evidence(
        self, words: DataFrame, inverse_temperature: float = 1.0
    ) -> DataFrame:
        log_probs = transform("chances", lambda prob: inverse_temperature * ln(prob))
        table = self._chances().select("word", log_probs.alias("evidence"))
        return lookup(words, table, ["word"], "left", self.uses.metrics["bytes"])

    def _telling_words(self) -> tuple[str, ...]:
        """Return each theme's top words, ranked by expected count times log lift over the mean."""
        mean_prob = aggregate("chances", lit(0.0), lambda acc, x: acc + x) / self.themes
        scored = (
            self._chances()
            .select("*", mean_prob.alias("usual"))
            .select("*", posexplode("chances").alias("theme", "chance"))
            .selectExpr("theme", "word", "uses[theme] * ln(chance / usual) AS telling")
            .filter("telling > 0")
        )
        top_words = top_n(
            scored, ["theme"], [desc("telling"), "word"], _WORDS_PER_THEME_NAME, "rank"
        )
        ranked = sorted(top_words.select("theme", "rank", "word").collect())
        return tuple(
            " ".join(word for theme, _, word in ranked if theme == theme_id)
            for theme_id in range(self.themes)
        )


def discover_themes(posts: DataFrame) -> DataFrame:
    """Fit a theme model on the posts and return each post's theme mixture."""
    return ThemeModel.fit(posts).assign(posts)


def _tokenize_headlines(posts: DataFrame) -> DataFrame:
    return posts.select("id", extract_distinct_terms("text").alias("words"))


def _explode_words(headlines: DataFrame) -> DataFrame:
    return headlines.withColumn("word", explode_outer("words"))


def _make_mixture_estimator(themes: int):
    def estimate_mixtures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            post_indices = batch["evidence"].value_parent_indices().to_numpy()
            probs = np.exp(batch["evidence"].flatten().flatten().to_numpy()).reshape(
                -1, themes
            )
            mixtures = np.full((len(batch), themes), 1 / themes)
            # Check convergence per post so that results do not depend on batching.
            while len(post_indices):
                active_posts, starts, counts = np.unique(
                    post_indices, return_index=True, return_counts=True
                )
                responsibilities = mixtures[post_indices] * probs
                responsibilities /= responsibilities.sum(axis=1, keepdims=True)
                updated = np.add.reduceat(responsibilities, starts) / counts[:, None]
                unconverged = (
                    np.abs(updated - mixtures[active_posts]).max(axis=1)
                    > _MIX_TOLERANCE
                )
                mixtures[active_posts] = updated
                post_indices = post_indices[unconverged.repeat(counts)]
                probs = probs[unconverged.repeat(counts)]
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * themes
            top_themes = pa.array(
                mixtures.argmax(axis=1), pa.int32(), mask=batch["words"].to_numpy() == 0
            )
            mixture_array = pa.ListArray.from_arrays(offsets, mixtures.ravel())
            yield pa.record_batch(
                [batch["id"], top_themes, mixture_array], ["id", "theme", "mix"]
            )

    return estimate_mixtures

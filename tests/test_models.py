"""Tests for model accuracy on held-out posts and model behavior on edge cases."""

from collections import Counter, defaultdict
from itertools import islice
from math import isfinite
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql.functions import lit

from tests.awkward import make_edge_case_tables
from tests.builders import (
    at,
    make_df,
    post,
    collect_dicts,
    make_sighting,
    collect_tuples,
    values,
)
from threadmill.models import logistic, popularity
from threadmill.models.later_score import LaterScoreModel, label_first_sightings
from threadmill.models.popularity import PopularityModel
from threadmill.models.routing import CommunityClassifier
from threadmill.models.themes import ThemeModel
from threadmill.plans import predictions
from threadmill.plans.predictions import POSTS_CUT_OFF
from threadmill.schemas import POSTS_SCHEMA, SIGHTINGS_SCHEMA
from threadmill.sources.datasets import ForumData


def group_communities_by_author(posts: pd.DataFrame) -> dict[str, set[str]]:
    valid_posts = posts.dropna(subset=["author", "subreddit", "created_utc"]).query(
        "author != 'None'"
    )
    return valid_posts.groupby("author")["subreddit"].agg(set).to_dict()


def group_suggestions_by_author(result_df) -> dict[str, list[str]]:
    suggestions = defaultdict(list)
    for author, rank, community in collect_tuples(result_df):
        suggestions[author].append(community)
        assert rank == len(suggestions[author])
    return suggestions


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.60), ("sf0.1", 0.70)])
def test_popularity_model_meets_minimum_auc(spark, data_root, size, least_area):
    result_pdf = (
        predictions.predict_popular_posts(spark, str(data_root / size))
        .toPandas()
        .dropna()
    )
    is_popular = result_pdf["is_popular"].astype(bool)
    mean_rank = result_pdf["p_popular"].rank()[is_popular].mean()
    assert (mean_rank - (is_popular.sum() + 1) / 2) / (~is_popular).sum() >= least_area


def test_popularity_model_ignores_engagement_counts_and_handles_nulls(
    spark, awkward_dir
):
    posts_df = ForumData(spark, awkward_dir).posts()
    model = PopularityModel.fit(posts_df)
    predicted = collect_tuples(model.predict(posts_df), "id", "p_popular")
    assert all(0 <= probability <= 1 for _, probability in predicted)
    modified_df = posts_df.withColumns(
        {"upvotes": lit(5_000), "num_comments": lit(5_000)}
    )
    assert collect_tuples(model.predict(modified_df), "id", "p_popular") == predicted


def test_popularity_model_is_constant_when_trained_on_single_class(spark):
    posts_df = make_df(
        spark, POSTS_SCHEMA, [post("a", upvotes=1), post("b", upvotes=99)]
    )
    assert values(PopularityModel.fit(posts_df).predict(posts_df), "p_popular") == [
        0,
        0,
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_later_score_model_beats_first_score_baseline(spark, data_root, size):
    result_pdf = (
        predictions.predict_later_score(spark, str(data_root / size))
        .toPandas()
        .dropna()
    )
    log_scores = np.log1p(result_pdf.drop(columns="id").clip(lower=0))
    rmsle = log_scores.sub(log_scores["later_score"], axis=0).pow(2).mean().pow(0.5)
    assert rmsle["predicted_score"] <= 0.8 * rmsle["first_score"]


def test_later_score_label_uses_first_sighting_at_least_twenty_hours_later(spark):
    scores = {-1: None, 0: -4, 19.9: 5, 20: 6, 44: 7}
    rows = [
        make_sighting("p", score=score, fetched_at=at(hours=hour))
        for hour, score in scores.items()
    ]
    labeled_df = label_first_sightings(
        make_df(spark, SIGHTINGS_SCHEMA, [*rows, *rows, make_sighting("once")])
    )
    assert collect_tuples(labeled_df, "id", "score", "later_score") == [
        ("once", 1, None),
        ("p", -4, 6),
    ]
    untrained_model = LaterScoreModel.fit(labeled_df.where("id = 'once'"))
    assert values(untrained_model.predict(labeled_df), "predicted_score") == [-4, 1]
    single_example_df = LaterScoreModel.fit(labeled_df).predict(
        labeled_df.where("id = 'p'")
    )
    assert values(single_example_df, "predicted_score") == pytest.approx([6])


def test_predicted_scores_are_finite_on_edge_cases(spark, awkward_dir):
    labeled_df = label_first_sightings(ForumData(spark, awkward_dir).sightings())
    assert all(
        map(
            isfinite,
            values(
                LaterScoreModel.fit(labeled_df).predict(labeled_df), "predicted_score"
            ),
        )
    )


def test_community_classifier_beats_majority_class_baseline(spark, data_root):
    result_df = predictions.classify_post_community(spark, str(data_root / "sf0.01"))
    result_pdf = result_df.toPandas().dropna(subset="actual_subreddit")
    baseline_accuracy = (
        result_pdf["actual_subreddit"].value_counts(normalize=True).max()
    )
    assert (
        result_pdf["predicted_subreddit"] == result_pdf["actual_subreddit"]
    ).mean() >= 5 * baseline_accuracy


def test_out_of_vocabulary_titles_fall_back_to_majority_class(spark, either_size):
    examples = [
        ("cats", "the purr"),
        ("dogs", "the bark"),
        ("dogs", "the woof"),
        (None, "moo"),
    ]
    model = CommunityClassifier.fit(
        make_df(spark, "subreddit string, text string", examples)
    )
    cases = {"The PURR!": "cats", "bark": "dogs", "moo": "dogs", "": "dogs"}
    input_df = make_df(
        spark, "id string, text string", [(text, text) for text in cases]
    )
    assert dict(collect_tuples(model.predict(input_df))) == cases


def test_community_classifier_predicts_null_without_training_examples(spark):
    posts_df = make_df(spark, POSTS_SCHEMA, [post("a")])
    predicted_df = CommunityClassifier.fit(posts_df).predict(
        posts_df.select("id", "text")
    )
    assert collect_tuples(predicted_df) == [("a", None)]


def test_recommendations_beat_popularity_baseline(spark, data_root):
    posts_pdf = pd.read_parquet(data_root / "sf0.1" / "posts.parquet")
    is_train = pd.to_datetime(posts_pdf["created_utc"], utc=True) < POSTS_CUT_OFF
    train, held_out = (
        group_communities_by_author(posts_pdf[mask]) for mask in (is_train, ~is_train)
    )
    author_counts = Counter(
        community for communities in train.values() for community in communities
    )
    popular = sorted(
        author_counts, key=lambda community: (-author_counts[community], community)
    )
    result_df = predictions.recommend_communities(spark, str(data_root / "sf0.1"))

    hits = baseline_hits = 0
    for author, suggestions in group_suggestions_by_author(result_df).items():
        new_communities = held_out.get(author, set()) - train[author]
        hits += not new_communities.isdisjoint(suggestions)
        baseline_hits += not new_communities.isdisjoint(
            [c for c in popular if c not in train[author]][:5]
        )
    assert hits > baseline_hits


def test_recommends_up_to_five_new_communities_per_author(
    spark, awkward_dir, either_size
):
    communities_by_author = group_communities_by_author(
        pd.DataFrame(make_edge_case_tables()["posts"], dtype=object)
    )
    all_communities = set().union(*communities_by_author.values())
    result_df = predictions.recommend_communities(
        spark, awkward_dir, cut_off=at(days=100)
    )
    suggestions = group_suggestions_by_author(result_df)
    assert suggestions.keys() <= communities_by_author.keys()
    for author, author_communities in communities_by_author.items():
        assert set(suggestions[author]) <= all_communities - author_communities
        assert len(set(suggestions[author])) == min(
            5, len(all_communities - author_communities)
        )


def test_theme_model_recovers_synthetic_topics_and_mixtures(spark):
    rng = Random(1)
    topic_words = {
        name: [f"{name}{number}" for number in range(15)]
        for name in ("sea", "sky", "ore")
    }

    def make_title(*names: str) -> str:
        words = (word for name in names for word in rng.sample(topic_words[name], 4))
        return " ".join(["the", *words])

    train = [
        post(f"{name}{n}", text=make_title(name))
        for name in topic_words
        for n in range(100)
    ]
    held_out = [
        post(f"{name} {n}", text=make_title(name))
        for name in topic_words
        for n in range(20)
    ]
    edge_case_texts = {"mixed": make_title("sea", "sky"), "bare": "?", "new": "zz"}
    edge_cases = [post(post_id, text=text) for post_id, text in edge_case_texts.items()]
    model = ThemeModel.fit(make_df(spark, POSTS_SCHEMA, train), themes=3)
    rows = {
        row["id"]: row
        for row in collect_dicts(
            model.assign(make_df(spark, POSTS_SCHEMA, held_out + edge_cases))
        )
    }

    for row in held_out:
        topic = row["id"].split()[0]
        assert set(rows[row["id"]]["theme_words"].split()) <= set(topic_words[topic])
    assert all(sum(row["theme_mix"]) == pytest.approx(1) for row in rows.values())
    assert sorted(rows["mixed"]["theme_mix"]) == pytest.approx([0, 0.5, 0.5], abs=0.05)
    assert rows["bare"]["theme"] is None
    assert rows["new"]["theme_mix"] == pytest.approx([1 / 3] * 3)


def test_unsupervised_themes_align_with_communities(spark, data_root):
    posts_pdf = pd.read_parquet(data_root / "sf0.1" / "posts.parquet")
    themes_df = predictions.discover_title_topics(spark, str(data_root / "sf0.1"))
    merged_pdf = posts_pdf.merge(
        themes_df.select("id", "theme").toPandas(), on="id", validate="1:1"
    )
    assert len(merged_pdf) == len(posts_pdf)
    by_community = pd.crosstab(merged_pdf["subreddit"], merged_pdf["theme"])
    assert by_community.max(axis=1).sum() > 0.7 * len(merged_pdf)
    assert by_community.sum().max() < 0.25 * len(merged_pdf)


def test_theme_model_recovers_synthetic_topics_with_large_vocabulary(spark):
    rng = Random(2)
    rare_words = (f"rare{number}" for number in range(10**6))
    topic_words = {
        name: [f"{name}{number}" for number in range(15)]
        for name in ("sea", "sky", "ore")
    }
    posts = [
        post(
            f"{name} {n}",
            text=" ".join([*rng.sample(words, 5), *islice(rare_words, 15)]),
        )
        for name, words in topic_words.items()
        for n in range(3_000)
    ]
    model = ThemeModel.fit(make_df(spark, POSTS_SCHEMA, posts), themes=3)
    assert model.uses.count == 45 + 9_000 * 15 > 2**17
    recovered_topics = [
        {word.rstrip("0123456789") for word in name.split()} for name in model.names
    ]
    assert sorted(map(sorted, recovered_topics)) == [["ore"], ["sea"], ["sky"]]


def test_popularity_model_has_weight_for_every_training_feature(spark):
    rows = [post(f"p{n}", text=f"w{n}", upvotes=n % 2 * 100) for n in range(400)]

    def fit_word_weights(**fit_kwargs) -> dict[str, float]:
        weights_df = PopularityModel.fit(
            make_df(spark, POSTS_SCHEMA, rows), **fit_kwargs
        ).weights.rows
        return dict(collect_tuples(weights_df.where("trait LIKE 'w%'")))

    signs = {word: weight > 0 for word, weight in fit_word_weights().items()}
    assert signs == {f"w{n}": n % 2 == 1 for n in range(400)}
    assert 70 < len(fit_word_weights(max_examples=100)) < 130


def test_fits_large_feature_set_without_collecting_to_driver(spark, monkeypatch):
    def fail_on_fit(estimator, dataset):
        pytest.fail(f"{type(estimator).__name__} gathers all traits in one process")

    monkeypatch.setattr(CountVectorizer, "fit", fail_on_fit)
    monkeypatch.setattr(LogisticRegression, "fit", fail_on_fit)
    words_by_post = {n: [f"w{n}x{index}" for index in range(100)] for n in range(500)}
    rows = [
        post(f"p{n}", text=" ".join(words), upvotes=n % 2 * 100)
        for n, words in words_by_post.items()
    ]
    weights_df = PopularityModel.fit(make_df(spark, POSTS_SCHEMA, rows)).weights.rows
    signs = {
        word: weight > 0
        for word, weight in collect_tuples(weights_df.where("trait LIKE 'w%'"))
    }
    assert signs == {
        word: n % 2 == 1 for n, words in words_by_post.items() for word in words
    }


@pytest.mark.parametrize(("count", "uses", "traits"), [(300, 1_000, 20), (2, 2, 1)])
def test_sharded_weights_match_spark_ml(spark, monkeypatch, count, uses, traits):
    rng = Random(3)
    words = ["sea", "sky", "ore", "été", "海"]
    rows = [
        post(
            f"p{n // 2}",
            text=" ".join(rng.sample(words, n % 3)),
            author=rng.choice([None, "", f"a{n % 40}"]),
            upvotes=100 * (n % 4 == 0),
        )
        for n in range(count)
    ]
    posts_df = make_df(spark, POSTS_SCHEMA, rows)
    reference_model = PopularityModel.fit(posts_df, tolerance=1e-10)
    monkeypatch.setattr(popularity, "FETCHED_TRAITS", 0)
    monkeypatch.setattr(logistic, "_USES_PER_BLOCK", uses)
    monkeypatch.setattr(logistic, "_TRAITS_PER_SHARD", traits)
    sharded_model = PopularityModel.fit(posts_df, tolerance=1e-10)

    expected = dict(collect_tuples(reference_model.weights.rows))
    assert sharded_model.weights.count == len(expected)
    assert dict(collect_tuples(sharded_model.weights.rows)) == pytest.approx(
        expected, abs=1e-5
    )
    assert sharded_model.intercept == pytest.approx(reference_model.intercept, abs=1e-5)

"""Model pipelines that train on data before a cutoff and score the data after it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from threadmill.models.later_score import LaterScoreModel, label_first_sightings
from threadmill.models.popularity import PopularityModel, is_popular
from threadmill.models.routing import CommunityClassifier
from threadmill.models.suggestions import suggest_communities
from threadmill.models.themes import discover_themes
from threadmill.sources.datasets import ForumData
from threadmill.sources.scratch import Frozen

POSTS_CUT_OFF = datetime(2025, 2, 17, tzinfo=UTC)
SIGHTINGS_CUT_OFF = datetime(2025, 3, 17, tzinfo=UTC)


def predict_popular_posts(
    spark: SparkSession, data_dir: str, cut_off: datetime = POSTS_CUT_OFF
) -> DataFrame:
    """Return each held-out post's probability of reaching 100 upvotes and its actual label."""
    posts = ForumData(spark, data_dir).posts()
    is_train = col("created_utc") < cut_off
    predictions = PopularityModel.fit(posts.filter(is_train)).predict(
        posts.filter(~is_train)
    )
    return predictions.select("id", "p_popular", is_popular().alias("is_popular"))


def predict_later_score(
    spark: SparkSession, data_dir: str, cut_off: datetime = SIGHTINGS_CUT_OFF
) -> DataFrame:
    """Return predicted and actual next-day scores for posts first seen at or after the cutoff."""
    labeled = Frozen(label_first_sightings(ForumData(spark, data_dir).sightings())).rows
    model = LaterScoreModel.fit(labeled.filter(col("later_at") < cut_off))
    predictions = model.predict(labeled.filter(col("fetched_at") >= cut_off))
    return predictions.selectExpr(
        "id", "score AS first_score", "later_score", "predicted_score"
    )


def classify_post_community(
    spark: SparkSession, data_dir: str, cut_off: datetime = POSTS_CUT_OFF
) -> DataFrame:
    """Predict the community from the title of each post outside the training set."""
    posts = ForumData(spark, data_dir).posts()
    is_train = (isnotnull("subreddit") & (col("created_utc") < cut_off)).eqNullSafe(
        True
    )
    holdout = posts.filter(~is_train).selectExpr(
        "id", "subreddit AS actual_subreddit", "text"
    )
    return CommunityClassifier.fit(posts.filter(is_train)).predict(holdout)


def recommend_communities(
    spark: SparkSession, data_dir: str, cut_off: datetime = POSTS_CUT_OFF
) -> DataFrame:
    """Recommend five new communities for each author."""
    posts = ForumData(spark, data_dir).posts()
    return suggest_communities(posts.filter(col("created_utc") < cut_off))


def discover_title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on all titles and return each post's dominant topic and topic mixture."""
    return discover_themes(ForumData(spark, data_dir).posts())

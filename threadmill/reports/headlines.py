"""Trending terms in post titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    unix_date,
    zeroifnull,
)

from threadmill.functions.text import extract_distinct_terms
from threadmill.functions.times import utc_week
from threadmill.operators.groups import top_n


def trending_terms(posts: DataFrame, size: int = 20, min_posts: int = 3) -> DataFrame:
    """Return the terms with the highest growth in post count over the previous calendar week.

    The earliest week is skipped, since all of its terms would appear new.
    """
    dated_posts = posts.filter(isnotnull("created_utc"))
    first_week = dated_posts.select(utc_week(F.min("created_utc"))).scalar()
    prev_week_window = (
        Window.partitionBy("term").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    candidates = (
        dated_posts.select(utc_week("created_utc").alias("week_start"), "text")
        .select("week_start", explode(extract_distinct_terms("text")).alias("term"))
        .groupBy("week_start", "term")
        .agg(count("*").alias("posts"))
        .withColumn("previous_posts", zeroifnull(F.sum("posts").over(prev_week_window)))
        .filter((col("posts") >= min_posts) & (col("week_start") > first_week))
        .withColumn("growth", (col("posts") + 1) / (col("previous_posts") + 1))
    )
    top_terms = top_n(
        candidates, ["week_start"], [desc("growth"), "term"], size, "trend_rank"
    )
    return top_terms.select(
        "week_start", "term", "trend_rank", "posts", "previous_posts", "growth"
    )

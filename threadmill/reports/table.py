"""Data quality reports for the posts table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField

from threadmill.operators.posts import get_latest_sightings
from threadmill.schemas import STRING, TIMESTAMP
from threadmill.sources.tables import ParquetPostsTable


def describe_table(table: ParquetPostsTable) -> DataFrame:
    """Return one row per column of the stored schema: its type, constraints and non-null count."""
    columns = (
        struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.metadata.get("required", False)).alias("required"),
            lit(field.metadata.get("key", False)).alias("is_key"),
            lit(field.metadata.get("default")).cast("string").alias("default_value"),
            count(field.name).alias("filled_rows"),
        )
        for ordinal, field in enumerate(table.stored_schema(), start=1)
    )
    return table.read().agg(array(*columns).alias("columns")).select(inline("columns"))


def column_profile(posts: DataFrame) -> DataFrame:
    """Profile nulls, exact distinct counts and lengths per column to detect unpopulated columns."""
    cells = posexplode(array(*(_to_lossless_string(field) for field in posts.schema)))
    counts = (
        posts.select(cells.alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    # Placeholders ensure one output row per column even if the table is empty.
    placeholders = posts.sparkSession.range(
        len(posts.columns), numPartitions=1
    ).selectExpr("int(id) AS position", "string(NULL) AS value", "0L AS count")
    position = col("position")
    value = col("value")
    row_count = col("count")
    is_text = lit([field.dataType == STRING for field in posts.schema])[position]
    return (
        counts.unionByName(placeholders)
        .groupBy(position)
        .agg(
            lit(posts.columns)[position].alias("column_name"),
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
            count(value).alias("distinct_values"),
            when(is_text, F.sum(when(value == "", row_count).otherwise(0))).alias(
                "empty_rows"
            ),
            when(is_text, F.max(length(value))).alias("max_length"),
        )
        .drop("position")
    )


def _to_lossless_string(field: StructField) -> Column:
    """Cast to string. Timestamps use epoch microseconds, as local times repeat when DST ends."""
    value = unix_micros(field.name) if field.dataType == TIMESTAMP else col(field.name)
    return value.cast("string")


def stale_counts(posts: DataFrame, sightings: DataFrame) -> DataFrame:
    """Measure score drift per community between the first load and the latest sightings."""
    drift = col("score").cast("long") - col("upvotes")
    largest_drift = F.min(struct(-F.abs("drift"), "id", "drift"))
    return (
        posts.filter(isnotnull("subreddit"))
        .join(get_latest_sightings(sightings, "score"), "id")
        .withColumn("drift", drift)
        .filter(isnotnull("drift"))
        .groupBy("subreddit")
        .agg(
            count("*").alias("compared"),
            count_if(col("drift") != 0).alias("stale"),
            F.sum("drift").alias("total_drift"),
            largest_drift["id"].alias("worst_id"),
            largest_drift["drift"].alias("worst_drift"),
        )
    )

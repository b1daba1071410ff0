"""Star schema for the stored posts: a fact table with community, author and link dimensions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from threadmill.functions.text import DELETED_AUTHOR
from threadmill.operators.joins import estimate_broadcast_bytes, lookup, prefilter
from threadmill.operators.sequences import add_row_numbers
from threadmill.schemas import INT, LONG, POSTS_SCHEMA, STRING, schema_of
from threadmill.sources.folders import AppendOnlyFolder
from threadmill.sources.scratch import Frozen, releasing

log = logging.getLogger(__name__)

# Each dimension's table name, surrogate key, and natural key column in the posts.
DIMENSIONS = (
    ("communities", "community_key", "subreddit"),
    ("authors", "author_key", "author"),
    ("links", "link_key", "source_url"),
)
_MEASURE_COLUMNS = ("created_utc", "upvotes", "num_comments")

FACTS = schema_of(
    id=STRING,
    **{surrogate_key: LONG for _, surrogate_key, _ in DIMENSIONS},
    **{name: POSTS_SCHEMA[name].dataType for name in _MEASURE_COLUMNS},
    added_in_run=INT,
)


class ReportingTables:
    """Four Parquet tables in one folder. They are append-only, so surrogate keys are stable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.facts = AppendOnlyFolder(spark, f"{folder}/facts", FACTS)
        self.dimensions = {
            natural_key: AppendOnlyFolder(
                spark,
                f"{folder}/{table}",
                schema_of(**{surrogate_key: LONG, natural_key: STRING}),
            )
            for table, surrogate_key, natural_key in DIMENSIONS
        }

    def extend(self, posts: DataFrame, run: int | None = None) -> int:
        """Append the posts not yet in the fact table and return the count.

        Natural keys are matched exactly, and a deleted author is treated as null. Dimensions are
        written first, so referential integrity holds even after a failure. ``run`` labels the new
        facts and defaults to the latest run number plus one.
        """
        existing_facts = self.facts.read()
        run = run or (existing_facts.agg(F.max("added_in_run")).first()[0] or 0) + 1
        new_posts = posts.join(existing_facts.select("id"), "id", "left_anti")
        new_posts = new_posts.withColumn(
            "author", nullif("author", lit(DELETED_AUTHOR))
        )
        with releasing():
            size_exprs = {
                natural_key: estimate_broadcast_bytes(natural_key)
                for natural_key in self.dimensions
            }
            materialized = Frozen(
                new_posts.select("id", *self.dimensions, *_MEASURE_COLUMNS),
                **size_exprs,
            )
            if materialized.count:
                facts = materialized.rows.withColumn("added_in_run", lit(run))
                for natural_key, size_bytes in materialized.metrics.items():
                    key_mapping = self._keys_for(
                        materialized.rows.select(natural_key).dropna(), size_bytes
                    )
                    facts = lookup(
                        facts, key_mapping, [natural_key], "left", size_bytes
                    )
                self.facts.append(facts)
        log.info("Added %d facts", materialized.count)
        return materialized.count

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions, with both surrogate and natural keys."""
        facts = self.facts.read()
        for _, surrogate_key, natural_key in DIMENSIONS:
            facts = lookup(
                facts, self.dimensions[natural_key].read(), [surrogate_key], "left"
            )
        dimension_columns = (name for _, *names in DIMENSIONS for name in names)
        return facts.select("id", *dimension_columns, *_MEASURE_COLUMNS, "added_in_run")

    def _keys_for(self, values: DataFrame, size_bytes: int) -> DataFrame:
        """Return the dimension rows for these values, first assigning surrogate keys to new ones."""
        (natural_key,) = values.columns
        dimension = self.dimensions[natural_key]
        surrogate_key = dimension.schema.names[0]
        max_key = (
            dimension.read().agg(F.max(surrogate_key)).first()[0]
            if dimension.exists()
            else None
        )
        new_values = values.distinct().join(
            prefilter(dimension.read(), values, size_bytes), natural_key, "left_anti"
        )
        numbered, materialized = add_row_numbers(new_values, [natural_key])
        if materialized.count:
            dimension.append(
                numbered.withColumn(surrogate_key, col("number") + (max_key or 0) + 1)
            )
        return prefilter(dimension.read(), values, size_bytes)

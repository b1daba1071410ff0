"""Posts table constraints, enforced before writing so they hold for any storage backend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from threadmill.schemas import POSTS_SCHEMA


def align_to_table(df: DataFrame) -> DataFrame:
    """Align columns to the posts table schema by name. Extra columns pass through unchanged.

    Values that cannot be cast become null. Missing columns get their default value, but explicit
    nulls are preserved.
    """
    input_types = {field.name: field.dataType for field in df.schema}
    aligned_columns = {
        field.name: (
            col(field.name)
            if field.name in input_types
            else lit(field.metadata.get("default"))
        ).try_cast(field.dataType)
        for field in POSTS_SCHEMA
        if input_types.get(field.name) != field.dataType
    }
    return df.withColumns(aligned_columns)


def missing_required_reason() -> Column:
    """Return ``missing_<column>`` for the first null required column, or null if all are set."""
    return coalesce(
        *(
            when(isnull(field.name), f"missing_{field.name}")
            for field in POSTS_SCHEMA
            if field.metadata.get("required")
        )
    )


def is_accepted() -> Column:
    return isnull("reject_reason")

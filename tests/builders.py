"""Builders for small test rows and tables. All names, links and texts are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill import schemas

START = datetime(2025, 3, 1, tzinfo=UTC)

SCHEMAS = {
    "submissions": schemas.SIGHTINGS_SCHEMA,
    "topic_messages": schemas.ENVELOPE_SCHEMA,
    "consumer_offsets": schemas.COMMITS_SCHEMA,
    "posts": schemas.POSTS_SCHEMA,
    "dump_lines": schemas.DUMP_LINES_SCHEMA,
    "staged_posts": schemas.STAGED_POSTS_SCHEMA,
    "marks": schemas.MARKS_SCHEMA,
    "feeds": schemas.FEEDS_SCHEMA,
}


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_sighting(post_id: str, created: float | None = 100.0, **columns) -> dict:
    defaults = {
        "title": f"About {post_id}",
        "subreddit": "a",
        "score": 1,
        "fetched_at": START,
    }
    return {"id": post_id, "created_utc": created, **defaults, **columns}


def post(post_id: str, **columns) -> dict:
    return {"id": post_id, "text": f"About {post_id}", **columns}


def make_message(offset: int, value: dict | str | bytes | None, **envelope) -> dict:
    if isinstance(value, dict):
        value = json.dumps(value, default=datetime.timestamp)
    defaults = {
        "msg_partition": 0,
        "topic": "t",
        "msg_timestamp": START,
        "timestamp_type": 0,
    }
    payload = value.encode() if isinstance(value, str) else value
    return {"msg_offset": offset, "msg_value": payload, **defaults, **envelope}


def to_arrow(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(to_arrow(schema, row_dicts), schema)


def append_parquet_file(folder: Path, schema: StructType, rows: list[dict]) -> str:
    """Add one Parquet file to a directory, simulating an upstream producer."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(schema, rows), folder / f"{len(list(folder.iterdir())):04d}.parquet"
    )
    return str(folder)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to every table in the dataset; omitted tables get an empty file."""
    for name, schema in SCHEMAS.items():
        append_parquet_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, inputs: Iterable
) -> list:
    """Evaluate the expression for each input, supplied as column ``x``."""
    input_df = make_df(spark, f"number int, x {data_type}", list(enumerate(inputs)))
    results = input_df.select("number", expression.alias("result")).toArrow()
    return results.sort_by("number")["result"].to_pylist()

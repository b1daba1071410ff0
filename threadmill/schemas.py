"""Explicit schemas for every table and message. The library never infers a schema."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The posts table. Constraints are stored as column metadata, which Parquet keeps in its footer.
POSTS_SCHEMA = StructType(
    [
        StructField("id", STRING, metadata={"required": True, "key": True}),
        StructField("text", STRING, metadata={"required": True}),
        StructField("author", STRING),
        StructField("subreddit", STRING),
        StructField("upvotes", INT),
        StructField("downvotes", INT, metadata={"default": "0"}),
        StructField("num_comments", INT),
        StructField("created_utc", TIMESTAMP),
        StructField("url", STRING),
        StructField("source_url", STRING),
    ]
)
POST_COLUMNS = tuple(POSTS_SCHEMA.names)

# A raw post from a forum listing. created_utc is in epoch seconds.
SUBMISSION_SCHEMA = schema_of(
    id=STRING,
    title=STRING,
    selftext=STRING,
    url=STRING,
    permalink=STRING,
    author=STRING,
    subreddit=STRING,
    score=INT,
    num_comments=INT,
    created_utc=DOUBLE,
)

# A sighting is a snapshot of a submission from a single poll.
SIGHTINGS_SCHEMA = StructType(
    [*SUBMISSION_SCHEMA, StructField("fetched_at", TIMESTAMP)]
)

# A message with its topic, partition and offset metadata.
ENVELOPE_SCHEMA = schema_of(
    msg_offset=LONG,
    msg_partition=INT,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_timestamp=TIMESTAMP,
    timestamp_type=INT,
)

# The message payload: the post fields, plus an extra title that some producers send.
MESSAGE_SCHEMA = schema_of(
    id=STRING,
    title=STRING,
    **{
        field.name: field.dataType
        for field in POSTS_SCHEMA
        if not field.metadata.get("required")
    },
    text=STRING,
)

FEEDS_SCHEMA = schema_of(subreddit=STRING, fetch_limit=INT)

MARKS_SCHEMA = schema_of(subreddit=STRING, last_processed=DOUBLE, saved_at=TIMESTAMP)

DUMP_LINES_SCHEMA = schema_of(line_id=LONG, dump_file=STRING, raw_line=STRING)

STAGED_POSTS_SCHEMA = schema_of(
    stage_id=LONG,
    id=STRING,
    title=STRING,
    author=STRING,
    subreddit=STRING,
    upvotes=LONG,
    num_comments=LONG,
    created_utc=TIMESTAMP,
    url=STRING,
    source_url=STRING,
    text=STRING,
)

# A consumer's offset commit: the next offset to read from a partition.
COMMITS_SCHEMA = schema_of(
    commit_id=LONG,
    consumer=STRING,
    msg_partition=INT,
    committed_offset=LONG,
    committed_at=TIMESTAMP,
)

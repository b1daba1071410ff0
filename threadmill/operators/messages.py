"""Serialize and parse topic messages: one UTF-8 JSON object per post, times in epoch seconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    octet_length,
    rint,
    shiftright,
    when,
    zeroifnull,
)

from threadmill.functions.json_objects import (
    encode_object,
    get_field_text,
    has_mistyped_field,
    parse_object,
)
from threadmill.functions.rows import evaluate_once
from threadmill.functions.times import (
    EXACT_DOUBLE_SECONDS,
    from_epoch_seconds,
    from_text,
    to_epoch_seconds,
)
from threadmill.operators.groups import first_per_key
from threadmill.operators.rules import is_accepted, missing_required_reason
from threadmill.operators.sequences import OrderedGroups
from threadmill.schemas import (
    DOUBLE,
    MESSAGE_SCHEMA,
    POST_COLUMNS,
    TIMESTAMP,
    schema_of,
)

# Sort columns that define message arrival order.
ARRIVAL_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")

# Offsets are unique within a partition, so a block holds at most 2**14 messages.
_OFFSET_BLOCK_BITS = 14


def encode_posts(posts: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Serialize each post to ``msg_value``, with ``msg_timestamp`` set to ``sent_at`` or now."""
    if posts.schema["created_utc"].dataType == TIMESTAMP:
        posts = posts.withColumn("created_utc", to_epoch_seconds("created_utc"))
    return posts.select(
        encode_object(*POST_COLUMNS).alias("msg_value"),
        (current_timestamp() if sent_at is None else sent_at).alias("msg_timestamp"),
    )


def message_text() -> Column:
    """Cast the payload to a string. Unlike ``decode``, this defers replacing invalid bytes."""
    return col("msg_value").cast("string")


def decode_wire_posts(messages: DataFrame) -> DataFrame:
    """Deserialize posts exactly as ``encode_posts`` wrote them, leaving times in epoch seconds."""
    parsed_df = messages.select(_parse_wire_object(POST_COLUMNS).alias("post"))
    return parsed_df.select(*(f"post.{name}" for name in POST_COLUMNS))


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = POST_COLUMNS
) -> DataFrame:
    """Parse each message, adding ``id``, ``text``, the requested fields and ``reject_reason``.

    The reason is null for valid messages. Otherwise it is the first failed check, in this order:
    ``empty``, ``malformed``, ``missing_id``, ``missing_text``. Timestamps may be epoch seconds or
    ISO 8601 strings. A count or timestamp of the wrong type becomes null and does not reject the
    message. Fields that are not requested are skipped without conversion.
    """
    field_names = list(dict.fromkeys(("id", "text", *fields)))
    parsed_df = messages.withColumn("_object", _parse_wire_object(field_names))
    parsed_df = parsed_df.selectExpr("*", *(f"_object.{name}" for name in field_names))
    derived_columns = {
        "reject_reason": when(zeroifnull(octet_length("msg_value")) == 0, "empty")
        .when(isnull("_object"), "malformed")
        .otherwise(missing_required_reason())
    }
    if "created_utc" in field_names:
        derived_columns["created_utc"] = _parse_creation_time(col("_object"))
    return parsed_df.withColumns(derived_columns).drop("_object")


def _parse_wire_object(fields: Sequence[str]) -> Column:
    types = {
        name: DOUBLE if name == "created_utc" else MESSAGE_SCHEMA[name].dataType
        for name in fields
    }
    return parse_object(message_text(), schema_of(**types))


def _parse_creation_time(wire_object: Column) -> Column:
    """Parse ``created_utc`` as a timestamp.

    Whole seconds are exact as doubles; other values are parsed from the field's raw text.
    """
    seconds = wire_object["created_utc"]
    is_exact_integer = (F.abs(seconds) < EXACT_DOUBLE_SECONDS) & (
        seconds == rint(seconds)
    )
    needs_text_parsing = seconds.isNotNull() | has_mistyped_field(wire_object)
    return when(is_exact_integer, from_epoch_seconds(seconds)).when(
        needs_text_parsing,
        evaluate_once(get_field_text(message_text(), "created_utc"), from_text),
    )


def get_valid_messages(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return ``id``, the requested fields and the arrival order columns of valid messages."""
    columns = dict.fromkeys(("id", *fields, *ARRIVAL_ORDER))
    return parse_messages(messages, fields).filter(is_accepted()).select(*columns)


def get_first_messages(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the earliest valid message for each id, which is the one a load stores."""
    return first_per_key(get_valid_messages(messages, fields), ["id"], ARRIVAL_ORDER)


def group_by_offset_block() -> OrderedGroups:
    """Group messages by topic partition, split into blocks of consecutive offsets."""
    block = shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    return OrderedGroups(["msg_partition"], ["msg_offset"], block)

"""Parse the lines of archived listing dumps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from threadmill.functions.json_objects import parse_object
from threadmill.functions.text import is_blank
from threadmill.schemas import SUBMISSION_SCHEMA


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``raw_line``, adding the submission columns and a ``reject_reason``.

    The reason is ``malformed`` for anything but a JSON object, ``missing_id`` for objects without
    an id (such as error responses), and otherwise null. A field of the wrong type becomes null and
    does not itself cause a rejection.
    """
    line = col("raw_line")
    reason = when(isnull("_object"), "malformed").when(
        isnull("_object.id"), "missing_id"
    )
    return (
        lines.filter(~is_blank(line))
        .withColumn("_object", parse_object(line, SUBMISSION_SCHEMA))
        .select(
            *lines.columns,
            *(f"_object.{name}" for name in SUBMISSION_SCHEMA.names),
            reason.alias("reject_reason"),
        )
    )

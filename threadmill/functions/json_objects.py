"""Parse and serialise JSON objects, handling invalid values per field."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    format_string,
    from_json,
    get,
    lit,
    map_values,
    md5,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from threadmill.functions.rows import evaluate_once

_CORRUPT_RECORD_FIELD = StructField("_damage", StringType())
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}

# Matches the start of Spark's string representation of a float, -0 or a nested value.
_MAYBE_REWRITTEN = r'\A(?:[\[{]|(?:0|-?\d+\.[\dE-]+|"-?Infinity")\z)'

# Capture groups: everything since the previous number (including whole strings), the next number.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)

# Variant types that can hold either fractional numbers or integers wider than 64 bits.
_WIDE_NUMBER = r"DOUBLE|DECIMAL\((19|[23]\d),0\)"


def encode_object(*columns: Column | str) -> Column:
    """Serialise the columns as a UTF-8 JSON object, preserving column order and null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct, or return null if the text is not a JSON object.

    Fields may be strings, integers or doubles. A string field receives non-string values as JSON
    text, with numbers in their original format. In other fields, a value of the wrong type becomes
    null without affecting the rest of the struct.

    Spark reports type mismatches, overlong numbers and syntax errors in the same way, and it
    reformats numbers parsed into string fields. The few records that may be affected by either
    issue are reparsed with their numbers quoted, so the parser performs no type conversion.

    The result is a single-row generator expression and should be selected with an alias. This
    blocks predicate pushdown, which would otherwise reparse the JSON for each filter on a field.
    """
    string_fields = [field.name for field in schema if field.dataType == StringType()]

    def reparse_if_needed(parsed: Column) -> Column:
        def cast_fields(quoted: Column) -> Column:
            fields = (
                _cast_quoted_field(quoted, field).alias(field.name) for field in schema
            )
            corrupt_record = parsed[_CORRUPT_RECORD_FIELD.name].alias(
                _CORRUPT_RECORD_FIELD.name
            )
            return when(~has_mistyped_field(quoted), struct(*fields, corrupt_record))

        rewrite_checks = (
            parsed[name].rlike(_MAYBE_REWRITTEN) for name in string_fields
        )
        needs_reparse = reduce(or_, rewrite_checks, has_mistyped_field(parsed))
        reparsed = evaluate_once(
            _parse_with_quoted_numbers(text, schema.names), cast_fields
        )
        return when(needs_reparse, reparsed).otherwise(parsed)

    parsed = from_json(
        text, StructType([*schema, _CORRUPT_RECORD_FIELD]), _CORRUPT_RECORD_OPTIONS
    )
    return explode(transform(array(parsed), reparse_if_needed))


def has_mistyped_field(parsed: Column) -> Column:
    """Check whether ``parse_object`` may have set a field to null because of a type mismatch."""
    return parsed[_CORRUPT_RECORD_FIELD.name].isNotNull()


def get_field_text(text: Column, key: str) -> Column:
    """Extract a JSON field of any type as a string, without losing numeric precision."""
    field = StructField(key, StringType())
    return evaluate_once(
        _parse_with_quoted_numbers(text, [key]),
        lambda quoted: _cast_quoted_field(quoted, field),
    )


def _parse_with_quoted_numbers(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the fields as strings, wrapping each number in the sentinel stored in ``_mark``.

    The sentinel is derived from the text's own MD5 hash so that it does not occur in the text.
    """
    schema = StructType(
        [
            *(StructField(name, StringType()) for name in field_names),
            _CORRUPT_RECORD_FIELD,
        ]
    )

    def quote_and_parse(digest: Column) -> Column:
        replacement = format_string('$1"m%s$2m%s"', digest, digest)
        quoted_text = regexp_replace(text, _NEXT_NUMBER, replacement)
        parsed = from_json(quoted_text, schema, _CORRUPT_RECORD_OPTIONS)
        return evaluate_once(
            parsed, lambda fields: fields.withField("_mark", concat(lit("m"), digest))
        )

    return evaluate_once(md5(text), quote_and_parse)


def _cast_quoted_field(quoted: Column, field: StructField) -> Column:
    value = quoted[field.name]
    sentinel = quoted["_mark"]
    quote = lit('"')
    if field.dataType == StringType():
        for delimiter in (concat(quote, sentinel), concat(sentinel, quote), sentinel):
            value = replace(value, delimiter)
        return value
    return when(
        value.startswith(sentinel), replace(value, sentinel).try_cast(field.dataType)
    )


def parse_object_entries(text: Column) -> Column:
    """Parse a JSON object into a map of top-level keys to variants; return null for other input."""
    return from_json(text, "map<string,variant>", _STRICT_JSON_OPTIONS)


def json_type(value: Column, text: Column, position: Column) -> Column:
    """Return the JSON type of the ``parse_object_entries`` value at a zero-based position in the text.

    A number is an ``integer`` if written without a fraction or exponent, and a ``float`` otherwise.
    """
    variant_type = schema_of_variant(value)
    value_text = get(map_values(from_json(text, "map<string,string>")), position)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BIGINT", "integer")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(
            variant_type.rlike(_WIDE_NUMBER) & value_text.rlike(r"^-?\d+$"), "integer"
        )
        .otherwise("float")
    )

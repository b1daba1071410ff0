"""Column expressions for post titles and author names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# Unicode's White_Space set plus U+001C to U+001F, for use in a character class.
# Java's \s is narrower, even in Unicode mode.
WHITE_SPACE = r"\t-\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

# Placeholder stored in the table and the topic for a deleted author's name.
DELETED_AUTHOR = "None"


def author_name(author: Column | str) -> Column:
    """Return the author name, or the placeholder if it is null (a deleted account)."""
    return coalesce(author, lit(DELETED_AUTHOR))


def has_named_author() -> Column:
    """Return a predicate for rows whose ``author`` is neither null nor the placeholder."""
    return col("author") != DELETED_AUTHOR


def is_blank(text: Column) -> Column:
    return ~text.rlike(f"[^{WHITE_SPACE}]")


def extract_terms(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving their order."""
    return transform(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0), lower)


def extract_distinct_terms(text: Column | str) -> Column:
    return array_distinct(extract_terms(text))

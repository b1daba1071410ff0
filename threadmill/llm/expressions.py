"""Text and array column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    zeroifnull,
)

# In Java's regular expressions this is anything but U+0020 and U+0009 to U+000D.
NOT_WHITE_SPACE = r"\S+"


def split_words(text: Column | str, pattern: str = NOT_WHITE_SPACE) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def window_starts(length: Column, width: int) -> Column:
    """Return the zero-based start index of every full window in a sequence of the given length."""
    return when(length >= width, sequence(lit(0), length - width)).otherwise(array())


def window_at(values: Column | str, start: Column, width: int) -> list[Column]:
    """Return the elements of one window by index, avoiding the copy that slicing would make."""
    return [get(values, start + offset) for offset in range(width)]


def running_totals(numbers: Column) -> Column:
    """Compute inclusive integer prefix sums in O(n log n), doubling the stride on each pass."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(totals, lambda x, i: x + zeroifnull(get(totals, i - stride)))

    levels = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
    return aggregate(levels, numbers.cast("array<int>"), scan_step)

"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

Row = tuple[int | None, str | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc variant host content words size count position spans matches kept taken party weight "
    "base numbers head payload digest page blocks bucket copy col _salt a.b"
).split()


def generate_text(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def _make_word(word_id: int) -> str:
    return "".join("hjklmnpqrs"[int(digit)] for digit in str(word_id))


def replace_random_words(
    text: str, num_edits: int, seed: int, vocabulary: int = 5_000
) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = _make_word(rng.randrange(vocabulary))
    return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def make_edge_case_rows(first_id: int = 9_000) -> list[Row]:
    """Build rows covering nulls, blanks, unusual whitespace, very long text, and duplicate IDs and rows."""
    shared_text = generate_text(60, seed=901)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "\n  Ünï\xa0cödé\x1c😀\x85 İK x\0y \r\n" * 5,
        generate_text(60_000, seed=902),
    ]
    return [
        *((first_id + i, text, "odd") for i, text in enumerate(texts)),
        (first_id + 10, shared_text, None),
        (first_id + 10, shared_text, None),
        (first_id + 10, f"{shared_text} {generate_text(70, seed=903)}", "odd"),
        (-5, generate_text(55, seed=904), ""),
        (None, generate_text(55, seed=904), None),
        (None, generate_text(52, seed=905), "odd"),
        (None, None, None),
    ]


def make_doc_rows(
    texts: Iterable[str | None], source: str = "a", first_id: int = 0
) -> list[Row]:
    return [(first_id + i, text, source) for i, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )


def rows_of(result: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting nested arrays and structs to tuples."""

    def to_hashable(value):
        items = value.values() if isinstance(value, dict) else value
        return (
            tuple(map(to_hashable, items)) if isinstance(value, dict | list) else value
        )

    return Counter(
        map(to_hashable, result.select(*columns or "*").toArrow().to_pylist())
    )

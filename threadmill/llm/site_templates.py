"""Extract the main text of web pages by removing content that repeats across a host's pages.

Each page is parsed once into text blocks and hashed subtrees (``parse_outline``). Spark counts the
hashes per host, and subtrees that appear on too many pages are removed as the site template.
Boilerplate that varies between pages, such as ads and comments, is detected by its markup instead.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    inline,
    isnull,
    length,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.llm.chunks import iter_chunks
from threadmill.llm.documents import null_to_empty
from threadmill.llm.expressions import window_starts
from threadmill.llm.outline import parse_outline
from threadmill.llm.recurring import find_recurring_parts
from threadmill.llm.staging import materialize
from threadmill.operators.joins import estimate_broadcast_bytes, lookup

_SUBTREE_TYPE = pa.struct(
    {
        "part": pa.int64(),
        "first": pa.int32(),
        "last": pa.int32(),
        "in_article": pa.bool_(),
    }
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "blocks": pa.list_(pa.string()),
        "subtrees": pa.list_(_SUBTREE_TYPE),
    }
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)"


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of the site template.

    The subtree must appear on more than ``max_pages`` pages and more than ``max_share`` of the
    host's pages. Inside content marked up as the article, ``max_article_share`` replaces
    ``max_share``.
    """

    max_pages: int = 3
    max_share: float = 0.25
    max_article_share: float = 0.6


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns the input ``page_id`` and ``url``, plus ``text``, ``n_chars`` and ``n_template_blocks``
    (the number of blocks that belong to the site template). The text excludes the template, menus,
    headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and reader comments.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines.

    Hosts are lowercased and stripped of the port and ``www.``. Pages with the same article count
    once, so copies and duplicate rows do not cause it to be classified as template. A page without
    a host has no template. Null or empty HTML yields empty text; malformed, deeply nested and long
    pages are parsed in full. IDs do not affect the result and may be null. Empty input returns no
    rows, and other columns are ignored.
    """
    html_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        null_to_empty("html").alias("html"),
    )
    outlines = html_pages.mapInArrow(
        _parse_outlines, from_arrow_schema(_OUTLINE_SCHEMA)
    )
    parsed = materialize(
        outlines.withColumns(
            {
                "page": monotonically_increasing_id(),
                "host": _host_hash(col("url")),
                "content": xxhash64("blocks"),
            }
        )
    ).rows
    subtrees = parsed.dropna(subset="host").select(
        "page", "host", "content", inline("subtrees")
    )
    max_share = when(col("in_article"), thresholds.max_article_share).otherwise(
        thresholds.max_share
    )
    with find_recurring_parts(
        subtrees.withColumn("max_share", max_share), thresholds.max_pages
    ) as template:
        template_bytes = template.metrics["bytes"]
        template_subtrees = lookup(
            subtrees, template.rows, ["host", "part"], "left_semi", template_bytes
        )
        block_indices = flatten(collect_list(sequence("first", "last")))
        template_blocks = materialize(
            _drop_nested_subtrees(template_subtrees)
            .groupBy("page")
            .agg(block_indices.alias("cut")),
            bytes=estimate_broadcast_bytes() + zeroifnull(F.sum(4 * size("cut") + 32)),
        )
    removed_indices = coalesce("cut", array())
    retained_indices = array_except(window_starts(size("blocks"), 1), removed_indices)
    text = array_join(transform(retained_indices, lambda i: get("blocks", i)), "\n")
    page_blocks = parsed.select("page", "page_id", "url", "blocks")
    return (
        lookup(
            page_blocks,
            template_blocks.rows,
            ["page"],
            "left",
            template_blocks.metrics["bytes"],
        )
        .withColumn("text", text)
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("long").alias("n_chars"),
            size(removed_indices).cast("long").alias("n_template_blocks"),
        )
    )


def _drop_nested_subtrees(subtrees: DataFrame) -> DataFrame:
    """Keep only the outermost subtrees of each page, so that no block is listed twice."""
    page_window = Window.partitionBy("page").orderBy("first", desc("last"))
    prev_max_last = F.max("last").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges = subtrees.select("page", "first", "last", prev_max_last.alias("reach"))
    return ranges.where(isnull("reach") | (col("last") > col("reach")))


def _host_hash(url: Column) -> Column:
    host = regexp_extract(lower(url), _HOST_PATTERN, 1)
    return when(host != "", xxhash64(host))


def _parse_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages into blocks and subtrees. Non-content blocks become null to preserve indices."""
    for chunk in iter_chunks(batches, "html"):
        page_blocks, page_subtrees = [], []
        for html in chunk["html"].cast(pa.binary()).to_pylist():
            blocks, subtrees = parse_outline(html.decode(errors="replace"))
            page_blocks.append(
                [block.text if block.is_content else None for block in blocks]
            )
            page_subtrees.append(
                [(t.hash, t.first, t.stop - 1, t.in_article) for t in subtrees]
            )
        yield pa.record_batch(
            [chunk["page_id"], chunk["url"], page_blocks, page_subtrees],
            _OUTLINE_SCHEMA,
        )

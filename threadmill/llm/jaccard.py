"""Exact Jaccard similarity self-join of word n-gram sets using prefix trees.

1. Sets are sorted in one global order (``build_ordered_sets``) and deduplicated into nodes.
2. Similar sets share a prefix symbol. Each such symbol has a leader, the lowest node with it in its
   prefix, and a node is shuffled to the leaders of its prefix as their follower. Near-duplicates
   share almost all leaders, so a node is replicated a few times rather than once per symbol.
3. A leader's followers are joined in a prefix tree (``trie``). Large groups are split into blocks,
   and each block pair is one unit of work for a task.
4. Each unit returns link counts and a spanning forest instead of the matching pairs. Connected
   components are computed from the forests.

Counting links requires every block pair. If only components are needed, each block is first joined
with just itself and its neighbours. That connects most of a large near-duplicate cluster, so only
the followers still outside their leader's largest component are then compared with all the others.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from threadmill.llm.chunks import CHUNK_BYTES
from threadmill.llm.documents import DOC_KEY_COLUMNS, MAX_DOC_ID, Corpus
from threadmill.llm.expressions import window_starts
from threadmill.llm.ordered_sets import build_ordered_sets
from threadmill.llm.staging import materialize
from threadmill.llm.trie import SetBlock
from threadmill.operators.graphs import connected_components
from threadmill.operators.joins import (
    estimate_broadcast_bytes,
    lookup,
    shuffle_partitions,
)
from threadmill.sources.scratch import Frozen, keeping_only_result

# A block holds about BLOCK_SETS sets, or fewer if their total symbol count exceeds BLOCK_SYMBOLS.
BLOCK_SETS = 512
BLOCK_SYMBOLS = 2**19

_UNIT = ("leader", "stored_block", "probe_block")
_LINKS = "node long, anchor long, links long"


def find_similar_documents(
    docs: DataFrame,
    n: int = 5,
    percent: int = 80,
    count_links: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Link documents whose n-gram sets have ``100 * intersection >= percent * union``.

    For each input row, returns ``doc_id``, ``n_shingles`` (its set size), ``component_id`` (the
    smallest ID in its connected component) and, with ``count_links``, ``n_links`` (the number of
    documents linked to it). Words are split on ASCII whitespace, with A-Z lowercased. N-grams are
    compared by 64-bit hashes. Results are exact for any number and length of duplicates.

    A text of fewer than ``n`` words is one n-gram. A null or blank text has an empty set and no
    links. Rows with the same ID and text count as one document and get the same results; a null ID
    sorts last. Empty input returns no rows, and other columns are ignored.
    """
    corpus = Corpus.measure(docs)
    clusters = _cluster_documents(corpus, n, percent, count_links, chunk_bytes)
    rows = clusters.rows
    if corpus.ids_repeat:
        input_keys = corpus.rows.select(DOC_KEY_COLUMNS)
        rows = lookup(
            input_keys, rows, DOC_KEY_COLUMNS, table_bytes=clusters.metrics["bytes"]
        )
    return rows.select(
        nullif("doc", lit(MAX_DOC_ID)).alias("doc_id"),
        col("size").alias("n_shingles"),
        nullif("head.doc", lit(MAX_DOC_ID)).alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep the row with the smallest ID in each component found by ``find_similar_documents``.

    All columns are preserved. Ties on ID are broken by text hash. Rows with the same ID and text
    are deduplicated to one. Texts without words have no links and are kept.
    """
    corpus = Corpus.measure(docs)
    with _cluster_documents(corpus, n, percent, count_links=False) as clusters:
        duplicate_keys = clusters.rows.filter(
            struct(*DOC_KEY_COLUMNS) != col("head")
        ).select(DOC_KEY_COLUMNS)
        duplicates = materialize(
            duplicate_keys, bytes=estimate_broadcast_bytes(*DOC_KEY_COLUMNS)
        )
    rows = corpus.rows.select(*DOC_KEY_COLUMNS, "row")
    if corpus.ids_repeat:
        rows = rows.groupBy(DOC_KEY_COLUMNS).agg(
            min_by("row", md5(to_json("row"))).alias("row")
        )
    deduplicated = lookup(
        rows, duplicates.rows, DOC_KEY_COLUMNS, "left_anti", duplicates.metrics["bytes"]
    )
    return deduplicated.select("row.*")


def _cluster_documents(
    corpus: Corpus,
    n: int,
    percent: int,
    count_links: bool,
    chunk_bytes: int = CHUNK_BYTES,
) -> Frozen:
    """Return each document's set ``size``, ``n_links`` and ``head``, its component's lowest key."""
    if n < 1 or not 0 < percent <= 100:
        raise ValueError("n must be positive, and percent from 1 to 100")
    with (
        materialize(
            _with_set_key(build_ordered_sets(corpus, n, percent, chunk_bytes))
        ) as sets,
        materialize(
            _deduplicate_sets(sets.rows), bytes=2 * estimate_broadcast_bytes("set_key")
        ) as nodes,
        _assign_leaders(nodes.rows) as followers,
    ):
        components = _compute_components(nodes, followers.rows, percent, count_links)
        documents = sets.rows.select(*DOC_KEY_COLUMNS, "size", "set_key")
        clusters = lookup(
            documents, components, ["set_key"], "left", nodes.metrics["bytes"]
        )
        return materialize(
            clusters.select(
                *DOC_KEY_COLUMNS,
                "size",
                coalesce("head", struct(*DOC_KEY_COLUMNS)).alias("head"),
                zeroifnull("n_links").alias("n_links"),
            ),
            bytes=2 * estimate_broadcast_bytes(*DOC_KEY_COLUMNS),
        )


def _with_set_key(sets: DataFrame) -> DataFrame:
    """Add a ``set_key`` digest shared by identical sets. Sets with unique n-grams get their own."""
    shared_weight = aggregate("weights", lit(0), lambda total, weight: total + weight)
    may_have_duplicates = (col("prefix") > 0) & (shared_weight == col("size"))
    content = when(may_have_duplicates, to_json("symbols")).otherwise(
        concat_ws(" ", *DOC_KEY_COLUMNS)
    )
    return sets.withColumn("set_key", unhex(md5(content)))


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return a ``node`` ID per distinct linkable set, with its document count and lowest key."""
    nodes = (
        sets.filter("prefix > 0")
        .groupBy("set_key", "size", "prefix", "symbols", "weights")
        .agg(count("*").alias("copies"), F.min(struct(*DOC_KEY_COLUMNS)).alias("first"))
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _assign_leaders(nodes: DataFrame) -> Frozen:
    """Return one row per ``node`` and ``leader``, with the prefix symbols that the leader owns."""
    prefixes = nodes.select(
        "node",
        greatest(F.size("symbols") / BLOCK_SYMBOLS, lit(1 / BLOCK_SETS)).alias("load"),
        explode(F.slice("symbols", 1, "prefix")).alias("symbol"),
    )
    symbol_stats = prefixes.groupBy("symbol").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    with materialize(
        symbol_stats.filter("n > 1").drop("n"), bytes=estimate_broadcast_bytes()
    ) as leaders:
        assignments = lookup(
            prefixes, leaders.rows, ["symbol"], table_bytes=leaders.metrics["bytes"]
        )
        owned_symbols = collect_list("symbol").alias("owned")
        return materialize(
            assignments.groupBy("node", "leader", "load").agg(owned_symbols)
        )


@keeping_only_result
def _compute_components(
    nodes: Frozen, followers: DataFrame, percent: int, count_links: bool
) -> DataFrame:
    """Return the component ``head`` and per-document ``n_links`` for each ``set_key``."""
    size = nodes.metrics["bytes"]
    blocked, has_large_groups = _assign_blocks(
        followers.withColumn("joined", lit(False)), size
    )
    links = _link(
        nodes,
        blocked,
        _explode_candidate_blocks() if count_links else _explode_neighbour_blocks(),
        percent,
    )
    members = _with_component(nodes, links)
    if has_large_groups and not count_links:
        large_groups = blocked.filter("open_blocks > 2").select(followers.columns)
        regrouped, _ = _assign_blocks(
            _flag_connected_followers(large_groups, members, size), size
        )
        links = links.unionByName(
            _link(nodes, regrouped, _explode_candidate_blocks(), percent)
        )
        members = _with_component(nodes, links)
    representatives = members.groupBy("component").agg(F.min("first").alias("head"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    with_counts = lookup(members, link_counts, ["node"], "left", size)
    return lookup(with_counts, representatives, ["component"], table_bytes=size).select(
        "set_key", "head", (zeroifnull("links") + col("copies") - 1).alias("n_links")
    )


def _with_component(nodes: Frozen, links: DataFrame) -> DataFrame:
    components = connected_components(links.selectExpr("node AS a", "anchor AS b"))
    sets = nodes.rows.select("node", "set_key", "copies", "first")
    members = lookup(sets, components, ["node"], "left", nodes.metrics["bytes"])
    return members.withColumn("component", coalesce("component", "node"))


def _flag_connected_followers(
    followers: DataFrame, members: DataFrame, size: int
) -> DataFrame:
    """Flag followers as ``joined`` if they are already in their leader's largest component."""
    with_components = lookup(
        followers, members.select("node", "component"), ["node"], table_bytes=size
    )
    largest_components = (
        with_components.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(max_by("component", struct("count", "component")).alias("largest"))
    )
    with_largest = lookup(
        with_components, largest_components, ["leader"], table_bytes=size
    )
    return materialize(
        with_largest.withColumn("joined", col("component") == col("largest"))
    ).rows


def _assign_blocks(followers: DataFrame, size: int) -> tuple[DataFrame, bool]:
    """Assign each follower a ``block`` and report whether any leader has non-adjacent open blocks.

    A leader's first ``open_blocks`` hold followers not yet ``joined``; its ``joined_blocks`` hold
    the rest.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)))

    is_joined = col("joined")
    row_hash = xxhash64("node", "leader")
    block_counts = materialize(
        followers.groupBy("leader").agg(
            count_blocks(~is_joined).alias("open_blocks"),
            count_blocks(is_joined).alias("joined_blocks"),
        ),
        crowded=F.max("open_blocks") > 2,
    )
    joined_block = col("open_blocks") + pmod(row_hash, "joined_blocks")
    block = when(is_joined, joined_block).otherwise(pmod(row_hash, "open_blocks"))
    with_counts = lookup(followers, block_counts.rows, ["leader"], table_bytes=size)
    return with_counts.withColumn("block", block), bool(block_counts.metrics["crowded"])


def _explode_neighbour_blocks() -> Column:
    block = col("block")
    last = least(block + 1, col("open_blocks") - 1)
    return explode(sequence(greatest(block - 1, lit(0)), last))


def _explode_candidate_blocks() -> Column:
    """Emit a row per block to compare a follower with, skipping pairs of ``joined`` blocks."""
    extra_blocks = when(col("joined"), 0).otherwise(col("joined_blocks"))
    return explode(window_starts(col("open_blocks") + extra_blocks, 1))


def _link(
    nodes: Frozen, blocked: DataFrame, partner: Column, percent: int
) -> DataFrame:
    """Return edges from a ``node`` to an ``anchor`` in its component, with partial link counts."""
    block_pairs = (
        blocked.join(
            nodes.rows.select("node", "size", "copies", "symbols", "weights"), "node"
        )
        .withColumn("partner", partner)
        .withColumn("stored_block", least("block", "partner"))
        .withColumn("probe_block", greatest("block", "partner"))
        .select(
            *_UNIT, "block", "node", "size", "copies", "symbols", "weights", "owned"
        )
        # Pin the partition count: a block pair costs far more than its size in bytes suggests.
        .repartition(shuffle_partitions(blocked), *_UNIT)
        .groupBy(*_UNIT)
    )
    return materialize(
        block_pairs.applyInArrow(lambda table: _join_blocks(table, percent), _LINKS)
    ).rows


def _join_blocks(table: pa.Table, percent: int) -> pa.Table:
    """Join two blocks of one leader. A pair belongs to the leader of its first shared symbol."""

    def flatten(col_name: str) -> np.ndarray:
        return pc.list_flatten(table[col_name]).to_numpy()

    def get_block_indices(col_name: str) -> np.ndarray:
        return np.flatnonzero(table["block"].to_numpy() == table[col_name].to_numpy())

    alphabet, first_seen, codes = np.unique(
        flatten("symbols"), return_index=True, return_inverse=True
    )
    end_offsets = np.cumsum(pc.list_value_length(table["symbols"]).to_numpy())
    weights = flatten("weights")[first_seen]
    sets = SetBlock(
        np.split(codes, end_offsets[:-1]), table["size"].to_numpy(), weights
    )
    owned_mask = np.zeros(len(alphabet), bool)
    owned_mask[np.searchsorted(alphabet, flatten("owned"))] = True
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    stored = get_block_indices("stored_block")
    probes = get_block_indices("probe_block")
    components = np.arange(len(table))
    link_counts = np.zeros(len(table), np.int64)
    for row_index, matches in sets.join(stored, probes, percent, owned_mask):
        if len(stored) == len(table):
            # A self-join finds each pair in both directions, so keep only one.
            matches = matches[matches > row_index]
        link_counts[row_index] += copies[matches].sum()
        link_counts[matches] += copies[row_index]
        merge_mask = np.zeros(len(table), bool)
        merge_mask[components[matches]] = True
        components[merge_mask[components]] = components[row_index]
    anchors = nodes.copy()
    np.minimum.at(anchors, components, nodes)
    return pa.table(
        {"node": nodes, "anchor": anchors[components], "links": link_counts}
    ).filter(link_counts > 0)

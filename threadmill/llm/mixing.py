"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

1. Compute each source's token target from its weight, capped at ``max_epochs`` times its size.
2. Concatenate each source's documents in a seeded order, repeat the stream for each epoch, and
   split it into fixed-size blocks.
3. Allocate one slot per block. A source's k-th slot (zero-based) has the quotient
   ``target / (2k + 1)``, and shards are filled in descending quotient order. Every shard therefore
   has integer quotas, and every prefix of the shard sequence has the target proportions.
4. Assign each source's blocks to its allocated slots using a seeded permutation.

Texts are scanned once to count tokens. All later steps use only a few numbers per document.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from threadmill.llm.documents import DOC_KEY_COLUMNS, with_doc_key
from threadmill.llm.expressions import word_count
from threadmill.llm.staging import materialize
from threadmill.operators.joins import (
    estimate_broadcast_bytes,
    lookup,
    shuffle_partitions,
)
from threadmill.operators.sequences import OrderedGroups, add_row_numbers, total
from threadmill.sources.scratch import Frozen

WeightFunction = Callable[[DataFrame], DataFrame]

_DOC_SOURCE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "party"]
_SLICES_PER_PARTITION = 16
_BIDS_PER_LOT = 2**10
_BIDS_PER_TASK = 2**22

# A prime larger than any block count, so using it as a stride visits every block exactly once.
_BLOCK_STEP = 2**61 - 1


@dataclass(frozen=True)
class MixRules:
    """Mixing configuration. The mix contains ``budget`` times the corpus token count.

    Each source meets its target to within about one block. To keep small mixes accurate, the
    block size is reduced from ``block_tokens`` until there are about ``min_blocks`` blocks.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2_048
    min_blocks: int = 65_536
    blocks_per_shard: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan and shard layout of a mix.

    - ``documents``: one row per input row, with ``doc_id``, ``source``, ``size``, ``source_size``,
      ``target`` and ``taken``, the number of tokens sampled including repeats.
    - ``pieces``: the data loader manifest. The token range ``[start, stop)`` of ``doc_id`` is
      placed in block ``slot`` of ``shard``, starting at ``offset`` within that block.
    - ``quotas``: the number of ``blocks`` per ``source`` and ``shard``.
    """

    documents: DataFrame
    pieces: DataFrame
    quotas: DataFrame
    block_tokens: int


def fixed_weights(weights: dict[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def cycling_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = add_row_numbers(sources, [asc_nulls_last("source")])
        weight = get(lit(list(weights)), (col("number") % len(weights)).cast("int"))
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    rules: MixRules = MixRules(),
    count_tokens: Callable[[Column], Column] = word_count,
) -> MixPlan:
    """Build a deterministic mix plan for documents with ``doc_id``, ``text`` and ``source``.

    ``weight_fn`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. By
    default, tokens are split on ASCII whitespace. Within a source, per-document sample counts
    differ by at most one, and at most one document is partially sampled, regardless of length.

    Null or empty text has size 0 and is never sampled. A null source is treated as its own source.
    A source with no tokens or no weight has target 0; if the others cannot fill the budget, the
    mix is smaller. Every row is counted, even with a null or duplicate id, so duplicate rows may
    have different sample counts. Empty input produces an empty mix. Other columns are ignored.
    """
    size = count_tokens(col("text")).cast("long").alias("size")
    with materialize(
        _with_source_key(docs).select(
            *_DOC_SOURCE_KEY_COLUMNS, "doc_id", "source", size
        )
    ) as doc_sizes:
        totals = doc_sizes.rows.groupBy("party", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = _with_targets(weight_fn(totals), rules)
        doc_offsets = materialize(_with_offsets(doc_sizes.rows, rules.seed)).rows
    total_tokens = round(sources.metrics["tokens"] or 0)
    block_tokens = min(rules.block_tokens, total_tokens // rules.min_blocks + 1)
    slots = _allocate_slots(
        sources, round(total_tokens / block_tokens), block_tokens, rules
    )
    allocated_tokens = slots.groupBy("party").agg(
        (count("*") * block_tokens).alias("won")
    )
    allocations = (
        sources.rows.drop("source")
        .join(allocated_tokens, "party", "left")
        .fillna(0, "won")
    )
    planned_docs = lookup(
        doc_offsets, allocations, ["party"], table_bytes=sources.metrics["bytes"]
    )
    columns = ("doc_id", "source", "size", "source_size", "target")
    return MixPlan(
        documents=planned_docs.select(
            *columns,
            _total_tokens_taken(rules).alias("taken"),
            *_DOC_SOURCE_KEY_COLUMNS,
        ),
        pieces=_pieces(planned_docs, slots, block_tokens, rules),
        quotas=slots.groupBy("shard", "source").agg(count("*").alias("blocks")),
        block_tokens=block_tokens,
    )


def mix_documents(
    docs: DataFrame, weight_fn: WeightFunction, rules: MixRules = MixRules()
) -> DataFrame:
    """Upsample or downsample whole rows according to ``plan_mix``, preserving all columns.

    Each source's partially sampled document is rounded to a whole number of copies, and copies
    are split evenly across duplicate rows. Rows with no tokens are dropped.
    """
    planned_docs = plan_mix(docs, weight_fn, rules).documents
    num_copies = (
        F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times")
    )
    copy_counts = materialize(
        planned_docs.groupBy(_DOC_SOURCE_KEY_COLUMNS)
        .agg(num_copies)
        .filter("times > 0"),
        bytes=2 * estimate_broadcast_bytes(),
    )
    keyed_docs = _with_source_key(docs).select(*_DOC_SOURCE_KEY_COLUMNS, "row")
    sampled_docs = lookup(
        keyed_docs,
        copy_counts.rows,
        _DOC_SOURCE_KEY_COLUMNS,
        table_bytes=copy_counts.metrics["bytes"],
    )
    return sampled_docs.select("row", explode(sequence(lit(1), "times"))).select(
        "row.*"
    )


def _with_source_key(docs: DataFrame) -> DataFrame:
    """Add the document key, ``source`` and ``party``, a source hash used as a non-null join key."""
    source = col("row.source").cast("string")
    return with_doc_key(docs).withColumns({"source": source, "party": xxhash64(source)})


def _with_targets(sources: DataFrame, rules: MixRules) -> Frozen:
    """Allocate the budget by weight, iteratively redistributing any excess over ``capacity``."""
    weight = col("weight")
    capacity = when(weight > 0, col("source_size") * rules.max_epochs).otherwise(0)

    def compute_next_scale(tokens_per_weight: float) -> float:
        is_capped = capacity <= weight * tokens_per_weight
        remaining = F.sum("source_size") * rules.budget - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        return (
            sources.agg(try_divide(remaining, F.sum(when(~is_capped, weight)))).first()[
                0
            ]
            or 0.0
        )

    scale = 0.0
    while (next_scale := compute_next_scale(scale)) > scale:
        scale = next_scale
    return materialize(
        sources.withColumns(
            {"capacity": capacity, "target": least(capacity, weight * scale)}
        ),
        tokens=F.sum("target"),
        bytes=2 * estimate_broadcast_bytes("source"),
    )


def _with_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, each document's token offset in its source's seeded order.

    The sort key is a hash, so its leading bits split even the largest source into equal slices.
    """
    slice_bits = (_SLICES_PER_PARTITION * shuffle_partitions(doc_sizes)).bit_length()
    source_groups = OrderedGroups(
        ["party"], ["draw", *DOC_KEY_COLUMNS], shiftright("draw", 64 - slice_bits)
    )
    hashed_docs = doc_sizes.withColumn("draw", xxhash64(lit(seed), *DOC_KEY_COLUMNS))
    return source_groups.preceding(hashed_docs, before=total("size")).drop("draw")


def _allocate_slots(
    sources: Frozen, num_slots: int, block_tokens: int, rules: MixRules
) -> DataFrame:
    """Assign a source and one of its blocks to each ``shard`` and ``slot``."""
    # Rounding frees less than one slot per source, which bounds any source's allocation.
    share = try_divide("target", lit(sources.metrics["tokens"]))
    max_slots = ceil(share * (num_slots + sources.count)) + 1
    max_index = least(ceil(col("capacity") / block_tokens), max_slots) - 1
    # Generate candidates in batches so that a large source is not exploded in a single task.
    batch_size = _BIDS_PER_LOT
    batch_start = col("lot")
    candidates = (
        sources.rows.filter("target > 0")
        .withColumn("lot", explode(sequence(lit(0), max_index, lit(batch_size))))
        .repartition(num_slots // _BIDS_PER_TASK + 1, "party", "lot")
        .withColumn(
            "turn",
            explode(
                sequence(batch_start, least(batch_start + batch_size - 1, max_index))
            ),
        )
        .select("party", "source", "turn", expr("target / (2 * turn + 1) AS quotient"))
    )
    ranked, _ = add_row_numbers(
        candidates, [desc("quotient"), asc_nulls_last("source")]
    )
    slots = ranked.filter(col("number") < num_slots)
    slot_counts = slots.groupBy("party").agg(count("*").alias("seats"))
    seeded_offset = xxhash64(lit(rules.seed), "party").cast("decimal(38)")
    block = pmod(seeded_offset + col("turn").cast("decimal(18)") * _BLOCK_STEP, "seats")
    return lookup(
        slots, slot_counts, ["party"], table_bytes=sources.metrics["bytes"]
    ).select(
        floor(col("number") / rules.blocks_per_shard).alias("shard"),
        (col("number") % rules.blocks_per_shard).alias("slot"),
        "party",
        "source",
        block.cast("long").alias("block"),
    )


def _stream_start(epoch: Column | int) -> Column:
    return col("before") + epoch * col("source_size")


def _tokens_taken_in_epoch(epoch: Column | int) -> Column:
    """Count a document's tokens that fall within its source's allocated blocks in one epoch."""
    return greatest(least(col("won") - _stream_start(epoch), "size"), lit(0))


def _total_tokens_taken(rules: MixRules) -> Column:
    return sum(_tokens_taken_in_epoch(epoch) for epoch in range(rules.max_epochs))


def _pieces(
    planned_docs: DataFrame, slots: DataFrame, block_tokens: int, rules: MixRules
) -> DataFrame:
    epoch = col("epoch")
    begin = col("begin")
    end = col("end")
    blocks = expr(f"sequence(begin DIV {block_tokens}, (end - 1) DIV {block_tokens})")
    block_start = col("block") * block_tokens
    return (
        planned_docs.withColumn("epoch", explode(lit(list(range(rules.max_epochs)))))
        .filter(_tokens_taken_in_epoch(epoch) > 0)
        .withColumn("begin", _stream_start(epoch))
        .withColumn("end", begin + _tokens_taken_in_epoch(epoch))
        .withColumn("block", explode(blocks))
        .join(slots.drop("source"), ["party", "block"])
        .select(
            "shard",
            "slot",
            (greatest(begin, block_start) - block_start).alias("offset"),
            "source",
            "doc_id",
            (greatest(begin, block_start) - begin).alias("start"),
            (least(end, block_start + block_tokens) - begin).alias("stop"),
        )
    )

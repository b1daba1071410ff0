"""Detect benchmark contamination in documents using SimHash over item-length sliding windows.

1. Word shingles are weighted by inverse item frequency. A fingerprint is the 64-bit SimHash of a
   text's shingles, restricted to the fixed vocabulary of shingles that occur in the benchmark.
2. A window of each item length starts at every in-vocabulary shingle of a document. Prefix sums of
   the bit votes give each window's fingerprint in constant time. Windows with too little
   in-vocabulary weight to pass step 4 for any item are pruned, with no loss of recall.
3. Multi-index hashing finds every item of that length within the Hamming radius: at least one block
   of such a fingerprint must differ in no more than ``radius // blocks`` bits.
4. Candidates are verified by the exact weighted Jaccard similarity of the two shingle multisets.

Only built-in Spark functions are used. Out-of-vocabulary shingles are dropped during the scan,
using the broadcast vocabulary or, up to about 13 million shingles, a Bloom filter built from it.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    array_repeat,
    bit_count,
    bit_get,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    explode_outer,
    floor,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from threadmill.functions.rows import evaluate_once
from threadmill.llm.documents import DOC_KEY_COLUMNS, with_doc_key, null_to_empty
from threadmill.llm.expressions import window_at, window_starts, split_words
from threadmill.llm.staging import materialize
from threadmill.operators.joins import (
    estimate_broadcast_bytes,
    fits_broadcast,
    lookup,
    prefilter,
)
from threadmill.sources.scratch import Frozen

_FINGERPRINT_BITS = 64
_MIN_SEGMENT_LENGTH = 256
_INDEX_ROW_BYTES = 96


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for matching document windows against benchmark items.

    A window matches if its fingerprint is within ``radius`` bits of the item's and its similarity
    is at least ``min_similarity``. More ``blocks`` make the index smaller but less selective,
    without affecting results. Words are matches of ``word_pattern`` in the lowercased text.
    """

    shingle_words: int = 3
    min_similarity: float = 0.5
    radius: int = 14
    blocks: int = 5
    word_pattern: str = r"[\p{L}\p{N}\p{M}]+"

    def block_masks(self) -> list[int]:
        return [
            _to_signed_long(range(block, _FINGERPRINT_BITS, self.blocks))
            for block in range(self.blocks)
        ]

    def block_errors(self) -> list[list[int]]:
        """Return, for each block, every XOR mask that flips at most ``radius // blocks`` bits."""
        return [
            [
                _to_signed_long(flipped_bits)
                for count in range(self.radius // self.blocks + 1)
                for flipped_bits in combinations(
                    range(block, _FINGERPRINT_BITS, self.blocks), count
                )
            ]
            for block in range(self.blocks)
        ]


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``matches`` and the original ``row`` for each input row.

    The benchmark has ``item_id`` and ``text`` columns. A match holds the ``item_id`` and its best
    window: ``start`` and ``n_words`` in words, ``similarity`` and Hamming ``distance``. Ties go to
    the earliest window. Windows are truncated at the end of the text. Case, punctuation and layout
    are ignored, and a verbatim item is always found, regardless of its position or the text length.

    Texts and items that are null or shorter than a shingle match nothing. IDs may be null or
    duplicated: each row is evaluated on its own text, and items with identical texts are all
    reported. With an empty benchmark no row is contaminated. Other columns may have any name.
    """
    keyed_docs = with_doc_key(docs)
    matches = _find_matches(keyed_docs, benchmark, config)
    input_rows = keyed_docs.select(*DOC_KEY_COLUMNS, "doc_id", "row")
    return lookup(
        input_rows, matches.rows, DOC_KEY_COLUMNS, "left", matches.metrics["bytes"]
    ).select(
        "doc_id",
        isnotnull("matches").alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
        "row",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_benchmark_items``, preserving all input columns."""
    return (
        find_benchmark_items(docs, benchmark, config)
        .filter("NOT contaminated")
        .select("row.*")
    )


def hamming_join(
    windows: DataFrame, items: DataFrame, item_count: int, config: SimHashConfig
) -> DataFrame:
    """Join each window once to every ``item`` of the same ``span`` within the Hamming radius.

    The index stores each block of an item's ``fingerprint`` with all tolerated bit flips, so a
    window needs one exact lookup per block. Adds the ``item`` and ``distance`` columns.
    """
    masks = lit(config.block_masks())
    errors = config.block_errors()
    block_mask = get(masks, col("block"))
    all_errors = from_json(lit(str(errors)), "array<array<long>>")
    index = (
        items.select(
            "item", "span", "fingerprint", posexplode(all_errors).alias("block", "all")
        )
        .withColumn("error", explode("all"))
        .select(
            "span",
            "block",
            col("fingerprint")
            .bitwiseXOR(col("error"))
            .bitwiseAND(block_mask)
            .alias("bits"),
            "item",
            col("fingerprint").alias("item_fingerprint"),
        )
    )
    probes = windows.withColumn(
        "block", explode(lit(list(range(config.blocks))))
    ).withColumn("bits", col("fingerprint").bitwiseAND(block_mask))
    index_bytes = item_count * sum(map(len, errors)) * _INDEX_ROW_BYTES
    candidates = lookup(
        probes, index, ["span", "block", "bits"], table_bytes=index_bytes
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = array(
        *(
            bit_count(diff_bits.bitwiseAND(mask)) <= config.radius // config.blocks
            for mask in config.block_masks()
        )
    )
    is_first_match = array_position(block_matches, True) == col("block") + 1
    return candidates.filter(
        is_first_match & (bit_count(diff_bits) <= config.radius)
    ).select(*windows.columns, "item", bit_count(diff_bits).alias("distance"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: SimHashConfig
) -> Frozen:
    """Return the ``matches`` of each document that has at least one."""
    text = null_to_empty("text")
    texts = benchmark.select(
        "item_id", text.alias("text"), xxhash64(text).alias("item")
    )
    item_shingles = _explode_shingles(
        texts.select("item", "text").distinct(), ["item"], config
    )
    shingle_counts = item_shingles.groupBy("item", "length", "shingle").count()
    with materialize(
        shingle_counts, items=F.sum(col("count") / col("length"))
    ) as shingles:
        item_count = round(shingles.metrics["items"] or 0)
        vocabulary = materialize(
            _weights(shingles.rows, item_count), bytes=estimate_broadcast_bytes()
        )
        items = _fingerprint_items(_join_shingle_weights(shingles.rows, vocabulary))
    item_ids = materialize(
        texts.drop("text").distinct(), bytes=estimate_broadcast_bytes("item_id")
    )
    with vocabulary, items, item_ids:
        hits = _join_shingle_weights(
            _explode_shingles(docs, DOC_KEY_COLUMNS, config), vocabulary
        )
        windows = _build_candidate_windows(
            hits, _get_min_weight_by_span(items.rows), item_count.bit_length(), config
        )
        pairs = hamming_join(windows, items.rows, item_count, config)
        contents = items.rows.select("item", "item_weight", "item_shingles")
        candidates = lookup(
            pairs, contents, ["item"], table_bytes=items.metrics["bytes"]
        )
        verified = _verify_candidates(candidates, config)
        with_ids = lookup(
            verified, item_ids.rows, ["item"], table_bytes=item_ids.metrics["bytes"]
        )
        match = struct("item_id", "start", "n_words", "similarity", "distance")
        matches = with_ids.groupBy(DOC_KEY_COLUMNS).agg(
            sort_array(collect_list(match)).alias("matches")
        )
        return materialize(matches, bytes=zeroifnull(F.sum(64 * size("matches") + 96)))


def _explode_shingles(
    texts: DataFrame, keys: list[str], config: SimHashConfig
) -> DataFrame:
    """Return a row per ``shingle`` hash, with its ``position`` and text ``length`` in shingles."""
    width = config.shingle_words
    return (
        texts.select(
            *keys, split_words(lower("text"), config.word_pattern).alias("words")
        )
        .withColumn("position", explode(window_starts(size("words"), width)))
        .select(
            *keys,
            (size("words") - width + 1).alias("length"),
            "position",
            xxhash64(*window_at("words", col("position"), width)).alias("shingle"),
        )
    )


def _weights(item_shingles: DataFrame, item_count: int) -> DataFrame:
    """Weight shingles by the bit length of inverse item frequency, so boilerplate counts least."""
    inverse_frequency = floor(lit(item_count) / F.count("*"))
    return item_shingles.groupBy("shingle").agg(
        length(F.bin(inverse_frequency)).alias("weight")
    )


def _join_shingle_weights(shingles: DataFrame, vocabulary: Frozen) -> DataFrame:
    """Keep the shingles in the benchmark vocabulary and add their ``weight``."""
    vocabulary_bytes = vocabulary.metrics["bytes"]
    if not fits_broadcast(vocabulary_bytes):
        shingles = prefilter(
            shingles, vocabulary.rows.select("shingle"), vocabulary_bytes
        )
    return lookup(shingles, vocabulary.rows, ["shingle"], table_bytes=vocabulary_bytes)


def _fingerprint_items(weighted_shingles: DataFrame) -> Frozen:
    entry = struct("shingle", "weight", col("count").cast("int").alias("count"))
    items = weighted_shingles.groupBy("item", col("length").alias("span")).agg(
        F.sum(col("weight") * col("count")).alias("item_weight"),
        collect_list(entry).alias("item_shingles"),
    )
    votes = aggregate(
        "item_shingles",
        _zero_votes(),
        lambda acc, x: _add_votes(acc, x["shingle"], x["weight"] * x["count"]),
    )
    return materialize(
        items.withColumn("fingerprint", _fingerprint(_zero_votes(), votes)),
        bytes=zeroifnull(F.sum(48 * size("item_shingles") + 96)),
    )


def _get_min_weight_by_span(items: DataFrame) -> dict[int, int]:
    """Collect the minimum item weight per length. n shingles yield at most sqrt(2n) lengths."""
    return dict(items.groupBy("span").agg(F.min("item_weight")).collect()) or {1: 1}


def _build_candidate_windows(
    hits: DataFrame,
    min_weight_by_span: dict[int, int],
    oov_weight: int,
    config: SimHashConfig,
) -> DataFrame:
    """Return ``start``, ``span``, ``fingerprint``, ``weight`` and ``shingles`` for each candidate.

    Out-of-vocabulary shingles get ``oov_weight``, the weight of a shingle unique to one item.
    """
    offset = col("at")

    def window_end(span: Column) -> Column:
        return least(offset + span, size("shingles"))

    def window_sum(field: str, span: Column) -> Column:
        return get("sums", window_end(span))[field] - get("sums", offset)[field]

    def may_match(span: Column, min_weight: Column) -> Column:
        known_weight = window_sum("known", span)
        union_weight = greatest(min_weight - known_weight, lit(0)) + window_sum(
            "weight", span
        )
        return known_weight / union_weight >= config.min_similarity

    def build_window(span: Column) -> Column:
        fingerprint = _fingerprint(
            get("sums", offset)["votes"], get("sums", window_end(span))["votes"]
        )
        weight = window_sum("weight", span).alias("weight")
        return struct(span.alias("span"), fingerprint.alias("fingerprint"), weight)

    min_weights = map_from_arrays(
        lit(list(min_weight_by_span)), lit(list(min_weight_by_span.values()))
    )
    windows = transform(map_keys(map_filter(min_weights, may_match)), build_window)
    return (
        _split_into_segments(hits, min_weight_by_span, oov_weight, config)
        .withColumn("at", explode_outer("starts"))
        .select(*DOC_KEY_COLUMNS, "first", "at", "shingles", inline(windows))
        .select(
            *DOC_KEY_COLUMNS,
            (col("first") + offset).alias("start"),
            "span",
            "fingerprint",
            "weight",
            F.slice("shingles", offset + 1, "span").alias("shingles"),
        )
    )


def _split_into_segments(
    hits: DataFrame,
    min_weight_by_span: dict[int, int],
    oov_weight: int,
    config: SimHashConfig,
) -> DataFrame:
    """Split documents into overlapping segments so row size does not grow with document length.

    Each segment begins at position ``first`` and holds its ``shingles`` (null if out of
    vocabulary), their prefix ``sums``, and the ``starts`` of the windows assigned to it.
    """
    max_span = max(min_weight_by_span)
    stride = max(max_span, _MIN_SEGMENT_LENGTH)
    position = col("position")
    segment_start = col("first")
    segment_ids = sequence(
        floor(greatest(position - max_span + 1, lit(0)) / stride),
        floor(position / stride),
    )
    hit = struct("position", struct("shingle", "weight"))
    segments = (
        hits.withColumn("stretch", explode(segment_ids))
        .groupBy(*DOC_KEY_COLUMNS, "length", "stretch")
        .agg(
            map_from_entries(collect_set(hit)).alias("hits"),
            F.sum("weight").alias("known"),
            F.min(position).alias("first"),
            (least(F.max(position) + max_span, "length") - 1).alias("last"),
        )
        .filter(
            col("known") / min(min_weight_by_span.values()) >= config.min_similarity
        )
    )

    def build_totals(known: Column, weight: Column, votes: Column) -> Column:
        return struct(
            known.alias("known"), weight.alias("weight"), votes.alias("votes")
        )

    def append_prefix_sum(sums: Column, slot: Column) -> Column:
        previous = element_at(sums, -1)
        known = previous["known"]
        weight = previous["weight"]
        votes = previous["votes"]
        oov_totals = build_totals(known, weight + oov_weight, votes)
        hit_weight = slot["weight"]
        hit_totals = build_totals(
            known + hit_weight,
            weight + hit_weight,
            _add_votes(votes, slot["shingle"], hit_weight),
        )
        return array_append(sums, when(slot.isNull(), oov_totals).otherwise(hit_totals))

    slots = transform(
        sequence(segment_start, "last"), lambda pos: try_element_at("hits", pos)
    )
    initial_sums = array(build_totals(lit(0), lit(0), _zero_votes()))
    start_positions = F.filter(
        map_keys("hits"), lambda pos: pos < (col("stretch") + 1) * stride
    )
    return segments.withColumn("slots", slots).select(
        *DOC_KEY_COLUMNS,
        segment_start,
        col("slots.shingle").alias("shingles"),
        aggregate("slots", initial_sums, append_prefix_sum).alias("sums"),
        transform(start_positions, lambda pos: pos - segment_start).alias("starts"),
    )


def _verify_candidates(candidates: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return the best window per document and item, if it meets the similarity threshold."""
    similarity = evaluate_once(
        _intersection_weight(col("shingles"), col("item_shingles")),
        lambda intersection: intersection
        / (col("weight") + col("item_weight") - intersection),
    )
    n_words = size("shingles") + config.shingle_words - 1
    window = struct(
        (-similarity).alias("loss"), "start", n_words.alias("n_words"), "distance"
    )
    return (
        candidates.groupBy(*DOC_KEY_COLUMNS, "item")
        .agg(F.min(window).alias("best"))
        .select(
            *DOC_KEY_COLUMNS, "item", "best.*", (-col("best.loss")).alias("similarity")
        )
        .filter(col("similarity") >= config.min_similarity)
    )


def _intersection_weight(window: Column, item_entries: Column) -> Column:
    """Compute the weight of the multiset intersection in O(n log n).

    Window shingles get zero weight, so they sort just before the item's entry for the same shingle.
    """

    def to_entry(shingle: Column) -> Column:
        return struct(
            shingle.alias("shingle"), lit(0).alias("weight"), lit(0).alias("count")
        )

    def build_state(shingle: Column, copies: Column, overlap: Column) -> Column:
        return struct(
            shingle.alias("shingle"), copies.alias("copies"), overlap.alias("shared")
        )

    def accumulate(acc: Column, entry: Column) -> Column:
        copies = when(entry["shingle"] == acc["shingle"], acc["copies"]).otherwise(0)
        overlap = acc["shared"] + entry["weight"] * least(entry["count"], copies)
        return build_state(entry["shingle"], copies + 1, overlap)

    merged = sort_array(
        concat(transform(array_compact(window), to_entry), item_entries)
    )
    return aggregate(
        merged, build_state(lit(0).cast("long"), lit(0), lit(0)), accumulate
    )["shared"]


def _zero_votes() -> Column:
    return array_repeat(lit(0), _FINGERPRINT_BITS)


def _add_votes(votes: Column, shingle: Column, weight: Column) -> Column:
    return transform(
        votes, lambda total, bit: total + weight * (2 * bit_get(shingle, bit) - 1)
    )


def _fingerprint(votes_before: Column, votes_after: Column) -> Column:
    """Build a SimHash fingerprint by setting each bit whose vote total increased."""
    bits = zip_with(
        votes_before, votes_after, lambda old, new: (new > old).cast("long")
    )
    return aggregate(
        bits, lit(0).cast("long"), lambda acc, bit: shiftleft(acc, 1) + bit
    )


def _to_signed_long(bits) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )

"""Build each document's word n-gram set, globally ordered by ascending document frequency.

The sets are compressed losslessly. N-grams unique to one document are only counted. N-grams that
occur in exactly the same documents always match together, so they are merged into one weighted
symbol. Two long near-duplicates therefore reduce to a few symbols each.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadmill.llm.chunks import (
    TokenizedTexts,
    iter_chunks,
    build_list_array,
    rabin_karp,
)
from threadmill.llm.documents import DOC_KEY_COLUMNS, Corpus
from threadmill.llm.parcels import (
    PARCELS,
    ShuffleSpec,
    plan_buckets,
    by_document,
    shuffle_and_apply,
    is_duplicated,
    is_group_start,
    make_records,
    sort_records,
)

_POSTING = np.dtype(
    [("value", "<u8"), ("doc", "<i8"), ("variant", "<i8"), ("kind", "u1")]
)
_ELEMENT = np.dtype(
    [("doc", "<i8"), ("variant", "<i8"), ("symbol", "<i8"), ("weight", "<i4")]
)

# Posting kinds: n-gram occurrence, hot n-gram marker, hot n-gram occurrence, and document set
# size. The first two are partitioned by n-gram, the other two by document.
_HAS, _IS_HOT, _HAS_HOT, _SIZE = range(4)

# An n-gram becomes a hot key once a task sees it in this many documents in one batch.
_HOT_DOCUMENTS = 128

# A symbol's low bits are a hash; its top byte grows with the log of its document frequency.
_HASH_BITS = 56
_HOT_LEVEL = 127
_SIZE_SYMBOL = 0

_SETS = "doc long, variant long, size long, prefix int, symbols array<long>, weights array<int>"


def build_ordered_sets(
    corpus: Corpus, n: int, percent: int, chunk_bytes: int
) -> DataFrame:
    """Return each document's set ``size``, ascending ``symbols`` and their ``weights``.

    Two sets with a Jaccard similarity of at least ``percent`` share one of their first ``prefix``
    symbols. A set with too many unique n-grams to reach that threshold gets no symbols.
    """
    buckets = plan_buckets(corpus.text_bytes // chunk_bytes + 1)
    ngram_shuffle = ShuffleSpec(
        _POSTING, buckets, _ngram_partition_key, _reroute_hot_ngrams
    )
    doc_shuffle = ShuffleSpec(_ELEMENT, buckets, by_document, _aggregate_elements)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=chunk_bytes):
            yield from ngram_shuffle.pack(_build_postings(chunk, n)).to_batches()

    def assign_symbols(postings: np.ndarray) -> pa.Table:
        return doc_shuffle.pack(_build_set_elements(postings))

    # Sort so that a retried task produces the same chunks. Otherwise its shuffle output would be
    # inconsistent with the output already fetched.
    texts = corpus.rows.select(*DOC_KEY_COLUMNS, "text").sortWithinPartitions(
        DOC_KEY_COLUMNS
    )
    elements = shuffle_and_apply(
        texts.mapInArrow(emit_postings, PARCELS), ngram_shuffle, assign_symbols, PARCELS
    )
    return shuffle_and_apply(
        elements, doc_shuffle, partial(_assemble_sets, percent=percent), _SETS
    )


def _build_postings(chunk: pa.RecordBatch, n: int) -> np.ndarray:
    """Build one posting per distinct (document, n-gram) pair and one size posting per document."""
    words = TokenizedTexts.of(pc.ascii_lower(chunk["text"]))
    is_short = (words.counts() > 0) & (words.counts() < n)
    starts = np.concatenate([words.window_starts(n), words.offsets[:-1][is_short]])
    rows = words.text_of[starts]
    ngrams = rabin_karp(
        words.hashes()[0], starts, np.minimum(starts + n, words.offsets[rows + 1])
    )
    dup_idx = np.flatnonzero(is_duplicated(ngrams))
    dup_idx = dup_idx[np.lexsort([rows[dup_idx], ngrams[dup_idx]])]
    drop_idx = dup_idx[1:][
        (np.diff(ngrams[dup_idx]) == 0) & (np.diff(rows[dup_idx]) == 0)
    ]
    ngrams = np.delete(ngrams, drop_idx)
    rows = np.delete(rows, drop_idx)

    def make_postings(kind: int, values: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        doc_keys = {name: chunk[name].to_numpy()[doc_idx] for name in DOC_KEY_COLUMNS}
        return make_records(_POSTING, len(values), value=values, kind=kind, **doc_keys)

    size_postings = make_postings(
        _SIZE, np.bincount(rows, minlength=len(chunk)), np.arange(len(chunk))
    )
    return np.concatenate([make_postings(_HAS, ngrams, rows), size_postings])


def _ngram_partition_key(postings: np.ndarray) -> np.ndarray:
    return np.where(
        postings["kind"] <= _IS_HOT, postings["value"], by_document(postings)
    )


def _split_shared(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return deduplicated postings of repeated n-grams, their n-gram ids, and all other postings."""
    is_shared = (postings["kind"] <= _IS_HOT) & is_duplicated(postings["value"])
    shared = sort_records(postings.compress(is_shared), *_POSTING.names)
    shared = shared.compress(is_group_start(shared, *_POSTING.names))
    return (
        shared,
        np.cumsum(is_group_start(shared, "value")) - 1,
        postings.compress(~is_shared),
    )


def _reroute_hot_ngrams(postings: np.ndarray) -> np.ndarray:
    """Route hot n-gram postings by document to avoid skew, sending one marker to the n-gram bucket."""
    shared, ngram_ids, remaining = _split_shared(postings)
    is_marker = shared["kind"] == _IS_HOT
    is_hot = (
        np.bincount(ngram_ids, np.where(is_marker, _HOT_DOCUMENTS, 1)) >= _HOT_DOCUMENTS
    )[ngram_ids]
    hot_ngrams = np.unique(shared["value"][is_hot])
    shared["kind"][is_hot] = _HAS_HOT
    markers = make_records(_POSTING, len(hot_ngrams), value=hot_ngrams, kind=_IS_HOT)
    return np.concatenate([remaining, shared.compress(~is_marker), markers])


def _build_set_elements(postings: np.ndarray) -> np.ndarray:
    """Count a bucket's n-grams and emit the symbols of each document's shared n-grams."""
    shared, ngram_ids, remaining = _split_shared(postings)
    frequency = np.bincount(ngram_ids)[ngram_ids]
    is_hot = np.bincount(ngram_ids, shared["kind"] == _IS_HOT)[ngram_ids] > 0
    doc_set_hashes = np.add.reduceat(
        by_document(shared), np.flatnonzero(is_group_start(shared, "value"))
    )
    level = np.minimum(4 * np.log2(frequency), _HOT_LEVEL - 1).astype(np.int64)
    symbols = np.where(
        is_hot,
        _encode_symbol(_HOT_LEVEL, shared["value"]),
        _encode_symbol(level, doc_set_hashes[ngram_ids]),
    )
    should_emit = (shared["kind"] == _HAS) & (frequency > 1)
    hot_postings, size_postings = (
        remaining.compress(remaining["kind"] == kind) for kind in (_HAS_HOT, _SIZE)
    )

    def make_elements(records: np.ndarray, **fields: np.ndarray | int) -> np.ndarray:
        doc_keys = {name: records[name] for name in DOC_KEY_COLUMNS}
        return make_records(_ELEMENT, len(records), **doc_keys, **fields)

    return np.concatenate(
        [
            make_elements(
                shared.compress(should_emit), symbol=symbols[should_emit], weight=1
            ),
            make_elements(
                hot_postings,
                symbol=_encode_symbol(_HOT_LEVEL, hot_postings["value"]),
                weight=1,
            ),
            make_elements(
                size_postings, symbol=_SIZE_SYMBOL, weight=size_postings["value"]
            ),
        ]
    )


def _encode_symbol(level: np.ndarray | int, digest: np.ndarray) -> np.ndarray:
    return level << _HASH_BITS | (digest >> np.uint64(64 - _HASH_BITS)).astype(np.int64)


def _aggregate_elements(elements: np.ndarray) -> np.ndarray:
    """Sum weights by document and symbol, and return the elements in sorted order.

    Sizes and hot n-grams are deduplicated rather than summed, as only duplicate rows repeat them.
    """
    elements = sort_records(elements, *DOC_KEY_COLUMNS, "symbol")
    group_starts = np.flatnonzero(is_group_start(elements, *DOC_KEY_COLUMNS, "symbol"))
    merged = elements.take(group_starts)
    is_additive = (merged["symbol"] != _SIZE_SYMBOL) & (
        merged["symbol"] >> _HASH_BITS != _HOT_LEVEL
    )
    merged["weight"][is_additive] = np.add.reduceat(elements["weight"], group_starts)[
        is_additive
    ]
    return merged


def _assemble_sets(elements: np.ndarray, percent: int) -> pa.Table:
    elements = _aggregate_elements(elements)
    is_size = elements["symbol"] == _SIZE_SYMBOL
    documents = elements.compress(is_size)
    members = elements.compress(~is_size)
    num_docs = len(documents)
    doc_idx = np.cumsum(is_size)[~is_size] - 1
    sizes = documents["weight"].astype(np.int64)
    weights = members["weight"]
    end_offsets = np.cumsum(np.bincount(doc_idx, weights, num_docs).astype(np.int64))
    suffix_weights = end_offsets[doc_idx] - np.cumsum(weights) + weights
    prefix_lengths = np.bincount(
        doc_idx[100 * suffix_weights >= percent * sizes[doc_idx]], minlength=num_docs
    )
    has_prefix = prefix_lengths[doc_idx] > 0
    return pa.table(
        {
            **{name: documents[name].copy() for name in DOC_KEY_COLUMNS},
            "size": sizes,
            "prefix": prefix_lengths.astype(np.int32),
            "symbols": build_list_array(
                members["symbol"][has_prefix], doc_idx[has_prefix], num_docs
            ),
            "weights": build_list_array(
                weights[has_prefix], doc_idx[has_prefix], num_docs
            ),
        }
    )

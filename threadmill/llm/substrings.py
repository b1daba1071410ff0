"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows.

1. Compute a 96-bit fingerprint for each window from two rolling hashes.
2. Group windows by fingerprint. All but those with the smallest document ID are repeats.
3. Group the repeats by document into runs of consecutive positions.
4. Join the runs to the texts, merge them into maximal intervals and remove those intervals.

Only fingerprints and positions are shuffled in steps 2 and 3. At 96 bits, the probability of any
false positive in 100 TB of text is below 1%.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size, zeroifnull

from threadmill.llm.chunks import (
    CHUNK_BYTES,
    TokenizedTexts,
    iter_chunks,
    build_list_array,
    rabin_karp,
)
from threadmill.llm.documents import DOC_KEY_COLUMNS, Corpus, valid_utf8_text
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
from threadmill.llm.staging import materialize
from threadmill.operators.joins import estimate_broadcast_bytes, lookup

_LOCATION_DTYPE = np.dtype([("doc", "<i8"), ("variant", "<i8"), ("position", "<i4")])
_WINDOW_DTYPE = np.dtype(
    [("high", "<u8"), *_LOCATION_DTYPE.descr, ("low", "<u4"), ("repeat", "?")]
)

_TRIMMED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: int, stop: int>>"
)
_WORD_WITH_WHITESPACE = re.compile(r"\s*\S+\s*", re.ASCII)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ID.

    For each input row, returns ``doc_id``, the remaining ``text``, ``n_words`` (before removal),
    ``n_removed`` and ``removed`` (maximal intervals of zero-based word indices, stop exclusive).
    Words are split on ASCII whitespace and compared without normalization. A word is removed along
    with its trailing whitespace; other formatting is preserved. Windows are matched against the
    original text, not the trimmed text.

    Null text is treated as empty, and text shorter than a window is kept. Long texts are processed
    whole, using about 150 bytes of memory per word. Repeats within a document or between rows with
    the same ID are kept; null IDs sort last. Duplicate rows get identical results, empty input
    returns no rows, and other columns are ignored. ``chunk_bytes`` sets how much text a task
    processes at a time and does not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    corpus = Corpus.measure(docs)
    runs = materialize(
        _find_repeated_runs(corpus, window, chunk_bytes),
        bytes=estimate_broadcast_bytes() + zeroifnull(F.sum(4 * size("runs") + 32)),
    )
    texts = corpus.rows.select(*DOC_KEY_COLUMNS, "doc_id", "text")
    joined = lookup(texts, runs.rows, DOC_KEY_COLUMNS, "left", runs.metrics["bytes"])

    def trim_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=chunk_bytes):
            yield _trim_chunk(chunk, window)

    return joined.select("doc_id", valid_utf8_text(), "runs").mapInArrow(
        trim_batches, _TRIMMED_SCHEMA
    )


def _find_repeated_runs(corpus: Corpus, window: int, chunk_bytes: int) -> DataFrame:
    """Return documents with repeats and their ``runs`` of window positions: [start, stop, ...]."""
    buckets = plan_buckets(corpus.text_bytes // chunk_bytes + 1)
    fingerprint_shuffle = ShuffleSpec(
        _WINDOW_DTYPE, buckets, _fingerprint_partition_key, _mark_repeats
    )
    document_shuffle = ShuffleSpec(
        _LOCATION_DTYPE, buckets, by_document, _sort_by_location
    )

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=chunk_bytes):
            yield from fingerprint_shuffle.pack(
                _fingerprint_windows(chunk, window)
            ).to_batches()

    def find_repeats(windows: np.ndarray) -> pa.Table:
        windows = _mark_repeats(windows)
        repeats = windows.compress(windows["repeat"])
        return document_shuffle.pack(
            repeats[list(_LOCATION_DTYPE.names)].astype(_LOCATION_DTYPE)
        )

    # Sort for deterministic chunking: a retried task must match the shuffle output already fetched.
    texts = corpus.rows.select(*DOC_KEY_COLUMNS, "text").sortWithinPartitions(
        DOC_KEY_COLUMNS
    )
    repeats = shuffle_and_apply(
        texts.mapInArrow(fingerprint, PARCELS),
        fingerprint_shuffle,
        find_repeats,
        PARCELS,
    )
    return shuffle_and_apply(
        repeats,
        document_shuffle,
        _group_into_runs,
        "doc long, variant long, runs array<int>",
    )


def _fingerprint_windows(chunk: pa.RecordBatch, window: int) -> np.ndarray:
    words = TokenizedTexts.of(chunk["text"])
    starts = words.window_starts(window)
    row_indices = words.text_of[starts]
    high, low = (
        rabin_karp(hashes, starts, starts + window) for hashes in words.hashes()
    )
    return make_records(
        _WINDOW_DTYPE,
        len(starts),
        high=high,
        low=low >> np.uint64(32),
        position=starts - words.offsets[row_indices],
        **{name: chunk[name].to_numpy()[row_indices] for name in DOC_KEY_COLUMNS},
    )


def _mark_repeats(windows: np.ndarray) -> np.ndarray:
    """Flag windows that also occur under a smaller ID. Safe to run on any subset of the corpus.

    Identical windows within a document are deduplicated to the first occurrence;
    ``_merge_intervals`` recovers the others later.
    """
    is_candidate = is_duplicated(windows["high"]) & ~windows["repeat"]
    candidates = sort_records(
        windows.compress(is_candidate), "high", "low", *_LOCATION_DTYPE.names
    )
    candidates = candidates.compress(
        is_group_start(candidates, "high", "low", *DOC_KEY_COLUMNS)
    )
    is_first = is_group_start(candidates, "high", "low")
    is_repeat = candidates["doc"] > candidates["doc"][is_first][np.cumsum(is_first) - 1]
    candidates["repeat"] = is_repeat
    candidates["high"][is_repeat] = candidates["low"][is_repeat] = 0
    return np.concatenate([windows.compress(~is_candidate), candidates])


def _fingerprint_partition_key(windows: np.ndarray) -> np.ndarray:
    """Return the partition key: the document for known repeats, otherwise the fingerprint.

    Known repeats need no further comparison, so spreading them by document avoids skew from very
    common passages.
    """
    return np.where(windows["repeat"], by_document(windows), windows["high"])


def _sort_by_location(places: np.ndarray) -> np.ndarray:
    return sort_records(places, *_LOCATION_DTYPE.names)


def _group_into_runs(places: np.ndarray) -> pa.Table:
    places = _sort_by_location(places)
    is_doc_start = is_group_start(places, *DOC_KEY_COLUMNS)
    positions = places["position"]
    is_run_start = is_doc_start | (np.diff(positions, prepend=0) > 1)
    bounds = np.column_stack(
        [positions[is_run_start], positions[np.roll(is_run_start, -1)] + 1]
    ).ravel()
    doc_indices = np.repeat(np.cumsum(is_doc_start)[is_run_start] - 1, 2)
    doc_keys = {name: places[name][is_doc_start] for name in DOC_KEY_COLUMNS}
    return pa.table(
        doc_keys | {"runs": build_list_array(bounds, doc_indices, is_doc_start.sum())}
    )


def _trim_chunk(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    texts = chunk["text"].to_pylist()
    removed = [[] for _ in range(len(chunk))]
    affected_rows = np.flatnonzero(chunk["runs"].is_valid())
    words = TokenizedTexts.of(chunk["text"].take(affected_rows))
    for row, hashes in zip(
        affected_rows, np.split(words.hashes()[0], words.offsets[1:-1])
    ):
        removed[row] = _merge_intervals(
            hashes, chunk["runs"][row].values.to_numpy(), window
        )
        texts[row] = _remove_intervals(texts[row], removed[row])
    interval_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": texts,
            "n_words": TokenizedTexts.of(chunk["text"]).counts(),
            "n_removed": [
                sum(stop - start for start, stop in spans) for spans in removed
            ],
            "removed": pa.array(removed, pa.list_(interval_type)),
        }
    )


def _merge_intervals(
    word_hashes: np.ndarray, runs: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Merge the windows in ``runs`` and their duplicates within the text into maximal intervals."""
    starts = np.arange(len(word_hashes) - window + 1)
    hashes = rabin_karp(word_hashes, starts, starts + window)
    in_run = np.searchsorted(runs, starts, "right") % 2 == 1
    repeats = starts if in_run.all() else starts[np.isin(hashes, hashes[in_run])]
    is_start = np.diff(repeats, prepend=-window - 1) > window
    return list(
        zip(
            repeats[is_start].tolist(),
            (repeats[np.roll(is_start, -1)] + window).tolist(),
        )
    )


def _remove_intervals(text: str, intervals: list[tuple[int, int]]) -> str:
    words = _WORD_WITH_WHITESPACE.findall(text)
    for start, stop in intervals:
        words[start:stop] = [""] * (stop - start)
    return "".join(words)

"""Encode text chunks as token ids using a tokenizer from the ``tokenizers`` library."""

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from threadmill.llm.chunks import counts_to_offsets, rabin_karp

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE = ord(" ")

_MAX_CACHE_BYTES = 40 * 2**20
_PIECES_PER_CALL = 128


class Encoder:
    """Encodes text like ``Tokenizer.encode``, without special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Texts must not be null."""
        ids = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class PiecewiseEncoder(Encoder):
    """An encoder for byte-level tokenizers that produces the same ids several times faster.

    These tokenizers never merge across the space before a word, so texts can be split there. Each
    distinct piece is encoded once, and uncached pieces can be concatenated and encoded in one call.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        added_tokens = {
            i: t.content.encode()
            for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        # Byte-level tokens use one character per byte.
        tokens_by_id = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(tokens_by_id) + 1, np.int64)
        self._token_bytes[list(tokens_by_id)] = list(map(len, tokens_by_id.values()))
        self._starts_word = np.arange(256) > _SPACE
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens.values())]
        ] = False
        self._memory = _PieceCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _to_byte_buffer(texts)
        is_boundary = self._may_cut(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all offsets, including the end, marking spaces followed by a word."""
        can_split = np.zeros(len(data) + 1, bool)
        can_split[:-2] = (data[:-1] == _SPACE) & self._starts_word[data[1:]]
        return can_split

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding and caching any cache misses."""
        if self._memory.nbytes() > _MAX_CACHE_BYTES:
            self._memory = _PieceCache()
        indices = self._memory.find(distinct_pieces)
        cache_misses = distinct_pieces.filter(indices < 0)
        indices[indices < 0] = self._memory.add(
            cache_misses, self._encode_pieces(cache_misses)
        )
        return self._memory.ids.take(indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = _to_byte_buffer(pieces)
        is_batch_start = ~self._may_cut(data)[offsets]
        # A single-space piece only looks like a word boundary: the word belongs to the next piece.
        is_batch_start[:-1] |= np.diff(offsets) == 1
        is_batch_start[::_PIECES_PER_CALL] = True
        batches = (
            data[start:stop].tobytes()
            for start, stop in pairwise(offsets[is_batch_start])
        )
        ids = np.fromiter(
            chain.from_iterable(self._ids(text.decode()) for text in batches), "u4"
        )
        id_offsets = np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        return pa.ListArray.from_arrays(id_offsets, ids)


class _PieceCache:
    """A cache of pieces and their token ids, stored in flat arrays and indexed by sorted hash."""

    def __init__(self):
        self.ids = pa.array([], pa.list_(pa.uint32()))
        self._pieces = pa.array([], pa.large_binary())
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def nbytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self.ids, self._pieces, self._hashes, self._places)
        )

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, or -1. Compares bytes to rule out hash collisions."""
        if not len(self._pieces):
            return np.full(len(pieces), -1)
        indices = self._places.take(
            np.searchsorted(self._hashes, _hash_pieces(pieces)), mode="clip"
        )
        return np.where(pc.equal(self._pieces.take(indices), pieces), indices, -1)

    def add(self, pieces: pa.Array, ids: pa.Array) -> np.ndarray:
        hashes = _hash_pieces(pieces)
        indices = len(self._pieces) + np.arange(len(pieces))
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(self._places, insertion_points, indices[order])
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self.ids = pa.concat_arrays([self.ids, ids])
        return indices


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = _to_byte_buffer(pieces)
    return rabin_karp(data, offsets[:-1], offsets[1:])


def create_encoder(tokenizer_json: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        PiecewiseEncoder(tokenizer)
        if _is_plain_byte_level(tokenizer)
        else Encoder(tokenizer)
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer encodes word by word and preserves the input bytes exactly."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content
            for t in added_tokens
        )
    )


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )

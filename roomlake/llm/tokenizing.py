"""Encode text with the tokenizers library, caching token ids for repeated words."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roomlake.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    flatten_lists,
    get_text_buffers,
)

_PIECE_CACHE_SIZE = 2**20
_PIECE_BATCH_SIZE = 2_000

# Lookup table of bytes that never start a UTF-8 whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.arange(256) > 0x20
_IS_VISIBLE_LEAD_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class TextEncoder:
    """Batch encoder that treats special-token strings as plain text and adds no special tokens.

    Byte-level BPE never merges across the last space or newline before a visible character, or
    between a letter and the punctuation that follows it. Texts are split at these boundaries, and
    each distinct piece is encoded once and cached if the cache has capacity. Other tokenizer types
    encode the full texts without caching.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and row offsets for an array of non-null texts."""
        if not self._by_pieces:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return flatten_lists(
                pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
            )

        data, offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[:-1] >= ord("a")) & (data[:-1] <= ord("z")) & (data[1:] < ord("0"))
        )
        whitespace_indices = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        is_boundary[whitespace_indices] = _IS_VISIBLE_LEAD_BYTE[
            data[whitespace_indices + 1]
        ]
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = flatten_lists(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return ids, piece_offsets[boundaries.searchsorted(offsets)]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        piece_indices = (
            pc.index_in(self._known, pieces).fill_null(len(pieces)).to_numpy()
        )
        cache_indices = np.full(len(pieces) + 1, -1)
        cache_indices[piece_indices] = np.arange(len(piece_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))

        new_pieces = pieces.take(cache_misses)
        batches = (
            new_pieces[i : i + _PIECE_BATCH_SIZE]
            for i in range(0, len(new_pieces), _PIECE_BATCH_SIZE)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_pieces, batches)])
        if len(self._known) < _PIECE_CACHE_SIZE and ids.nbytes < 50 * _PIECE_CACHE_SIZE:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_pieces]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode all pieces in one call, then split the ids per piece using token byte lengths."""
        words = pieces.cast(pa.string()).to_pylist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        _, byte_offsets = get_text_buffers(pieces)
        return list_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(byte_offsets)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return this worker's encoder for a tokenizer JSON, reusing its cache across tasks."""
    return TextEncoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not any(
            definition["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )

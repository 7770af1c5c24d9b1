"""Vectorised steps over batches of texts inside a task.

Ragged data is a flat array with ``offsets``: row i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of at most ``limit`` bytes, or of one longer text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and offsets of texts that aren't null."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists of numbers."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row to which each value belongs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose item i is the little-endian number in bytes i to i + 7."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which each bit depends on all the others."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


class Words:
    """The runs of bytes between ASCII white space in a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = get_text_buffers(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues = np.zeros(len(self.data) + 1, bool)
        continues[1:-1] = self._inside[1:] & self._inside[:-1]
        continues[text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def values(self) -> pa.Array:
        return binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        counts = (self.ends - self.starts + 7) // 8
        at = np.repeat(self.starts, counts) + 8 * concat_ranges(
            np.zeros_like(counts), counts
        )
        left = np.repeat(self.ends, counts) - at
        chunks = (
            sliding_uint64_view(np.pad(self.data, (0, 8)))[at]
            & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        )
        return row_sums(
            mix64(chunks + left.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(counts),
        )


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and offsets of each row's runs of ``size`` items. A shorter row is one run."""
    lengths = np.diff(offsets)
    missing = np.maximum(size - lengths, 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], missing), 0)
    runs = np.full(len(padded) - size + 1, size, np.uint64)
    for step in range(size):
        runs *= GOLDEN_GAMMA
        runs += padded[step : step + len(runs)]
    counts = lengths + missing - size + 1
    return mix64(
        runs[concat_ranges(lengths_to_offsets(lengths + missing)[:-1], counts)]
    ), lengths_to_offsets(counts)

"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each integer is split into chunks of bits, least significant first. Level 0 stores every value's
first chunk, level 1 the second chunk of values that need one, and so on. Each level's continuation
bitmap marks the values with more chunks. A bit's rank (the number of set bits before it) is the
value's index in the next level. A rank directory gives constant-time random access without
decoding neighbouring values.

Layout, in little-endian 64-bit words: the number of levels; each level's width and count; then
for each level its packed chunks and, unless it is the last, its bitmap and rank directory.
"""

from dataclasses import dataclass

import numpy as np

from roomlake.llm.arrays import sliding_uint64_view, lengths_to_offsets

# Number of bitmap words covered by each rank directory entry.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BITMAP_COST = 1 + 1 / _BLOCK_WORDS


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        best[low] = min(
            (
                counts[low] * (high - low + _BITMAP_COST * bool(widths)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode unsigned 32-bit integers, using the optimal chunk widths by default."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"chunks of {widths} bits can't hold {values.max()}")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        bits = np.empty((len(values), width), np.uint8)
        for bit in range(width):
            bits[:, bit] = values >> bit & 1
        sections.append(_pack_bits(bits, _count_chunk_words(len(values), width)))
        if level < len(widths):
            has_next_chunk = values >> width > 0
            bitmap = _pack_bits(
                has_next_chunk, _count_blocks(len(values)) * _BLOCK_WORDS
            )
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=np.int64)
            )
            sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u8")]
            values = values[has_next_chunk] >> width
    return np.concatenate([np.array(header, "<u8"), *sections]).tobytes()


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        words = sliding_uint64_view(self.chunks.view(np.uint8))[bit_offsets >> 3].view(
            np.int64
        )
        return words >> (bit_offsets & 7) & (1 << self.width) - 1

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7).astype(np.uint8)
            & 1
            == 1
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, from a directory entry and up to 8 popcounts."""
        blocks = indices // _BLOCK_BITS
        prefix_bits = np.clip(
            (indices % _BLOCK_BITS)[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] << (
            64 - prefix_bits
        ).astype(np.uint64)
        return (self.directory[blocks] + np.bitwise_count(words).sum(axis=1)).astype(
            np.int64
        )


class DirectlyAddressableCodes:
    """Zero-copy reader for encoded integers in a byte buffer or memory-mapped file."""

    def __init__(self, buffer: bytes | memoryview):
        words = np.frombuffer(buffer, "<u8")
        offset = 1 + 2 * int(words[0])
        level_headers = words[1:offset].reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        self._levels = []
        for level, (width, count) in enumerate(level_headers, start=1):
            n_blocks = _count_blocks(count) if level < len(level_headers) else 0
            bounds = offset + np.cumsum(
                [0, _count_chunk_words(count, width), n_blocks * _BLOCK_WORDS, n_blocks]
            )
            self._levels.append(_Level(width, *np.split(words, bounds)[1:-1]))
            offset = bounds[-1]
        if offset != len(words):
            raise ValueError("the codes don't have the length that their header gives")

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return self._read(np.asarray(indices, np.int64), consecutive=False)

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Return a contiguous range of values, using only one rank query per level."""
        return self._read(np.arange(start, stop), consecutive=True)

    def _read(self, indices: np.ndarray, consecutive: bool) -> np.ndarray:
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._count:
            raise IndexError(
                f"positions must be at least 0 and less than {self._count}"
            )
        values = self._levels[0].chunks_at(indices)
        rows = np.arange(len(indices))
        shift = 0
        for level, next_level in zip(self._levels, self._levels[1:]):
            continuing = np.flatnonzero(level.goes_on(indices))
            rows = rows[continuing]
            indices = indices[continuing]
            shift = shift + level.width
            if consecutive:
                indices = level.rank(indices[:1]) + np.arange(len(indices))
            else:
                indices = level.rank(indices)
            values[rows] |= next_level.chunks_at(indices) << shift
        return values.astype("<u4")


def _count_chunk_words(count: int, width: int) -> int:
    """Count the words for packed chunks, padded so an 8-byte read of the last chunk is safe."""
    return count * width // 64 + 2


def _count_blocks(n_bits: int) -> int:
    return -(-n_bits // _BLOCK_BITS)


def _pack_bits(bits: np.ndarray, n_words: int) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 * n_words - len(packed))).view("<u8")

"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

If a document contains a benchmark item with at most k edits, at least one of the item's k + 1
pieces must match exactly. The pieces are found by exact search, and only the text around each hit
is verified with Myers' bit-parallel edit distance (1999). The same argument applies to runs of
consecutive pieces: some run of g pieces has fewer than g edits. Checking a hit's run first cheaply
discards spurious hits without introducing false negatives.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, count, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlake.llm.arrays import lengths_to_offsets, concat_ranges, iter_text_slices
from roomlake.llm.frames import fingerprint, ship_library, stored, sanitize_text
from roomlake.operators.joins import broadcast_if_small, lookup_join

_LEAK_ARROW_TYPE = pa.struct(
    [("item_id", pa.int64()), ("distance", pa.int32()), ("end", pa.int64())]
)
_LEAKS_TYPE = "array<struct<item_id: long, distance: int, end: long>>"

_RUN_PIECES = 3
_RUN_CHARACTERS = 62
# Runs are compared on code points modulo this value. Collisions can only lower the edit distance.
_FOLDED_ALPHABET = 64
_HIT_BATCH_SIZE = 8192


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct, with the ``leaks`` found in its text.

    A benchmark item (``item_id``, ``text``) has leaked if its character edit distance to some
    passage is at most ``error_rate`` times its length, after normalizing case and whitespace on
    both sides. Each leak has the ``item_id``, the minimum ``distance`` and that passage's ``end``
    offset in the normalized text.

    Null and blank texts never match, on either side. Duplicate items count once, while duplicate
    documents and rows with null IDs are preserved. An empty benchmark produces no leaks.

    To bound the broadcast size, the benchmark is split into blocks of about ``block_bytes``, and
    the corpus is scanned once per block. With multiple blocks, only the hits are materialized, and
    a final pass joins them to the documents. Documents are never copied, and are shuffled only if
    the hits are too large to broadcast.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    ship_library(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    items = items.filter(F.col("text") != "").distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
    )

    df = docs.select(F.struct("*").alias("document"))
    if n_blocks <= 1:
        return df.withColumn("leaks", _match_benchmark_items(items, error_rate))

    df = df.withColumn("content", fingerprint(sanitize_text("document.text")))
    hits = []
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        )
        leaks = F.posexplode(_match_benchmark_items(block_items, error_rate)).alias(
            "place", "leak"
        )
        hits.append(stored(df.select("content", leaks).distinct()))
    return _join_leaks(df, reduce(DataFrame.union, hits))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak, leaving other rows unchanged."""
    return (
        find_leaks(docs, benchmark, error_rate)
        .filter("size(leaks) = 0")
        .select("document.*")
    )


def fold(text: str) -> str:
    return " ".join(text.casefold().split())


def myers_distances(
    match_masks: Iterable, pattern_length: int | np.ndarray
) -> Iterator:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` has one bitmask per text character, marking the pattern positions that match
    it. Python integers support any pattern length; arrays vectorize over many short patterns.
    """
    all_bits = (1 << pattern_length) - 1
    last_bit = pattern_length - 1
    v_pos = all_bits
    v_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        vertical = match_mask | v_neg
        horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(horizontal | v_pos)
        h_neg = v_pos & horizontal
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(vertical | h_pos << 1)) & all_bits
        v_neg = h_pos << 1 & vertical
        yield distance


class ItemMatcher:
    """Approximate matcher that indexes the pieces and runs of one block of benchmark items."""

    def __init__(self, items: Iterable[tuple[int, str]], error_rate: float):
        self.items = [
            (item_id, text, int(error_rate * len(text)))
            for item_id, raw_text in items
            if (text := fold(raw_text))
        ]
        postings, runs, masks = defaultdict(list), [], []
        for item_index, (_, text, max_edits) in enumerate(self.items):
            for bounds in _split_into_piece_runs(len(text), max_edits + 1):
                for start, end in pairwise(bounds):
                    postings[text[start:end]].append((len(runs), end - bounds[0]))
                run = text[bounds[0] : bounds[-1]][:_RUN_CHARACTERS]
                runs.append((item_index, bounds[0], len(run), len(bounds) - 2))
                masks.append(np.zeros(_FOLDED_ALPHABET, np.int64))
                np.bitwise_or.at(
                    masks[-1], _fold_code_points(run), 1 << np.arange(len(run))
                )

        self.runs = np.array(runs)
        self.run_masks = np.ravel(masks)
        self.uses = np.array(list(chain.from_iterable(postings.values())))
        self.use_offsets = lengths_to_offsets(
            np.array([len(entries) for entries in postings.values()], int)
        )
        self.pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self.pieces.add_word(piece, piece_id)
        self.pieces.make_automaton()

    def leaks(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Return a list of (item_id, distance, end) matches for each text."""
        texts = [fold(text) for text in texts]
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        alignments = defaultdict(set)
        for item_indices, starts, hit_ends in self._alignments("\n".join(texts)):
            rows = np.searchsorted(offsets, hit_ends) - 1
            for row, item_index, start in np.stack(
                [rows, item_indices, starts - offsets[rows]], 1
            ).tolist():
                alignments[row, item_index].add(start)

        matches = [[] for _ in texts]
        for (row, item_index), starts in alignments.items():
            item_id, pattern, max_edits = self.items[item_index]
            distance, end = _find_best_passage(
                pattern, max_edits, texts[row], sorted(starts)
            )
            if distance <= max_edits:
                matches[row].append((item_id, distance, end))
        return matches

    def _alignments(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (item indices, implied item starts, hit ends) for hits that pass the run check."""
        code_points = _fold_code_points(text)
        for run_indices, run_starts, hit_ends in self._hits(text):
            item_indices, run_offsets, lengths, max_edits = self.runs[run_indices].T
            mask_offsets = run_indices * _FOLDED_ALPHABET
            match_masks = (
                self.run_masks[
                    mask_offsets + code_points.take(run_starts + step, mode="clip")
                ]
                for step in range(-max_edits.max(), (lengths + max_edits).max())
            )
            is_match = (
                reduce(np.minimum, myers_distances(match_masks, lengths)) <= max_edits
            )
            yield item_indices[is_match], (run_starts - run_offsets)[
                is_match
            ], hit_ends[is_match]

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield exact hits in bounded batches of (run indices, implied run starts, hit ends)."""
        hits = chain.from_iterable(self.pieces.iter(text) if self.items else ())
        while (
            flat_hits := np.fromiter(islice(hits, 2 * _HIT_BATCH_SIZE), np.int64)
        ).size:
            ends = flat_hits[::2] + 1
            posting_starts = self.use_offsets[flat_hits[1::2]]
            counts = self.use_offsets[flat_hits[1::2] + 1] - posting_starts
            n_batches = min(len(ends), max(1, counts.sum() // _HIT_BATCH_SIZE))
            for batch in np.array_split(np.arange(len(ends)), n_batches):
                run_indices, end_offsets = self.uses[
                    concat_ranges(posting_starts[batch], counts[batch])
                ].T
                hit_ends = np.repeat(ends[batch], counts[batch])
                yield run_indices, hit_ends - end_offsets, hit_ends


def _match_benchmark_items(items: DataFrame, error_rate: float) -> Column:
    matcher = items.sparkSession.sparkContext.broadcast(
        ItemMatcher(items.collect(), error_rate)
    )

    @F.arrow_udf(_LEAKS_TYPE)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        matches = (
            matcher.value.leaks(texts[rows].to_pylist())
            for rows in iter_text_slices(texts)
        )
        return pa.array(chain.from_iterable(matches), pa.list_(_LEAK_ARROW_TYPE))

    return F.sort_array(detect_leaks(sanitize_text("document.text")))


def _join_leaks(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Join leaks to documents on ``content``, serialized as JSON so their size can be measured."""
    leaks_json = F.to_json(F.sort_array(F.collect_list("leak"))).alias("listed")
    leaks_by_content = broadcast_if_small(hits.groupBy("content").agg(leaks_json))
    leaks = F.from_json(F.coalesce("listed", F.lit("[]")), _LEAKS_TYPE)
    return lookup_join(docs, leaks_by_content, ["content"]).select(
        "document", leaks.alias("leaks")
    )


def _split_into_piece_runs(length: int, n_pieces: int) -> Iterator[list[int]]:
    """Split an item evenly into pieces, grouped into balanced runs that fit a machine word."""
    bounds = [length * piece // n_pieces for piece in range(n_pieces + 1)]
    pieces_per_run = max(
        1, min(_RUN_PIECES, _RUN_CHARACTERS // math.ceil(length / n_pieces))
    )
    n_runs = math.ceil(n_pieces / pieces_per_run)
    for first, last in pairwise(n_pieces * run // n_runs for run in range(n_runs + 1)):
        yield bounds[first : last + 1]


def _fold_code_points(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), "<u4") % _FOLDED_ALPHABET).astype(
        np.uint8
    )


def _find_best_passage(
    pattern: str, max_edits: int, text: str, starts: list[int]
) -> tuple[int, int]:
    """Return the minimum (distance, end) near ``starts``, which must be in ascending order.

    Overlapping search windows are merged so that no character is scanned twice.
    """
    masks, windows = defaultdict(int), []
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    for start in starts:
        low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
        if windows and low <= windows[-1][1]:
            low = windows.pop()[0]
        windows.append((low, high))
    return min(
        min(
            zip(
                myers_distances((masks[c] for c in text[low:high]), len(pattern)),
                count(low + 1),
            )
        )
        for low, high in windows
    )

"""TF-IDF vectors over word shingles, with exact document frequencies from the whole corpus.

Nearly all shingles occur in only one text, so a row per shingle would be far larger than the
corpus. Instead, the distinct texts are hash-partitioned into blocks. Each block sends its shingle
counts as packed messages (the ``parcel`` column) to the shards that own their hash ranges, and a
shard responds only for shingles that occur in multiple texts. A shingle costs at most one entry
per block, regardless of its frequency.

With very many blocks, direct block-to-shard messages would contain single entries. They are then
routed through relays, which merge messages from many blocks and split them by narrower ranges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlake.llm.arrays import (
    Words,
    list_array,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    iter_text_slices,
)
from roomlake.llm.frames import fingerprint

BLOCK_BYTES = 8 * 2**20

# Maximum fan-out of a block or relay. Supports 64 GiB directly, or 512 TiB with one relay stage.
MOST_PARCELS = 8_192

# With 10^13 shingles, about 1 in 10,000 has a hash collision that inflates its frequency by one.
HASH_BITS = 56

_MESSAGE_SCHEMA = "shard int, block int, parcel binary"
_VECTOR_SCHEMA = "node binary, shingles array<long>, weights array<double>, shared double, total double"


@dataclass(frozen=True)
class ShingleConfig:
    """Settings for shingles of ``words`` lowercased words in a corpus of ``texts`` distinct texts.

    ``idf_floor`` is a lower bound on the IDF, as a fraction of a unique shingle's IDF.
    """

    words: int
    texts: int
    idf_floor: float = 0.0

    def idf(self, doc_freq: np.ndarray | int) -> np.ndarray:
        max_idf, raw_idf = (
            1 + np.log((1 + self.texts) / (1 + freq)) for freq in (1, doc_freq)
        )
        return self.idf_floor * max_idf + (1 - self.idf_floor) * raw_idf

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles, their counts, and the row offsets."""
        words = Words(pc.utf8_lower(texts))
        hashes, offsets = ngram_hashes(words.hashes(), words.offsets, self.words)
        shingles = (hashes >> (64 - HASH_BITS)).view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.diff(shingles, prepend=-1) != 0
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return (
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
            run_starts.searchsorted(offsets),
        )


def build_candidate_vectors(
    texts: DataFrame, config: ShingleConfig, text_bytes: int, min_shared_ratio: float
) -> DataFrame:
    """Build vectors for distinct texts that share at least ``min_shared_ratio`` of their weight.

    The remaining texts cannot reach that similarity with any other text. Each row contains the
    text's fingerprint (``node``), the ``shingles`` that also occur in other texts, their
    ``weights``, and the sum of those weights (``shared``). Shingles unique to a text cannot be in
    an intersection, so they contribute only to the ``total`` weight. ``text_bytes`` is the total
    size of the distinct texts and determines the number of blocks, with one block per task.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(4 * parallelism, math.ceil(text_bytes / BLOCK_BYTES))
    blocks = (
        texts.mapInArrow(_deduplicate_locally, "text string")
        .withColumn("block", F.pmod(F.xxhash64("text"), num_blocks).cast("int"))
        .repartitionById(num_blocks, "block")
        .distinct()
        .withColumn("node", fingerprint("text"))
        .groupBy("block")
    )
    hops = math.ceil(math.log(num_blocks, MOST_PARCELS))
    fanout = math.ceil(num_blocks ** (1 / hops))
    shard_width, *relay_widths = [
        (2**HASH_BITS // fanout**hops + 1) * fanout**n for n in reversed(range(hops))
    ]
    requests = blocks.applyInArrow(
        lambda block: _count_block(block, config, shard_width), _MESSAGE_SCHEMA
    )
    frequencies = _compute_shared_frequencies(
        requests, num_blocks, fanout, relay_widths
    ).repartitionById(num_blocks, "block")
    return blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        lambda block, answers: _build_weighted_vectors(
            block, answers, config, min_shared_ratio
        ),
        _VECTOR_SCHEMA,
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch to reduce shuffle size."""
    for batch in batches:
        yield pa.record_batch({"text": batch["text"].unique()})


def _compute_shared_frequencies(
    requests: DataFrame, tasks: int, fanout: int, relay_widths: list[int]
) -> DataFrame:
    """Return the frequencies of each request's shared shingles, with one relay stage per width."""
    if not relay_widths:
        shards = requests.repartitionById(tasks, "shard").groupBy("shard")
        return shards.applyInArrow(_count_shard, _MESSAGE_SCHEMA)
    group_keys = ["shard", "relay"]
    requests = requests.withColumn("relay", F.expr(f"int(block DIV {fanout})"))
    relays = requests.repartition(tasks, *group_keys).groupBy(*group_keys)
    forwarded = relays.applyInArrow(
        lambda parcels: _relay_counts(parcels, relay_widths[0]), _MESSAGE_SCHEMA
    )
    responses = _compute_shared_frequencies(forwarded, tasks, fanout, relay_widths[1:])
    responses = responses.selectExpr(
        f"int(shard DIV {fanout}) AS shard", "block AS relay", "parcel"
    )
    return relays.cogroup(responses.groupBy(*group_keys)).applyInArrow(
        _relay_responses, _MESSAGE_SCHEMA
    )


def _count_block(block: pa.Table, config: ShingleConfig, shard_width: int) -> pa.Table:
    texts = block["text"].combine_chunks()
    shingle_chunks = [config.count(texts[rows])[0] for rows in iter_text_slices(texts)]
    return _build_requests(
        block["block"][0],
        *np.unique(np.concatenate(shingle_chunks), return_counts=True),
        shard_width,
    )


def _relay_counts(parcels: pa.Table, shard_width: int) -> pa.Table:
    shingles, counts, _ = _unpack_messages(parcels["parcel"])
    distinct, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)
    return _build_requests(parcels["relay"][0], distinct, totals, shard_width)


def _count_shard(parcels: pa.Table) -> pa.Table:
    shingles, counts, sizes = _unpack_messages(parcels["parcel"])
    _, inverse = np.unique(shingles, return_inverse=True)
    return _build_responses(
        parcels, sizes, shingles, np.bincount(inverse, counts).astype(np.int64)[inverse]
    )


def _relay_responses(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    shingles, _, sizes = _unpack_messages(parcels["parcel"])
    shared_shingles, frequencies, _ = _unpack_messages(answers["parcel"])
    return _build_responses(
        parcels,
        sizes,
        shingles,
        np.append(frequencies, 1)[_places(shingles, shared_shingles)],
    )


def _build_requests(
    sender: pa.Scalar, shingles: np.ndarray, counts: np.ndarray, shard_width: int
) -> pa.Table:
    shards, messages = _pack_messages(shingles // shard_width, shingles, counts)
    return pa.table(
        {"shard": shards, "block": pa.repeat(sender, len(shards)), "parcel": messages}
    )


def _build_responses(
    requests: pa.Table, sizes: list[int], shingles: np.ndarray, frequencies: np.ndarray
) -> pa.Table:
    is_shared = frequencies > 1
    senders = np.repeat(requests["block"].to_numpy(), sizes)
    blocks, messages = _pack_messages(
        senders[is_shared], shingles[is_shared], frequencies[is_shared]
    )
    shards = pa.repeat(requests["shard"][0], len(blocks))
    return pa.table({"shard": shards, "block": blocks, "parcel": messages})


def _places(shingles: np.ndarray, shared_shingles: np.ndarray) -> np.ndarray:
    """Return the index of each shingle in ``shared_shingles``, or -1 if it is missing."""
    return pc.index_in(shingles, pa.array(shared_shingles)).fill_null(-1).to_numpy()


def _build_weighted_vectors(
    block: pa.Table, answers: pa.Table, config: ShingleConfig, min_shared_ratio: float
) -> pa.Table:
    shared_shingles, frequencies, _ = _unpack_messages(answers["parcel"])
    idf = config.idf(np.append(frequencies, 1))
    texts = block["text"].combine_chunks()
    vectors = []
    for rows in iter_text_slices(texts):
        shingles, counts, offsets = config.count(texts[rows])
        idf_indices = _places(shingles, shared_shingles)
        weights = counts * idf[idf_indices]
        is_shared = idf_indices >= 0
        shared_weight = row_sums(weights * is_shared, offsets)
        total_weight = row_sums(weights, offsets)
        is_candidate = shared_weight >= min_shared_ratio * total_weight
        entry_indices = np.flatnonzero(
            is_shared & is_candidate[offsets_to_row_indices(offsets)]
        )
        vector_offsets = lengths_to_offsets(
            np.diff(entry_indices.searchsorted(offsets))[is_candidate]
        )
        columns = {
            "node": block["node"][rows].filter(is_candidate),
            "shingles": list_array(shingles[entry_indices], vector_offsets),
            "weights": list_array(weights[entry_indices], vector_offsets),
            "shared": shared_weight[is_candidate],
            "total": total_weight[is_candidate],
        }
        vectors.append(pa.table(columns))
    return pa.concat_tables(vectors)


def _pack_messages(
    destinations: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack delta-encoded sorted shingles and counts into one message per run of equal destinations.

    Values are byte-shuffled (stored by byte plane) so that their zero bytes compress well.
    """
    run_starts = np.flatnonzero(np.diff(destinations, prepend=-1))
    entries = np.stack([np.diff(shingles, prepend=0), counts], axis=1)
    entries[run_starts, 0] = shingles[run_starts]
    compressor = zstandard.ZstdCompressor(level=-1)
    messages = []
    for start, end in pairwise([*run_starts, len(shingles)]):
        messages.append(
            compressor.compress(entries[start:end].view(np.uint8).T.tobytes())
        )
    return destinations[run_starts].astype(np.int32), pa.array(messages, pa.binary())


def _unpack_messages(
    parcels: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the concatenated shingles and counts, and the number of entries in each message."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = []
    for message in parcels.to_pylist():
        byte_planes = np.frombuffer(decompressor.decompress(message), np.uint8).reshape(
            16, -1
        )
        entries = byte_planes.T.copy().view(np.int64)
        entries[:, 0] = entries[:, 0].cumsum()
        chunks.append(entries)
    shingles, counts = np.concatenate([np.empty((0, 2), np.int64), *chunks]).T.copy()
    return shingles, counts, [len(chunk) for chunk in chunks]

"""Read and write a tokenized corpus stored as directly addressable codes (DAC).

``<folder>/shards/*.dac`` contain consecutive documents, and the Parquet table ``<folder>/manifest``
records each file's offset in the global token stream. The manifest is written last, so its presence
marks the folder as complete. Each file consists of little-endian 64-bit words: ``MAGIC``, the
document count, the document ids, a null flag per id, the document end offsets, and finally the
tokens in the format defined in ``dac``.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomlake.llm import dac
from roomlake.llm.arrays import (
    binary_array,
    list_array,
    flatten_lists,
    iter_text_slices,
)
from roomlake.llm.files import TaskFolder
from roomlake.llm.frames import ship_library, stored, sanitize_text
from roomlake.llm.tokenizing import TextEncoder, encoder_for

MAGIC = b"TOKDAC01"

_ENCODE_BATCH_BYTES = 2**22
_DECODE_BATCH_TOKENS = 2**16
_FILES_PER_TASK = 32
_POSITIONS_PER_CELL = 2**20


class TokenFile:
    """A single token file, exposing ``doc_ids``, per-document token ``offsets`` and ``tokens``."""

    def __init__(self, buffer: pa.Buffer | bytes):
        content = memoryview(buffer)
        if bytes(content[:8]) != MAGIC:
            raise ValueError("this is no token file")
        num_docs = int.from_bytes(content[8:16], "little")
        ids, is_null, end_offsets = np.frombuffer(
            content, "<i8", 3 * num_docs, 16
        ).reshape(3, num_docs)
        self.doc_ids = pa.array(ids, mask=is_null == 1)
        self.offsets = np.append(0, end_offsets)
        self.tokens = dac.DirectlyAddressableCodes(content[16 + 24 * num_docs :])

    @classmethod
    def open(cls, folder: TaskFolder, name: str) -> "TokenFile":
        with folder.open(f"shards/{name}") as file:
            return cls(file.read_buffer())

    @staticmethod
    def serialize(documents: pa.Table) -> bytes:
        tokens, offsets = flatten_lists(documents["tokens"])
        ids = documents["doc_id"]
        index = np.concatenate(
            [[len(ids)], ids.fill_null(0), ids.is_null(), offsets[1:]]
        )
        return MAGIC + index.astype("<i8").tobytes() + dac.encode(tokens)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    file_tokens: int = 2**22,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write to a new folder in ``doc_id`` order.

    Returns the manifest: ``file``, ``start``, ``n_tokens`` and ``n_documents``. Files roll over
    after reaching ``file_tokens`` tokens, but documents are never split. Null and empty texts are
    encoded as just ``end_id``. Every row is written, with null ids first and ties broken by text
    hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    ship_library(spark)
    target = TaskFolder.new(spark, f"{folder}/shards")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = _encode_batches(batches, encoder_for(tokenizer_json.value), end_id)
        for file_index, documents in enumerate(_coalesce_batches(encoded, file_tokens)):
            name = f"part-{partition_id:07d}-{file_index:05d}.dac"
            with target.writing(name) as file:
                file.write(TokenFile.serialize(documents))
            n_tokens = sum(len(chunk.values) for chunk in documents["tokens"].chunks)
            row = {
                "task": partition_id,
                "file": name,
                "n_tokens": n_tokens,
                "n_documents": len(documents),
            }
            yield pa.RecordBatch.from_pylist([row])

    sort_keys = ["doc_id", F.xxhash64("text")]
    files = stored(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, "task long, file string, n_tokens long, n_documents long"
        )
    )
    _with_start_offsets(files).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` for each document.

    ``ids`` is a binary column of token ids packed as little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    source = TaskFolder.existing(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = TokenFile.open(source, entry["file"])
            _, batch_starts = np.unique(
                file.offsets[:-1] // _DECODE_BATCH_TOKENS, return_index=True
            )
            for start, end in pairwise([*batch_starts, len(file.doc_ids)]):
                offsets = file.offsets[start : end + 1]
                ids = file.tokens.slice(offsets[0], offsets[-1])
                columns = {
                    "doc_id": file.doc_ids[start:end],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(ids, 4 * (offsets - offsets[0])),
                }
                yield pa.record_batch(columns)

    manifest = read_manifest(spark, folder)
    num_files = manifest.count()
    parallelism = spark.sparkContext.defaultParallelism
    files = manifest.repartition(
        max(min(num_files, 4 * parallelism), num_files // _FILES_PER_TASK, 1)
    )
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token`` at each stream ``position``. Out-of-range positions are dropped."""
    spark = positions.sparkSession
    ship_library(spark)
    source = TaskFolder.existing(spark, folder)

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_offsets, run_starts = np.unique(batch["start"], return_index=True)
            for file_offset, (start, end) in zip(
                file_offsets, pairwise([*run_starts, len(batch)])
            ):
                stream_positions = batch["position"][start:end].to_numpy()
                file = TokenFile.open(source, batch["file"][start].as_py())
                tokens = file.tokens.take(stream_positions - file_offset).astype(
                    np.int64
                )
                yield pa.record_batch({"position": stream_positions, "token": tokens})

    bin_size = _POSITIONS_PER_CELL
    bins_expr = f"explode(sequence(start DIV {bin_size}, (start + n_tokens - 1) DIV {bin_size})) AS cell"
    return (
        positions.selectExpr(
            "CAST(position AS long) AS position", f"position DIV {bin_size} AS cell"
        )
        .join(read_manifest(spark, folder).selectExpr("*", bins_expr), "cell")
        .filter("position >= start AND position < start + n_tokens")
        .hint("rebalance", "file")
        .sortWithinPartitions("start")
        .mapInArrow(fetch_tokens, "position long, token long")
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"], _ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][rows])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "doc_id": batch["doc_id"][rows],
                "tokens": list_array(ids, offsets),
            }
            yield pa.record_batch(columns)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.Table]:
    pending, n_tokens = [], 0
    for batch in batches:
        pending.append(batch)
        n_tokens += len(batch["tokens"].values)
        if n_tokens >= target_tokens:
            yield pa.Table.from_batches(pending)
            pending, n_tokens = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add ``start`` with a two-stage prefix sum, so the global window has only one row per task."""
    n_tokens = F.col("n_tokens")
    tasks = files.groupBy("task").agg(F.sum(n_tokens).alias("n_tokens"))
    tasks = tasks.select(
        "task", (F.sum(n_tokens).over(Window.orderBy("task")) - n_tokens).alias("base")
    )
    start = (
        F.col("base")
        + F.sum(n_tokens).over(Window.partitionBy("task").orderBy("file"))
        - n_tokens
    )
    return files.join(tasks, "task").select(
        "file", start.alias("start"), n_tokens, "n_documents"
    )

"""Read and write WARC 1.1 archives compressed with a Zstandard dictionary.

The layout follows the IIPC proposal "Zstandard Compression for WARC Files": a skippable frame
containing the dictionary, then one frame per record. This allows random access to records while
storing common headers and page templates only once per file.
"""

import base64
import hashlib
import io
import math
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roomlake.llm.arrays import SLICE_BYTES, iter_text_slices
from roomlake.llm.files import TaskFolder
from roomlake.llm.frames import bounded_sample, ship_library, stored
from roomlake.operators.joins import broadcast_if_small, lookup_join

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"

# Dictionary training limits: maximum bytes per sampled payload and minimum number of samples.
_SAMPLE_BYTES = 2**15
_MIN_SAMPLES = 16

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_min_bytes: int = 0,
    sample_records: int = 1_000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` to a new folder, with one archive per task.

    Returns the index: ``page_id``, ``file``, and the ``offset`` and ``length`` of each frame.
    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: rows with the smallest
    id (nulls last) become response records and the others become revisit records. Null html is
    written as an empty payload, and a null or empty url becomes about:blank. Other columns are
    ignored, and empty input produces no files. The dictionary is trained on at most
    ``sample_records`` records. ``captured_at`` defaults to the current time.
    """
    spark = pages.sparkSession
    ship_library(spark)
    target = TaskFolder.new(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    normalized_pages = pages.selectExpr(
        "CAST(page_id AS long) AS page_id",
        "coalesce(nullif(url, ''), 'about:blank') AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    truncated_pages = normalized_pages.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES)
    )
    sample = bounded_sample(truncated_pages, sample_records).collect()
    records = [_serialize_record(row.asDict(), date) for row in sample]
    dictionary = _train_dictionary(records, dictionary_bytes, level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():07d}.warc.zst"
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        with target.writing(name) as archive:
            offset = archive.write(_build_dictionary_frame(dictionary))
            for batch in chain([first_batch], batches):
                for rows in iter_text_slices(batch["payload"]):
                    index = []
                    for page in batch[rows].to_pylist():
                        length = archive.write(
                            compressor.compress(_serialize_record(page, date))
                        )
                        index.append((page["page_id"], name, offset, length))
                        offset += length
                    yield pa.record_batch(list(zip(*index)), schema=_INDEX_SCHEMA)

    pages_with_targets = _with_revisit_targets(normalized_pages, revisit_min_bytes)
    return stored(
        pages_with_targets.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every archive in a folder and return one row per record.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1) and ``payload``. Revisit records have a null payload and the
    size and digest of the original payload. A corrupt record fails the read.
    """
    ship_library(spark)
    source = TaskFolder.existing(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with source.open(name) as archive:
                reader = _create_decompressor(archive).stream_reader(
                    archive, read_across_frames=True
                )
                stream = io.BufferedReader(reader)
                while stream.peek(1):
                    records, limit = [], stream.tell() + SLICE_BYTES
                    while stream.peek(1) and stream.tell() < limit:
                        records.append(_parse_record(stream))
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return source.listing(spark, "*.warc.zst").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_record(
    spark: SparkSession, folder: str, file: str, offset: int, length: int
) -> dict:
    """Read a single record using the file, offset and length from its index entry."""
    with TaskFolder.existing(spark, folder).open(file) as archive:
        content = _create_decompressor(archive).decompress(
            archive.read_at(length, offset)
        )
    return _parse_record(io.BytesIO(content))


def _with_revisit_targets(pages: DataFrame, revisit_min_bytes: int) -> DataFrame:
    """For duplicate payloads, add the id and url of the first page with that payload."""
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url"))
    originals = (
        pages.where(F.length("payload") >= revisit_min_bytes)
        .groupBy("content")
        .agg(first_page.alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .selectExpr("content", "first.page_id AS first_id", "first.url AS first_url")
    )
    return lookup_join(pages, broadcast_if_small(originals), ["content"]).drop(
        "content"
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    samples = samples or [
        _serialize_record({"page_id": 0, "url": "about:blank", "payload": b""}, "")
    ]
    samples = samples * math.ceil(_MIN_SAMPLES / len(samples))
    return zstandard.train_dictionary(size, samples, k=256, d=8, level=level).as_bytes()


def _build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def _create_decompressor(archive: pa.NativeFile) -> zstandard.ZstdDecompressor:
    magic, length = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    dictionary = zstandard.decompress(archive.read(length))
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_record_id(page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _serialize_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with HTTP headers only."""
    page_id = page["page_id"]
    first_id = page.get("first_id")
    payload = page["payload"]
    is_revisit = first_id not in (None, page_id)
    digest = _sha1_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Date": date,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
        "WARC-Record-ID": _build_record_id(page_id, page["url"], digest),
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To": _build_record_id(first_id, page["first_url"], digest),
            "WARC-Refers-To-Target-URI": quote(page["first_url"], _URI_PUNCTUATION),
            "Refers-To-Page-ID": first_id,
        }
    return _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_headers(stream: io.BufferedIOBase, protocol: bytes) -> dict[str, str]:
    if not stream.readline().startswith(protocol):
        raise ValueError(f"expected the head of a {protocol.decode()} message")
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines)


def _parse_record(stream: io.BufferedIOBase) -> dict:
    warc_headers = _parse_headers(stream, b"WARC/")
    block = io.BytesIO(stream.read(int(warc_headers["Content-Length"])))
    http_headers = _parse_headers(block, b"HTTP/")
    digest = warc_headers["WARC-Payload-Digest"]
    payload = block.read() if warc_headers["WARC-Type"] == "response" else None
    if (
        stream.read(4) != b"\r\n\r\n"
        or payload is not None
        and _sha1_digest(payload) != digest
    ):
        raise ValueError(f"record {warc_headers['WARC-Record-ID']} is damaged")
    page_id = warc_headers.get("Page-ID")
    refers_to = warc_headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload,
    }

import base64
import hashlib
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from roomlake.llm.warc import read_archives, read_record, write_archives
from roomlake.operators import joins
from tests.llm.corpus import make_text, with_colliding_columns
from tests.support import assert_same_rows, collect_sorted_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def pages(spark, rows, partitions=3):
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )
    return with_colliding_columns(spark, table, partitions)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    adversarial_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\x00"
    long_html = "<p>long</p>" * 300_000
    rows = [
        (5, "https://a.example/é x\r\nWARC-Type: evil", adversarial_html, 0),
        (0, "https://a.example/0", adversarial_html, None),
        (None, "https://a.example/none", adversarial_html, 0),
        (2, None, None, None),
        (3, "", "", 2),
        (4, "https://a.example/4", long_html, None),
        (4, "https://a.example/4", long_html, None),
    ]
    archive_dir = str(tmp_path / "new archives")
    write_archives(pages(spark, rows), archive_dir)
    expected = []
    for page_id, _, html, refers_to in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        expected.append(
            (page_id, record_type, refers_to, len(payload), digest, stored_payload)
        )
    records = read_archives(spark, archive_dir)
    assert_same_rows(records.drop("url").collect(), expected)
    assert "https://a.example/%C3%A9%20x%0D%0AWARC-Type:%20evil" in collect_sorted_rows(
        records, "url"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), archive_dir)


def test_each_record_is_a_zstd_frame_using_the_header_dictionary(spark, tmp_path):
    template = f"<html><nav>{make_text(150, 'menu')}</nav>%s</html>"
    rows = [
        (n, f"https://a.example/{n}", template % make_text(20, n)) for n in range(200)
    ]
    archive_dir = tmp_path / "archives"
    index = collect_sorted_rows(
        write_archives(
            pages(spark, rows, 1), str(archive_dir), datetime(2024, 8, 20, tzinfo=UTC)
        )
    )
    [archive] = archive_dir.iterdir()
    content = archive.read_bytes()

    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    assert magic == 0x184D2A5D and 8 + length + sum(entry[3] for entry in index) == len(
        content
    )
    for page_id, _, offset, size in index:
        frame = content[offset : offset + size]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: 2024-08-20T00:00:00Z"
        )
        assert record.endswith(rows[page_id][2].encode() + b"\r\n\r\n")
        assert size < len(zstandard.compress(record)) / 2
    assert (
        read_record(spark, str(archive_dir), *index[7][1:])["payload"]
        == rows[7][2].encode()
    )

    # Deliberately corrupt the archive.
    archive.write_bytes(content[:-30] + bytes(20) + content[-10:])
    with pytest.raises(PythonException):
        read_archives(spark, str(archive_dir)).collect()


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [
        (n, "https://a.example/", html)
        for n, html in enumerate(["tiny", "tiny", "large", "large"])
    ]
    write_archives(pages(spark, rows), f"{tmp_path}/a", revisit_min_bytes=5)
    actual = collect_sorted_rows(
        read_archives(spark, f"{tmp_path}/a"), "page_id", "refers_to"
    )
    assert actual == [(0, None), (1, None), (2, None), (3, 2)]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(pages(spark, []), f"{tmp_path}/a").count() == 0
    assert read_archives(spark, f"{tmp_path}/a").count() == 0

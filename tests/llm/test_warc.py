import gzip
import hashlib
import tracemalloc
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from riskloom.llm import warc
from riskloom.llm.reports import warc_round_trip
from riskloom.sources.tables import local_table
from tests.helpers import rows
from tests.llm.corpora import random_text

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2025-01-05T00:00:00Z"
# Synthetic record with a folded WARC header and no HTTP headers.
RESOURCE_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    b"Note: two\r\n\tlines\r\nContent-Length: %d\r\n\r\n"
)


def sha1(content: bytes) -> str:
    return hashlib.sha1(content).hexdigest()


def read_gzip_members(archive_dir: str) -> list[bytes]:
    members = []
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    return members


def test_payload_round_trips_in_chunks_with_running_digests(spark, tmp_path):
    archive_dir = str(tmp_path / "100% new")
    payload = random_text(1, 5000).encode()
    pages = local_table(
        spark, [(1, "https://example.org/", payload.decode())], PAGES_SCHEMA
    )
    chunks = warc.build_response_chunks(pages, DATE, chunk_bytes=999)
    assert chunks.count() == -(-len(payload) // 999)
    assert warc.write_archives(chunks.repartition(5), archive_dir) == 1

    (record,) = read_gzip_members(archive_dir)
    warc_headers, http_headers, body = record.split(b"\r\n\r\n", 2)
    assert (
        warc_headers.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and body == payload + b"\r\n\r\n"
    )
    assert warc_headers.endswith(
        b"Content-Length: %d" % (len(http_headers) + 4 + len(payload))
    )

    chunk_rows = sorted(
        warc.read_chunks(spark, archive_dir, chunk_bytes=4096).collect(),
        key=lambda r: r[1],
    )
    assert b"".join(chunk.data for chunk in chunk_rows) == payload
    assert [chunk.is_last for chunk in chunk_rows] == [False] * (
        len(chunk_rows) - 1
    ) + [True]
    for chunk in chunk_rows:
        assert chunk.running_digest == sha1(payload[: 4096 * (chunk.chunk_no + 1)])
        assert (
            chunk.payload_digest == sha1(payload) and chunk.headers["WARC-Date"] == DATE
        )

    copy_dir = str(tmp_path / "copy")
    warc.write_archives(warc.read_chunks(spark, archive_dir), copy_dir)
    assert read_gzip_members(copy_dir) == [record]


def test_round_trip_handles_edge_cases_and_revisit_records(spark, tmp_path):
    # The URL and payload of page 7 are crafted to look like WARC syntax.
    large_html = "é" * 500
    small_html = "x" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_text = random_text(2, 300_000)
    pages = [
        (1, "a", large_html),
        (10, None, large_html),
        (9, "b", large_html),
        (9, "b", large_html),
    ]
    pages += [
        (3, "d", small_html),
        (4, "d", small_html),
        (5, "", None),
        (6, "e", ""),
        (7, fake_header, fake_header),
    ]
    pages += [(11, "f", long_text), (12, "g", long_text), (None, "c", large_html)]
    pages_df = local_table(spark, pages, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "data": lit(2)}
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    original_ids = {1: 10, 9: 10, None: 10, 11: 12}
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = [
        (
            page_id,
            len(body),
            sha1(body),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, body in payloads.items()
        for original_id in [original_ids.get(page_id)]
    ]
    assert sorted(rows(warc_round_trip(spark, str(tmp_path))), key=str) == sorted(
        expected, key=str
    )


def test_files_roll_over_and_task_retry_is_idempotent(spark, tmp_path):
    pages = local_table(
        spark,
        [(page_id, "u", random_text(page_id, 200)) for page_id in range(9)],
        PAGES_SCHEMA,
    )
    chunks = warc.build_response_chunks(pages, DATE).toArrow().to_pylist()
    attempts = [
        list(warc._write_files(chunks, f"file:{tmp_path}/task", 2000)) for _ in range(2)
    ]
    assert attempts[0] == attempts[1] and len(attempts[0]) > 2
    assert len(read_gzip_members(tmp_path)) == 9


def test_reads_large_record_with_bounded_memory(tmp_path):
    path = tmp_path / "huge.warc.gz"
    with gzip.open(path, "wb", compresslevel=1) as archive:
        archive.writelines(
            [RESOURCE_RECORD % (100 << 20), *[bytes(1 << 20)] * 100, b"\r\n\r\n"]
        )
    tracemalloc.start()
    size = sum(
        len(chunk["data"])
        for chunk in warc._read_file(f"file:{path}", warc.CHUNK_BYTES)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 100 << 20 and peak < 8 << 20


def test_reads_third_party_records_and_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(RESOURCE_RECORD % 3 + b"abc\r\n\r\n")
    chunks = warc.read_chunks(spark, str(tmp_path)).select(
        "record_type", "headers", "data"
    )
    assert rows(chunks) == [("resource", {"Note": "two lines"}, b"abc")]

    # This archive is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(RESOURCE_RECORD % 30 + b"abc")
    with pytest.raises(PythonException, match="not a whole WARC file"):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_write_raises_on_missing_chunk(spark, out_dir):
    chunks = warc.build_response_chunks(
        local_table(spark, [(1, "u", "abc")], PAGES_SCHEMA), DATE, chunk_bytes=1
    )
    with pytest.raises(PythonException, match="do not make up its payload"):
        warc.write_archives(chunks.filter("chunk_no != 1"), out_dir)
    assert read_gzip_members(out_dir) == []


def test_empty_input_returns_no_rows(spark, tmp_path):
    local_table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc_round_trip(spark, str(tmp_path)).count() == 0

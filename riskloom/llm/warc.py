"""Read and write WARC archives as a table of chunks, so no record has to fit in memory.

A *chunk table* has one row per ``record_id`` and zero-based ``chunk_no``, with that slice of the
payload in ``data``. Every record has at least one row, and each row repeats its record's fields:

- ``record_type``, ``target_uri`` and ``refers_to``: the corresponding WARC header fields;
- ``payload_digest``: the declared SHA-1 of the payload, in hex;
- ``payload_bytes``: the length of the payload in this record, so 0 for a revisit;
- ``headers``: all other WARC header fields;
- ``http_head``: the HTTP status line and headers that precede the payload, if any.

Tasks open the archives through PyArrow, which supports local, HDFS, S3, GCS and Azure paths.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    lit,
    map_concat,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.batches import Batches
from riskloom.llm.arrays import slices_by_weight
from riskloom.operators.joins import attach
from riskloom.runtime import ship_package
from riskloom.sources import files

CHUNK_BYTES = 64 << 10
FILE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
MAX_HEAD_BYTES = 16 << 20
COMPRESSION_LEVEL = 3

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
    }
)
READ_CHUNK_SCHEMA = pa.schema(
    [*CHUNK_SCHEMA, ("running_digest", pa.string()), ("is_last", pa.bool_())]
)

# The WARC 1.1 profile for revisit records whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SOURCE_ID_HEADER = "Source-ID"
END_OF_RECORD = b"\r\n\r\n"


def build_response_chunks(
    pages: DataFrame,
    capture_time: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    media_type: str = "text/html; charset=utf-8",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one HTTP response record per page, dated `capture_time` (ISO 8601).

    The record id is a digest of the page's id, URL and payload, and the page's id is stored in the
    ``Source-ID`` header. A null payload becomes empty, a null URL becomes ``about:blank``, and a
    null id omits the header. Rows that match on all three form one record. Other columns are ignored.
    """
    payload = coalesce(col(payload_col).cast("binary"), lit(b""))
    records_df = pages.select(
        col(id_col).cast("string").alias("source"),
        coalesce(url_col, lit("about:blank")).alias("target_uri"),
        sha1(payload).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    record_hash = md5(to_json(struct("source", "target_uri", "payload_digest")))
    uuid_format = "(.{8})(.{4})(.{4})(.{4})(.{12})", "urn:uuid:$1-$2-$3-$4-$5"
    headers = {
        "WARC-Date": lit(capture_time),
        "Content-Type": lit("application/http; msgtype=response"),
        SOURCE_ID_HEADER: col("source"),
    }
    http_prefix = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: "
    chunk_numbers = expr(
        f"sequence(0L, greatest(payload_bytes - 1, 0) DIV {chunk_bytes})"
    )
    columns = {
        "record_id": regexp_replace(record_hash, *uuid_format),
        "record_type": lit("response"),
        "refers_to": lit(None).cast("string"),
        "headers": create_map(
            *chain(*((lit(name), value) for name, value in headers.items()))
        ),
        "http_head": concat(lit(http_prefix), "payload_bytes", lit("\r\n\r\n")).cast(
            "binary"
        ),
        "data": expr(
            f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes})"
        ),
    }
    exploded_df = records_df.withColumn("chunk_no", explode(chunk_numbers))
    return exploded_df.withColumns(columns).select(*CHUNK_SCHEMA.names)


def find_revisits(
    chunks: DataFrame, precedence: Column, min_bytes: int = 1000
) -> DataFrame:
    """Return ``(record_id, original)`` for each response that duplicates another's payload.

    Among responses with the same payload of at least `min_bytes`, the one with the highest
    `precedence` is the original. Nulls rank lowest, and ties go to the larger record id.
    """
    is_eligible = (col("payload_bytes") >= min_bytes) & col(
        "payload_digest"
    ).isNotNull()
    records_df = chunks.where(
        is_eligible & expr("chunk_no = 0 AND record_type = 'response'")
    ).select(
        concat_ws(":", "payload_digest", "payload_bytes").alias("payload"),
        precedence.alias("precedence"),
        "record_id",
    )
    original_id = F.max(struct("precedence", "record_id"))["record_id"].alias(
        "original"
    )
    matched_df = attach(
        records_df,
        records_df.groupBy("payload").agg(original_id),
        "payload",
        hot_keys=True,
    )
    return (
        matched_df.where("record_id != original")
        .select("record_id", "original")
        .distinct()
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    revisits: DataFrame | None = None,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Append a chunk table to `output_dir` as ``.warc.gz`` files and return the number written.

    Each record is one gzip member, compressed chunk by chunk, and files roll over after the record
    that reaches `file_bytes`. Records listed in `revisits` are written without their payload.
    Duplicate chunks are written once; missing or altered chunks raise an error. Empty input creates
    the directory but no files.

    A file is renamed to its final path only when complete, and a retried task writes the same
    records to the same paths, so executor loss causes neither missing nor duplicate records.
    """
    spark = chunks.sparkSession
    ship_package(spark)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, output_dir)
    file_system.mkdirs(hadoop_path)
    path_prefix = (
        f"{file_system.makeQualified(hadoop_path).toString()}/{uuid.uuid4().hex}"
    )

    output_df = chunks.select(*CHUNK_SCHEMA.names).repartition("record_id")
    if revisits is not None:
        output_df = _drop_revisit_payloads(output_df, revisits)

    def write_partition(batches: Batches) -> Batches:
        task_prefix = f"{path_prefix}-{TaskContext.get().partitionId():05}"
        for path in _write_files(_rows(batches), task_prefix, file_bytes):
            yield pa.record_batch({"path": [path]})

    sorted_df = output_df.sortWithinPartitions("record_id", "chunk_no")
    return sorted_df.mapInArrow(write_partition, "path string").count()


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at `path` into a chunk table.

    Each file is streamed by one task, and two columns are added. ``running_digest`` is the SHA-1
    of the payload up to the end of the chunk; where ``is_last`` is true, it can be compared with
    ``payload_digest``. A directory without archives returns no rows, and a truncated or malformed
    archive raises an error.
    """
    ship_package(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for archive_uri in batch["path"].to_pylist():
                yield from _batch_chunks(_read_file(archive_uri, chunk_bytes))

    return (
        reader.load(path)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(READ_CHUNK_SCHEMA))
    )


def _drop_revisit_payloads(chunks: DataFrame, revisits: DataFrame) -> DataFrame:
    overrides = {
        "record_type": lit("revisit"),
        "refers_to": col("original"),
        "payload_bytes": lit(0),
        "headers": map_concat(
            "headers", expr(f"map('WARC-Profile', '{REVISIT_PROFILE}')")
        ),
        "data": lit(b""),
    }
    keep_payload = col("original").isNull()
    joined_df = chunks.join(revisits, "record_id", "left").where(
        keep_payload | (col("chunk_no") == 0)
    )
    return joined_df.withColumns(
        {
            name: when(keep_payload, col(name)).otherwise(value)
            for name, value in overrides.items()
        }
    ).drop("original")


def _open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        sizes = pc.binary_length(batch["data"]).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(sizes, BATCH_BYTES):
            yield from batch[row_slice].to_pylist()


def _write_files(
    chunks: Iterable[dict], path_prefix: str, file_bytes: int
) -> Iterator[str]:
    file_system, path_prefix = _open_file_system(path_prefix)
    records = (rows for _, rows in groupby(chunks, itemgetter("record_id")))
    for file_no, first_record in enumerate(records):
        path = f"{path_prefix}-{file_no:03}.warc.gz"
        temp_path = f"{path}.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for record in chain([first_record], records):
                compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=31)
                for data in _serialize_record(record):
                    stream.write(compressor.compress(data))
                stream.write(compressor.flush())
                if stream.tell() >= file_bytes:
                    break
        file_system.move(temp_path, path)
        yield path


def _serialize_record(chunks: Iterator[dict]) -> Iterator[bytes]:
    first_chunk = next(chunks)
    yield _build_record_header(first_chunk)
    digest, size = hashlib.sha1(), 0
    for _, duplicates in groupby(chain([first_chunk], chunks), itemgetter("chunk_no")):
        data = next(duplicates)["data"] or b""
        digest.update(data)
        size += len(data)
        yield data
    expected_digest = (
        first_chunk["payload_digest"]
        if first_chunk["record_type"] != "revisit"
        else None
    )
    if size != first_chunk["payload_bytes"] or expected_digest not in (
        None,
        digest.hexdigest(),
    ):
        raise ValueError(
            f"the chunks of {first_chunk['record_id']} do not make up its payload"
        )
    yield END_OF_RECORD


def _build_record_header(record: Mapping) -> bytes:
    http_head = record["http_head"] or b""
    digest = record["payload_digest"]
    labelled_digest = (
        digest and f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"
    )
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Target-URI": record["target_uri"],
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "WARC-Payload-Digest": labelled_digest,
        **dict(record["headers"] or ()),
        "Content-Length": str(len(http_head) + record["payload_bytes"]),
    }
    # Percent-encode control characters so that a value cannot inject a new header line.
    lines = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in fields.items()
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head


def _batch_chunks(chunks: Iterable[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk["data"]) + len(chunk["http_head"]) + 1024
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, READ_CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, READ_CHUNK_SCHEMA)


def _read_file(uri: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, path = _open_file_system(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), 1 << 20
    ) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        try:
            while line := stream.readline(MAX_HEAD_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError(f"a record starts with {line[:40]!r}")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is not a whole WARC file: {error}") from error


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of the record whose version line was just read."""
    unfolded = re.sub(rb"\r?\n[ \t]+", b" ", _read_header(stream, MAX_HEAD_BYTES))
    pairs = (
        line.decode(errors="replace").partition(":")
        for line in unfolded.splitlines()
        if line
    )
    fields = {name.lower(): (name, value.strip(" \t")) for name, _, value in pairs}

    def pop_field(name: str) -> str | None:
        value = fields.pop(name, (name, None))[1]
        return value[1:-1] if value and value[0] + value[-1] == "<>" else value

    if not (length := pop_field("content-length") or "").isdigit():
        raise ValueError("a record has no Content-Length")
    is_http = fields.get("content-type", ("", ""))[1].startswith("application/http")
    http_head = (
        _read_header(stream, min(int(length), MAX_HEAD_BYTES)) if is_http else b""
    )
    payload_bytes = int(length) - len(http_head)
    record = {
        "record_id": pop_field("warc-record-id"),
        "record_type": pop_field("warc-type"),
        "target_uri": pop_field("warc-target-uri"),
        "refers_to": pop_field("warc-refers-to"),
        "payload_digest": _hex_sha1(pop_field("warc-payload-digest") or ""),
        "payload_bytes": payload_bytes,
        "headers": list(fields.values()),
        "http_head": http_head,
    }
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        read_size = min(chunk_bytes, payload_bytes - start)
        if len(data := stream.read(read_size)) < read_size:
            raise EOFError(f"record {record['record_id']} is cut off")
        digest.update(data)
        yield record | {
            "chunk_no": chunk_no,
            "data": data,
            "running_digest": digest.hexdigest(),
            "is_last": start + read_size == payload_bytes,
        }


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping at `max_bytes`."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _hex_sha1(labelled_digest: str) -> str | None:
    """Convert a ``sha1:<base32 or hex>`` digest to hex, or return None for other algorithms."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value

"""Read and write web archives (WARC 1.1) as a table of payload chunks.

A record is one or more rows, keyed by ``record_id`` and ``chunk_number``. Archives are streamed
chunk by chunk, so a task's memory usage does not depend on record size. The columns are:

- ``record_id`` and ``chunk_number`` (zero-based); an empty payload still has one chunk;
- ``headers``, the WARC headers except Content-Length, and ``http_head``, the bytes between the WARC
  headers and the payload;
- ``payload_bytes``, the total payload length, and ``data``, this chunk's slice of the payload.

Reading adds ``running_digest``, the SHA-256 of the payload up to the end of the chunk, and
``is_last``. Tasks open archives with ``pyarrow.fs``, which must support the folder's file system.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count, islice
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.llm.frames import join_lookup
from milepost.operators.joins import materialize_dimension, spread
from milepost.sources.exports import export
from milepost.sources.files import HadoopFileSystem
from milepost.sources.scratch import OutputPath, resolve_output_folder, stage

CHUNK_BYTES = 64 << 10

_STORED_COLUMNS = [
    "record_id",
    "chunk_number",
    "headers",
    "http_head",
    "payload_bytes",
    "data",
]
_CHUNK_SCHEMA = """record_id string, chunk_number bigint, headers map<string, string>, http_head binary,
    payload_bytes bigint, data binary, running_digest string, is_last boolean"""

_BATCH_BYTES = 16 << 20
_MAX_HEAD_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DIGEST_PATTERN = "^sha256:([0-9a-f]{64})$"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_to_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into the chunks of one WARC record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    (nulls last) becomes a response record and the others become revisit records with no payload.
    Null html becomes an empty payload, and a null url becomes ``about:blank``. Exact duplicate rows
    produce duplicate records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumns(
            {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}
        )
        .withColumn(
            "record_id", _uuid_urn(F.to_json(F.struct("page_id", "url", "digest")))
        )
    )
    sort_key = F.struct(F.isnull("page_id").alias("is_unnamed"), "page_id", "record_id")
    originals = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(sort_key)["record_id"].alias("original"), F.count("*").alias("copies")
        )
        .where("copies > 1")
    )
    refers_to = F.nullif("original", "record_id")
    is_revisit = refers_to.isNotNull()
    captured_at = (captured_at or datetime.now()).astimezone(timezone.utc)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": refers_to,
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    headers = F.create_map(
        *chain.from_iterable((F.lit(name), fields[name]) for name in fields)
    )
    return (
        join_lookup(records, F.col("digest"), materialize_dimension(originals))
        .select(
            "record_id",
            F.map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
            F.format_string(_HTTP_HEAD, "size").cast("binary").alias("http_head"),
            F.when(is_revisit, 0)
            .otherwise(F.col("size"))
            .cast("bigint")
            .alias("payload_bytes"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        )
        .withColumn(
            "chunk_number",
            F.expr(
                f"explode(sequence(0, greatest(payload_bytes - 1, 0) div {chunk_bytes}))"
            ),
        )
        .withColumn(
            "data",
            F.expr(f"substr(payload, chunk_number * {chunk_bytes} + 1, {chunk_bytes})"),
        )
        .select(*_STORED_COLUMNS)
    )


def regroup_record_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition and sort chunks by record, restoring their order after a write, join or shuffle.

    Duplicate records are dropped. Spark's sort spills to disk, so a record may be larger than a
    task's memory.
    """
    keys = ["record_id", "chunk_number"]
    return (
        chunks.dropDuplicates(keys).repartition("record_id").sortWithinPartitions(*keys)
    )


def write_archives(
    chunks: DataFrame,
    folder: OutputPath = None,
    archive_bytes: int = 256 << 20,
    level: int = 3,
) -> DataFrame:
    """Write chunks as ``.warc.gz`` files and return each file's ``path`` and ``n_records``.

    A record's chunks must be contiguous and ordered within one partition, as produced by
    ``pages_to_chunks``, ``read_chunks`` and ``regroup_record_chunks``. The returned manifest is
    written last, to ``manifest`` in the folder. It lists only files from successful task attempts,
    and an existing manifest is never overwritten.
    """
    spark = chunks.sparkSession
    folder = HadoopFileSystem(spark).qualified(resolve_output_folder(spark, folder))

    def write_partition(batches):
        rows = (row for batch in batches for row in _iter_rows(batch))
        for first_row in rows:
            path = f"{folder}/{uuid4().hex}.warc.gz"
            n_records = _write_archive(
                path, chain([first_row], rows), archive_bytes, level
            )
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    manifest = chunks.select(*_STORED_COLUMNS).mapInArrow(
        write_partition, "path string, n_records bigint"
    )
    export(
        spark,
        folder,
        ["manifest"],
        lambda tmp: manifest.write.parquet(f"{tmp}/manifest"),
    )
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the gzipped or uncompressed files in ``path`` into chunks. Raise on a corrupt file."""
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    batch_size = min(max(_BATCH_BYTES // chunk_bytes, 1), 1024)

    def read_partition(batches):
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows = (row for path in paths for row in _read_archive(path, chunk_bytes))
        while batch_rows := list(islice(rows, batch_size)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return spread(archives.select("path"), "path").mapInArrow(read_partition, schema)


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, giving each revisit the payload length and digest of its response.

    ``refers_to`` is that response's ``page_id``. All three are null if the response is missing.
    ``is_intact`` indicates whether the computed payload digest matches the declared one. It is null
    if there is no payload to compare or the record does not declare a hexadecimal SHA-256.
    """
    declared = F.regexp_extract(
        F.lower(_get_header("WARC-Payload-Digest")), _DIGEST_PATTERN, 1
    )
    records = stage(
        chunks.where("is_last").select(
            "record_id",
            _get_header("Page-ID").try_cast("bigint").alias("page_id"),
            _get_header("WARC-Target-URI").alias("url"),
            _get_header("WARC-Type").alias("record_type"),
            _get_header("WARC-Refers-To").alias("target"),
            "payload_bytes",
            F.col("running_digest").alias("payload_digest"),
            declared.alias("stated"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        records.where(~is_revisit)
        .groupBy("record_id")
        .agg(
            F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
                "holder"
            )
        )
    )
    revisits = join_lookup(
        records.where(is_revisit), F.col("target"), originals
    ).withColumns(
        {
            "payload_bytes": F.col("holder.payload_bytes"),
            "payload_digest": F.col("holder.payload_digest"),
            "refers_to": F.col("holder.page_id"),
        }
    )
    resolved = records.where(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )
    is_intact = F.expr("payload_digest = nullif(stated, '')")
    return resolved.withColumn("is_intact", is_intact).drop(
        "target", "holder", "stated"
    )


def _uuid_urn(name: Column) -> Column:
    """Build a name-based version 8 UUID, formatted as a URN."""
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(F.sha2(name, 256), pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _get_header(name: str) -> Column:
    matching = F.map_filter("headers", lambda key, _: F.lower(key) == name.lower())
    return F.get(F.map_values(matching), 0)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _iter_rows(batch: pa.RecordBatch, slice_size: int = 64) -> Iterator[dict]:
    for start in range(0, len(batch), slice_size):
        yield from batch.slice(start, slice_size).to_pylist()


def _write_archive(
    path: str, rows: Iterator[dict], archive_bytes: int, level: int
) -> int:
    """Write one gzip member per record until the file reaches ``archive_bytes`` or input ends."""
    fs, fs_path = _resolve_file_system(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    with fs.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for n_records, first_chunk in enumerate(rows, 1):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            for part in _serialize_record(first_chunk, rows):
                archive.write(compressor.compress(part))
            archive.write(compressor.flush())
            if archive.tell() >= archive_bytes:
                break
    return n_records


def _serialize_record(
    first_chunk: dict, next_chunks: Iterator[dict]
) -> Iterator[bytes]:
    """Yield one record's bytes, starting at ``first_chunk`` and continuing from ``next_chunks``."""
    remaining_bytes = first_chunk["payload_bytes"]
    fields = [
        *first_chunk["headers"],
        ("Content-Length", len(first_chunk["http_head"]) + remaining_bytes),
    ]
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
    )
    yield "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + first_chunk["http_head"]
    for chunk_number, chunk in enumerate(chain([first_chunk], next_chunks)):
        if (chunk["record_id"], chunk["chunk_number"]) != (
            first_chunk["record_id"],
            chunk_number,
        ):
            break
        yield chunk["data"]
        remaining_bytes -= len(chunk["data"])
        if remaining_bytes == 0:
            yield b"\r\n\r\n"
            return
    raise ValueError(
        f"the chunks of {first_chunk['record_id']} are incomplete or out of order"
    )


def _read_archive(path: str, chunk_bytes: int) -> Iterator[dict]:
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_stream(fs_path, compression=None) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while line := stream.readline(_MAX_HEAD_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError("there is text between records")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    warc_head = _read_head(stream, _MAX_HEAD_BYTES).decode(errors="replace")
    lines = warc_head.replace("\r\n ", " ").replace("\r\n\t", " ").split("\n")
    fields = (line.partition(":") for line in lines if line.strip())
    headers = {name: value.strip(" \t\r") for name, _, value in fields}
    header_names = {name.lower(): name for name in headers}
    remaining_bytes = int(headers.pop(header_names["content-length"]))
    if remaining_bytes < 0:
        raise ValueError("a record has a negative length")
    has_http = headers.get(header_names.get("content-type"), "").startswith(
        "application/http"
    )
    http_head = (
        _read_head(stream, min(remaining_bytes, _MAX_HEAD_BYTES)) if has_http else b""
    )
    remaining_bytes -= len(http_head)

    record = {
        "record_id": headers[header_names["warc-record-id"]],
        "headers": headers,
        "http_head": http_head,
        "payload_bytes": remaining_bytes,
    }
    digest = hashlib.sha256()
    for chunk_number in count():
        data = stream.read(min(remaining_bytes, chunk_bytes))
        if remaining_bytes and not data:
            raise EOFError("it ends within a record")
        digest.update(data)
        remaining_bytes -= len(data)
        yield record | {
            "chunk_number": chunk_number,
            "data": data,
            "running_digest": digest.hexdigest(),
            "is_last": remaining_bytes == 0,
        }
        if remaining_bytes == 0:
            return


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)

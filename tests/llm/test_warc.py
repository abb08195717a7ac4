"""Tests for chunked WARC reads and writes. All records, valid and corrupt, are synthetic."""

import gzip
import hashlib
import tracemalloc
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from milepost.llm import warc
from tests.support import create_df, collect_sorted_rows

BODY = "<p>é</p>" * 30
PAGES = [(2, "x://b/", BODY), (1, "x://a/", BODY), (3, "x://c/", None)]

THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nwarc-record-id: <a>\r\nNote: two\r\n lines\r\n"
    b"content-length: 7\r\n\r\na\r\n\r\nbc\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Refers-To: <gone>\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)


@pytest.fixture
def pages(spark):
    return create_df(spark, PAGES, "page_id bigint, url string, html string").coalesce(
        1
    )


def make_archive_df(spark, path, content):
    path.write_bytes(content)
    return create_df(spark, [(str(path),)], "path string")


def test_each_record_is_a_gzip_member_in_warc_format(pages, tmp_path):
    chunks = warc.pages_to_chunks(
        pages, chunk_bytes=7, captured_at=datetime(2024, 5, 6, tzinfo=timezone.utc)
    )
    assert warc.write_archives(chunks, tmp_path / "a folder").first().n_records == 3
    (file,) = tmp_path.glob("a folder/*.warc.gz")
    remaining, records = file.read_bytes(), {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-05-06T00:00:00Z")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        records[fields["Page-ID"]] = fields | {
            "payload": block[:-4].partition(b"\r\n\r\n")[2]
        }
        remaining = decompressor.unused_data
    assert [records[page_id]["payload"] for page_id in "123"] == [
        BODY.encode(),
        b"",
        b"",
    ]
    assert records["2"]["WARC-Refers-To"] == records["1"]["WARC-Record-ID"]


def test_chunks_include_running_payload_digest(pages):
    chunks = warc.read_chunks(
        warc.write_archives(warc.pages_to_chunks(pages)), chunk_bytes=90
    )
    result = chunks.filter("payload_bytes > 0").select(
        "chunk_number", "data", "running_digest", "is_last"
    )
    payload = BODY.encode()
    assert collect_sorted_rows(result) == [
        (
            n,
            payload[90 * n :][:90],
            hashlib.sha256(payload[: 90 * n + 90]).hexdigest(),
            n == 2,
        )
        for n in range(3)
    ]


def test_chunks_round_trip_through_new_archives(pages):
    chunks = warc.read_chunks(
        warc.write_archives(warc.pages_to_chunks(pages)), chunk_bytes=11
    )
    repacked = warc.write_archives(chunks, archive_bytes=1)
    assert repacked.count() == 3
    reloaded = warc.resolve_records(warc.read_chunks(repacked))
    assert collect_sorted_rows(reloaded) == collect_sorted_rows(
        warc.resolve_records(chunks)
    )


def test_shuffled_and_duplicate_chunks_are_written_as_complete_records(pages):
    chunks = warc.pages_to_chunks(pages, chunk_bytes=7)
    shuffled = chunks.union(chunks).repartition(5)
    archives = warc.write_archives(warc.regroup_record_chunks(shuffled))
    records = warc.resolve_records(warc.read_chunks(archives))
    size = len(BODY.encode())
    assert collect_sorted_rows(
        records.select("page_id", "payload_bytes", "is_intact")
    ) == [
        (1, size, True),
        (2, size, True),
        (3, 0, True),
    ]


def test_corrupt_payload_fails_integrity_check_for_original_and_revisit_records(pages):
    is_altered = F.col("chunk_number") == 3
    chunks = warc.pages_to_chunks(pages, chunk_bytes=7).withColumn(
        "data", F.when(is_altered, F.lit(b"altered")).otherwise(F.col("data"))
    )
    records = warc.resolve_records(warc.read_chunks(warc.write_archives(chunks)))
    assert collect_sorted_rows(records.select("page_id", "is_intact")) == [
        (1, False),
        (2, False),
        (3, True),
    ]


@pytest.mark.parametrize(
    ("name", "pack"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reads_third_party_archives(spark, tmp_path, name, pack):
    chunks = warc.read_chunks(
        make_archive_df(spark, tmp_path / name, pack(THIRD_PARTY_WARC))
    )
    assert min(chunks.collect()).headers["Note"] == "two lines"
    records = warc.resolve_records(chunks).select(
        "record_id", "record_type", "payload_bytes", "is_intact"
    )
    assert collect_sorted_rows(records) == [
        ("<a>", "warcinfo", 7, None),
        ("<b>", "revisit", None, None),
    ]


def test_truncated_archive_raises(spark, tmp_path):
    archives = make_archive_df(
        spark, tmp_path / "a.warc", THIRD_PARTY_WARC[: THIRD_PARTY_WARC.index(b"bc")]
    )
    with pytest.raises(PythonException, match="damaged"):
        warc.read_chunks(archives).collect()


def test_failed_write_commits_nothing_and_completed_write_is_not_overwritten(
    pages, tmp_path
):
    chunks = warc.pages_to_chunks(pages, chunk_bytes=7)
    with pytest.raises(Exception, match="incomplete or out of order"):
        warc.write_archives(chunks.filter("chunk_number != 5"), tmp_path)
    assert warc.write_archives(chunks, tmp_path).count() == 1
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, tmp_path)


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    path = str(tmp_path / "huge.warc.gz")
    data = bytes(warc.CHUNK_BYTES)
    n_chunks = 2000
    record = {
        "record_id": "<a>",
        "headers": [("WARC-Record-ID", "<a>")],
        "http_head": b"",
        "payload_bytes": n_chunks * len(data),
        "data": data,
    }
    tracemalloc.start()
    warc._write_archive(
        path, (record | {"chunk_number": n} for n in range(n_chunks)), 1, 1
    )
    bytes_read = sum(
        len(chunk["data"]) for chunk in warc._read_archive(path, warc.CHUNK_BYTES)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == record["payload_bytes"] > 50 * peak_bytes

from __future__ import annotations

import hashlib
import io
import struct
from contextlib import suppress
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    generate_text,
    with_conflicting_columns,
)
from windfare.llm import duckdb_sql, queries, warc

PAGES_SCHEMA = "page_id long, url string, html string"


def test_archived_pages_match_duckdb(spark, medium_tables):
    assert_tables_equal(
        queries.archived_pages(spark, medium_tables),
        run_duckdb_query(duckdb_sql.ARCHIVED_PAGES, medium_tables),
    )


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    rows = [
        (
            n,
            f"http://example.com/{n}",
            f"<html><body>{generate_text(n, 60)}</body></html>",
        )
        for n in range(400)
    ]
    manifest_df = warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(tmp_path),
        dictionary_bytes=4096,
        archive_bytes=15_000,
    )
    archives = manifest_df.collect()
    assert len(archives) > 4 and sum(archive.records for archive in archives) == 400
    for archive in archives:
        data = Path(tmp_path, archive.name).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        assert (magic, len(data)) == (0x184D2A5D, archive.bytes)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        )
        remaining = data[8 + dict_size :]
        for _ in range(archive.records):
            frame = decompressor.decompressobj()
            record = frame.decompress(remaining)
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and record.count(b"WARC-Record-ID") == 1
            )
            assert len(remaining) - len(frame.unused_data) < len(
                zstandard.compress(record)
            )
            remaining = frame.unused_data
        assert remaining == b""

    # Simulate corruption: a file not in the manifest is ignored, and a flipped bit raises an error.
    Path(tmp_path, "stray.warc.zst").write_bytes(data)
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == rows
    )
    with pytest.raises((zstandard.ZstdError, ValueError)):
        list(
            warc.iter_records(
                io.BytesIO(data[:-20] + bytes([data[-20] ^ 1]) + data[-19:])
            )
        )


@pytest.mark.parametrize(
    ("pages", "words", "size"), [(40, 6000, 112_640), (1, 5, 112_640), (3, 50, 100)]
)
def test_every_archive_has_dictionary_regardless_of_page_size_or_count(
    spark, tmp_path, pages, words, size
):
    rows = [
        (
            n,
            f"http://example.com/{n}",
            f"{generate_text(0, 300)} {generate_text(n + 1, words)}",
        )
        for n in range(pages)
    ]
    manifest_df = warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), dictionary_bytes=size
    )
    for archive in manifest_df.collect():
        magic, dict_size, dict_prefix = struct.unpack_from(
            "<II4s", Path(tmp_path, archive.name).read_bytes()
        )
        assert (magic, dict_prefix) == (
            0x184D2A5D,
            b"WARC" if size == 100 else b"\x37\xa4\x30\xec",
        ) and 0 < dict_size <= size
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == rows
    )


def test_archive_truncated_at_any_offset_raises(spark, tmp_path):
    rows = [(n, f"http://example.com/{n}", generate_text(n, 60)) for n in range(5)]
    manifest_df = warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        dictionary_bytes=300,
    )
    (archive,) = manifest_df.collect()
    data = Path(tmp_path, archive.name).read_bytes()
    undetected_truncations = []
    for length in range(308, len(data)):
        with suppress(ValueError):
            undetected_truncations.append(
                (len(list(warc.iter_records(io.BytesIO(data[:length])))), length)
            )
    # A simulated truncation parses cleanly only at a record boundary, and the manifest check catches that case.
    assert [num_records for num_records, _ in undetected_truncations][-4:] == [
        1,
        2,
        3,
        4,
    ] and len(undetected_truncations) <= 5
    Path(tmp_path, archive.name).write_bytes(data[: undetected_truncations[-1][1]])
    with pytest.raises(PythonException, match="manifest says"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_handles_revisit_records_and_edge_case_rows(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n" * 100_000
    rows = [
        (1, None, large_html),
        (1, None, large_html),
        (3, "http://a/\r\nb ü", large_html),
        (3, "http://c", large_html),
        (None, "", large_html),
    ]
    rows += [
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "u", warc_like_html),
        *((n, "u", text) for n, text in enumerate(EDGE_CASE_TEXTS, 10)),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "digest", "original"
    )
    warc.write_archives(pages_df, str(tmp_path / "odd"))
    records = warc.read_archives(spark, str(tmp_path / "odd")).collect()

    def build_expected_record(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, None) if page_id == 1 else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    actual = [
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in records
    ]
    assert sorted(actual, key=repr) == sorted(
        (build_expected_record(page_id, html) for page_id, _, html in rows), key=repr
    )
    assert {"about:blank", "http://a/%0D%0Ab%20%C3%BC"} <= {row.url for row in records}
    assert warc.write_archives(pages_df.limit(0), str(tmp_path / "none")).count() == 0
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0

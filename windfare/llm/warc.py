"""Read and write WARC archives with per-record Zstandard compression and an embedded dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, cycle, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.llm.expressions import uniform, to_utf8_bytes
from windfare.llm.frames import map_partitions, materialize
from windfare.operators.skew import salted_join
from windfare.session import task_count

# The skippable frame that the WARC Zstandard format reserves for the dictionary: its magic number, then its size.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_MIN_TRAINING_SAMPLES = 16
_READ_BYTES = 16 << 10

_MANIFEST_SCHEMA = "name string, records long, bytes long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, archive string"
)


class Capture(NamedTuple):
    """A page to archive. A revisit references its original and has no payload."""

    page_id: int | None
    url: str | None
    digest: str
    size: int
    payload: bytes | None
    original_id: int | None
    original_url: str | None


def write_archives(
    pages: DataFrame,
    directory: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    sample_records: int = 1000,
    sample_bytes: int = 32 << 20,
    dictionary_bytes: int = 112_640,
    archive_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the archive manifest.

    Payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the largest ``page_id`` is written as
    a response and the rest as revisits. Rows tied for the largest id and rows with a null id are always
    responses. Null html becomes an empty payload, pages are never truncated, a null url is written as
    ``about:blank``, and other columns are ignored.

    Every archive starts with the dictionary. It is trained on at most ``sample_records`` records of any
    size, with the ``sample_bytes`` payload budget split evenly; longer pages contribute their head and tail,
    where site boilerplate appears. ``directory`` must be new and accessible through Arrow from every
    executor. Archives get their final names only when complete, and the manifest is committed last, so
    partial output from a lost executor is never read. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    root = _qualify_path(pages.sparkSession, directory)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = to_utf8_bytes("html")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    metadata = materialize(captures.drop("payload"), "captures")
    sample = _sample_captures(captures, metadata.count(), sample_records, sample_bytes)
    dictionary = build_dictionary(
        [serialize_record(capture, date) for capture in sample], dictionary_bytes
    )
    revisits = _find_revisits(metadata, min_revisit_bytes)
    # Shuffle payloads by page, never by digest alone, so a heavily duplicated payload does not cause skew.
    deduplicated = captures.join(revisits, ["page_id", "digest"], "left").select(
        "page_id",
        "url",
        "digest",
        "size",
        F.when(F.isnull("original"), F.col("payload")),
        "original.*",
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor(
            level, _load_dictionary(dictionary), write_checksum=True
        )
        frames = (
            compressor.compress(serialize_record(Capture(*row), date)) for row in rows
        )
        for first_frame in frames:
            yield _write_archive(
                root, dictionary, chain([first_frame], frames), archive_bytes
            )

    map_partitions(deduplicated, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{directory}/manifest"
    )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read the archives listed in the manifest, one row per record. Each archive is streamed by one task.

    A response's size and hex SHA-1 digest are computed from its ``payload`` and must match its header.
    A revisit has no payload and reports the size and digest of the original page, ``refers_to``. Raises
    an error if an archive is corrupt or its size or record count differs from the manifest.
    """
    root = _qualify_path(spark, directory)

    def read_partition(manifest_rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, expected_count, expected_size in manifest_rows:
            (fs, path), count = FileSystem.from_uri(root), 0
            with fs.open_input_file(f"{path}/{name}") as archive:
                if archive.size() != expected_size:
                    raise ValueError(
                        f"archive {name} has {archive.size()} bytes, but its manifest says {expected_size}"
                    )
                for count, (fields, block) in enumerate(iter_records(archive), 1):
                    yield *_record_to_row(fields, block), name
            if count != expected_count:
                raise ValueError(
                    f"archive {name} has {count} records, but its manifest says {expected_count}"
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")
    return map_partitions(
        manifest.repartition(task_count(spark), "name"), read_partition, _RECORD_SCHEMA
    )


def _qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the directory as a URI for Arrow. Bare paths resolve to Spark's default file system, not local disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toString()
    )
    return uri.replace("s3a://", "s3://", 1)


def _find_revisits(metadata: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the (``page_id``, ``digest``) pairs to write as revisits, each with its ``original``."""
    eligible = metadata.filter(
        (F.col("size") >= min_revisit_bytes) & F.isnotnull("page_id")
    )
    latest = F.max(
        F.struct(
            F.col("page_id").alias("original_id"), F.col("url").alias("original_url")
        )
    )
    originals = (
        eligible.groupBy("digest")
        .agg(latest.alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = salted_join(
        eligible.select("page_id", "digest"),
        originals.drop("copies"),
        ["digest"],
        "page_id",
    )
    return duplicates.filter("page_id < original.original_id").distinct()


def _sample_captures(
    captures: DataFrame, count: int, sample_records: int, sample_bytes: int
) -> list[Capture]:
    """Sample captures for training. Duplicates are sampled together, so retry on all rows if the sample is empty."""
    half_budget = max(sample_bytes // sample_records // 2, 1)
    payload = F.col("payload")
    head_and_tail = F.concat(
        F.substring(payload, 1, half_budget),
        F.substring(payload, -half_budget, half_budget),
    )
    sample_key = uniform("page_id", "url")
    truncated = captures.withColumn(
        "payload",
        F.when(F.col("size") > 2 * half_budget, head_and_tail).otherwise(payload),
    )
    for fraction in (sample_records / max(count, 1), 1.0):
        if (
            rows := truncated.filter(sample_key < fraction)
            .repartition("page_id")
            .orderBy(sample_key)
            .limit(sample_records)
            .collect()
        ):
            break
    return [Capture(*row, None, None) for row in rows]


def build_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes`` bytes, falling back to raw record content if training fails."""
    samples = list(islice(cycle(records), max(len(records), _MIN_TRAINING_SAMPLES)))
    try:
        return zstandard.train_dictionary(max_bytes, samples, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:max_bytes]


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _write_archive(
    root: str, dictionary: bytes, frames: Iterator[bytes], archive_bytes: int
) -> tuple[str, int, int]:
    """Write frames until the archive reaches ``archive_bytes``, and return its manifest row."""
    fs, path = FileSystem.from_uri(root)
    fs.create_dir(path)
    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
    with fs.open_output_stream(
        f"{path}/{name}.open", compression=None, buffer_size=1 << 20
    ) as archive:
        size = archive.write(
            _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
        )
        for count, frame in enumerate(frames, 1):
            size += archive.write(frame)
            if size >= archive_bytes:
                break
    fs.move(f"{path}/{name}.open", f"{path}/{name}")
    return name, count, size


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_PUNCTUATION) if url else "about:blank"


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_target_uri(url)} {digest}').urn}>"


def serialize_record(capture: Capture, date: str) -> bytes:
    """Serialize a capture as a WARC 1.1 record. A revisit's block contains only the HTTP header."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture.size}\r\n\r\n"
    block = http_header.encode() + (capture.payload or b"")
    fields = {
        "WARC-Type": "response" if capture.original_id is None else "revisit",
        "WARC-Record-ID": _record_id(capture.page_id, capture.url, capture.digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture.url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(capture.digest)).decode(),
        "Page-ID": capture.page_id,
    }
    if capture.original_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                capture.original_id, capture.original_url, capture.digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(capture.original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": capture.original_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def iter_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block. Raises an error on corrupt data."""
    magic, size = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
    dictionary = archive.read(size) if magic == DICTIONARY_MAGIC else b""
    if not dictionary:
        archive.seek(0)
    for stream in map(
        io.BytesIO,
        _iter_frames(archive, zstandard.ZstdDecompressor(_load_dictionary(dictionary))),
    ):
        version = stream.readline()
        fields = _read_header_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read() != b"\r\n\r\n":
            raise ValueError(f"damaged WARC record {fields.get('warc-record-id')}")
        yield fields, block


def _iter_frames(
    archive: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Decompress frames one at a time, because a stream reader stops silently on a truncated file."""
    pending = archive.read(_READ_BYTES)
    while pending:
        frame_decoder = decompressor.decompressobj()
        chunks = []
        while not frame_decoder.eof:
            if not pending:
                raise ValueError("the WARC archive ends inside a record")
            chunks.append(frame_decoder.decompress(pending))
            pending = frame_decoder.unused_data or archive.read(_READ_BYTES)
        yield b"".join(chunks)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    message = io.BytesIO(block)
    size = int(_read_header_fields(message)["content-length"])
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    payload = message.read() if fields["warc-type"] == "response" else None
    if payload is not None and (len(payload), hashlib.sha1(payload).hexdigest()) != (
        size,
        digest,
    ):
        raise ValueError(
            f"the payload of WARC record {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return (
        page_id,
        fields["warc-target-uri"],
        fields["warc-type"],
        refers_to,
        size,
        digest,
        payload,
    )

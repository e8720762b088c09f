"""Web archives: a deduplicating writer and a splittable reader.

Files are WARC 1.1 with one gzip member per record. Tasks open the files through `pyarrow.fs`, so
they may be local or on HDFS, S3 or GCS.
"""

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.stages import StageStore, broadcast_if_small
from footfall.llm.tasks import CHUNK_BYTES, iter_chunks, map_batches
from footfall.operators.lookup import lookup
from footfall.sources.files import HadoopFileSystem

SPLIT_BYTES = 32 << 20

RECORD_COLUMNS = {
    "file": "string",
    "offset": "long",
    "stored_bytes": "long",
    "record_type": "string",
    "record_id": "string",
    "refers_to_id": "string",
    "page_id": "long",
    "url": "string",
    "date": "string",
    "http_headers": "string",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
}

_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))


def write_archives(
    pages: DataFrame, output_dir: str, date: datetime | None = None
) -> int:
    """Write one record per `page_id`, `url`, `html` row to a new directory and return the count.

    Payloads are deduplicated: the page with the largest ID is written as a response, and the others
    as revisit records that reference it and have no payload. Null HTML becomes an empty payload,
    and the header for a null ID or URL is omitted. Duplicates that tie for the largest ID, or that
    all lack one, are all responses. Spaces, control and non-ASCII characters in URLs are
    percent-encoded.

    Each task writes a temporary file and renames it on completion. A retried task overwrites the
    earlier output.
    """
    spark = pages.sparkSession
    uri = HadoopFileSystem(spark, output_dir).create_folder(output_dir)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    # Deduplicate on SHA-256. SHA-1 has known collisions, so it is only used in record headers.
    digest = F.unhex(F.sha2(payload, 256))
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), digest.alias("digest")
    )

    def write_partition(batches):
        rows = (
            row
            for chunk in iter_chunks(batches, "payload")
            for row in chunk.to_pylist()
        )
        if first_row := next(rows, None):
            fs, path = _resolve_file_system(uri)
            temp_path = f"{path}/_{uuid4().hex}"
            num_written = 0
            with fs.open_output_stream(
                temp_path, None, buffer_size=CHUNK_BYTES
            ) as stream:
                for num_written, row in enumerate(chain([first_row], rows), 1):
                    stream.write(
                        gzip.compress(
                            _record(timestamp, **row), compresslevel=4, mtime=0
                        )
                    )
            fs.move(
                temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            )
            yield [[num_written]]

    with StageStore(spark) as stages:
        original_id = F.max("page_id").alias("original")
        duplicates = pages.groupBy("digest").agg(original_id, F.count("*").alias("n"))
        duplicates = stages.keep(duplicates.where("n > 1").drop("n"), "shared-payloads")
        records = lookup(pages, broadcast_if_small(duplicates), ["digest"])
        return (
            map_batches(records, write_partition, "n long").agg(F.sum("n")).first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    *,
    payloads: bool = True,
) -> DataFrame:
    """Read the `*.warc.gz` files at `path` into a DataFrame with the `RECORD_COLUMNS` schema.

    Files are divided into splits of `split_bytes` without an index. Each task scans its split for
    the gzip magic bytes and accepts a candidate only if it decompresses to a WARC header. It reads
    every record that starts in the split, even one that extends past the end. Records that are
    truncated or fail their checksum get the type `damaged`, and reading continues after them.

    `payload_digest` is the base32 SHA-1 of the bytes read. An empty directory or file returns no
    rows. See `drop_nested_records` for handling nested archives.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.where("length > 0").select(
        "path", F.explode(split_offsets).alias("start")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, CHUNK_BYTES),
    )

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            for record in _read_records(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                rows.append(record if payloads else record | {"payload": None})
                buffered_bytes += record.get("payload_bytes", 0) + 1024
                if buffered_bytes > 8 * CHUNK_BYTES:
                    yield [[row.get(name) for row in rows] for name in RECORD_COLUMNS]
                    rows, buffered_bytes = [], 0
        yield [[row.get(name) for row in rows] for name in RECORD_COLUMNS]

    schema = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_COLUMNS.items())
    return map_batches(splits.repartition(num_partitions), read_partition, schema)


def drop_nested_records(
    records: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Drop records that are nested inside another record. `records` should be materialised.

    Gzip may store a payload that is itself an archive verbatim. A task whose split starts inside
    that payload mistakes the inner records for top-level ones, because only the task that read the
    outer record knows its extent.
    """
    start = F.col("offset")
    end = F.col("offset") + F.col("stored_bytes")
    first_split = F.floor(start / split_bytes)
    last_split = F.floor((end - 1) / split_bytes)
    spanned_split = F.explode(F.sequence(first_split + 1, last_split)).alias("range")
    overlaps = records.where(last_split > first_split).select(
        "file", spanned_split, end.alias("covered")
    )
    overlaps = overlaps.groupBy("file", "range").agg(F.max("covered").alias("covered"))
    joined = lookup(
        records.withColumn("range", first_split), overlaps, ["file", "range"]
    )
    return joined.where(start >= F.coalesce("covered", F.lit(0))).select(
        *records.columns
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each revisit with its response's payload size, digest and page ID (`refers_to`).

    `records` should be materialised.
    """
    responses = records.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("full_bytes"),
        F.col("payload_digest").alias("full_digest"),
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = lookup(records.where(is_revisit), responses.distinct(), ["refers_to_id"])
    payload_cols = {
        "payload_bytes": F.col("full_bytes"),
        "payload_digest": F.col("full_digest"),
    }
    revisits = revisits.withColumns(payload_cols).drop("full_bytes", "full_digest")
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
) -> bytes:
    is_revisit = original not in (None, page_id)
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, _PRINTABLE),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{_base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = _make_record_id(date, original, digest)
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _make_record_id(date: str, page_id: int | None, digest: bytes) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{date}/{page_id}/{digest.hex()}').urn}>"


def _base32_sha1(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, "/:@").replace("s3a://", "s3://", 1))


def _read_records(uri: str, start: int, stop: int) -> Iterator[dict]:
    fs, path = _resolve_file_system(uri)
    with fs.open_input_file(path) as file:
        while (start := _find_next_gzip_header(file, start, stop)) < stop:
            content, stored_bytes = _inflate(file, start)
            if content.startswith(b"WARC/"):
                location = {"file": uri, "offset": start, "stored_bytes": stored_bytes}
                for record in _parse_records(content) if stored_bytes else [None]:
                    yield location | (record or {"record_type": "damaged"})
            start += stored_bytes or 1


def _find_next_gzip_header(file: pa.NativeFile, start: int, stop: int) -> int:
    for offset in range(start, min(stop, file.size()), _READ_BYTES):
        match_index = file.read_at(_READ_BYTES + len(_GZIP_MAGIC) - 1, offset).find(
            _GZIP_MAGIC
        )
        if match_index >= 0:
            return offset + match_index
    return stop


def _inflate(file: pa.NativeFile, start: int) -> tuple[bytes, int | None]:
    """Decompress the gzip member at `start` and return its content and compressed size.

    If the member is corrupt, truncated or not a WARC record, return its leading bytes and None.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    offset = start
    prefix = b""
    try:
        data = file.read_at(_READ_BYTES, offset)
        offset += len(data)
        prefix = decompressor.decompress(data, len(b"WARC/"))
        if prefix != b"WARC/":
            return prefix, None
        chunks = [prefix, decompressor.decompress(decompressor.unconsumed_tail)]
        while not decompressor.eof and (data := file.read_at(_READ_BYTES, offset)):
            offset += len(data)
            chunks.append(decompressor.decompress(data))
    except zlib.error:
        return prefix, None
    if not decompressor.eof:
        return prefix, None
    return b"".join(chunks), offset - len(decompressor.unused_data) - start


def _parse_records(content: bytes) -> Iterator[dict | None]:
    """Yield the records in a gzip member (usually one), then None if the remainder is malformed."""
    offset = 0
    while offset < len(content):
        block_start = content.find(_BLANK_LINE, offset) + len(_BLANK_LINE)
        version, *lines = (
            content[offset:block_start].decode(errors="replace").split("\r\n")
        )
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = _parse_int64(headers.get("content-length"))
        if (
            not version.startswith("WARC/")
            or "warc-type" not in headers
            or length is None
            or not 0 <= length <= len(content) - block_start
        ):
            yield None
            return
        http_headers = None
        payload = content[block_start : block_start + length]
        if headers.get("content-type", "").startswith("application/http"):
            header_bytes, _, payload = payload.partition(_BLANK_LINE)
            http_headers = header_bytes.decode("latin-1")
        yield {
            "record_type": headers["warc-type"],
            "record_id": headers.get("warc-record-id"),
            "refers_to_id": headers.get("warc-refers-to"),
            "page_id": _parse_int64(headers.get("warc-page-id")),
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "http_headers": http_headers,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": _base32_sha1(payload),
        }
        offset = block_start + length + len(_BLANK_LINE)


def _parse_int64(value: str | None) -> int | None:
    try:
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    except (TypeError, ValueError):
        return None

"""The corrupt and nested archives in this module are synthetic test data."""

import gzip
from base64 import b32encode
from hashlib import sha1
from random import Random

import pytest

from footfall.llm import jobs
from footfall.llm.warc import read_archives, drop_nested_records, write_archives
from tests.llm.support import (
    write_corpus,
    in_order,
    edge_case_documents,
    pages,
    random_text,
    sample_rows,
)
from tests.support import values


def gzip_member(payload: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def test_pages_round_trip_with_duplicates_as_revisits_of_max_id(
    spark, sample_data, tmp_path
):
    rows = sample_rows(sample_data, "pages", ("page_id", "url", "html"))
    rows += [(page_id, None, html) for page_id, html in edge_case_documents()]
    rows += [
        (-1, "http://a/\r\nWARC-Type: x", rows[0][2]),
        (None, "", rows[0][2]),
        (-2, "é", "\r\n\r\n"),
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (n for n, _, h in rows if (h or "") == (html or "") and n is not None),
            default=None,
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    result_df = jobs.archived_pages(spark, write_corpus(tmp_path, pages=rows))
    assert in_order(result_df.collect()) == in_order(expected)


@pytest.mark.parametrize("split_bytes", [1, 97, 5000, 1 << 20])
def test_each_record_is_read_once_for_any_split_size(spark, tmp_path, split_bytes):
    rows = [
        (n, f"https://example.com/{n}", random_text(n, n**2 + 1)) for n in range(30)
    ]
    output_dir = tmp_path / "new folder"
    assert write_archives(pages(spark, rows), str(output_dir)) == len(rows)
    assert (
        sum(
            gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n")
            for f in output_dir.iterdir()
        )
        == 30
    )
    actual = read_archives(spark, str(output_dir), split_bytes).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in actual) == rows
    )


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))


def test_excludes_magic_bytes_and_records_nested_in_payloads(spark, scratch, tmp_path):
    payloads = [
        b"\x1f\x8b\x08" * 99,
        gzip.compress(b"no archive") * 9,
        gzip_member(b"inner") * 9,
        b"last",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip_member(payload, level=0) for payload in payloads)
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = scratch.keep(read_archives(spark, str(tmp_path), 100), "records")
    assert set(values(records_df, "payload")) == {*payloads, b"inner"}
    assert values(drop_nested_records(records_df, 100), "payload") == sorted(payloads)


def test_corrupt_records_are_reported_and_skipped(spark, tmp_path):
    corrupt_member = bytearray(gzip_member(Random(1).randbytes(500)))
    corrupt_member[300] ^= 1
    content = (
        gzip_member(b"first")
        + b"noise"
        + corrupt_member
        + gzip_member(b"second")
        + gzip_member(b"cut off" * 9)[:-9]
    )
    (tmp_path / "a.warc.gz").write_bytes(content)
    actual = read_archives(spark, str(tmp_path), 64).orderBy("offset").collect()
    assert [row.payload or row.record_type for row in actual] == [
        b"first",
        "damaged",
        b"second",
        "damaged",
    ]

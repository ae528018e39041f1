"""Tests for WARC round trips, including synthetic payloads that resemble WARC records."""

import gzip
import hashlib
from collections import Counter

import pytest

from airloom.llm.warc import read_warc, write_warc
from tests.llm.corpus import make_random_text, table, with_conflicting_columns


def record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        block
    )
    return header + block + b"\r\n\r\n"


QUOTED_ARCHIVE = (record(b"quoted") * 300).decode()
# This embedded record ends at the same offset as its enclosing record, so its chain of record
# offsets merges with the real one.
JOINING_RECORD = record(b"joins").decode().removesuffix("\r\n\r\n")

# (page ID, URL, HTML, page ID that the expected revisit record refers to)
PAGES = [
    (5, "http://a.example/", "é" * 50, None),
    (9, "http://b.example/a b\r\nWARC-Type: forged", "é" * 50, 5),
    (None, None, "é" * 50, 5),
    (1, "", "x" * 99, None),
    (2, None, "x" * 99, None),
    (3, "http://c.example/", None, None),
    (4, "http://c.example/", "", None),
    (6, "http://d.example/", QUOTED_ARCHIVE, None),
    (6, "http://d.example/", QUOTED_ARCHIVE, None),
    (7, "http://e.example/WARC/1.1", QUOTED_ARCHIVE, 6),
    (8, "http://f.example/", QUOTED_ARCHIVE + JOINING_RECORD, None),
    (-(2**63), "http://g.example/", make_random_text(0, 30_000), None),
    *(
        (i, "http://h.example/", make_random_text(i, 100), None)
        for i in range(100, 160)
    ),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize(
    "compressed, split_bytes", [(False, 997), (True, 997), (False, 10**7)]
)
def test_round_trip_returns_each_page_exactly_once(
    spark, tmp_path, compressed, split_bytes
):
    archive_dir = str(tmp_path / "an archive")
    assert write_warc(
        make_pages_df(spark, PAGES), archive_dir, compressed=compressed
    ) == len(PAGES)

    def make_expected_row(page_id, _, html, refers_to):
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        return page_id, record_type, refers_to, digest, len(payload), stored_payload

    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "stated_digest",
        "payload_bytes",
        "payload",
    ]
    actual = read_warc(spark, archive_dir, split_bytes).select(columns).collect()
    assert Counter(map(tuple, actual)) == Counter(
        make_expected_row(*page) for page in PAGES
    )


def test_ignores_gzip_members_nested_in_stored_member(spark, tmp_path):
    blocks = [b"first", gzip.compress(record(b"inner")) * 40, b"last"]
    path = tmp_path / "other.warc.gz"
    path.write_bytes(b"".join(gzip.compress(record(block), 0) for block in blocks))
    actual = read_warc(spark, str(path), 101).orderBy("offset").collect()
    assert [row.payload for row in actual] == blocks


@pytest.mark.parametrize("split_bytes", [70, 10_000])
def test_read_fails_on_truncated_record(spark, tmp_path, split_bytes):
    (tmp_path / "torn.warc").write_bytes(
        record(b"a") * 2 + record(b"b" * 90)[:80] + record(b"c")
    )
    with pytest.raises(Exception, match="no whole WARC record at offset 114"):
        read_warc(spark, str(tmp_path), split_bytes).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()

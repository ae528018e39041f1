"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

import re
import zlib
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

# The profile that the standard prescribes for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 8192
_MAX_HEADER_BYTES = 1024 * 1024
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def format_record(page: dict, date: str, compressed: bool) -> bytes:
    """Serialize a page as a response record, or as a revisit if it references an ``original``."""
    original = page["original"]
    digest = page["digest"]
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = (
        f"{http_headers}Content-Length: {page['payload_bytes']}\r\n\r\n".encode()
        + page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{header}\r\n".encode() + block + _HEADER_TERMINATOR
    return zlib.compress(record, wbits=_GZIP_WBITS) if compressed else record


def find_next_record_offset(
    stream: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the next record's offset, or None if no complete record starts at ``offset``."""
    stream.seek(offset)
    if compressed:
        prefix = _inflate(stream, keep=len(PLAIN_MAGIC))
        return stream.tell() if prefix.startswith(PLAIN_MAGIC) else None
    header = b""
    while not header.endswith(_HEADER_TERMINATOR):
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\r\n") or header and line.startswith(PLAIN_MAGIC):
            return None
        header += line
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    if (
        not length_match
        or (end := offset + len(header) + int(length_match[1])) > file_size
    ):
        return None
    stream.seek(end)
    return (
        stream.tell()
        if stream.read(len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
        else None
    )


def read_record(stream: BinaryIO, offset: int, end: int, compressed: bool) -> dict:
    """Read the fields and payload of the record between two verified boundaries."""
    stream.seek(offset)
    record = stream.read(end - offset)
    if compressed:
        record = zlib.decompress(record, _GZIP_WBITS)
    fields, payload = _split_header(record.removesuffix(_HEADER_TERMINATOR))
    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_header(payload)
    is_revisit = fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "stated_digest": fields.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_int(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _inflate(stream: BinaryIO, keep: int) -> bytes:
    """Consume one gzip member and return its first ``keep`` bytes (empty if corrupt or truncated)."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            return b""
        try:
            prefix = (prefix + decompressor.decompress(chunk)[:keep])[:keep]
        except zlib.error:
            return b""
    stream.seek(stream.tell() - len(decompressor.unused_data))
    return prefix


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=punctuation)


def _record_id(page: dict, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page['page_id']} {digest} {_target_uri(page)}')}>"

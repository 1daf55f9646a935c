"""Serialize and parse WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:blank"
_INVALID_URI_CHARS = re.compile(r"[^\x21-\x7e]+")
_HOST_AND_PATH = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH_HEADER = re.compile(rb"(?im)^content-length:\s*(\d{1,18})\s*$")
_BASE32_SHA1 = re.compile(r"[A-Z2-7]{32}")


class Page(NamedTuple):
    """A page to archive. If ``refers_to`` is set, it is a revisit of that page with no payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    payload_bytes: int
    payload_digest: str
    refers_to: int | None

    @property
    def uri(self) -> str:
        """The URL, with characters that would break a header or index line percent-encoded."""
        return _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), self.url or _UNKNOWN_URI
        )


class Record(NamedTuple):
    """A parsed WARC record. The length and digest are the values declared in its headers."""

    record_type: str | None
    record_id: str | None
    url: str | None
    date: str | None
    page_id: int | None
    refers_to: int | None
    declared_bytes: int | None
    declared_digest: str | None
    payload: bytes


def format_record(page: Page, date: str) -> bytes:
    """Serialize a page as a response or revisit record, with page ids in two extension fields."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page.payload_bytes}\r\n\r\n"
    ).encode() + page.payload
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page.page_id, page.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{page.payload_digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page.refers_to is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page.refers_to, page.payload_digest),
            "Refers-To-Page-ID": page.refers_to,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def format_index_line(
    page: Page, date: str, member: str, offset: int, length: int
) -> str:
    """Build a CDXJ line: a sort key (reversed host, path, timestamp) and the record's location."""
    uri = page.uri
    key = uri.lower()
    if match := _HOST_AND_PATH.match(key):
        key = f"{','.join(reversed(match[1].split('.')))})/{match[2]}"
    location = {"filename": member, "offset": offset, "length": length}
    metadata = json.dumps(
        {"url": uri, "digest": f"sha1:{page.payload_digest}", **location}
    )
    return f"{key} {''.join(filter(str.isdigit, date))} {metadata}\n"


def parse_index(stream: BinaryIO) -> Iterator[dict]:
    """Yield the parsed JSON block of each entry in a plain or gzipped CDXJ index."""
    for line in _decompress_if_gzipped(stream):
        if line.strip() and not line.startswith(b"!meta "):
            yield json.loads(line.split(b" ", 2)[-1])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a plain or gzipped stream; raise ``ValueError`` on a malformed one."""
    stream = _decompress_if_gzipped(stream)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("Not the start of a WARC record")
        fields = _read_header_fields(stream)
        length = int(fields.get("content-length", ""))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("A WARC record is cut off")
        declared_bytes, payload = length, block
        if fields.get("content-type", "").startswith("application/http"):
            http_header, payload, *_ = *_HEADER_TERMINATOR.split(block, maxsplit=1), b""
            length_match = _CONTENT_LENGTH_HEADER.search(http_header)
            declared_bytes = int(length_match[1]) if length_match else None
        yield Record(
            fields.get("warc-type"),
            fields.get("warc-record-id"),
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            int(fields["page-id"]) if "page-id" in fields else None,
            int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None,
            declared_bytes,
            _normalize_digest(fields.get("warc-payload-digest")),
            payload,
        )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _decompress_if_gzipped(stream: BinaryIO) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2)[:2] == _GZIP_MAGIC
        else stream
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _normalize_digest(digest: str | None) -> str | None:
    """Convert a hex digest, or the base32 SHA-1 that many crawlers write, to lowercase hex."""
    if digest is None:
        return None
    algorithm, _, value = digest.rpartition(":")
    is_base32 = algorithm.lower() == "sha1" and _BASE32_SHA1.fullmatch(value)
    return base64.b32decode(value).hex() if is_base32 else value.lower()

"""Serialize and parse WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

BLANK_LINE = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
# A longer header means the file is not a valid archive; reading further could exhaust the task's memory.
_MAX_HEADER_BYTES = 64 << 20


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Build a response record or, if ``original_id`` is set, a payload-free revisit record referring to that page."""
    digest = base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    is_revisit = original_id is not None
    block = http_header.encode() + BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {line[:20]!r}")
    header = bytearray(line)
    while header and line != b"\r\n":
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise ValueError("a record's header does not end")
        header += line
    return bytes(header)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name, unfolding continuation lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip() for name, colon, value in fields if colon}


def parse_record(record: bytes) -> dict:
    """Parse a complete record into its main header fields and payload (the content block without any HTTP header)."""
    header, _, rest = record.partition(BLANK_LINE)
    fields = parse_header_fields(header)
    block = rest[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": block.partition(BLANK_LINE)[2] if is_http else block,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"

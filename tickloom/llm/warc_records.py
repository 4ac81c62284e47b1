"""Serialize and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL, _GZIP_FRAMING = 4, 31


class Capture(NamedTuple):
    """The identifying fields of a page record. ``key`` must be unique across records."""

    key: str
    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL, percent-encoded for safe use in a header, or ``about:blank`` if missing."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


class Record(NamedTuple):
    """A parsed page record. Revisit records have no payload."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    refers_to_record: str | None
    payload: bytes | None


def build_warcinfo_record(file_key: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    block = b"software: tickloom\r\nformat: WARC File Format 1.1\r\n"
    return _build_record(
        "warcinfo", file_key, date, {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    capture: Capture, date: str, payload: bytes, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record if ``original`` stores the same payload."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    if original is None:
        return _build_record(
            "response", capture.key, date, fields, http_headers + payload
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original.key),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _build_record("revisit", capture.key, date, fields, http_headers)


def parse_page_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield responses and revisits from a decompressed stream, raising on a corrupt record."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"a record starts with {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        record_type = fields["WARC-Type"]
        if record_type != "warcinfo":
            yield Record(
                int(fields["Page-ID"]) if "Page-ID" in fields else None,
                fields["WARC-Target-URI"],
                record_type,
                fields["WARC-Record-ID"],
                fields.get("WARC-Refers-To"),
                block.partition(_BLANK_LINE)[2] if record_type == "response" else None,
            )


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _record_id(key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, key).urn}>"


def _build_record(
    record_type: str, key: str, date: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in header.items() if value is not None
    )
    record = b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_FRAMING)

"""Serialization and parsing of WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptArchiveError(ValueError):
    """Raised when a file does not match its manifest or a record does not match its headers."""


class Capture(NamedTuple):
    """Unique key of a record. ``copy`` distinguishes otherwise identical rows."""

    url: str | None
    page_id: int | None
    sha1: bytes
    copy: int = 0

    @property
    def record_id(self) -> str:
        name = f"{self.target} {self.page_id} {self.sha1.hex()} {self.copy}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header."""
        return (
            "about:invalid" if self.url is None else quote(self.url, string.punctuation)
        )


class Record(NamedTuple):
    """A parsed record. Revisit records omit the payload but include its size and digest."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def format_record(
    capture: Capture, payload: bytes, date: str, original: Capture
) -> bytes:
    """Serialize ``capture`` as a response if it equals ``original``, otherwise as a revisit."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if capture == original else "revisit",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "Page-ID": capture.page_id,
    }
    if capture == original:
        block += payload
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "WARC-Payload-Digest": _format_sha1(capture.sha1),
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Lazily parse records written by ``format_record`` and verify their digests."""
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(f"expected a record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, headers[name] = line.partition(": ")
        block = stream.read(int(headers["Content-Length"]))
        record_id = headers["WARC-Record-ID"]
        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _compute_digest(block) != headers["WARC-Block-Digest"]
            or (
                is_response
                and _compute_digest(payload) != headers["WARC-Payload-Digest"]
            )
        ):
            raise CorruptArchiveError(
                f"record {record_id} does not match its length or digests"
            )
        yield Record(
            page_id=_number(headers.get("Page-ID")),
            url=headers["WARC-Target-URI"],
            record_type=headers["WARC-Type"],
            record_id=record_id,
            refers_to=_number(headers.get("Refers-To-Page-ID")),
            payload_bytes=int(http_headers.rpartition(b"Content-Length:")[2]),
            payload_digest=headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            payload=payload if is_response else None,
        )


def _format_sha1(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _compute_digest(content: bytes) -> str:
    return _format_sha1(hashlib.sha1(content).digest())


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)

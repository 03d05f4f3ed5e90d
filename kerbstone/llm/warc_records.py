"""Serialise and parse WARC 1.1 records. Each record is a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID_PREFIX = "urn:kerbstone:page:"
_NULL_ID = "unknown"
_BLANK_LINE = b"\r\n\r\n"
# Characters left unescaped in URIs. The percent sign is included to avoid double encoding.
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_GZIP_LEVEL = 4


class DamagedRecordError(ValueError):
    """Raised when the bytes at an indexed offset do not match the record that was written there."""


class WarcRecord(NamedTuple):
    """A captured page. Revisit records omit the payload but keep its size and SHA-1 digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
) -> WarcRecord:
    """Build a response record, or a revisit record if `refers_to` gives the original page id."""
    record_type, stored_payload = (
        (RESPONSE, payload) if refers_to is None else (REVISIT, None)
    )
    return WarcRecord(
        page_id,
        url,
        record_type,
        refers_to,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        stored_payload,
    )


def serialise_record(record: WarcRecord, date: str) -> bytes:
    """Serialise a record as a gzip member, percent-encoding URL characters that are invalid in a header."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{_format_record_id(record.page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            record.url or _format_record_id(record.page_id), safe=_URI_SAFE_CHARACTERS
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(record.payload_digest)).decode()}",
    }
    if record.record_type == REVISIT:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_format_record_id(record.refers_to)}>",
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_header(_VERSION, warc_headers) + block + _BLANK_LINE,
        _GZIP_LEVEL,
        mtime=0,
    )


def parse_record(member: bytes) -> WarcRecord:
    """Parse a record written by `serialise_record`, validating the payload size and digest of responses."""
    try:
        warc_headers, body = _split_header(gzip.decompress(member))
        http_headers, payload = _split_header(
            body[: int(warc_headers["Content-Length"])]
        )
        record = WarcRecord(
            page_id=_parse_page_id(warc_headers["WARC-Record-ID"]),
            url=warc_headers["WARC-Target-URI"],
            record_type=warc_headers["WARC-Type"],
            refers_to=_parse_page_id(warc_headers.get("WARC-Refers-To", _NULL_ID)),
            payload_bytes=int(http_headers["Content-Length"]),
            payload_digest=base64.b32decode(
                warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
            ).hex(),
            payload=payload if warc_headers["WARC-Type"] == RESPONSE else None,
        )
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
        raise DamagedRecordError(f"not a WARC record: {exc}") from exc
    if record.record_type == RESPONSE and record != build_record(
        record.page_id, record.url, payload, None
    ):
        raise DamagedRecordError(
            f"the payload of page {record.page_id} does not match its digest"
        )
    return record


def _format_record_id(page_id: int | None) -> str:
    return f"{_ID_PREFIX}{_NULL_ID if page_id is None else page_id}"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.strip("<>").removeprefix(_ID_PREFIX)
    return None if raw_id == _NULL_ID else int(raw_id)


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *[f"{name}: {value}" for name, value in fields.items()]]
        ).encode()
        + _BLANK_LINE
    )


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body

"""Build and parse WARC 1.1 (ISO 28500) response and identical-payload revisit records."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from tallyhouse.llm.workers import Record

# WARC extension fields that store the page IDs from the source table.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
# Profile URI defined by the WARC standard for identical-payload revisits.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def build_file_header(date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        fields, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Record, original: Record | None, date: str) -> bytes:
    """Build a response record for a page, or a revisit record if `original` is given.

    `page` must contain `id`, `url`, `payload` and `digest`.
    """
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not original:
        return _serialise_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, page["digest"], date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["id"],
    }
    return _serialise_record(fields | revisit_fields, http_header)


def parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and payload, excluding the HTTP headers."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("the range is not exactly one WARC record")
    return fields, body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2]


def _serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join([_VERSION, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _target_uri(page: Record) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _record_id(page: Record, digest: str, date: str) -> str:
    """Return a deterministic ID, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, ' '.join([_target_uri(page), date, str(page['id']), digest])).urn}>"

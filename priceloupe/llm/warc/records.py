"""Format and parse WARC records (ISO 28500): headers, a blank line, a content block, two CRLFs."""

import base64
import hashlib
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_FOLD = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


@dataclass
class Record:
    """A parsed record. ``error`` holds the first validation error; fields parsed earlier are kept.

    The payload is the body for HTTP messages and the whole block otherwise. A revisit record has
    no payload of its own; its length and digest describe the payload it refers to.
    """

    record_type: str | None = None
    record_id: str | None = None
    target_uri: str | None = None
    refers_to: str | None = None
    headers: dict[str, str] | None = None
    http_status: int | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


class _InvalidRecordError(Exception):
    pass


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record with the given fields, adding the block's ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def parse_record(
    content: bytes, remaining_chunks: Iterable[bytes] | None = None
) -> Record:
    """Parse exactly one record, validating its fields, lengths and SHA-1 digests.

    If ``remaining_chunks`` is given, ``content`` is only the start of the record and must contain
    its headers. The payload is then validated and measured chunk by chunk, and is not retained.
    """
    record = Record()
    is_complete = remaining_chunks is None
    try:
        _require(is_complete or _BLANK_LINE in content, "frame too large")
        block_start, block_end = _parse_warc_header(content, record)
        payload_start, http_header = block_start, b""
        if (
            record.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            header_end = content.find(_BLANK_LINE, block_start, block_end)
            _require(
                is_complete or header_end >= 0 or block_end <= len(content),
                "frame too large",
            )
            payload_start = (
                block_end if header_end < 0 else header_end + len(_BLANK_LINE)
            )
            http_header = content[block_start:payload_start]
        digest = _validate_block(
            chain([content], remaining_chunks or ()),
            block_start,
            payload_start,
            block_end,
            record,
        )
        if is_complete and record.record_type != "revisit":
            record.payload = content[payload_start:block_end]
        _set_payload_metadata(http_header, block_end - payload_start, digest, record)
    except _InvalidRecordError as exc:
        record.error = str(exc)
    return record


def _require(condition: object, message: str) -> None:
    if not condition:
        raise _InvalidRecordError(message)


def _parse_headers(header: bytes) -> tuple[str, dict[str, str], bool]:
    """Return the first line, the fields by lowercase name, and whether all field lines are valid."""
    first_line, *lines = _FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")
    matches = [_FIELD.fullmatch(line) for line in lines]
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches if match}
    return first_line, fields, all(matches)


def _parse_warc_header(content: bytes, record: Record) -> tuple[int, int]:
    """Populate the record's header fields; return the block's start and expected end offsets."""
    header_end = content.find(_BLANK_LINE)
    version, fields, well_formed = _parse_headers(
        content if header_end < 0 else content[:header_end]
    )
    _require(version in VERSIONS, "unknown version")
    record.headers = fields
    record.record_type, record.record_id = fields.get("warc-type"), fields.get(
        "warc-record-id"
    )
    record.target_uri = fields.get("warc-target-uri")
    record.refers_to = fields.get("warc-refers-to")

    _require(header_end >= 0 and well_formed, "malformed header")
    for name in REQUIRED_FIELDS:
        _require(fields.get(name), f"missing {name}")
    _require(_DATE.fullmatch(fields["warc-date"]), "malformed warc-date")
    _require(_LENGTH.fullmatch(fields["content-length"]), "malformed content-length")
    block_start = header_end + len(_BLANK_LINE)
    return block_start, block_start + int(fields["content-length"])


def _validate_block(
    chunks: Iterable[bytes],
    block_start: int,
    payload_start: int,
    block_end: int,
    record: Record,
) -> str:
    """Validate the block's length and digest in one pass; return the payload's SHA-1 hex digest."""
    block_hash, payload_hash, trailer, bytes_read = (
        hashlib.sha1(),
        hashlib.sha1(),
        b"",
        0,
    )
    for chunk in map(memoryview, chunks):
        local_start, local_payload_start, local_end = (
            max(offset - bytes_read, 0)
            for offset in (block_start, payload_start, block_end)
        )
        if "warc-block-digest" in record.headers:
            block_hash.update(chunk[local_start:local_end])
        payload_hash.update(chunk[local_payload_start:local_end])
        bytes_read += len(chunk)
        _require(bytes_read <= block_end + len(_BLANK_LINE), "wrong content-length")
        trailer += chunk[local_end:]
    _require(trailer == _BLANK_LINE, "wrong content-length")
    if declared_digest := _parse_sha1_field(record.headers, "warc-block-digest"):
        _require(declared_digest == block_hash.hexdigest(), "wrong warc-block-digest")
    return payload_hash.hexdigest()


def _set_payload_metadata(
    http_header: bytes, size: int, digest: str, record: Record
) -> None:
    first_line, http_fields, _ = _parse_headers(http_header)
    if status_match := re.match(r"HTTP/\S+ ([0-9]{3})", first_line):
        record.http_status = int(status_match[1])

    declared_digest = _parse_sha1_field(record.headers, "warc-payload-digest")
    if record.record_type == "revisit":
        length_match = _LENGTH.fullmatch(http_fields.get("content-length", ""))
        record.payload_bytes, record.payload_digest = (
            length_match and int(length_match[0]),
            declared_digest,
        )
    else:
        record.payload_bytes, record.payload_digest = size, digest
        _require(
            declared_digest in (None, record.payload_digest),
            "wrong warc-payload-digest",
        )


def _parse_sha1_field(fields: Mapping[str, str], name: str) -> str | None:
    """Return a field's digest as lowercase hex, or None if it is missing or not SHA-1."""
    algorithm, _, value = fields.get(name, "").lower().partition(":")
    if algorithm not in ("sha1", "sha-1"):
        return None
    _require(re.fullmatch("[a-z2-7]{32}|[0-9a-f]{40}", value), f"malformed {name}")
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()

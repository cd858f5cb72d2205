"""Tests for WARC round trips and for reading hand-built archives."""

import hashlib
import io
import random
import struct
from collections import Counter

import pytest
import zstandard

from priceloupe.llm import queries
from priceloupe.llm.warc import page_of, read_archives, write_archives
from priceloupe.llm.warc.frames import compress_records, read_frames
from priceloupe.llm.warc.records import parse_record
from tests.llm.corpora import generate_text, with_conflicting_columns

# A valid synthetic record; several tests corrupt it on purpose.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2024-03-04T05:06:07Z\r\nNote: folded\r\n  line\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def create_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df)


def parse_frames(data, max_bytes=1 << 20):
    return list(read_frames(io.BytesIO(data), len(data), max_bytes))


def test_parses_valid_record():
    record = parse_record(RECORD)
    assert (record.error, record.record_type, record.payload) == (
        None,
        "resource",
        b"hello",
    )
    assert record.headers["note"] == "folded line"


@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"WARC/1.0", b"WARC/9.9", "unknown version"),
        (b"Note: ", b"Note ", "malformed header"),
        (b"WARC-Date", b"Date", "missing warc-date"),
        (b"T05:06:07Z", b" at noon", "malformed warc-date"),
        (b"Length: 5", b"Length: -5", "malformed content-length"),
        (b"Length: 5", b"Length: 4", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "wrong content-length"),
        (b"hello", b"jello", "wrong warc-block-digest"),
        (
            b"Block-Digest: sha1:V",
            b"Payload-Digest: sha1:A",
            "wrong warc-payload-digest",
        ),
    ],
)
def test_reports_error_for_invalid_record(old, new, error):
    assert parse_record(RECORD.replace(old, new)).error == error


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_plain_or_compressed_dictionary_and_ignores_other_skippable_frames(pack):
    samples = [RECORD + b"%d" % i for i in range(200)]
    dictionary = zstandard.train_dictionary(1024, samples)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dict_bytes = pack(dictionary.as_bytes())
    dict_header = struct.pack("<II", 0x184D2A5D, len(dict_bytes))
    extension_header = struct.pack("<II", 0x184D2A50, 2)
    frames = parse_frames(
        dict_header + dict_bytes + frame + extension_header + b"hi" + frame
    )
    assert [parsed.content for parsed in frames] == [RECORD, RECORD]
    assert (frames[0].offset, frames[0].size) == (8 + len(dict_bytes), len(frame))
    assert [parsed.error for parsed in parse_frames(frame)] == ["corrupt frame"]


def test_reader_continues_after_invalid_frames(spark, tmp_path):
    (frame,) = compress_records([RECORD])
    corrupt_frame = frame[:20] + bytes([frame[20] ^ 255]) + frame[21:]
    oversized_frame = zstandard.compress(bytes(1 << 22))
    (tmp_path / "a b%.warc.zst").write_bytes(
        frame + corrupt_frame + frame + oversized_frame + frame + frame[:-9]
    )
    (tmp_path / "empty.warc.zst").touch()
    result = read_archives(spark, str(tmp_path), max_record_bytes=1 << 20).collect()
    errors = [None, "corrupt frame", None, "frame too large", None, "truncated frame"]
    assert [row.error for row in result] == errors


def test_round_trip_with_revisits_and_edge_case_rows(spark, no_broadcast, tmp_path):
    rng = random.Random(0)
    duplicate_html = "é" * 500
    small_html = "x" * 999
    large_html = generate_text(rng, 500_000)
    rows = [
        (page_id, f"http://a.example/{page_id}", generate_text(rng, 300))
        for page_id in range(200)
    ]
    rows += [
        (page_id, "http://b.example/", duplicate_html)
        for page_id in [*range(200, 300), 299, None]
    ]
    rows += [
        (-1, None, None),
        (-2, "", ""),
        (-3, "a b\r\nWARC-Type: x", RECORD.decode()),
    ]
    rows += [(300, "c", small_html), (301, "c", small_html), (302, "d", large_html)]
    write_archives(create_pages_df(spark, rows), str(tmp_path))
    records_df = read_archives(spark, str(tmp_path)).select(
        page_of("record_id").cast("long"),
        "record_type",
        page_of("refers_to").cast("long"),
        "payload",
        "payload_bytes",
        "payload_digest",
        "error",
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == duplicate_html and page_id != 299
        record_fields = (
            ("revisit", 299, None) if is_revisit else ("response", None, payload)
        )
        return (
            page_id,
            *record_fields,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None,
        )

    assert Counter(map(tuple, records_df.collect())) == Counter(
        build_expected_row(n, h) for n, _, h in rows
    )
    magic_numbers = {file.read_bytes()[:4] for file in tmp_path.glob("*.warc.zst")}
    assert struct.pack("<I", 0x184D2A5D) in magic_numbers
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, rows), str(tmp_path))


@pytest.mark.parametrize(
    "payloads, error", [(False, None), (True, "payload too large")]
)
def test_oversized_record_still_returns_metadata(spark, tmp_path, payloads, error):
    large_html = generate_text(random.Random(0), 500_000)
    write_archives(
        create_pages_df(spark, [(1, "a", large_html), (2, "b", "short")]).coalesce(1),
        str(tmp_path),
    )
    records_df = read_archives(spark, str(tmp_path), payloads, max_record_bytes=1 << 20)
    columns = (
        page_of("record_id"),
        "payload",
        "payload_bytes",
        "payload_digest",
        "error",
    )
    assert records_df.select(*columns).collect() == [
        (
            "1",
            None,
            len(large_html),
            hashlib.sha1(large_html.encode()).hexdigest(),
            error,
        ),
        (
            "2",
            b"short" if payloads else None,
            5,
            hashlib.sha1(b"short").hexdigest(),
            None,
        ),
    ]


@pytest.mark.parametrize("block", [b"hello", b"jello", b"hell", b"hello!"])
def test_chunked_record_validation_matches_whole_record_validation(block):
    content = RECORD.replace(b"hello", block)
    expected = vars(parse_record(content)) | {"payload": None}
    for offset in range(content.index(block), len(content) + 1):
        remaining_chunks = (bytes([byte]) for byte in content[offset:])
        assert vars(parse_record(content[:offset], remaining_chunks)) == expected


def test_round_trip_with_empty_input(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_warc_round_trip_query_matches_source_pages(spark, larger_dir):
    rows = queries.read_table(spark, larger_dir, "pages").collect()
    expected = [
        (row.page_id, len(data), hashlib.sha1(data).hexdigest(), "response", None, None)
        for row in rows
        for data in [row.html.encode()]
    ]
    assert sorted(queries.warc_round_trip(spark, larger_dir).collect()) == sorted(
        expected
    )

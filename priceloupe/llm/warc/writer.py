"""Write pages to ``.warc.zst`` archives with deduplicated payloads."""

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceloupe.llm.support.batches import iter_rows
from priceloupe.llm.support.steps import stored_steps, encode_utf8
from priceloupe.llm.warc.frames import compress_records
from priceloupe.llm.warc.records import format_record, format_sha1_digest
from priceloupe.sources.task_files import make_file_writer
from priceloupe.storage import Folder, materialize

_ID_PREFIX = "<urn:x-page:"
# The WARC 1.1 profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row into a new or empty folder, one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes
    a ``response`` and the others become ``revisit`` records. An archive is visible only once
    complete, a retried task overwrites its own output, and ``_SUCCESS`` marks completion.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``.
    Duplicate rows each get a record of the same type. A row with a null id has no page id in its
    record id and is never referenced. Other columns are ignored; empty input produces no archive.
    """
    spark = pages_df.sparkSession
    if Folder(spark, path).count():
        raise FileExistsError(f"{path} is not empty")
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_file = make_file_writer(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_format_page_record(*row, warc_date) for row in iter_rows(batches))
        if first_record := next(records, None):
            file_name = f"part-{TaskContext.get().partitionId():05d}.warc.zst"
            write_file(file_name, compress_records(chain([first_record], records)))
            yield pa.record_batch({"name": [file_name]})

    payloads_df = pages_df.select(id_column, url_column, encode_utf8(html_column)).toDF(
        "id", "url", "payload"
    )
    payloads_df = payloads_df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    large_payload_groups = payloads_df.filter(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    digest_counts_df = large_payload_groups.agg(
        F.max("id").alias("original"), F.count("*").alias("copies")
    )
    with stored_steps(spark, "archives") as work_folder:
        payloads_df = payloads_df.join(
            materialize(digest_counts_df.filter("copies > 1"), work_folder),
            "digest",
            "left",
        )
        records_df = payloads_df.select(
            "id", "url", "payload", F.nullif("original", "id")
        )
        records_df.mapInArrow(write_partition, "name string").write.save(
            format="noop", mode="append"
        )
    Folder(spark, path).touch("_SUCCESS")


def page_of(record_id_column: str) -> Column:
    """Extract the page id as a string from record ids written by :func:`write_archives`."""
    return F.nullif(
        F.url_decode(F.regexp_extract(record_id_column, f"^{_ID_PREFIX}(.*)>$", 1)),
        F.lit(""),
    )


def _record_id(page_id: object) -> str:
    return f"{_ID_PREFIX}{'' if page_id is None else quote(str(page_id), safe='')}>"


def _format_page_record(
    page_id: object,
    url: str | None,
    payload: bytes,
    original_id: object,
    warc_date: str,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEAD % len(payload)
    if original_id is None:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id),
    }
    return format_record(fields | revisit_fields, http_header)

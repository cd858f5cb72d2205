"""Read a folder of ``.warc.zst`` archives into a DataFrame of validated records."""

import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceloupe.llm.support.batches import iter_rows
from priceloupe.llm.warc.frames import Frame, read_frames
from priceloupe.llm.warc.records import Record, parse_record
from priceloupe.sources.task_files import make_file_opener

RECORD_COLUMNS = """
    path string, offset long, compressed_bytes long, record_type string, record_id string,
    target_uri string, refers_to string, headers map<string, string>, http_status int,
    payload binary, payload_bytes long, payload_digest string, error string
"""

_BATCH_BYTES = 4 << 20
_BYTES_PER_HEADER = 1024


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read all archives under ``path`` into one row per frame, with schema ``RECORD_COLUMNS``.

    Each archive is streamed by one task, which buffers a few megabytes of records at a time.
    ``offset`` and ``compressed_bytes`` locate a record for random access. If ``payloads`` is false,
    payloads of any size are validated and measured but not returned. If it is true, this applies
    only to records over ``max_record_bytes``, which get the error ``payload too large``.

    Bad data is reported in the ``error`` column and never fails the read. This covers corrupt or
    truncated frames, headers that alone exceed ``max_record_bytes``, and records with an invalid
    field, length or digest. Empty files and folders produce no rows.
    """
    schema = StructType.fromDDL(RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(schema)
    open_file = make_file_opener()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for (uri,) in iter_rows(batches):
            for row in _read_archive(uri, open_file, payloads, max_record_bytes):
                rows.append(row)
                buffered_bytes += _BYTES_PER_HEADER + len(row["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files_df.select("_metadata.file_path").mapInArrow(read_partition, schema)


def _read_archive(
    uri: str,
    open_file: Callable[[str], pa.NativeFile],
    payloads: bool,
    max_record_bytes: int,
) -> Iterator[dict]:
    with open_file(uri) as file:
        for frame in read_frames(
            io.BufferedReader(file, 1 << 20), file.size(), max_record_bytes
        ):
            record = _parse_frame_record(frame, payloads, max_record_bytes)
            location = {
                "path": uri,
                "offset": frame.offset,
                "compressed_bytes": frame.size,
            }
            yield location | vars(record)


def _parse_frame_record(frame: Frame, payloads: bool, max_bytes: int) -> Record:
    if frame.error:
        return Record(error=frame.error)
    record = frame.record or parse_record(frame.content)
    if not payloads:
        record.payload = None
    elif record.record_type != "revisit" and (
        frame.record or len(frame.content) > max_bytes
    ):
        record.payload, record.error = None, record.error or "payload too large"
    return record

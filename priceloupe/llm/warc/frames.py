"""The Zstandard container: an optional dictionary in a leading skippable frame, then records.

A dictionary lets small records compress well while remaining independently decodable.
"""

import struct
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

from priceloupe.llm.warc.records import Record, parse_record

# Magic numbers from RFC 8878, including the skippable-frame magic reserved for WARC dictionaries.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER_FORMAT = "<II"
_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
_READ_BYTES = 4096
_HEADER_ALLOWANCE_BYTES = 1 << 20
_DICTIONARY_BYTES = 32 << 10
_TRAINING_RECORDS = range(16, 256)
_MAX_BUFFERED_BYTES = 16 << 20
_BYTES_PER_SAMPLE = 8 << 10


class Frame(NamedTuple):
    """A frame's offset and size in its file, with either its content or an error.

    An oversized frame has no ``content``; it holds the ``record`` parsed while streaming instead.
    """

    offset: int
    size: int
    content: bytes | None
    error: str | None = None
    record: Record | None = None


class _InvalidFrameError(Exception):
    pass


def compress_records(records: Iterable[bytes], level: int = 3) -> Iterator[bytes]:
    """Yield the frames of one archive, training its dictionary on prefixes of the first records."""
    records = iter(records)
    buffered_records = []
    buffered_bytes = 0
    for record in records:
        buffered_records.append(record)
        buffered_bytes += len(record)
        if (
            buffered_bytes >= _MAX_BUFFERED_BYTES
            or len(buffered_records) == _TRAINING_RECORDS[-1]
        ):
            break

    dictionary = None
    if len(buffered_records) in _TRAINING_RECORDS:
        samples = [record[:_BYTES_PER_SAMPLE] for record in buffered_records]
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, level=level
        )
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        yield struct.pack(
            _SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict)
        ) + compressed_dict
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(buffered_records, records))


def read_frames(
    file: BinaryIO, file_size: int, max_record_bytes: int
) -> Iterator[Frame]:
    """Decode an archive frame by frame, resuming at the next magic number after a corrupt frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    max_bytes = max(max_record_bytes, _HEADER_ALLOWANCE_BYTES)
    while offset < file_size:
        file.seek(offset)
        header = file.read(_HEADER_BYTES).ljust(_HEADER_BYTES, b"\0")
        magic, length = struct.unpack(_SKIPPABLE_HEADER_FORMAT, header)
        try:
            if magic in SKIPPABLE_MAGICS:
                size = _HEADER_BYTES + length
                if offset + size > file_size:
                    raise _InvalidFrameError("truncated frame")
                if magic == DICTIONARY_MAGIC:
                    decompressor = _create_dict_decompressor(file, length, max_bytes)
            else:
                file.seek(offset)
                frame = _read_frame(file, decompressor, max_bytes)
                size = frame.size
                yield frame
        except (_InvalidFrameError, zstandard.ZstdError) as exc:
            size = _find_next_magic(file, offset + 1, file_size) - offset
            error = str(exc) if isinstance(exc, _InvalidFrameError) else "corrupt frame"
            yield Frame(offset, size, None, error)
        offset += size


def _create_dict_decompressor(
    file: BinaryIO, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the optionally compressed dictionary at the current position."""
    if length > max_bytes:
        raise _InvalidFrameError("frame too large")
    start, content = file.tell(), file.read(length)
    if content.startswith(FRAME_MAGIC):
        file.seek(start)
        content = _read_until_limit(
            _decompress_frame(file, zstandard.ZstdDecompressor()), max_bytes
        )
        if len(content) > max_bytes:
            raise _InvalidFrameError("frame too large")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _read_frame(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> Frame:
    offset = file.tell()
    chunks = _decompress_frame(file, decompressor)
    content = _read_until_limit(chunks, max_bytes)
    if len(content) <= max_bytes:
        return Frame(offset, file.tell() - offset, content)
    record = parse_record(content, chunks)
    # Parsing stops early on an invalid record, so drain the iterator to reach the next frame.
    deque(chunks, maxlen=0)
    return Frame(offset, file.tell() - offset, None, record=record)


def _decompress_frame(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Yield decompressed chunks of the current frame, then seek to the end of that frame."""
    decoder = decompressor.decompressobj()
    while not decoder.eof:
        block = file.read(_READ_BYTES)
        if not block:
            raise _InvalidFrameError("truncated frame")
        yield decoder.decompress(block)
    file.seek(file.tell() - len(decoder.unused_data))


def _read_until_limit(chunks: Iterator[bytes], max_bytes: int) -> bytes:
    """Concatenate chunks until they are exhausted or their total size exceeds ``max_bytes``."""
    content = bytearray()
    for chunk in chunks:
        content += chunk
        if len(content) > max_bytes:
            break
    return bytes(content)


def _find_next_magic(file: BinaryIO, start: int, file_size: int) -> int:
    for offset in range(start, file_size, _READ_BYTES):
        file.seek(offset)
        match_index = file.read(_READ_BYTES + len(FRAME_MAGIC) - 1).find(FRAME_MAGIC)
        if match_index >= 0:
            return offset + match_index
    return file_size

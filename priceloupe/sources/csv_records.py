"""Finding the records and fields in a block of a CSV file, with array operations inside a task.

Whether a comma or line break separates anything depends on the quotes before it. A run of an even
number of quotes changes nothing. An odd run closes a quoted field if one is open; if not, it opens
one at the start of a field and is plain text anywhere else. So after an odd run that is not at the
start of a field, no field is open, whatever came before: a stray quote cannot spread.
"""

import codecs
import io
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks get this module with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_QUOTE, _COMMA, _LF, _CR = b'",\n\r'
_CHUNK_BYTES = 1024 * 1024
_BUFFER_BYTES = 64 * 1024


class Block(NamedTuple):
    """The lines that begin in a range of a file, and whether a quoted field is open before them."""

    file: str
    start: int
    end: int
    quoted: bool = False


class BlockReader:
    """Reads one block from its open file, about a megabyte at a time."""

    def __init__(self, file: pa.NativeFile, block: Block):
        codec = CODECS.get(block.file.rpartition(".")[2])
        self._stream = stream = io.BufferedReader(
            pa.input_stream(file, codec), _BUFFER_BYTES
        )
        position = (
            len(stream.read(3)) if stream.peek(3).startswith(codecs.BOM_UTF8) else 0
        )
        while stream.peek(1)[:1] in (b"\r", b"\n"):
            position += len(stream.read(1))
        self._has_header = block.start <= position
        if not self._has_header:
            position = stream.seek(block.start - 1) + len(stream.readline())
        self._left = block.end - position
        self._quoted = block.quoted

    @classmethod
    def header(cls, file: pa.NativeFile, name: str) -> bytes:
        """The first record of a file."""
        reader = cls(file, Block(name, 0, 0))
        reader._has_header, reader._left = False, 1
        return b"".join(reader.records())

    def ends_quoted(self) -> list[bool]:
        """Whether a field is open after the block if none was before it, and if one was."""
        states = [False, True]
        while self._left > 0 and (lines := self._read_lines()):
            states = [
                bool(_compute_quote_states(_as_array(lines), state)[1][-1])
                for state in states
            ]
        return states

    def records(self) -> Iterator[bytes]:
        """Runs of the whole records that begin in the block, each ending in a line feed."""
        quoted, unfinished = self._quoted, []
        skipping = quoted or self._has_header
        while (owned := self._left > 0) or unfinished:
            if not (lines := self._read_lines()):
                break
            text = _as_array(lines)
            ends = _find_unquoted_positions(text, text == _LF, quoted) + 1
            if len(ends) and not owned:
                lines, ends = lines[: ends[0]], ends[:1]
            if len(ends):
                if whole := b"".join(
                    [*unfinished, lines[ends[0] if skipping else 0 : ends[-1]]]
                ):
                    yield whole
                lines = lines[ends[-1] :]
                unfinished = []
                skipping = False
            quoted = bool(lines)
            if quoted and not skipping:
                unfinished.append(lines)
        if unfinished:
            yield b"".join(unfinished).rstrip(b"\r\n") + b'"\n'

    def _read_lines(self) -> bytes:
        """Whole lines, which lie either all within the block or all beyond it."""
        size = min(self._left - 1, _CHUNK_BYTES) if self._left > 0 else _BUFFER_BYTES
        lines = self._stream.read(size) + self._stream.readline()
        self._left -= len(lines)
        return lines + b"\n" if lines and not lines.endswith(b"\n") else lines


def split_columns(records: bytes, positions: Sequence[int]) -> Iterator[pa.Array]:
    """The fields at each position, unquoted; null if empty or absent. Empty lines are skipped."""
    text = _as_array(records)
    ends = _find_unquoted_positions(text, (text == _COMMA) | (text == _LF))
    starts = np.append(0, ends[:-1] + 1)
    last = np.flatnonzero(text[ends] == _LF)
    first = np.append(0, last[:-1] + 1)
    ends[last] -= text[ends[last] - 1] == _CR
    is_record = ends[last] > starts[first]
    first, last = first[is_record], last[is_record]

    for position in positions:
        field = np.minimum(first + position, last)
        start, end = starts[field], ends[field]
        quoted = (text[start] == _QUOTE) & (text[end - 1] == _QUOTE) & (end - start > 1)
        start, end = start + quoted, end - quoted
        values = _extract_slices(
            records, start, end, (first + position > last) | (start == end)
        )
        yield pc.if_else(quoted, pc.replace_substring(values, '""', '"'), values)


def _as_array(lines: bytes) -> np.ndarray:
    return np.frombuffer(lines, np.uint8)


def _compute_quote_states(
    text: np.ndarray, quoted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Where odd runs of quotes start, and whether a field is open at first and after each."""
    quotes = np.flatnonzero(text == _QUOTE)
    firsts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    runs = quotes[firsts[np.diff(firsts, append=len(quotes)) % 2 == 1]]
    # The text ends in a line feed, which index -1 finds for a run at its very start.
    toggles = (text[runs - 1] == _COMMA) | (text[runs - 1] == _LF)
    numbers = np.arange(1, len(runs) + 1)
    last_closed = np.maximum.accumulate(np.where(toggles, -int(quoted), numbers))
    return runs, np.append(quoted, (numbers - last_closed) % 2 == 1)


def _find_unquoted_positions(
    text: np.ndarray, marks: np.ndarray, quoted: bool = False
) -> np.ndarray:
    """The places of those marked bytes that lie in no quoted field."""
    runs, states = _compute_quote_states(text, quoted)
    return np.flatnonzero(
        marks & ~np.repeat(states, np.diff(runs, prepend=0, append=len(text)))
    )


def _extract_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, nulls: np.ndarray
) -> pa.Array:
    """Every other value of an array over the data is a wanted slice; the rest are the gaps."""
    offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return with_gaps.take(pa.array(np.arange(1, len(with_gaps), 2), mask=nulls))

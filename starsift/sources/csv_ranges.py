"""Vectorised NumPy parsing of the CSV records in a byte range, run inside a task.

A record ends at the first unquoted line ending; empty lines are skipped. Only a quote at the start
of a field opens a quoted section. So an even-length run of quotes preserves the quote state, an odd
run after a comma or line feed flips it, and any other odd run resets it to unquoted. The initial
quote state is all that a task needs to know about the bytes before its range.
"""

from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_READ_AHEAD_BYTES = 1024


class RangeSummary(NamedTuple):
    """The count and first/last offsets of records starting in a range, and its final quote state."""

    records: int
    first: int | None
    last: int | None
    state: int


class _QuoteRuns:
    """The maximal runs of quotes in a buffer whose first byte is only lookbehind context."""

    def __init__(self, data: np.ndarray):
        quote_positions = np.flatnonzero(data == _QUOTE)
        run_indices = np.flatnonzero(np.diff(quote_positions, prepend=-1) > 1)
        self.starts = quote_positions[run_indices]
        self.lengths = np.diff(run_indices, append=len(quote_positions))
        preceding_bytes = data[self.starts - 1]
        self.lead_field = (preceding_bytes == _COMMA) | (preceding_bytes == _LF)

    def states(self, in_quotes: bool) -> np.ndarray:
        """Return the quote state before each run and after the last (True means inside quotes)."""
        is_odd = self.lengths % 2 == 1
        flips = np.cumsum(is_odd & self.lead_field) + in_quotes
        flips_at_last_reset = np.maximum.accumulate(flips * (is_odd & ~self.lead_field))
        return np.append(in_quotes, (flips - flips_at_last_reset) % 2 == 1)

    def outside(self, positions: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Filter sorted byte positions to those outside quotes."""
        segment_counts = np.diff(
            np.searchsorted(positions, self.starts), prepend=0, append=len(positions)
        )
        return positions[np.repeat(~states, segment_counts)]


def outline(file: BinaryIO, start: int, end: int) -> list[RangeSummary]:
    """Summarise a byte range for both initial states: outside quotes, then inside quotes.

    A run of quotes belongs entirely to the range in which it starts.
    """
    file.seek(max(start - 1, 0))
    raw_bytes = (file.read(1) if start else b"\n") + file.read(end - start + 1)
    data = np.frombuffer(raw_bytes.ljust(end - start + 2), np.uint8)
    runs = _QuoteRuns(data[:-1])
    if len(runs.starts) and raw_bytes.endswith(b'""'):
        file.seek(end)
        runs.lengths[-1] += _count_leading_quotes(file)

    line_feeds = np.flatnonzero(data[:-2] == _LF)
    is_empty = (data[line_feeds + 1] == _LF) | (
        (data[line_feeds + 1] == _CR) & (data[line_feeds + 2] == _LF)
    )
    summaries = []
    for states in map(runs.states, (False, True)):
        record_starts = start + runs.outside(line_feeds[~is_empty], states)
        first, last = (
            record_starts[[0, -1]].tolist() if len(record_starts) else (None, None)
        )
        summaries.append(RangeSummary(len(record_starts), first, last, int(states[-1])))
    return summaries


def parse_records(
    raw_bytes: bytes, encoding: str, width: int
) -> tuple[pa.Array, pa.Array]:
    """Parse complete records; return their unquoted fields and the raw text of malformed ones.

    A record is malformed if it has more than `width` fields or an unclosed quote; in the latter case
    its fields are null. A carriage return without a line feed is an ordinary character.
    """
    utf8 = raw_bytes.decode(encoding, "replace").encode()
    data = np.frombuffer(b"\n" + utf8 + b"\n", np.uint8)
    runs = _QuoteRuns(data)
    states = runs.states(False)
    separators = np.flatnonzero((data[:-1] == _COMMA) | (data[:-1] == _LF))
    separators = np.append(runs.outside(separators, states), len(data) - 1)

    line_ends = np.flatnonzero(data[separators] == _LF)
    line_feeds = separators[line_ends]
    has_crlf = (data[line_feeds[1:] - 1] == _CR) & (line_feeds[1:] < len(data) - 1)
    starts = line_feeds[:-1] + 1
    ends = line_feeds[1:] - has_crlf

    # In each run, drop the opening and closing quotes and one quote of each escaped pair.
    drop_counts = np.where(
        states[:-1], (runs.lengths + 1) // 2, runs.lead_field * (runs.lengths // 2 + 1)
    )
    dropped_quotes = np.repeat(
        runs.starts - np.cumsum(drop_counts) + drop_counts, drop_counts
    ) + np.arange(drop_counts.sum())
    keep_mask = np.ones(len(data), bool)
    offsets = separators - np.arange(len(separators))
    keep_mask[separators] = False
    for drop_positions in (dropped_quotes, ends[has_crlf]):
        keep_mask[drop_positions] = False
        offsets -= np.searchsorted(drop_positions, separators)
    fields_by_line = pa.ListArray.from_arrays(
        line_ends.astype(np.int32), _build_string_array(data[keep_mask], offsets)
    )

    line_indices = np.flatnonzero(ends > starts)
    is_unclosed = states[-1] & (line_indices == len(starts) - 1)
    is_valid = ~is_unclosed & (np.diff(line_ends)[line_indices] <= width)
    lines_and_terminators = _build_string_array(
        data, np.column_stack([starts, ends]).ravel()
    )
    return (
        fields_by_line.take(pa.array(line_indices, mask=is_unclosed)),
        lines_and_terminators.take(pa.array(2 * line_indices, mask=is_valid)),
    )


def read_header(file: BinaryIO, encoding: str, longest: int) -> list[str] | None:
    """Return the first record's fields, closing any open quote, or None if there are no records."""
    buffer = b""
    while len(buffer) <= longest:
        block = file.read(max(len(buffer), _READ_AHEAD_BYTES))
        buffer += block
        fields, _ = parse_records(buffer, encoding, width=0)
        if len(fields) > 1 or (len(fields) and not block):
            return (
                fields[0].as_py()
                or parse_records(buffer + b'"', encoding, width=0)[0][0].as_py()
            )
        if not block:
            return None
    raise OSError(f"The header is longer than {longest} bytes")


def _count_leading_quotes(file: BinaryIO) -> int:
    count = 0
    while block := file.read(_READ_AHEAD_BYTES):
        remainder = block.lstrip(b'"')
        count += len(block) - len(remainder)
        if remainder:
            break
    return count


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)

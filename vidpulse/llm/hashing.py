"""64-bit hashes of the words, word windows and lines of whole Arrow text columns.

All functions work on one slice of rows at a time with numpy, so no Python code runs per word.
A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Equal words have equal hashes in every process; different ones collide with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93
#: One random 64-bit number per byte value.
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


@dataclass
class Words:
    """The words of a slice of rows: for each its row, byte range and hash, in text order."""

    data: np.ndarray
    row_starts: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each row."""
        return np.bincount(self.row, minlength=len(self.row_starts) - 1)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about max_bytes of text, at least one row each."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and where each row starts (null: no bytes)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) <= size:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size * 5 // 4 + 2, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers, _inverse_powers = tables
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    codes = _BYTE_CODES
    if fold_case:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    powers, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = codes[data]
    terms *= powers[: len(data)]
    np.cumsum(terms, out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def words(texts: pa.Array, fold_case: bool = False, breaks: bytes = b"") -> Words:
    """The words of every row; fold_case treats A-Z as a-z, breaks are ASCII characters that end a word as spaces do."""
    data, row_starts = text_bytes(texts)
    inside = ~(_IS_SPACE | np.isin(np.arange(256), list(breaks)))[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = row_starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    per_row = np.diff(np.searchsorted(start, row_starts))
    row = np.repeat(np.arange(len(texts)), per_row)
    return Words(data, row_starts, row, start, end, _span_hashes(data, start, end, fold_case))


def recoded(found: Words, codes: np.ndarray) -> np.ndarray:
    """Hashes of the same words after each byte is replaced by its entry in a table of 256 bytes."""
    return _span_hashes(codes[found.data], found.start, found.end)


def lines(texts: pa.Array) -> Words:
    """The same for lines: the parts of each row between line feeds, empty ones included."""
    data, row_starts = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([row_starts[:-1], breaks + 1]), kind="stable")
    per_row = np.diff(np.searchsorted(breaks, row_starts)) + 1
    row = np.repeat(np.arange(len(texts)), per_row)
    end = np.empty_like(start)
    end[:-1] = start[1:] - 1
    final = np.cumsum(per_row) - 1
    end[final] = row_starts[1:]
    return Words(data, row_starts, row, start, end, _span_hashes(data, start, end))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` consecutive words of one row, and the index of their first word."""
    count = len(found.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total, done, block, width = None, 0, found.hash, 1
    while True:  # binary expansion of size: each block covers `width` words
        factor = np.uint64(pow(_WINDOW_BASE, width, 2**64))
        if size & width:
            part = block[done : done + count]
            total = part.copy() if total is None else total * factor + part
            done += width
        if width * 2 > size:
            break
        block = block[:-width] * factor + block[width:]
        width *= 2
    first = np.flatnonzero(found.row[:count] == found.row[size - 1 :])
    return mix(total[first]), first

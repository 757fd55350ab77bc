"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Spark hands text to Python workers as Arrow columns, whose texts lie end to
end in one buffer. The helpers here cut that buffer into words and hash words
and byte strings with numpy, without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1_000_000
#: Bytes 0x20 and 0x09 to 0x0D separate words.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_rows(docs: DataFrame) -> DataFrame:
    """docs, after setting the session to pass rows to Python a thousand at a time.

    Spark's usual ten thousand rows are meant for short values; as many whole
    texts would fill much of a worker's memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, end to end, and where each text starts (one more at the end). Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(column) else data[:0], (offsets - offsets[0] if len(column) else np.zeros(1, np.int64))


def blocks(starts: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about limit bytes together; a longer text is a range of its own."""
    at, n = 0, len(starts) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1)
        yield at, min(end, n)
        at = end


def words_of(data: np.ndarray, starts: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    change = np.diff(inside)
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = starts[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word runs on into the next text
    if len(cuts):
        first, last = np.sort(np.concatenate([first, cuts])), np.sort(np.concatenate([last, cuts]))
    return first, last, np.searchsorted(first, starts)


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n of the hash base (up) or its inverse modulo 2**64 (down)."""
    if len(_powers[kind]) <= n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hashes of bytes, or of 64-bit word hashes, for use with span_hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    codes = _CODES[values] if values.dtype == np.uint8 else values
    np.cumsum(codes * _power("up", len(values))[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span [first, last); equal spans have equal hashes wherever they lie."""
    return mix((sums[last] - sums[first]) * _power("down", len(sums))[first] + (last - first).astype(np.uint64))


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of size consecutive values, by its start."""
    n = max(0, len(sums) - size)
    return mix((sums[size : size + n] - sums[:n]) * _power("down", len(sums))[:n])

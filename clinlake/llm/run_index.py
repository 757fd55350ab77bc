"""Removal of long repeated byte strings with a run-compressed index.

The index is the Burrows-Wheeler transform of the texts, kept as runs, with
the suffix position sampled at both ends of each run. In repetitive text the
runs are few and long. The length of the match that a suffix shares with its
neighbour in sorted order needs comparing bytes only at run ends: inside a run
it is one less than at the position before. So one pass over the text streams
the matching statistics from the samples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import text_rows

from clinlake.llm.repeats import Windows, joined, with_repeated_spans

LENGTH = 200
PACKED = 7


def packed(text: np.ndarray) -> np.ndarray:
    """Each position's next PACKED symbols (0 to 256) as one number that sorts like them."""
    padded = np.concatenate([text + 1, np.zeros(PACKED, np.int64)])
    key = np.zeros(len(text), np.int64)
    for i in range(PACKED):
        key = key * 258 + padded[i : i + len(text)]
    return key


def suffix_order(key: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, from their packed first symbols."""
    n, depth = len(key), PACKED
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        if rank[order[-1]] == n - 1:
            return order
        later = np.zeros(n, np.int64)
        later[: max(0, n - depth)] = rank[depth:] + 1
        key, depth = rank * (n + 1) + later, 2 * depth


def shared_lengths(key: np.ndarray, text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at a and b have in common."""
    length, live, n = np.zeros(len(a), np.int64), np.arange(len(a)), len(text)
    while len(live):
        i, j = a[live] + length[live], b[live] + length[live]
        inside = np.maximum(i, j) < n
        same = inside.copy()
        same[inside] = key[i[inside]] == key[j[inside]]
        rest = live[~same]
        live = live[same]
        length[live] += PACKED
        for _ in range(PACKED):
            i, j = a[rest] + length[rest], b[rest] + length[rest]
            inside = np.maximum(i, j) < n
            rest = rest[inside]
            rest = rest[text[i[inside]] == text[j[inside]]]
            length[rest] += 1
    return length


def longest_matches(text: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string that starts there and also elsewhere."""
    if len(text) < 2:
        return np.zeros(len(text), np.int64)
    key = packed(text)
    order = suffix_order(key)
    before = np.where(order > 0, text[order - 1], -1)  # the transform
    run_end = np.flatnonzero(before[1:] != before[:-1])
    left, right = order[run_end], order[run_end + 1]  # samples at the end of a run and the start of the next
    length = shared_lengths(key, text, left, right)
    reach = np.zeros(len(text), np.int64)
    np.maximum.at(reach, left, length + left)
    np.maximum.at(reach, right, length + right)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(len(text)), 0)


def repeated_windows(contents: list[bytes], size: int) -> list[np.ndarray]:
    """For each content, which of its windows of size bytes also start elsewhere in the contents."""
    text = np.frombuffer(b"\0".join(contents), np.uint8).astype(np.int64)
    ends = np.cumsum([len(c) + 1 for c in contents]) - 1
    text[ends[:-1]] = 256  # no byte, so no match of a whole window crosses it
    repeated = longest_matches(text) >= size
    return [repeated[end - len(c) : end - size + 1] for c, end in zip(contents, ends.tolist())]


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """key, kept (the text's bytes less its repeats), n_bytes, n_removed and n_spans of every row of docs.

    A byte goes if a string of `length` bytes over it also starts anywhere
    else, in another text or the same; all copies go. Null counts as empty.
    Rows without a key are left as they are and don't count as copies.
    """
    texts = text_rows(docs).select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    found = with_repeated_spans(texts, Windows(False, length, length * 8 // 25), repeated_windows)

    @F.arrow_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for raw, cuts in zip(texts, spans):
            raw, kept, at, cuts = raw.as_py() or b"", [], 0, joined(cuts)
            for first, last in cuts:
                kept.append(raw[at:first])
                at = last
            rows.append((b"".join([*kept, raw[at:]]), len(raw), sum(b - a for a, b in cuts), len(cuts)))
        kept, *counts = zip(*rows) if rows else ((),) * 4
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)], ["kept", "n_bytes", "n_removed", "n_spans"])

    return found.select(F.col("doc").alias(key), remove.asNondeterministic()("text", "spans").alias("r")).select(key, "r.*")

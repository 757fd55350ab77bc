"""Finding every window of a corpus that also starts somewhere else.

A window is a fixed number of consecutive units (bytes or words) of one text.
Comparing all windows of a corpus directly would move each text as many times
as a window is long. Instead:

1. Each window is keyed by the smallest hash among its grams (shorter runs of
   units). Equal windows have equal keys, and neighbouring windows mostly share
   one, so a text becomes a few segments: runs of windows with one key.
2. Segments are counted by key and content. A key gram that stands once in the
   corpus rules out a repeat; copies of a whole segment are merged, all of
   their windows being repeats.
3. Left are keys with several different contents, and contents that hold their
   key gram twice and so may repeat themselves. These contents, once
   each, go to an index that decides window by window. The index is a
   parameter; it sees contents in groups that fit in a task. A key with very
   many contents is split by the hashes of its single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import blocks, prefix_hashes, span_hashes, text_buffer, window_hashes, words_of
from clinlake.session import cut_lineage

#: Windows in a segment at most; texts like "aaaa" would otherwise be one.
SEGMENT = 512
#: Contents that an index task takes at most, as far as one key allows.
GROUP = 3000


@dataclass(frozen=True)
class Windows:
    """What a window is: its units, its length and the length of its grams."""

    by_words: bool
    size: int
    gram: int

    def units(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Running hashes of the units, where each text's units start, and the byte range of each unit."""
        if not self.by_words:
            every = np.arange(len(data))
            return prefix_hashes(data), starts, every, every + 1
        first, last, at = words_of(data, starts)
        return prefix_hashes(span_hashes(prefix_hashes(data), first, last)), at, first, last


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every size consecutive values."""
    n, span = len(values) - size + 1, 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[size - span : size - span + n])


def segments(data: np.ndarray, starts: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Text, key, content hash, first unit, number of windows, and whether the key gram stands there twice, of each segment."""
    sums, at, _, _ = windows.units(data, starts)
    if len(sums) <= windows.size:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, bool))
    grams, span = window_hashes(sums, windows.gram), windows.size - windows.gram + 1
    least = sliding_least(grams, span)
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = least[1:] != least[:-1]
    new[at[at < len(least)]] = True
    ends = at[1:] - windows.size + 1  # of each text's window starts
    new[ends[(ends > 0) & (ends < len(least))]] = True
    first = np.flatnonzero(new)
    count = np.diff(first)
    first = first[:-1]
    text = np.searchsorted(at, first, "right") - 1
    real = first + windows.size <= at[text + 1]
    first, count, text = first[real], count[real], text[real]
    pieces = -(-count // SEGMENT)
    if len(pieces) and pieces.max() > 1:
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, text = np.repeat(first, pieces) + part * SEGMENT, np.repeat(text, pieces)
        count = np.minimum(SEGMENT, np.repeat(count, pieces) - part * SEGMENT)
    around = np.lib.stride_tricks.sliding_window_view(grams, span)
    last = first + count - 1
    twice = first + around[first].argmin(1) != last + span - 1 - around[last][:, ::-1].argmin(1)
    return text, least[first], span_hashes(sums, first, first + count + windows.size - 1), first - at[text], count, twice


def _segment_rows(docs: DataFrame, windows: Windows) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            for a, b in blocks(starts):
                text, key, content, first, count, twice = segments(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], windows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + a)), pa.array(key.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(twice)], ["doc", "key", "content", "first", "n", "twice"])

    return docs.mapInArrow(cut, "doc long, key long, content long, first int, n int, twice boolean")


def _contents(docs: DataFrame, wanted: DataFrame, windows: Windows) -> DataFrame:
    """The bytes of wanted segments (doc, key, first, n, copies)."""
    by_doc = wanted.groupBy("doc").agg(F.collect_list(F.struct("key", "first", "n", "copies")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            cuts = batch.column(2)
            owner = np.repeat(np.arange(len(batch)), np.diff(cuts.offsets.to_numpy()))
            key, first, n, copies = (x.to_numpy(zero_copy_only=False) for x in cuts.flatten().flatten())
            for a, b in blocks(starts):
                _, at, left, right = windows.units(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                own = (owner >= a) & (owner < b)
                unit = at[owner[own] - a] + first[own]
                raw = data[starts[a] : starts[b]].tobytes()
                content = [raw[i:j] for i, j in zip(left[unit].tolist(), right[unit + n[own] + windows.size - 2].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[own])), pa.array(key[own]), pa.array(first[own]), pa.array(copies[own]), pa.array(content, pa.binary())],
                    ["doc", "key", "first", "copies", "bytes"])

    return docs.join(by_doc, "doc").select("doc", "text", "cuts").mapInArrow(cut, "doc long, key long, first int, copies long, bytes binary")


def repeated_spans(docs: DataFrame, windows: Windows, index: Callable[[list[bytes], int], list[np.ndarray]]) -> DataFrame:
    """For each text of docs (doc long, text) with repeats: doc and spans, unit ranges covered by repeated windows.

    index(contents, size) tells for each content which of its windows also
    start elsewhere in these contents. Texts shorter than a window, and null
    texts, have no repeats. Rows with the same doc would count as one text
    each but share their spans, so doc should be unique.
    """
    found = _segment_rows(docs, windows)
    # Most keys stand once and rule out a repeat; only segments with another key are moved whole.
    used = found.groupBy("key").agg(F.count("*").alias("total"), F.max("twice").alias("twice")).filter("total > 1 or twice")
    found = cut_lineage(found.join(used.select("key"), "key", "left_semi"))
    contents = found.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "first", "n", "twice")).alias("one"))
    keys = contents.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total"), F.max("one.twice").alias("twice"))
    keys = keys.filter("total > 1 or twice").select("key", "kinds")
    shared = cut_lineage(contents.join(keys, "key"))
    size = windows.size - 1
    copied = found.join(shared.filter("copies > 1").select("key", "content"), ["key", "content"], "left_semi")
    spans = [copied.selectExpr("doc", "first", f"first + n + {size} as last")]

    mixed = shared.filter("kinds > 1 or (one.twice and copies = 1)").select("key", "kinds", "copies", "one.*")
    groups = 1 + mixed.count() // GROUP

    def decide(rows: pa.Table) -> pa.Table:
        marks = index(rows["bytes"].to_pylist(), windows.size)
        alone = np.flatnonzero(rows["copies"].to_numpy() == 1)
        runs = [(i, a, b) for i in alone for a, b in np.flatnonzero(np.diff(np.concatenate([[0], marks[i].view(np.int8), [0]]))).reshape(-1, 2).tolist()]
        row, a, b = (np.array(x, np.int64) for x in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 3
        first = rows["first"].to_numpy()[row]
        return pa.table({"doc": rows["doc"].take(pa.array(row)), "first": (first + a).astype(np.int32), "last": (first + b + size).astype(np.int32)})

    usual = _contents(docs, mixed.filter(F.col("kinds") <= GROUP), windows)
    spans.append(usual.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups))).applyInArrow(decide, "doc long, first int, last int"))
    if not mixed.filter(F.col("kinds") > GROUP).isEmpty():
        spans.append(_by_single_windows(_contents(docs, mixed.filter(F.col("kinds") > GROUP), windows), windows))
    whole = spans[0]
    for more in spans[1:]:
        whole = whole.union(more)
    return whole.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _by_single_windows(contents: DataFrame, windows: Windows) -> DataFrame:
    """Repeats among contents of very common keys, by counting each window's hash."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column(4))
            sums, at, _, _ = windows.units(data, starts)
            count = np.diff(at) - windows.size + 1
            row = np.repeat(np.arange(len(batch)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            hashes = window_hashes(sums, windows.size)[at[row] + place]
            first = (batch.column(2).to_numpy()[row] + place).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(first), batch.column(3).take(pa.array(row)), pa.array(hashes.view(np.int64))],
                ["doc", "first", "copies", "window"])

    single = contents.mapInArrow(split, "doc long, first int, copies long, window long")
    repeated = single.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1")
    return single.filter("copies = 1").join(repeated, "window", "left_semi").selectExpr("doc", "first", f"first + {windows.size} as last")


def with_repeated_spans(texts: DataFrame, windows: Windows, index: Callable[[list[bytes], int], list[np.ndarray]]) -> DataFrame:
    """texts (doc long, text) with the spans of repeated_spans; null where there are none, or no doc or text.

    The join takes the same rows as the one that fetches contents to compare,
    so Spark moves the texts once for both.
    """
    whole = texts.filter("doc is not null and text is not null")
    found = whole.join(repeated_spans(whole, windows, index), "doc", "left")
    return found.unionByName(texts.filter("doc is null or text is null"), allowMissingColumns=True)


def joined(spans: pa.Scalar) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap made one. Null gives none."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out

"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Test items are cut into windows of consecutive words. A table tells for each
pair of neighbouring words how far the search may jump before a window could
end; most of a text is jumped over. Where the jump is zero, the pair's bucket
names the windows that end with it, and comparing the words confirms one.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import text_rows

WINDOW = 10
PART_BYTES = 8_000_000
#: Letters in lower case, digits and all bytes from 0x80 stay; other bytes become blanks.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The text's words: runs of letters, digits and signs beyond ASCII, A-Z in lower case."""
    return text.translate(_TABLE).split() if text else []


class WindowSearch:
    """Finds windows of one length. windows maps each window to the items it comes from."""

    def __init__(self, size: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.size, self.block = size, min(2, size)
        self.jump: dict = {}
        self.buckets: dict = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, size + 1):
                pair = window[end - self.block : end]
                self.jump[pair] = min(self.jump.get(pair, size), size - end)
            self.buckets[window[-self.block :]][window[0]].append((list(window), items))

    def find(self, text: list[bytes]) -> list[tuple[int, set[str]]]:
        """Start of each occurrence, in order, and its items."""
        found, size, block, jump = [], self.size, self.block, self.jump.get
        longest, n, end = size - block + 1, len(text), size
        while end <= n:
            pair = tuple(text[end - block : end])
            step = jump(pair, longest)
            if step:
                end += step
                continue
            for window, items in self.buckets[pair].get(text[end - size], ()):
                if text[end - size : end] == window:
                    found.append((end - size, items))
            end += 1
        return found


@lru_cache(maxsize=4)
def searches(items: tuple[tuple[str, bytes], ...], size: int) -> list[WindowSearch]:
    """A search per window length: size, and the whole text of items with fewer words."""
    by_length: dict = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        found = words(text)
        for start in range(max(1, len(found) - size + 1) if found else 0):
            window = tuple(found[start : start + size])
            by_length[len(window)][window].add(item)
    return [WindowSearch(n, windows) for n, windows in sorted(by_length.items())]


def benchmark_parts(benchmark: DataFrame, key: str = "item_id", text: str = "text", part_bytes: int = PART_BYTES) -> list[tuple]:
    """The test items as (id, text) in parts of about part_bytes, each small enough to send to every task.

    Items without text or id have no windows. The usual benchmark is one part.
    """
    rows = benchmark.select(F.col(key).cast("string").alias("k"), F.col(text).cast("binary").alias("t")).filter("k is not null and t is not null")
    parts = 1 + (rows.agg(F.sum(F.length("t"))).first()[0] or 0) // part_bytes
    return [tuple(sorted((r["k"], bytes(r["t"])) for r in rows.filter(F.pmod(F.xxhash64("k"), F.lit(parts)) == p).collect())) for p in range(parts)]


def matches_of(text: Column, items: tuple[tuple[str, bytes], ...], size: int = WINDOW) -> Column:
    """struct(n_words, spans, items) of a text column for one part of a benchmark.

    spans are word ranges (start, end exclusive) covered by occurrences,
    overlaps joined; items are the ids of the items found.
    """
    @F.arrow_udf("struct<n_words:long,spans:array<struct<first:long,last:long>>,items:array<string>>")
    def match(texts: pa.Array) -> pa.Array:
        counts, spans, names, tools = [], [], [], searches(items, size)
        for raw in texts:
            found = words(raw.as_buffer().to_pybytes() if raw.is_valid else None)
            counts.append(len(found))
            covered, hit = [], set()
            for first, last, own in sorted(((at, at + t.size, own) for t in tools for at, own in t.find(found)), key=lambda x: x[:2]):
                hit |= own
                if covered and first <= covered[-1]["last"]:
                    covered[-1]["last"] = max(covered[-1]["last"], last)
                else:
                    covered.append({"first": first, "last": last})
            spans.append(covered)
            names.append(sorted(hit))
        span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(np.array(counts, np.int64)), pa.array(spans, span), pa.array(names, pa.list_(pa.string()))], ["n_words", "spans", "items"])

    return match.asNondeterministic()(text.cast("binary"))


def with_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leak", size: int = WINDOW) -> DataFrame:
    """docs with a struct column (n_words, n_hit, spans, items) of what they share with the benchmark.

    Null and empty texts have no words and share nothing, as does every text
    with an empty benchmark. Other columns stay as they are.
    """
    docs, parts = text_rows(docs), benchmark_parts(benchmark)
    names = [f"{into}_part_{i}" for i in range(len(parts))]
    for name, items in zip(names, parts):
        docs = docs.withColumn(name, matches_of(F.col(text), items, size))
    spans = F.array_sort(F.flatten(F.array(*[F.col(n)["spans"] for n in names])))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(F.greatest(done["end"], s["last"]).alias("end"), (done["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(done["end"], s["first"]))).alias("n")))
    found = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names]))))
    return docs.withColumn(into, F.struct(F.col(names[0])["n_words"].alias("n_words"), covered["n"].alias("n_hit"), spans.alias("spans"), found.alias("items"))).drop(*names)

"""Removal of long repeated word sequences, with suffix trees for partial repeats.

The repeats module marks segments that are copied whole by counting hashes of
their contents, and groups the other contents that may share a window by the
smallest hash among their grams. The suffixes of such a group form a tree that
is grown word by word: suffixes that differ in the next word part, and a suffix
left alone is a leaf and is done. A branch that still holds two suffixes at the
depth of a window is a repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import prefix_hashes, span_hashes, text_buffer, text_rows, words_of
from clinlake.llm.repeats import Windows, joined, with_repeated_spans

WORDS = 35


def repeated_suffixes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Those suffixes (start positions) whose first depth words also begin another of them."""
    _, rank = np.unique(words, return_inverse=True)
    rank = rank.astype(np.int64)
    most = int(rank.max()) + 1 if len(rank) else 1
    branch = np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        _, branch, count = np.unique(branch * most + rank[suffixes + level], return_inverse=True, return_counts=True)
        shared = count[branch] > 1
        suffixes, branch = suffixes[shared], branch[shared]
    return suffixes


def repeated_windows(contents: list[bytes], size: int) -> list[np.ndarray]:
    """For each content, which of its windows of size words also start elsewhere in the contents."""
    data, starts = text_buffer(pa.array(contents, pa.binary()))
    first, last, at = words_of(data, starts)
    count = np.diff(at) - size + 1
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found = repeated_suffixes(span_hashes(prefix_hashes(data), first, last), np.repeat(at[:-1], count) + place, size)
    marks = np.zeros(at[-1], bool)
    marks[found] = True
    return [marks[a : a + n] for a, n in zip(at.tolist(), count.tolist())]


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """key, kept (the text's kept words joined by blanks), n_words and n_removed of every row of docs.

    A word goes if a window of `words` words over it also starts anywhere else,
    in another text or the same; all copies go. Null has no words. Rows without
    a key lose nothing and don't count as copies.
    """
    texts = text_rows(docs).select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    found = with_repeated_spans(texts, Windows(True, words, max(1, words // 3)), repeated_windows)

    @F.arrow_udf("struct<kept:string,n_words:long,n_removed:long>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for raw, cuts in zip(texts, spans):
            found = (raw.as_py() or b"").split()  # bytes split at blanks and 0x09 to 0x0D only
            kept, at, cuts = [], 0, joined(cuts)
            for first, last in cuts:
                kept += found[at:first]
                at = last
            rows.append((b" ".join(kept + found[at:]).decode(), len(found), sum(b - a for a, b in cuts)))
        kept, *counts = zip(*rows) if rows else ((),) * 3
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), *(pa.array(c, pa.int64()) for c in counts)], ["kept", "n_words", "n_removed"])

    return found.select(F.col("doc").alias(key), remove.asNondeterministic()("text", "spans").alias("r")).select(key, "r.*")

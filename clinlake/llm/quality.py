"""Quality classifier: logistic regression over hashed word n-grams, trained
with follow-the-regularised-leader updates and scored as sparse dot products.

Single words and word pairs are hashed into a fixed number of weights. A
text's features are its n-gram counts divided by the square root of their sum
of squares, so long and short texts weigh alike. The per-coordinate updates
with an L1 term leave most weights at exactly zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import LOWER, blocks, mix, prefix_hashes, span_hashes, text_buffer, text_rows, words_of

SLOTS = 1 << 18
TRAINING_ROWS = 10_000


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot and value of every feature, text after text, and where each text's features start."""
    first, last, at = words_of(data, starts)
    words = span_hashes(prefix_hashes(LOWER[data]), first, last)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(at))
    pair = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[pair]
    slots = np.concatenate([words, pairs]) & np.uint64(SLOTS - 1)
    key = np.sort(np.concatenate([owner, owner[1:][pair]]).astype(np.uint64) * np.uint64(SLOTS) + slots)
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(key))).astype(np.float64)
    key = key[new]
    owner = (key // np.uint64(SLOTS)).astype(np.int64)
    norm = np.sqrt(np.bincount(owner, counts**2, len(starts) - 1))
    return (key & np.uint64(SLOTS - 1)).astype(np.int64), counts / norm[owner], np.searchsorted(owner, np.arange(len(starts)))


def ftrl(data: np.ndarray, starts: np.ndarray, labels: np.ndarray, epochs: int = 2,
         alpha: float = 3.0, beta: float = 1.0, l1: float = 0.1, l2: float = 0.01) -> np.ndarray:
    """Weights after epochs of one update per text; the last weight is the bias."""
    found = [features(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]) for a, b in blocks(starts)]
    slots = np.concatenate([np.zeros(0, np.int32), *[f[0].astype(np.int32) for f in found]])
    values = np.concatenate([np.zeros(0), *[f[1] for f in found]])
    at = np.concatenate([[0], *[np.diff(f[2]) for f in found]]).cumsum()
    del found
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for row in order.permutation(len(labels)):
            span = slice(at[row], at[row + 1])
            i, x = np.append(slots[span], SLOTS), np.append(values[span], 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[row]) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from about `rows` labelled texts, chosen by a hash of their key.

    The bound keeps training in one task at every table size. Labels other
    than 0 and 1, labels without a document and null texts teach nothing;
    without any usable row all weights are zero and every score is 0.5.
    """
    marks = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).filter("k is not null and y in (0, 1)")
    share = min(1.0, rows / max(1, marks.count()))
    marks = marks.filter(F.pmod(F.xxhash64(F.col("k").cast("string"), F.lit("train")), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = text_rows(docs).select(F.col(key).alias("k"), F.col(text).alias("t")).filter("t is not null")

    def learn(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["k", "y", "t"])
        data, starts = text_buffer(pa.array(found["t"], pa.large_string()))
        w = ftrl(data, starts, found["y"].to_numpy())
        pa.default_memory_pool().release_unused()  # the worker may stay idle beside others
        slots = np.flatnonzero(w)
        return pd.DataFrame({"slot": slots, "weight": w[slots]})

    weights = np.zeros(SLOTS + 1)
    sample = texts.join(F.broadcast(marks), "k")  # at most about `rows` keys
    for r in sample.groupBy().applyInPandas(learn, "slot long, weight double").collect():
        weights[r["slot"]] = r["weight"]
    return weights


def score_texts(data: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; an empty text has the bias alone."""
    scores = np.full(len(starts) - 1, weights[SLOTS])
    for a, b in blocks(starts):
        slots, values, at = features(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        sums = np.concatenate([[0.0], np.cumsum(weights[slots] * values)])
        scores[a:b] += sums[at[1:]] - sums[at[:-1]]
    return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))


def quality_of(text: Column, weights: np.ndarray) -> Column:
    """Score from 0 to 1 of a text column, whole texts taken; null counts as empty."""
    small = weights.astype(np.float32)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(*text_buffer(texts), small))

    return quality.asNondeterministic()(text)

"""Whitening of embeddings: leading directions, each scaled to unit variance.

Vectors hold whole numbers (floats are scaled beforehand), so the means are
exact in whatever order Spark adds them up. Each task reduces its centred rows
to a small triangle by QR, block after block, and triangles are reduced in turn.
The last one has the singular values of all rows together, without ever forming
their covariance, and only it reaches Spark's driver. Its size depends on the
length of the vectors alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.singular import leading_directions

COMPONENTS = 8
#: Rows that are reduced together, and tasks that reduce the triangles of all others.
BLOCK, MERGERS = 4096, 32
SCHEMA = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _rows(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _triangle(blocks: Iterator[np.ndarray], length: int) -> Iterator[pa.RecordBatch]:
    r = np.zeros((0, length))
    for block in blocks:
        for at in range(0, len(block), BLOCK):
            r = np.linalg.qr(np.concatenate([r, block[at : at + BLOCK]]), mode="r")
    if len(r):
        yield pa.RecordBatch.from_arrays([pa.array(r.tolist(), pa.list_(pa.float64()))], ["row"])


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """id, component (from 1), n, deviation, whitened, explained and identity_error for each vector and leading component.

    n is the number of vectors. Deviation is n * n times the vector's squared
    distance from the mean, exactly. Explained is the component's share of all
    variance, identity_error the largest absolute entry of the whitened values'
    covariance minus the identity.

    Null vectors, vectors with a null and those of another length than most are
    left out. Equal rows count each. Directions without variance are no
    components, so a table of equal vectors gives no rows, nor does an empty one.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))
    rows = rows.filter((F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull()))
    length = rows.agg(F.mode(F.size("v"), deterministic=True)).first()[0] or 0
    rows = rows.filter(F.size("v") == length)
    sums = rows.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    n, total = sums[0]["n"], np.array([s["total"] for s in sums], np.int64)

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _triangle(((n * _rows(b.column("v"), length) - total) / n for b in batches), length)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _triangle((_rows(b.column("row"), length) for b in batches), length)

    last = rows.mapInArrow(centred, "row array<double>")
    for tasks in (MERGERS, 1):
        last = last.repartition(tasks).mapInArrow(merged, "row array<double>")
    r = np.zeros((length, length))
    found = _rows(last.toArrow()["row"].combine_chunks(), length)
    r[: len(found)] = found
    if not r.any():
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    values, directions = leading_directions(r, components)
    variance, share = values / n, values / (r**2).sum()

    def projected(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        apart = n * _rows(batch.column("v"), length) - total
        return apart, (apart / n) @ directions / np.sqrt(variance)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((len(values) + 1, len(values) + 1))
        for batch in batches:
            w = np.insert(projected(batch)[1], 0, 1, axis=1)
            both += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(both.size), pa.int32()), pa.array(both.ravel())], ["at", "x"])

    both = rows.mapInArrow(products, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    both = np.array([b["x"] for b in both]).reshape(len(values) + 1, -1) / n
    error = float(np.abs(both[1:, 1:] - np.outer(both[0, 1:], both[0, 1:]) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            apart, w = projected(batch)
            if int(np.abs(apart).max(initial=0)) ** 2 * length >= 2**63:
                apart = apart.astype(object)
            count = len(w) * k
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(len(w)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(w))), pa.array(np.full(count, n)),
                 pa.array(np.repeat((apart**2).sum(1), k).tolist(), pa.decimal128(38, 0)), pa.array(w.ravel()), pa.array(np.tile(share, len(w))), pa.array(np.full(count, error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, SCHEMA)

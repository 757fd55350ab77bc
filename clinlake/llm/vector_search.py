"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under the
leaf it descends to. A query walks the tree best bin first: a priority queue
holds the branches not yet taken, nearest centre first, until enough leaves
are chosen. How many are enough is measured: leaf visits widen until, on the
sample, the share of true neighbours found reaches the wanted recall.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 12_000
BRANCHES = 8
LEAF = 60
RECALL = 0.97
#: Vectors of a leaf that one task compares at most, on average.
BLOCK = 50_000


@dataclass(frozen=True)
class Tree:
    """centres and children by node; a node without children is a leaf and has its number in leaves."""

    centres: np.ndarray
    children: tuple[tuple[int, ...], ...]
    leaves: np.ndarray

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to."""
        node = np.zeros(len(vectors), np.int64)
        for parent, below in enumerate(self.children):  # parents come before their children
            if below and len(here := np.flatnonzero(node == parent)):
                node[here] = np.array(below)[distances(vectors[here], self.centres[list(below)]).argmin(1)]
        return self.leaves[node]

    def nearest_leaves(self, query: np.ndarray, visits: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """Leaves in best-bin-first order: as many as visits, and more until they hold at least `least` vectors."""
        reach = np.sqrt(((self.centres - query) ** 2).sum(1))
        queue, found, seen = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or seen < least):
            node = heapq.heappop(queue)[1]
            while self.children[node]:
                best, *others = sorted(self.children[node], key=reach.__getitem__)
                for other in others:
                    heapq.heappush(queue, (float(reach[other]), other))
                node = best
            found.append(int(self.leaves[node]))
            seen += least and int(held[found[-1]])
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of a to all rows of b, good for choosing, not for reporting."""
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T


def fit_tree(vectors: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF) -> Tree:
    """Split the sample by k-means, and each part again, down to leaves of about `leaf` vectors."""
    draw = np.random.default_rng(11)
    centres, children, leaves, waiting = [vectors.mean(0)], [()], [0], [(0, vectors)]
    for node, own in waiting:
        if len(own) > leaf and len(start := np.unique(own, axis=0)) > 1:
            middle = start[draw.choice(len(start), min(branches, len(start)), replace=False)]
            for _ in range(8):
                part = distances(own, middle).argmin(1)
                middle = np.array([own[part == k].mean(0) if (part == k).any() else middle[k] for k in range(len(middle))])
            part = distances(own, middle).argmin(1)
            kept = [k for k in range(len(middle)) if (part == k).any()]
            if len(kept) > 1:
                children[node] = tuple(range(len(centres), len(centres) + len(kept)))
                for k in kept:
                    waiting.append((len(centres), own[part == k]))
                    centres.append(middle[k])
                    children.append(())
    leaves = np.cumsum([not c for c in children]) - 1
    return Tree(np.array(centres), tuple(children), leaves)


def leaf_visits(tree: Tree, vectors: np.ndarray, k: int, recall: float = RECALL, queries: int = 300) -> int:
    """The fewest leaves to visit that give the wanted recall on the sample."""
    if len(vectors) <= k:
        return len(tree.leaves)
    filed, rows = tree.leaf_of(vectors), np.random.default_rng(5).permutation(len(vectors))[:queries]
    needed = []
    for row in rows:
        gap = distances(vectors[row : row + 1], vectors)[0]
        gap[row] = np.inf
        rank = {leaf: i + 1 for i, leaf in enumerate(tree.nearest_leaves(vectors[row], len(tree.leaves)))}
        needed += [rank[leaf] for leaf in filed[np.argpartition(gap, k)[:k]]]
    return int(np.quantile(needed, recall, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest other vectors found for each query row.

    Score is the Euclidean distance; ties go to the smaller key. Vectors that
    are null, zero or not finite take no part, nor do those of another length
    than most. Copies of one vector are compared once. Rows that repeat a key are
    vectors of their own, but none is near to its own key. An empty table gives no rows.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("v")))
    length, total = rows.agg(F.mode(F.size("v")), F.count("*")).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.filter(F.size("v") == length)
    chosen = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(min(1, SAMPLE / total) * (1 << 30))).select("id", "v").orderBy("id")
    sample = _matrix(chosen.toArrow()["v"]) if chosen.head(1) else np.zeros((1, length))
    tree = fit_tree(sample)
    visits = leaf_visits(tree, sample, k, recall)

    @F.arrow_udf("int")
    def leaf_of(v: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(_matrix(v)).astype(np.int32)) if len(v) else pa.array([], pa.int32())

    held = np.zeros(int(tree.leaves.max()) + 1, np.int64)
    for leaf, count in rows.groupBy(leaf_of("v").alias("leaf")).count().collect():
        held[leaf] = count

    @F.arrow_udf("array<int>")
    def leaves_of(v: pa.Array) -> pa.Array:
        return pa.array([tree.nearest_leaves(q, visits, held, k + 1) for q in _matrix(v)] if len(v) else [], pa.list_(pa.int32()))

    # A query can use k copies of a vector at most, and one more if it is a copy itself.
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("v").orderBy("id"))).filter(F.col("copy") <= k + 1)
    parts = 1 + total // (BLOCK * (int(tree.leaves.max()) + 1))
    filed = copies.select("id", "v", leaf_of("v").alias("leaf"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    asked = rows.filter("asks").select("id", "v", F.explode(leaves_of("v")).alias("leaf"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def compare(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(queries) and len(stored):
            ids, own = stored["id"].to_numpy(), _matrix(stored["v"])
            for q, at in zip(queries["id"].to_pylist(), _matrix(queries["v"])):
                gap = np.sqrt(((own - at) ** 2).sum(1))
                best = np.lexsort((ids, gap))[: k + 1]
                out += [(q, i, d) for i, d in zip(ids[best].tolist(), gap[best].tolist()) if i != q][:k]
        q, i, d = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(i, pa.int64()), "score": pa.array(d, pa.float64())})

    found = asked.groupBy("leaf", "part").cogroup(filed.groupBy("leaf", "part")).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

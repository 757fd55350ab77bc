"""Jaccard join of documents' n-gram sets with prefix trees.

Sets that may be similar are brought together first. Each set is cut into more
parts than two similar sets can differ in, so a similar pair always has an
equal part, and parts long enough to be equal only in near copies. Sets
connected by equal parts form a family.

Within a family the sets stand in a prefix tree, their n-grams in one order, the
most common first. Walking the tree, the overlap of a path with all other sets
is counted once for all sets below it, and a set is given up as soon as what is
left of it can't lift any overlap high enough. Overlaps are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.bytetext import blocks, mix, text_buffer, text_rows
from clinlake.llm.crowds import by_cell, first_cells, later_cells
from clinlake.llm.near_duplicates import shingle_hashes
from clinlake.operators.components import linked_components
from clinlake.session import cut_lineage

SHINGLE = 3
PERCENT = 90


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of whole texts (in their last column) with each text's sorted n-gram hashes."""
    for batch in batches:
        data, starts = text_buffer(batch.column(batch.num_columns - 1))
        for a, b in blocks(starts):
            hashes, at = shingle_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], size)
            yield batch.slice(a, b - a), [np.unique(hashes[i:j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist())]


def _name(grams: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(mix(grams * np.uint64(3)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def part_hashes(grams: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of a sorted set's largest parts. Any two sets that are similar enough have one in common.

    Parts are ranges of hash values, and how many there are depends on the
    set's size to the next power of two. A set near that power gets the parts of
    larger sets too. One part more than a similar set can differ in is taken,
    the largest first, and all others of the least size taken. If too few parts
    hold anything, single n-grams are added, as many as one at least must be in
    a similar set.
    """
    n, found = len(grams), []
    top = 1 << int(n).bit_length()
    for limit in (top, 2 * top) if 100 * n >= percent * top else (top,):
        differ = (n + min(100 * n // percent, limit - 1)) * (100 - percent) // (100 + percent)
        parts = (2 * limit - 2) * (100 - percent) // (100 + percent) * 9 // 8 + 1
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums = mix(np.add.reduceat(mix(grams * np.uint64(5)), first) + part[first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(limit))
        if len(first) > differ:
            many = np.diff(first, append=n)
            sums = sums[many >= np.partition(many, len(many) - 1 - differ)[len(many) - 1 - differ]]
        else:
            found.append(mix(grams[: n - -(-percent * n // 100) + 1] + np.uint64(limit)))
        found.append(sums)
    return np.concatenate(found)


def similar_in_tree(sets: list[np.ndarray], group: np.ndarray, percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets of different groups that join all groups which have such pairs."""
    size, group = np.array([len(s) for s in sets]), group.copy()
    names, every = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.bincount(every)
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(-common, kind="stable")] = np.arange(len(names))
    shared = int((common > 1).sum())  # n-grams of a single set come last and can't overlap
    cuts = np.cumsum(size)[:-1]
    paths = [np.sort(p[p < shared]) for p in np.split(rank[every], cuts)]
    owner = np.repeat(np.arange(len(sets)), size)[np.argsort(rank[every], kind="stable")]
    start = np.append(0, np.cumsum(-np.sort(-common)))

    def overlap(path: np.ndarray) -> np.ndarray:
        many = start[path + 1] - start[path]
        at = np.repeat(start[path] - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.bincount(owner[at], minlength=len(sets))

    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    branch = [(0, np.zeros(len(sets), np.int64))]
    for i, after in zip(order, [*order[1:], None]):
        path, both = paths[i], 0
        if after is not None:
            least = min(len(path), len(paths[after]))
            differ = np.flatnonzero(path[:least] != paths[after][:least])
            both = int(differ[0]) if len(differ) else least
        depth, count = branch[-1]
        if both > depth:
            depth, count = both, count + overlap(path[depth:both])
            branch.append((depth, count))
        most = count + np.minimum(len(path) - depth, size - count)
        if ((100 * most >= percent * (size[i] + size - most)) & (group != group[i])).any():
            exact = count + overlap(path[depth:])
            similar = np.flatnonzero((100 * exact >= percent * (size[i] + size - exact)) & (group != group[i]))
            joined, first = np.unique(group[similar], return_index=True)
            yield from ((i, int(j)) for j in similar[first])
            group[np.isin(group, joined)] = group[i]
        while branch[-1][0] > both:
            branch.pop()


def _links(cells: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join all groups of a cell (cell, doc, group) which have similar sets."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_cell(batches):
            if len(rows) > 1:
                sets = [s for _, some in _sets(rows.combine_chunks().to_batches(), size) for s in some]
                doc = rows["doc"].to_numpy()
                pairs = np.array(list(similar_in_tree(sets, rows["group"].to_numpy(), percent)), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(doc[pairs[:, 0]]), pa.array(doc[pairs[:, 1]])], ["a", "b"])

    rows = cells.join(texts, "doc").select("cell", "doc", "group", "text")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """key, n_shingles and component_id, the least key among all documents reachable over links.

    Two documents are linked if their shingle sets share at least percent of
    their union; a text of fewer words is one shingle. Documents with equal sets
    are linked however many there are. Null texts and texts without a word are
    linked with nothing. Rows without a key are left out. Different texts under
    one key may end up in one component, as links are kept by key.
    """
    texts = text_rows(docs).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).filter("doc is not null")

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, shingle):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_name(s) for s in sets], pa.int64())], ["doc", "n", "name"])

    def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, shingle):
            once = {_name(s): s for s in sets if len(s)}
            parts = [part_hashes(s, percent) for s in once.values()]
            if parts:
                names = np.repeat(np.fromiter(once, np.int64), [len(p) for p in parts])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).view(np.int64)), pa.array(names)], ["part", "name"])

    signed = cut_lineage(texts.mapInArrow(named, "doc long, n long, name long"))
    parts = texts.mapInArrow(parted, "part long, name long").withColumn("least", F.min("name").over(Window.partitionBy("part")))
    family = linked_components(parts.select(F.col("name").alias("a"), F.col("least").alias("b")))
    sets = signed.filter("n > 0").groupBy("name").agg(F.min("doc").alias("doc"), F.first("n").alias("size"))
    crowds = cut_lineage(sets.join(family.toDF("name", "crowd"), "name").select("crowd", "doc", "size"))

    cells = cut_lineage(first_cells(crowds))
    links = cut_lineage(_links(cells.withColumn("group", F.col("doc")), texts, shingle, percent))
    group = linked_components(links)
    large = crowds.join(cells.filter("slices > 1").select("doc").distinct(), "doc", "left_semi")
    if large.head(1):
        links = links.union(_links(later_cells(large, group), texts, shingle, percent))
        group = linked_components(links)

    first = sets.select("name", F.col("doc").alias("node")).join(group, "node", "left").select("name", F.coalesce("label", "node").alias("group"))
    return signed.join(first, "name", "left").select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("doc")).alias("component_id"))

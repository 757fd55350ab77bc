"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document is the set of its word shingles. Each tree of the forest sorts all
distinct sets by a few of their MinHash values. Sets with much in common agree
on long prefixes and so stand next to each other; how deep the agreement must
go adapts to each region, as a crowded region pushes its nearest relatives
together. Sorted neighbours are candidates, and a candidate counts only if the
full sets are similar enough. Sorting spreads a crowd of copies over many
tasks, and the number of candidates is proportional to the number of sets.

Neighbours alone miss links in a crowd: hundreds of edited copies may each be
similar to their original and to nothing else, but only a few can stand beside
it. So wherever sets of different groups begin a tree with the same values,
their signatures are compared too. All sets connected by promising signatures
form a family, and within it whole sets are compared, in cells that each fit in
a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import LOWER, blocks, mix, prefix_hashes, span_hashes, text_buffer, text_rows, words_of
from clinlake.llm.crowds import by_cell, first_cells, later_cells
from clinlake.operators.components import linked_components
from clinlake.session import cut_lineage

SHINGLE = 4
PERCENT = 80
TREES, DEPTH = 16, 5
#: MinHash values that neighbours must share.
SHARED = 2
#: How far apart in sorted order two neighbours may stand.
REACH = 2
#: Sets from which on a region is split by one more value.
CROWDED = 1000

_draw = np.random.default_rng(31)
_FACTORS = _draw.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)


def shingle_hashes(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, and where each text's start. A text of fewer words is one shingle."""
    data = LOWER[data]
    first, last, at = words_of(data, starts)
    sums = prefix_hashes(span_hashes(prefix_hashes(data), first, last))
    begin = np.arange(len(first))
    text = np.repeat(np.arange(len(starts) - 1), np.diff(at))
    end = np.minimum(begin + size, at[text + 1])
    kept = (end - begin == size) | (begin == at[text])
    return span_hashes(sums, begin[kept], end[kept]), np.searchsorted(text[kept], np.arange(len(starts)))


def _signatures(texts: DataFrame, size: int) -> DataFrame:
    """doc, number of distinct shingles, a hash of the set, its MinHash values tree by tree, big-endian, and their last bytes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            for a, b in blocks(starts):
                hashes, at = shingle_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], size)
                sets = [np.unique(hashes[i:j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist())]
                full = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
                least = np.zeros((len(sets), TREES * DEPTH), ">u4")
                if len(full):
                    every = np.concatenate(sets)
                    short, cuts = (every >> np.uint64(32)).astype(np.uint32), np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
                    for k in range(TREES * DEPTH):
                        value = short * _FACTORS[k] + _SHIFTS[k]
                        value ^= value >> np.uint32(15)
                        least[full, k] = np.minimum.reduceat(value * np.uint32(0x2C1B3C6D), cuts)
                whole = np.array([mix(s * np.uint64(3)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole), pa.array([r.tobytes() for r in least], pa.binary()),
                     pa.array([r.tobytes() for r in least.astype(np.uint8)], pa.binary())],
                    ["doc", "n", "whole", "signature", "brief"])

    return texts.mapInArrow(sign, "doc long, n long, whole long, signature binary, brief binary")


def _neighbours(sets: DataFrame) -> DataFrame:
    """(a, b, depth) for sets that stand close together in a tree; a > b, depth summed over the trees."""
    width = 4 * DEPTH
    rows = sets.select("doc", F.posexplode(F.array(*[F.substring("signature", 1 + width * t, width) for t in range(TREES)])).alias("tree", "path"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, tree, path = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, DEPTH), "V4")
        for batch in batches:
            if not len(batch):
                continue
            doc, tree = np.append(doc[-REACH:], batch.column(0).to_numpy()), np.append(tree[-REACH:], batch.column(1).to_numpy())
            path = np.concatenate([path[-REACH:], np.frombuffer(text_buffer(batch.column(2))[0].tobytes(), "V4").reshape(-1, DEPTH)])
            for gap in range(1, REACH + 1):
                depth = np.logical_and.accumulate(path[gap:] == path[:-gap], axis=1).sum(1)
                near = np.flatnonzero((depth >= SHARED) & (tree[gap:] == tree[:-gap]))
                x, y = doc[near + gap], doc[near]
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y)), pa.array(depth[near].astype(np.int64))], ["a", "b", "depth"])

    # Sets with equal paths stand in another order in each tree, so that none keeps two of them apart.
    order = ["tree", "path", F.xxhash64("tree", "doc")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(pair, "a long, b long, depth long").groupBy("a", "b").agg(F.sum("depth").alias("depth"))


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose MinHash values don't rule out that they are similar."""
    least = _least_agreement(percent)

    @F.arrow_udf("boolean")
    def hopeful(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = (text_buffer(c)[0].reshape(len(c), -1) for c in (left, right))
        return pa.array((left == right).sum(1) >= least)

    left, right = sets.select(F.col("doc").alias("a"), F.col("brief").alias("left")), sets.select(F.col("doc").alias("b"), F.col("brief").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").filter(hopeful("left", "right")).select("a", "b")


def _least_agreement(percent: int) -> float:
    """MinHash values that similar sets share at least, less six standard deviations."""
    values, share = TREES * DEPTH, percent / 100
    return values * share - 6 * (values * share * (1 - share)) ** 0.5


def _regions(sets: DataFrame) -> DataFrame:
    """(crowd, doc, size) for each tree in which a set shares its first SHARED values, or one more where many do, with another set."""
    starts = [F.struct(F.substring("signature", 1 + 4 * DEPTH * t, 4 * SHARED).alias("start"), F.substring("signature", 1 + 4 * (DEPTH * t + SHARED), 4).alias("next")) for t in range(TREES)]
    rows = sets.select("doc", F.col("n").alias("size"), F.posexplode(F.array(*starts)).alias("tree", "path")).select(F.xxhash64("tree", "path.start").alias("region"), "path.next", "doc", "size")
    rows = rows.join(rows.groupBy("region").agg(F.count("*").alias("many")).filter("many > 1"), "region")
    return rows.select(F.when(F.col("many") > CROWDED, F.xxhash64("region", "next")).otherwise(F.col("region")).alias("crowd"), "doc", "size")


def _promising_in_cells(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) that connect all sets of a cell (cell, doc, group) which may be similar to a set of another group there."""
    least = _least_agreement(percent)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_cell(batches):
            doc, group = rows["doc"].to_numpy(), rows["group"].to_numpy()
            values = text_buffer(rows["brief"].combine_chunks())[0].reshape(len(doc), -1)
            agree = np.zeros((len(doc), len(doc)), np.uint8)
            for column in np.ascontiguousarray(values.T):
                agree += column[:, None] == column
            hopeful = (agree >= least) & (group[:, None] != group)
            left, a, b = hopeful.any(1), [], []
            while left.any():
                start = int(left.argmax())
                left[start], near = False, np.array([start])
                while len(near := np.flatnonzero(hopeful[near].any(0) & left)):
                    left[near] = False
                    a, b = [*a, *doc[near].tolist()], [*b, *[int(doc[start])] * len(near)]
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = cells.join(sets.select("doc", "brief"), "doc").select("cell", "doc", "group", "brief")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(connect, "a long, b long")


def _links_in_cells(cells: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join all groups of a cell (cell, doc, group) which have similar sets, by comparing every two sets of different groups."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_cell(batches):
            doc, group = rows["doc"].to_numpy(), rows["group"].to_numpy().copy()
            hashes, at = shingle_hashes(*text_buffer(rows["text"].combine_chunks()), size)
            sets = [np.unique(hashes[i:j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist())]
            names, every = np.unique(np.concatenate(sets), return_inverse=True)
            count = np.array([len(s) for s in sets])
            at, has, a, b = np.append(0, np.cumsum(count)), np.zeros(len(names), np.int32), [], []
            for i in range(len(doc)):
                if (group == group[0]).all():
                    break
                own = every[at[i] : at[i + 1]]
                has[own] = 1
                both = np.add.reduceat(has[every], at[:-1])
                has[own] = 0
                similar = np.flatnonzero((100 * both >= percent * (count[i] + count - both)) & (group != group[i]))
                joined, first = np.unique(group[similar], return_index=True)
                a += [int(doc[i])] * len(joined)
                b += doc[similar[first]].tolist()
                group[np.isin(group, joined)] = group[i]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = cells.join(texts, "doc").select("cell", "doc", "group", "text")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """key, n_shingles and component_id, the least key among all documents reachable over near-duplicate links.

    Two documents are linked if they share at least percent of the union of
    their shingles; equal sets are linked however many there are. Null texts
    and texts without a word are linked with nothing. key must be a whole
    number; rows without one are left out. Different texts under one key may end
    up in one group, as links are kept by key.
    """
    texts = text_rows(docs).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).filter("doc is not null")
    signed = cut_lineage(_signatures(texts, shingle))
    sets = signed.filter("n > 0").groupBy("n", "whole").agg(F.min("doc").alias("doc"), F.min("signature").alias("signature"), F.min("brief").alias("brief"))

    # The closest neighbour of each set connects most candidates; in the regions around them only pairs across groups matter.
    closest = _neighbours(sets).groupBy("a").agg(F.max_by("b", F.struct("depth", -F.col("b"))).alias("b"))
    near = linked_components(_promising(closest, sets, percent))
    apart = _promising_in_cells(later_cells(_regions(sets), near), sets, percent)
    family = linked_components(near.toDF("a", "b").union(apart))

    # Candidates are settled on whole texts, each of which moves to its family once.
    crowds = cut_lineage(sets.select("doc", F.col("n").alias("size")).join(family.toDF("doc", "crowd"), "doc").select("crowd", "doc", "size"))
    cells = cut_lineage(first_cells(crowds))
    links = cut_lineage(_links_in_cells(cells.withColumn("group", F.col("doc")), texts, shingle, percent))
    group = linked_components(links)
    large = crowds.join(cells.filter("slices > 1").select("doc").distinct(), "doc", "left_semi")
    if large.head(1):
        group = linked_components(links.union(_links_in_cells(later_cells(large, group), texts, shingle, percent)))

    first = sets.select("n", "whole", F.col("doc").alias("node")).join(group, "node", "left").select("n", "whole", F.coalesce("label", "node").alias("group"))
    return signed.join(first, ["n", "whole"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("group", "doc").alias("component_id"))

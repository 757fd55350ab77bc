"""The prefix-tree join of n-gram sets against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clinlake.llm import crowds
from clinlake.llm.set_tries import part_hashes, similar_documents, similar_in_tree


def _similar(a, b, percent=90) -> bool:
    both = len(set(a) & set(b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _components(nodes: list, links) -> dict:
    label = {n: n for n in nodes}
    def find(x):
        while label[x] != x:
            x = label[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        label[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _changed(draw, grams: np.ndarray, most: int) -> np.ndarray:
    new = draw.integers(0, 2**64, draw.integers(0, most + 1), dtype=np.uint64)
    return np.unique(np.concatenate([draw.permutation(grams)[draw.integers(0, most + 1) :], new]))


def test_similar_sets_have_an_equal_part():
    draw, seen = np.random.default_rng(1), 0
    for _ in range(4000):
        a = np.unique(draw.integers(0, 2**64, draw.choice([1, 9, 10, 15, 19, 31, 33, 64, 70, 300]), dtype=np.uint64))
        b = _changed(draw, a, len(a) // 15 + 1)
        if len(b) and _similar(a.tolist(), b.tolist()):
            seen += 1
            assert np.intersect1d(part_hashes(a), part_hashes(b)).size
    assert seen > 2000


def test_tree_joins_what_all_pairs_join():
    draw = np.random.default_rng(2)
    for _ in range(150):
        sets = [np.unique(draw.integers(0, 2**64, draw.choice([10, 20, 60, 200]), dtype=np.uint64))]
        for _ in range(draw.integers(1, 14)):
            sets.append(_changed(draw, sets[draw.integers(len(sets))], 4))
        lists, nodes = [s.tolist() for s in sets], list(range(len(sets)))
        expected = _components(nodes, [(i, j) for i in nodes for j in range(i) if _similar(lists[i], lists[j])])
        assert _components(nodes, similar_in_tree(sets, np.arange(len(sets)))) == expected


def _shingles(text: str | None, size: int = 3) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("slice_of", [2000, 5])
def test_documents(spark, monkeypatch, slice_of):
    monkeypatch.setattr(crowds, "MEMBERS", slice_of)
    draw = random.Random(6)
    new = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    texts: list[str | None] = [None, "", " \t", "one", "One", "one two", "a b c", "a b c"]
    original = new(150)
    texts.append(" ".join(original))
    for _ in range(40):  # each like the original, but hardly like each other
        copy = list(original)
        for at in draw.sample(range(150), 2):
            copy[at] = new(1)[0]
        texts.append(" ".join(copy))
    for _ in range(30):
        text = new(draw.choice([8, 40, 90]))
        texts += [" ".join(text), " ".join(text[:-1]), " ".join([*text, "more"])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "one", "y", 2)], "doc_id int, text string, name string, size int")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    sets = [_shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and _similar(sets[i], sets[j])]
    expected = _components(list(range(len(sets))), links)
    assert found == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert similar_documents(docs.limit(0)).count() == 0

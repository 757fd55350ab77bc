"""Operators against brute-force versions on built data with a hot key and odd rows."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clinlake.operators import components
from clinlake.operators.components import linked_components, min_label_components
from clinlake.operators.cooccurrence import co_occurrence
from clinlake.operators.sequence import next_in_group, sequence_in_group
from clinlake.plans import analytics


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(3000):
        # One key holds about a third of the rows, spread over many days.
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(200)}"
        t = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 400))
        if i % 97 == 0:
            t = None
        rows.append((key, t, f"id{rng.randrange(100000):06d}"))
    rows.append(("k1", base, "tie-b"))
    rows.append(("k1", base, "tie-a"))
    return spark.createDataFrame(rows, "key string, t timestamp_ntz, id string")


def _brute_order(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["key"]].append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r["t"] is None, r["t"] or dt.datetime.min, r["id"]))
    return groups


def test_next_in_group_matches_brute_force(events):
    data = events.filter("t is not null")
    got = {(r["key"], r["id"]): r["next_id"] for r in next_in_group(
        data, "key", ["t", "id"], F.to_date("t"), ["id"]).collect()}
    want = {}
    for key, g in _brute_order(data.collect()).items():
        for a, b in zip(g, g[1:] + [None]):
            want[(key, a["id"])] = b["id"] if b else None
    assert got == want


def test_sequence_in_group_with_null_times_last(events):
    day = F.coalesce(F.to_date("t"), F.lit(dt.date(9999, 12, 31)))
    got = {(r["key"], r["id"], r["t"]): r["seq"] for r in sequence_in_group(
        events, "key", ["t", "id"], day).collect()}
    want = {}
    for key, g in _brute_order(events.collect()).items():
        for i, r in enumerate(g, start=1):
            want[(key, r["id"], r["t"])] = i
    assert got == want


def test_co_occurrence_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"g{rng.randrange(50)}", f"c{rng.randrange(12)}") for _ in range(600)]
    rows += [("g0", None), (None, "c1")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {(r["a"], r["b"]): r["groups"] for r in co_occurrence(df, None, "g", "v").collect()}
    sets = defaultdict(set)
    for g, v in rows:
        if g is not None and v is not None:
            sets[g].add(v)
    want = Counter((a, b) for s in sets.values() for a in s for b in s if a < b)
    assert got == dict(want)


def test_co_occurrence_two_sides(spark):
    left = spark.createDataFrame([("e1", "A"), ("e1", "A"), ("e1", "B"), ("e2", "A")], "g string, v string")
    right = spark.createDataFrame([("e1", "X"), ("e2", "X"), ("e2", "Y"), ("e3", "Y")], "g string, w string")
    got = {(r["a"], r["b"]): r["groups"] for r in co_occurrence(left, right, "g", "v", "w").collect()}
    assert got == {("A", "X"): 2, ("B", "X"): 1, ("A", "Y"): 1}


def test_co_occurrence_of_a_long_history_emits_in_parts(spark, monkeypatch):
    from clinlake.operators import cooccurrence
    frames = [pd.DataFrame({"left": [[f"v{i:02d}" for i in range(40)]] * 3, "right": [[f"v{i:02d}" for i in range(40)]] * 3})]
    monkeypatch.setattr(cooccurrence, "_FLUSH_PAIRS", 100)
    parts = list(cooccurrence._pair_counts(iter(frames), True))
    assert len(parts) > 10 and max(map(len, parts)) <= 300
    total = pd.concat(parts).groupby(["a", "b"])["groups"].sum()
    assert len(total) == 40 * 39 / 2 and set(total) == {3}


def test_approximate_counts_hold_in_small_and_large_groups(spark):
    rows = [(f"c{g}", f"p{g}-{i}") for g in range(2000) for i in range(12)] + [("big", f"p{i}") for i in range(30000)]
    df = spark.createDataFrame(rows, "condition_code string, patient_id string")
    for r in analytics.approx_condition_prevalence(df).collect():
        assert abs(r["est_patients"] - r["occurrences"]) <= 0.05 * r["occurrences"]


def test_approximate_top_codes(spark):
    rng = random.Random(11)
    values = ["hot" if (r := rng.random()) < 0.1 else "warm" if r < 0.115 else f"v{rng.randrange(5000)}" for _ in range(40000)]
    df = spark.createDataFrame([(v,) for v in values], "medication_code string").repartition(8)
    got = {r[0]: r[1] for r in analytics.approx_top_medications(df).collect()}
    assert set(got) == {"hot", "warm"}
    assert all(abs(n - values.count(v)) <= 0.001 * len(values) for v, n in got.items())


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    hub = [(5, i) for i in range(6, 500)]
    df = spark.createDataFrame(chain + hub + [(7, 7)], "a long, b long")
    got = {r["node"]: r["label"] for r in linked_components(df).collect()}
    assert got == {i: 1000 for i in range(1000, 1301)} | {i: 5 for i in range(5, 500)}


def test_few_links_are_not_spread_over_all_partitions(spark, monkeypatch):
    parts, cut = [], components.cut_lineage

    def counted(df):
        df = cut(df)
        parts.append(df.rdd.getNumPartitions())
        return df
    monkeypatch.setattr(components, "cut_lineage", counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
        assert {r["label"] for r in linked_components(df).collect()} == {0}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 2 and set(parts[1:]) == {1}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(300)}", f"k{rng.randrange(120)}") for _ in range(260)]
    edges += [(f"n{i}", None) for i in range(300, 320)]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r["node"]: r["label"] for r in min_label_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n, k in edges:
        find(n)
        if k is not None:
            a, b = find(n), find(("key", k))
            parent[a] = b
    comps = defaultdict(list)
    for n, _ in edges:
        comps[find(n)].append(n)
    want = {n: min(members) for members in comps.values() for n in members}
    assert got == want


def test_co_occurrence_of_many_small_groups_needs_little_memory():
    from clinlake.operators import cooccurrence
    frame = pd.DataFrame({"left": [["a", "b"]] * 20_000, "right": [["x", "y"]] * 20_000})
    tracemalloc.start()
    total = pd.concat(cooccurrence._pair_counts(iter([frame]), False))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(total["groups"]) == [20_000] * 4
    assert peak < 5_000_000

"""The segment store: versions publish atomically and retried parts replace themselves."""

from __future__ import annotations

import os

from clinlake.storage import TableStore


def test_replace_append_and_retry(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    def df(*v):
        return spark.createDataFrame([(x,) for x in v], "x long")
    store.replace(df(1, 2), "t")
    store.append(df(3), "t", tag="b1")
    store.append(df(4), "t", tag="b1")
    store.append(df(5), "t", tag="b2")
    assert sorted(r["x"] for r in store.read("t").collect()) == [1, 2, 4, 5]
    store.replace(df(9), "t")
    assert [r["x"] for r in store.read("t").collect()] == [9]


def test_uncommitted_segment_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(spark.createDataFrame([(1,)], "x long"), "t")
    path = store.replace(spark.createDataFrame([(2,)], "x long"), "t")
    os.remove(os.path.join(path.replace("file:", ""), "_SUCCESS"))
    assert [r["x"] for r in store.read("t").collect()] == [1]


def test_batch_shows_all_tables_at_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    one, two = (spark.createDataFrame([(x,)], "x long") for x in (1, 2))
    store.replace(one, "a")
    try:
        with store.batch() as batch:
            batch.append(two, "a", tag="t")
            batch.replace(two, "b")
            assert batch.read("a").count() == 2 and not store.exists("b")
            raise InterruptedError
    except InterruptedError:
        pass
    assert store.read("a").count() == 1 and not store.exists("b")
    with store.batch() as batch:
        batch.append(two, "a", tag="t")
        batch.replace(two, "b")
        assert store.read("a").count() == 1
    assert store.read("a").count() == 2 and store.read("b").count() == 1


def test_update_writes_only_touched_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    def df(*rows):
        return spark.createDataFrame(list(rows), "k string, m string, v long")
    store.replace(df(*[(f"k{i}", None, i) for i in range(100)], (None, None, -1)), "t")
    assert store.update("t", ["k", "m"], df(("k3", None, 0)), df(("k3", None, 33), ("new", "x", 7)), buckets=16) == 16
    before = set(store.paths("t"))
    assert store.update("t", ["k", "m"], df((None, None, 0), ("k5", "other", 0)), df(), buckets=99) in (1, 2)
    assert len(before & set(store.paths("t"))) >= 14
    found = {(r["k"], r["v"]) for r in store.read("t").collect()}
    assert found == {(f"k{i}", 33 if i == 3 else i) for i in range(100)} | {("new", 7)}
    assert store.update("t", ["k", "m"], df(), df()) == 0
    store.append(df(("late", None, 8)), "t")
    store.update("t", ["k", "m"], store.read("t"), df())
    assert store.read("t").count() == 0 and store.read("t").columns == ["k", "m", "v"]


def test_merge_writes_only_files_with_replaced_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    def df(*rows):
        return spark.createDataFrame(list(rows), "k string, v long")
    store.replace(spark.range(0, 100, 1, 10).selectExpr("'k' || id k", "id v"), "t")
    assert store.merge("t", "k", df(("new", 1))).count() == 0
    old = store.merge("t", "k", df(("k3", 33), ("new", 7), ("more", 8)))
    assert {tuple(r) for r in old.collect()} == {("k3", 3), ("new", 1)}
    assert sum("/base-" in p for p in store.paths("t")) == 9
    expected = {(f"k{i}", 33 if i == 3 else i) for i in range(100)} | {("new", 7), ("more", 8)}
    assert sorted(map(tuple, store.read("t").collect())) == sorted(expected)
    assert store.merge("t", "k", store.read("t")).count() == 102
    assert sorted(map(tuple, store.read("t").collect())) == sorted(expected)
    assert store.update("t", ["k"], df(("k4", 0)), df(("k4", 44)), buckets=4) == 4
    assert sorted(map(tuple, store.read("t").collect())) == sorted(expected - {("k4", 4)} | {("k4", 44)})

"""Cases that corpus operators got wrong once. Texts, numbers and credentials are made up."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinlake.llm import personal_data, secrets, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_short_numbers_are_not_parts_of_a_phone_number(spark):
    texts = [f"Ring +1 2{i:02d} 555 01{i:02d} or 2{i:02d} 555 01{i:02d} today. Room 2{i:02d} has {i} seats on floor 555." for i in range(60)]
    field = personal_data.fit_field(spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA))
    text = "Ring +1 202 555 0101. Meet in room 202 on floor 555. Again: 202 555 0101."
    _, spans = personal_data.all_spans(text, field)
    assert [text[a:b] for a, _, b in spans] == ["+1 202 555 0101", "202 555 0101"]


def test_marginals_equal_full_enumeration():
    draw = np.random.default_rng(5)
    n = len(personal_data.KINDS) + 1
    skip = draw.normal(size=(n, n))
    field = personal_data.Field(draw.normal(size=(n, len(personal_data._shape("0")))), draw.normal(size=(n, n)), skip + skip.T)
    # A chain of two, and the same address again farther on: links without a loop.
    tokens = [(0, 5, "a@b.c", 0), (6, 9, "12x", 0), (50, 55, "A@b.c", 0)]
    own = [field.shape @ personal_data._shape(t[2]) for t in tokens]
    p = np.zeros((3, n))
    for labels in itertools.product(range(n), repeat=3):
        a, b, c = labels
        weight = np.exp(own[0][a] + own[1][b] + own[2][c] + field.chain[a, b] + field.skip[a, c])
        p[range(3), labels] += weight
    assert np.allclose(field.marginals(tokens), p / p.sum(1, keepdims=True), atol=1e-3)


def test_isolated_vectors_find_all_neighbours_wanted(spark):
    draw = np.random.default_rng(2)
    tight = np.repeat(draw.normal(size=(40, 8)) * 5, 20, axis=0) + draw.normal(size=(800, 8)) * 0.01
    vectors = np.concatenate([tight, draw.normal(size=(5, 8)) * 500])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(rows, F.lit(True)).groupBy("query_id").count()
    assert found.count() == 805 and found.filter("count <> 10").isEmpty()


def test_secret_scan_without_labels(spark):
    docs = spark.createDataFrame([(1, "order 1234567890123456 and AbCd1234EfGh5678IjKl", None, None, 0)], SCHEMA)
    for rows, expected in ((docs, {0.0}), (docs.limit(0), set())):
        found = secrets.candidates(rows, frozenset())
        assert {r["score"] for r in secrets.score(found, secrets.train(secrets.certain_labels(found))).collect()} == expected


@pytest.mark.parametrize("name", ["found_______", "text_"])
def test_pipeline_keeps_clashing_columns_and_one_row_of_repeated_ids(spark, tmp_path, name):
    spark.createDataFrame([("b", "some other passage of the benchmark")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "one plain text", "en", "a", 14, "x"), (1, "one plain text", "en", "a", 14, "x"), (2, "quite another one", "en", "a", 17, "y")], f"{SCHEMA}, {name} string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert name in docs.columns
    assert sorted((r["doc_id"], r[name]) for r in docs.collect()) == [(1, "x"), (2, "y")]

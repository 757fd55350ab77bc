"""The corpus operators against brute-force versions, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clinlake.llm import (
    bytetext, crowds, decontaminate, language, near_duplicates, packing, personal_data, quality, run_index, secrets, suffix_trees, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "walks", "under", "green", "light", "seven", "paper", "cloud", "north", "Café", "naïve", "x1", "it's"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n", "!"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared = prose(1, 60)
    out = {i: prose(100 + i, 5 + 7 * i) for i in range(25)}
    out |= {30: shared, 31: shared, 32: shared + " tail", 33: prose(2, 20) + " " + shared + " " + prose(3, 20), 34: "ab" * 600, 35: "z" * 3000}
    out |= {40: None, 41: "", 42: " \n\t ", 43: "word", 44: "日本 ünï   ≠ 😀 don't", 45: prose(9, 4000), 46: shared.upper(), 47: "one two three", 48: "one two three"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def kept_units(units: dict[int, list], size: int) -> dict[int, list]:
    """Units not covered by a window that also starts elsewhere, by counting every window."""
    seen = Counter(tuple(u[i : i + size]) for u in units.values() for i in range(len(u) - size + 1))
    out = {}
    for key, u in units.items():
        covered = {j for i in range(len(u) - size + 1) if seen[tuple(u[i : i + size])] > 1 for j in range(i, i + size)}
        out[key] = [x for j, x in enumerate(u) if j not in covered]
    return out


def test_repeated_byte_strings_go(docs, nothing, texts):
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in run_index.without_repeats(docs, length=50).collect()}
    want = kept_units({i: list((t or "").encode()) for i, t in texts.items()}, 50)
    assert got == {i: (bytes(u), len((texts[i] or "").encode()) - len(u)) for i, u in want.items()}
    assert run_index.without_repeats(nothing).count() == 0


def test_repeated_word_sequences_go(docs, nothing, texts):
    got = {r["doc_id"]: r["kept"] for r in suffix_trees.without_repeats(docs, words=12).collect()}
    want = kept_units({i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}, 12)
    assert got == {i: " ".join(u) for i, u in want.items()}
    assert suffix_trees.without_repeats(nothing).count() == 0


def test_very_common_keys_are_split(docs, texts, monkeypatch):
    from clinlake.llm import repeats
    monkeypatch.setattr(repeats, "GROUP", 1)
    got = {r["doc_id"]: r["kept"] for r in suffix_trees.without_repeats(docs, words=12).collect()}
    want = kept_units({i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}, 12)
    assert got == {i: " ".join(u) for i, u in want.items()}


def test_longest_matches_equal_a_search():
    text = np.array([int(c) for c in "0110110100110110"] + [256, 5, 5, 5])
    word = text.tolist()
    want = [max(next((k for k in range(99) if max(i, j) + k >= len(word) or word[i + k] != word[j + k]), 0) for j in range(len(word)) if j != i) for i in range(len(word))]
    assert run_index.longest_matches(text).tolist() == want


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicate_groups_equal_all_pairs(spark, nothing, size):
    base = {i: prose(i, 150).lower().split() for i in range(12)}
    rows, rng = {}, random.Random(4)
    for i, words in base.items():
        for copy in range(i % 5 + 1):
            own = list(words)
            for _ in range(copy):
                own[rng.randrange(len(own))] = "changed"
            rows[100 * i + copy] = " ".join(own)
    rows |= {5000: None, 5001: "", 5002: "two words", 5003: "TWO  words", 5004: "  "}
    sets = {}
    for i, t in rows.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    df = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows.items()], SCHEMA)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(df, shingle=size).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in rows}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_copies_linked_only_through_their_original(spark, monkeypatch):
    rng = random.Random(12)
    original = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    rows = [(0, " ".join(original), None, None, 0)]
    for i in range(1, 601):  # 82% like the original, about 67% like each other
        own = list(original)
        for at in rng.sample(range(1, 79), 8):
            own[5 * at] = f"new{i}"
        rows.append((i, " ".join(own), None, None, 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert near_duplicates.near_duplicate_groups(docs).filter("component_id <> 0").count() == 0
    # Comparing the crowded regions alone finds them too, also over many cells.
    monkeypatch.setattr(crowds, "MEMBERS", 100)
    neighbours = near_duplicates._neighbours
    monkeypatch.setattr(near_duplicates, "_neighbours", lambda sets: neighbours(sets).limit(0))
    assert near_duplicates.near_duplicate_groups(docs).filter("component_id <> 0").count() == 0


def test_benchmark_windows_are_found_like_a_plain_search(spark, docs, texts, nothing):
    items = {"a": prose(1, 60)[50:200], "b": "One, two; THREE", "c": None, "d": "", "e": "river"}
    size, word = 6, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(word, (t or "").translate(lower))
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = decontaminate.with_contamination(docs, benchmark, size=size).select("doc_id", "lang", "leak.*").collect()
    for r in found:
        w, hit, names = split(texts[r["doc_id"]]), set(), set()
        for name, text in items.items():
            own = split(text)
            for k in range(max(1, len(own) - size + 1) if own else 0):
                window = own[k : k + size]
                for i in range(len(w) - len(window) + 1):
                    if w[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        names.add(name)
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(names)), r["doc_id"]
    parts = decontaminate.benchmark_parts(benchmark, part_bytes=40)
    assert len(parts) > 2 and sorted(i for p in parts for i, _ in p) == ["a", "b", "d", "e"]
    assert decontaminate.with_contamination(docs, benchmark.limit(0)).filter("leak.n_hit > 0").count() == 0
    assert decontaminate.with_contamination(nothing, benchmark).count() == 0


def test_packing_places_every_token_once(docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert set(pieces) == set(texts)
    for doc, own in pieces.items():
        ids, at = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(own, key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    short = 0
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        short += at not in packing.TIERS
        assert at <= packing.TIERS[-1]
    assert short <= 3  # one a task
    assert packing.pack_documents(nothing, path).count() == 0


def test_language_of_held_out_text(spark, nothing):
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["ção", "que", "ié", "os"]}
    rng = random.Random(3)
    make = lambda lang, n: " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))
    known = spark.createDataFrame([(i, make(l, 60), l, "", 0) for i, l in enumerate(sorted(sounds) * 30)] + [(900, None, "aa", "", 0), (901, "text", None, "", 0)], SCHEMA)
    samples = language.labelled_samples(known)
    assert [name for name, _ in samples] == sorted(sounds)
    odd = [(1000, None), (1001, ""), (1002, "123 !?"), (1003, "\n")]
    new = spark.createDataFrame([(i, make(l, 1 + 40 * i), l, "", 0) for i, l in enumerate(sorted(sounds) * 8)] + [(i, t, "und", "", 0) for i, t in odd], SCHEMA)
    got = language.with_language(new, samples).select("doc_id", "lang", "language.*").toDF("doc_id", "want", "lang", "score").collect()
    assert sum(r["want"] == r["lang"] for r in got) >= len(got) - 1 and all(0 <= r["score"] <= 1 for r in got)
    assert language.labelled_samples(nothing) == ()
    assert language.with_language(new, ()).filter("language.lang <> 'und'").count() == 0


def test_quality_on_held_out_text(spark, nothing):
    rng = random.Random(8)
    make = lambda good: " ".join(rng.choice(WORDS + (["well", "done"] if good else ["spam", "cheap"]) * 2) for _ in range(60))
    rows = [(i, make(i % 2), "", "", 0) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, "", "", 0), (901, "", "", "", 0)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(900, 1), (950, 1), (3, None)], "doc_id long, quality int")
    weights = quality.fit(docs, labels)
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.quality_of(F.col("text"), weights).alias("s")).collect()}
    assert sum((got[i] >= 0.5) == i % 2 for i in range(300, 400)) >= 95
    assert got[900] == got[901] and 0 < got[900] < 1
    assert not quality.fit(nothing, labels).any() and not quality.fit(docs, labels.limit(0)).any()


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(12, 8))[rng.integers(0, 12, 3000)] + 0.3 * rng.normal(size=(3000, 8))
    points[1000:1400] = points[999]  # many copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [1.0] * 7 + [None]), (5400, [float("inf")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 50))
    hit = 0
    for q, own in found.items():
        gap = np.sqrt(((points - points[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(3000), gap)) if i != q][:10]
        hit += len({i for i, _ in own} & set(want))
        assert len(own) == 10 and all(abs(s - gap[i]) < 1e-12 for i, s in own)
    assert hit >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[1050]] == [999, *range(1000, 1009)]
    assert vector_search.nearest(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def plain_patterns(text: str) -> list[tuple[int, int, int]]:
    """The patterns as written, without the shortcuts of the library."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m.group().split("."))]
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if low <= len(digits) <= high and (kind == 3 or personal_data.luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_patterns_and_agreement(spark, nothing):
    # All addresses and numbers here are made up for the test.
    rng = random.Random(6)
    bits = ["a.b@c.de", "@", "x@y", "a@b@c.io", "1.2.3.4", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111111111111111", "1234567890123456", "+1 (202) 555-0101", "+1", "555-0101", "..", "é", "-", "9", "0.0.0.0"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) + rng.choice(["", " ", "  ", "\n", ","]) for _ in range(rng.randint(0, 9)))
        assert personal_data.pattern_spans(text) == plain_patterns(text), text
    card = "4111111111111111"
    rows = [f"{prose(i, 9)} pay {card} now {prose(i, 3)} 1234567890123456 end" for i in range(200)] + [f"at {card} 10.0.0.7 then {prose(7, 30)} and {card} again", None, ""]
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(rows)], SCHEMA)
    field = personal_data.fit_field(docs)
    got = {r["doc_id"]: r for r in docs.select("doc_id", personal_data.personal_data_of(F.col("text"), field).alias("p")).select("doc_id", "p.*").collect()}
    assert len(got[200]["base"]) == 2 and len(got[200]["spans"]) == 3 and card not in got[200]["redacted"]  # the first copy runs into the address
    assert all(len(got[i]["spans"]) == 1 and "1234567890123456" in got[i]["redacted"] for i in range(200))
    assert got[201]["redacted"] is None and got[202]["redacted"] == "" and not got[201]["spans"]
    assert personal_data.fit_field(nothing).shape[0, 0] > 0


def test_personal_data_that_no_pattern_matches(spark):
    # All addresses and numbers here are made up for the test.
    rows = [f"{prose(i, 9)} write to name{i}@example.org or {prose(i, 3)} room {i} {prose(i, 3)}" for i in range(200)]
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(rows)], SCHEMA)
    field = personal_data.fit_field(docs)
    text = "please write to info@müller.de in room 12"
    assert personal_data.all_spans(text, field) == ([], [(16, 0, 30)])
    assert personal_data.all_spans("nothing to find", field) == ([], [])
    assert personal_data.all_spans("z" * 200_000 + " 7", field) == ([], [])


def test_secret_scan_on_held_out_findings(spark, nothing):
    # The tokens are random text made for the test.
    rng = random.Random(5)
    token = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'{prose(i, 20)} token = "{token()}" {prose(i, 5)} order {rng.randrange(10**15, 10**16)} {prose(i, 3)}', "", None if i % 9 else "web", 0) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, "", "", 0)], SCHEMA)
    found = secrets.candidates(docs, secrets.common_words(docs)).withColumn("is_secret", (F.length("value") == 40).cast("int"))
    assert found.count() == 400
    scored = secrets.score(found.filter("doc_id % 2 = 1"), secrets.train(found.filter("doc_id % 2 = 0")))
    assert scored.filter("(score >= 0.5) <> (is_secret = 1)").count() == 0
    assert secrets.candidates(nothing, frozenset()).count() == 0


def test_words_stop_at_text_ends():
    data, starts = bytetext.text_buffer(pa.array(["ab", "", None, "c d", "e"]))
    first, last, at = bytetext.words_of(data, starts)
    assert [bytes(data[a:b]) for a, b in zip(first, last)] == [b"ab", b"c", b"d", b"e"] and at.tolist() == [0, 1, 1, 1, 3, 4]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    spark.createDataFrame([("b", prose(1, 60))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now, ids = docs, {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, now, str(tmp_path)).write.parquet(path := f"{tmp_path}/{i}")
        now = spark.read.parquet(path)
        ids[name] = {r["doc_id"] for r in now.select("doc_id").collect()}
        assert i == len(corpus_pipeline.STAGES) - 1 or now.columns == docs.columns
    assert {40, 41, 42}.isdisjoint(ids["language"]) and 30 in ids["near duplicates"] and 31 not in ids["near duplicates"]
    assert not {30, 33, 46} & ids["benchmark decontamination"] and {0, 24, 45} <= ids["packing"]
    assert ids["packing"] == ids["personal data"] == ids["benchmark decontamination"]

"""Secret scanning with a random forest that removes false positives.

Candidates are unbroken strings of sixteen or more letters, digits and a few signs
that hold a digit. Most are not secrets: card numbers, checksums in prose, joined
words. A random forest trained on labelled findings tells them apart by the
candidate's length, how often it changes between letters and digits, how much
of it a dictionary covers, where it was found and which words stand beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.bytetext import text_rows

DICTIONARY = 3000
FINDINGS = 50_000
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_WORD = re.compile(r"[a-z]{3,}")
_NUMBERS = ("length", "changes", "digits", "covered", "quoted", "assigned")


def _kind(sign: str) -> str:
    return "9" if sign.isdigit() else "A" if sign.isupper() else "a" if sign.islower() else "-"


def common_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY) -> frozenset[str]:
    """The corpus's most frequent plain words of three letters or more."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\b([a-z]{3,})\b"))).alias("word"))
    return frozenset(r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect())


def candidates(docs: DataFrame, dictionary: frozenset[str], key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: its document, place, value and the features the forest uses.

    Null texts have none. A null path counts as a path of its own.
    """
    fields = "doc_id long, first int, last int, value string, path string, before string, after string, length double, changes double, digits double, covered double, quoted double, assigned double"
    names = [f.split()[0] for f in fields.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, place, value in zip(*(c.to_pylist() for c in batch.columns)):
                for m in _CANDIDATE.finditer(value or ""):
                    own = m.group()
                    if not re.search("[0-9]", own):
                        continue
                    left, right = value[max(0, m.start() - 60) : m.start()], value[m.end() : m.end() + 60]
                    kinds = [_kind(c) for c in own]
                    words = re.findall(r"\w+", left.lower())
                    rows.append((
                        doc, m.start(), m.end(), own, place or "", words[-1] if words else "", next(iter(re.findall(r"\w+", right.lower())), ""), float(len(own)),
                        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(own), kinds.count("9") / len(own),
                        sum(len(w) for w in _WORD.findall(own.lower()) if w in dictionary) / len(own), float(left[-1:] in ("'", '"')), float(left.rstrip("'\" ")[-1:] in ("=", ":"))))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}
    schema = pa.schema([(name, kinds[f.split()[1]]) for name, f in zip(names, fields.split(", "))])
    return text_rows(docs).select(F.col(key).cast("long"), F.col(path).cast("string"), F.col(text)).mapInArrow(find, fields)


def certain_labels(found: DataFrame) -> DataFrame:
    """found with is_secret: 1 for the known forms of credentials, 0 for plain numbers and joined words, null for all else."""
    hexadecimal = F.lower("value").rlike(r"^[0-9a-f]{32,64}$") & (F.col("quoted") == 1) & (F.col("assigned") == 1)
    known = F.col("value").rlike(r"^(AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|[sr]k_live_[A-Za-z0-9]{24,})$")
    harmless = F.col("value").rlike(r"^[0-9=_-]+$") | (F.col("covered") >= 0.6)
    return found.withColumn("is_secret", F.when(known | hexadecimal, 1).when(harmless, 0))


def train(findings: DataFrame, rows: int = FINDINGS) -> PipelineModel | float:
    """A forest fitted on labelled findings: rows of `candidates` with is_secret 0 or 1.

    About `rows` findings are used, chosen by a hash of their value. Where all
    have one label, that label is the result; without findings it is 0.
    """
    marks = findings.filter("is_secret in (0, 1)").withColumn("label", F.col("is_secret").cast("double"))
    count, least, most = marks.agg(F.count("*"), F.min("label"), F.max("label")).first()
    if least == most:
        return most or 0.0
    share = min(1.0, rows / count)
    marks = marks.filter(F.pmod(F.xxhash64("value", "doc_id"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    return Pipeline(stages=[
        FeatureHasher(inputCols=["path", "before", "after"], outputCol="words", numFeatures=64),
        VectorAssembler(inputCols=[*_NUMBERS, "words"], outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=6, seed=3, subsamplingRate=0.7),
    ]).fit(marks)


def score(found: DataFrame, forest: PipelineModel | float) -> DataFrame:
    """found with the forest's probability that each candidate is a secret, or the only label that `train` saw."""
    if isinstance(forest, float):
        return found.withColumn("score", F.lit(forest))
    return forest.transform(found).withColumn("score", vector_to_array("probability")[1]).select(*found.columns, "score")

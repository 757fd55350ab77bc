"""Files read in many ranges give the rows of the same files read by one task each."""

from __future__ import annotations

import random

import pytest

from clinlake.sources import csv_ranges, staged_csv
from clinlake.schemas import BRONZE_COLUMNS


@pytest.fixture
def tiny_ranges(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "997")
    yield
    for n, v in old.items():
        spark.conf.set(n, v)


def _write(path, rng: random.Random, rows: int, end: str) -> None:
    """Made-up rows for the test: quotes, commas and line breaks of every kind inside quoted fields."""
    pieces = ["a", "é", " ", ",", '""', "\n", "\r\n", "\n\n", "word", "NULL"]
    lines = [",".join(BRONZE_COLUMNS["patients"])]
    for i in range(rows):
        fields = [f"p{i}"] + [rng.choice(["", "null", "x", "2" * 51,
                                          '"' + "".join(rng.choices(pieces, k=rng.choice([0, 3, 3, 90, 900]))) + '"'])
                              for _ in range(rng.choice([1, 7, 9]))]
        lines.append(",".join(fields))
        if rng.random() < 0.1:
            lines.append("")
    path.write_bytes((end.join(lines) + rng.choice(["", end])).encode())


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_ranges_equal_one_task(spark, tmp_path, tiny_ranges, end):
    rng = random.Random(7)
    for name, rows in (("one", 30), ("two words", 10), ("header", 0)):
        (tmp_path / name).mkdir()
        _write(tmp_path / name / "patients.csv", rng, rows, end)
    paths = [str(p) for p in tmp_path.glob("*/patients.csv")]
    pieces = csv_ranges.record_pieces(spark, paths)
    pieces.write.parquet(str(tmp_path / "pieces"))
    pieces = spark.read.parquet(str(tmp_path / "pieces"))
    assert pieces.select("path", "range_start").distinct().count() > 10
    assert pieces.filter("NOT begins AND NOT ends").count() > 0
    split = staged_csv.parse_csv_records(csv_ranges.joined_records(pieces), "patients")
    whole = staged_csv.read_csv_files(spark, paths, "patients")
    assert split.columns == whole.columns
    assert whole.count() == 40
    # In files with CRLF lines the one-task reader turns quoted CRLF into LF; ranges keep them as written.
    got = [repr(r) if end == "\n" else repr(r).replace(r"\r\n", r"\n") for r in split.collect()]
    assert sorted(got) == sorted(map(repr, whole.collect()))

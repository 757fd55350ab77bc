"""Comparing query results as bags of rows, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["patients", "encounters", "conditions", "medications", "fhir_bundles",
          "staged_csv_lines", "medication_dispenses", "encounter_discharges"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_bag(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs {len(e)} expected"
    for x, y in zip(a, e):
        assert len(x) == len(y), f"{label}: width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), f"{label}: {x} != {y}"
            else:
                assert u == v, f"{label}: {x} != {y}"

"""Staged CSV: the loader's rules, the gzip export round trip and the loads and merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinlake.plans import loads
from clinlake.schemas import BRONZE_COLUMNS, bronze_schema
from clinlake.sources import staged_csv
from clinlake.storage import TableStore

AT = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


@pytest.fixture(scope="module")
def staged(spark):
    long_date = "2020-01-01T00:00:00Z" + "x" * 40
    # Made-up staged files for the test.
    return _lines(spark, {
        "delivery_2025-02-03/site000/patients.csv": [
            ",".join(BRONZE_COLUMNS["patients"]),
            'p1,"Ann, Jr","O""Neil",1980-01-01,female,City,ST,02134',
            "p2,NULL,null,Null,,x,y",
            "p3,a,b,1980,male,c,d,00001,extra",
            f"p4,a,b,{long_date},male,c,d,1",
            "",
        ],
        "delivery_2025-02-10/site001/encounters_resend.csv": [
            ",".join(BRONZE_COLUMNS["encounters"]),
            "e1,p1,2023-01-01T10:00:00Z,,finished,IMP,Stay",
        ],
        "delivery_2025-02-10/site001/conditions.csv": [",".join(BRONZE_COLUMNS["conditions"])],
    })


def test_parse_rules(staged):
    parsed = staged_csv.parse_staged_lines(staged)
    p = {r["patient_id"]: r for r in staged_csv.accepted_rows(parsed, "patients").collect()}
    assert sorted(p) == ["p1", "p2", "p3"]
    assert (p["p1"]["first_name"], p["p1"]["last_name"], p["p1"]["postal_code"]) == ("Ann, Jr", 'O"Neil', "02134")
    assert (p["p2"]["first_name"], p["p2"]["last_name"], p["p2"]["birth_date"], p["p2"]["gender"]) == (None, None, "Null", None)
    assert p["p2"]["postal_code"] is None
    assert p["p3"]["postal_code"] == "00001"
    rejected = staged_csv.rejected_lines(parsed).collect()
    assert [(r["line_number"], r["table_name"]) for r in rejected] == [(5, "patients")]
    e = staged_csv.accepted_rows(parsed, "encounters").collect()
    assert [(r["encounter_id"], r["end"]) for r in e] == [("e1", None)]


def test_load_counts(staged):
    counts = {r["file_name"]: (r["table_name"], r["rows_loaded"], r["rows_rejected"])
              for r in staged_csv.load_counts(staged_csv.parse_staged_lines(staged), staged).collect()}
    assert counts == {"delivery_2025-02-03/site000/patients.csv": ("patients", 3, 1),
                      "delivery_2025-02-10/site001/encounters_resend.csv": ("encounters", 1, 0),
                      "delivery_2025-02-10/site001/conditions.csv": ("conditions", 0, 0)}


def test_csv_field_quoting(spark):
    df = spark.createDataFrame([("a",), ("a,b",), ('say "hi"',), (" lead",), ("trail ",),
                                ("two\nlines",), (None,)], "v string")
    got = [r["f"] for r in df.select(staged_csv.csv_field(F.col("v")).alias("f")).collect()]
    assert got == ["a", '"a,b"', '"say ""hi"""', '" lead"', '"trail "', '"two\nlines"', ""]


def test_export_round_trip(spark, odd_dir, tmp_path):
    from clinlake.sources.tables import read_bronze
    bronze = {t: read_bronze(spark, odd_dir, t) for t in BRONZE_COLUMNS}
    out = TableStore(spark, str(tmp_path / "export"))
    written = {r["table_name"]: r["rows_written"]
               for r in loads.bronze_csv_export(spark, bronze, out).collect()}
    for table, cols in BRONZE_COLUMNS.items():
        assert written[table] == bronze[table].count()
        files = [p for p in out.paths(f"{table}_csv")]
        assert len(files) == 1
        assert spark.read.text(files[0]).first()["value"] == ",".join(cols)
        back = staged_csv.read_csv_files(spark, files, table).filter("NOT rejected").select(cols)
        expect = bronze[table].select(*[F.when(~F.col(c).isin("NULL", "null"), F.col(c)).alias(c)
                                        for c in cols])
        dates = [c for c in staged_csv.DATE_COLUMNS[table]]
        for d in dates:
            expect = expect.filter(F.coalesce(F.length(d) <= 50, F.lit(True)))
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expect.collect()), key=repr)


def test_csv_folder_load_keeps_line_breaks(spark, tmp_path):
    """A folder of one plain and one gzip file; the other tables have no file and stay empty."""
    import gzip
    long_date = "2" * 51
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "patients.csv").write_text(
        "patient_id,first_name,last_name,birth_date,gender,city,state,postal_code\n"
        'p1," Ann ","O""Neil, Jr",1980,NULL,"New\nTown",null,01234\n'
        "\n"
        "p2,Short\n"
        f"p3,Late,Date,{long_date},,,,\n"
        "p4,a,b,1990,male,c,d,e,one,too many\n")
    with gzip.open(tmp_path / "in" / "conditions.csv.gz", "wt", newline="") as f:
        f.write('condition_id,patient_id,encounter_id,code,description,onset_date,recorded_date\nc1,p1,e1,7,"a\r\nb\n\nc",,\n')
    store = TableStore(spark, str(tmp_path / "out"))
    files = staged_csv.csv_folder_files(spark, str(tmp_path / "in"))
    report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in loads.csv_folder_load(spark, files, store).collect()}
    rows = {r["patient_id"]: tuple(r)[1:8] for r in store.read("patients").collect()}
    assert rows == {"p1": (" Ann ", 'O"Neil, Jr', "1980", None, "New\nTown", None, "01234"),
                    "p2": ("Short", None, None, None, None, None, None), "p4": ("a", "b", "1990", "male", "c", "d", "e")}
    assert store.read("conditions").first()["description"] == "a\r\nb\n\nc"
    assert [r["file_name"] for r in store.read("rejected_patients").collect()] == ["patients.csv"]
    assert report["patients", "city"] == (3, 1, 9)
    assert report["medications", "status"] == (0, 0, 0)
    assert len(report) == sum(len(c) for c in BRONZE_COLUMNS.values())


def _store_with(spark, tmp_path, name, bronze):
    store = TableStore(spark, str(tmp_path / name))
    for t, df in bronze.items():
        store.replace(df, t)
    return store


def _empty_bronze(spark):
    return {t: spark.createDataFrame([], bronze_schema(t)) for t in BRONZE_COLUMNS}


def test_append_twice_adds_twice_and_replace_is_idempotent(spark, staged, tmp_path):
    store = _store_with(spark, tmp_path, "a", _empty_bronze(spark))
    r1 = {r["table_name"]: r for r in loads.bronze_append_load(spark, staged, store, AT).collect()}
    r2 = {r["table_name"]: r for r in loads.bronze_append_load(spark, staged, store, AT).collect()}
    assert (r1["patients"]["rows_after"], r2["patients"]["rows_before"],
            r2["patients"]["rows_after"]) == (3, 3, 6)
    rep = _store_with(spark, tmp_path, "r", _empty_bronze(spark))
    loads.bronze_replace_load(spark, staged, rep, AT)
    first = sorted(map(tuple, rep.read("patients").collect()))
    again = {r["table_name"]: r for r in loads.bronze_replace_load(spark, staged, rep, AT).collect()}
    assert again["patients"]["rows_before"] == 3 and again["patients"]["rows_after"] == 3
    assert sorted(map(tuple, rep.read("patients").collect())) == first


def test_patient_upsert_newest_wins_and_is_idempotent(spark, staged, tmp_path):
    old = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    bronze = spark.createDataFrame(
        [("p1", "Old", "Name", None, None, None, None, None, old),
         ("p9", "Keep", "Me", None, None, None, None, None, old),
         (None, "No", "Key", None, None, None, None, None, old)], bronze_schema("patients"))
    bundles = spark.createDataFrame([], "file_name string, received_at timestamp, content string")
    store = TableStore(spark, str(tmp_path / "u"))
    merged = {r["patient_id"]: r for r in loads.bronze_patient_upsert(
        spark, bronze, staged, bundles, store).collect()}
    assert sorted(merged) == ["p1", "p2", "p3", "p9"]
    assert merged["p1"]["first_name"] == "Ann, Jr"
    assert merged["p9"]["_loaded_at"].year == 2020
    store2 = TableStore(spark, str(tmp_path / "u2"))
    again = loads.bronze_patient_upsert(spark, store.read("patients"), staged, bundles, store2)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(
        map(tuple, store.read("patients").collect()), key=repr)


def test_delivery_upsert_counts_and_law(spark, staged, tmp_path):
    old = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    bronze = _empty_bronze(spark)
    bronze["patients"] = spark.createDataFrame(
        [("p1", "Ann, Jr", 'O"Neil', "1980-01-01", "female", "City", "ST", "02134", old),
         ("p2", "x", None, None, None, None, None, None, old),
         ("p2", "y", None, None, None, None, None, None, old),
         (None, "z", None, None, None, None, None, None, old)], bronze_schema("patients"))
    bundles = spark.createDataFrame([], "file_name string, received_at timestamp, content string")
    store = TableStore(spark, str(tmp_path / "d"))
    r = {x["table_name"]: x for x in loads.bronze_delivery_upsert(
        spark, bronze, staged, bundles, store).collect()}
    assert (r["patients"]["inserted"], r["patients"]["updated"], r["patients"]["unchanged"],
            r["patients"]["rows_after"]) == (1, 1, 1, 4)
    merged = {t: store.read(t) for t in BRONZE_COLUMNS}
    store2 = TableStore(spark, str(tmp_path / "d2"))
    r2 = {x["table_name"]: x for x in loads.bronze_delivery_upsert(
        spark, merged, staged, bundles, store2).collect()}
    assert (r2["patients"]["inserted"], r2["patients"]["updated"], r2["patients"]["unchanged"]) == (0, 0, 3)
    assert sorted(map(tuple, store2.read("patients").collect()), key=repr) == sorted(
        map(tuple, merged["patients"].collect()), key=repr)


def test_single_csv_file_starts_with_its_header_and_is_not_sorted(spark, tmp_path):
    df = spark.range(3000).selectExpr("cast(id as string) a", "'x,y' b").repartition(7)
    for name, rows in (("full", df), ("empty", df.limit(0))):
        out = staged_csv.single_csv_file(rows, ["a", "b"])
        assert "Sort" not in out._jdf.queryExecution().executedPlan().toString()
        out.write.text(str(tmp_path / name))
        (file,) = (tmp_path / name).glob("*.txt")
        lines = file.read_text().splitlines()
        assert lines[0] == "a,b"
        assert sorted(lines[1:]) == sorted(f'{r["a"]},"x,y"' for r in rows.collect())


def test_export_is_one_file_packed_by_all_tasks(spark, tmp_path, monkeypatch):
    import gzip
    bronze = {t: spark.range(0, 300, 1, 6).select(*[F.col("id").cast("string").alias(c) for c in cols]) for t, cols in BRONZE_COLUMNS.items()}
    monkeypatch.setattr(staged_csv, "single_csv_file", None)  # its one task would read a whole table
    out = TableStore(spark, str(tmp_path))
    assert {r["rows_written"] for r in loads.bronze_csv_export(spark, bronze, out).collect()} == {300}
    for table, cols in BRONZE_COLUMNS.items():
        (file,) = tmp_path.glob(f"{table}_csv/*/part-*")
        packed = file.read_bytes()
        assert packed.count(b"\x1f\x8b\x08") >= 7  # the header and six tasks' lines
        assert gzip.decompress(packed).decode().splitlines() == [",".join(cols), *[",".join([str(i)] * len(cols)) for i in range(300)]]
        assert spark.read.csv(out.paths(f"{table}_csv"), header=True).count() == 300

"""Results do not depend on the session time zone or on how the data is partitioned."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinlake import queries

NAMES = ["mart_encounter_stats", "int_readmission_windows", "encounter_volume_monthly",
         "patient_timeline", "visit_gaps", "readmission_episodes", "mart_adherence_summary"]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def baseline(spark, odd_dir):
    return {n: _bag(getattr(queries, n)(spark, odd_dir)) for n in NAMES}


@settings(max_examples=4, deadline=None)
@given(zone=st.sampled_from(["America/New_York", "Asia/Kolkata", "Pacific/Apia"]),
       partitions=st.sampled_from([1, 3, 17]))
def test_independent_of_zone_and_partitioning(spark, odd_dir, baseline, zone, partitions):
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        for n in NAMES:
            assert _bag(getattr(queries, n)(spark, odd_dir)) == baseline[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


_field = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"xé')), min_size=0, max_size=8),
    st.sampled_from(["NULL", "null", "Null", "02134", " lead", "trail "]))


@settings(max_examples=5, deadline=None)
@given(rows=st.lists(st.tuples(*[_field] * 8), min_size=1, max_size=25))
def test_csv_encoding_round_trips(spark, rows):
    from pyspark.sql import functions as F

    from clinlake.schemas import BRONZE_COLUMNS, text_schema
    from clinlake.sources import staged_csv
    rows = [("k",) + r[1:] for r in rows]
    df = spark.createDataFrame(rows, text_schema("patients"))
    cols = BRONZE_COLUMNS["patients"]
    lines = staged_csv.csv_lines(df, cols).filter("_ord = 1").select(
        F.lit("patients.csv").alias("file_name"), F.lit(2).cast("long").alias("line_number"),
        F.col("value").alias("line"))
    back = staged_csv.accepted_rows(staged_csv.parse_staged_lines(lines), "patients")

    def loaded(v):
        return None if v in ("", "NULL", "null") else v
    want = sorted((tuple(loaded(v) for v in r) for r in rows), key=repr)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == want

"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("clinlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clinlake-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def untied_odd_dir(odd_dir, tmp_path_factory) -> str:
    """The odd folder without rows that differ from another row of the same key and load time.

    Either of such rows may count as current, so results on them cannot be compared.
    """
    folder = tmp_path_factory.mktemp("untied") / "odd"
    shutil.copytree(odd_dir, folder, copy_function=shutil.copyfile)
    folder.chmod(0o755)
    for table, key in (("encounters", "encounter_id"), ("conditions", "condition_id"), ("medications", "medication_id"),
                       ("medication_dispenses", "dispense_id"), ("encounter_discharges", "encounter_id")):
        (folder / f"{table}.parquet").unlink()
        duckdb.sql(f"""COPY (SELECT * FROM '{odd_dir}/{table}.parquet' t WHERE {key} IS NULL OR
            (SELECT count(DISTINCT u) FROM '{odd_dir}/{table}.parquet' u WHERE u.{key} = t.{key} AND u._loaded_at = t._loaded_at) = 1)
            TO '{folder}/{table}.parquet'""")
    return str(folder)

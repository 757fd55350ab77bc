"""Reading the raw tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.schemas import BRONZE_COLUMNS, LOADED_AT


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet dataset `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A bronze table with its columns in table order and the load-time stamp last."""
    df = read_table(spark, data_dir, table)
    return df.select(*[F.col(c) for c in BRONZE_COLUMNS[table]], F.col(LOADED_AT))

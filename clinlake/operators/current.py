"""Latest version per key of tables loaded by repeated, appending loads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.schemas import LOADED_AT


def _tie_break(df: DataFrame, key: str, version: str) -> list:
    """Order among equally new rows, the same each time a task is repeated.

    Rows read from files are told apart by their place there, so a query reads
    only the columns it uses. Derived rows have no place; all columns decide.
    """
    place = [F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")]
    try:
        df.select(*place)
        return place
    except AnalysisException:
        return [F.col(c).asc_nulls_first() for c in df.columns if c not in (key, version)]


def current_rows(df: DataFrame, key: str, version: str = LOADED_AT) -> DataFrame:
    """Per non-null key, the row with the greatest `version`; rows without key are dropped.

    `row_number() ... = 1` plans as a partial WindowGroupLimit before the
    shuffle, so re-sent copies are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last(),
                                        *_tie_break(df, key, version))
    return (df.filter(F.col(key).isNotNull())
              .withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def key_versions(df: DataFrame, key: str, version: str = LOADED_AT) -> DataFrame:
    """Per non-null key: its greatest version and the number of rows holding it."""
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(version).alias(version), F.count(F.lit(1)).alias("copies")))

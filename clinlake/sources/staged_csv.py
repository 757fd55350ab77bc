"""Staged CSV deliveries: parsing, the loader's rules, and CSV export.

Input is one row per physical line (file_name, line_number, line), as a
table of staged lines or read from a folder. Line 1 of each file is the
header; empty lines are skipped. Fields are comma separated, a field in
double quotes may hold commas, and two quotes inside stand for one. The
loader's rules:

- '', 'NULL' and 'null' become NULL ('Null' stays text);
- a short row is padded with NULL and a long one cut to the table's columns;
- a row whose date text is longer than 50 characters is rejected, and
  loading goes on with the next row;
- a file's table is its base name before '.csv', minus a '_resend' suffix.

Every line parses independently, so the work splits across any number of
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.schemas import BRONZE_COLUMNS, DATE_COLUMNS, MAX_DATE_TEXT

# Text values the loader reads as NULL.
NULL_TOKENS = ["", "NULL", "null"]

_WIDTH = max(len(c) for c in BRONZE_COLUMNS.values())
_GENERIC = ", ".join(f"c{i} string" for i in range(_WIDTH))
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Layout of `parse_staged_lines` output.
PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
     T.StructField("line", T.StringType()), T.StructField("table_name", T.StringType())]
    + [T.StructField(f"c{i}", T.StringType()) for i in range(_WIDTH)]
    + [T.StructField("rejected", T.BooleanType())])


def file_table(file_name: Column) -> Column:
    """Bronze table of a staged file: base name before '.csv' without '_resend'."""
    base = F.regexp_extract(file_name, r"([^/]+)\.csv$", 1)
    return F.regexp_replace(base, "_resend$", "")


def delivery_date(file_name: Column) -> Column:
    """The date in a 'delivery_<YYYY-MM-DD>/' folder of the file name, if any."""
    d = F.regexp_extract(file_name, r"delivery_(\d{4}-\d{2}-\d{2})", 1)
    return F.when(d != "", d).try_cast("date")


def null_tokens(c: Column) -> Column:
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_staged_lines(lines: DataFrame) -> DataFrame:
    """Data lines parsed into generic columns c0..c7 with the table and the rejection flag."""
    data = lines.filter((F.col("line_number") > 1) & (F.col("line") != ""))
    parsed = data.select(
        "file_name", "line_number", "line",
        file_table(F.col("file_name")).alias("table_name"),
        F.from_csv("line", _GENERIC, _CSV_OPTIONS).alias("_p"))
    cols = [null_tokens(F.col(f"_p.c{i}")).alias(f"c{i}") for i in range(_WIDTH)]
    parsed = parsed.select("file_name", "line_number", "line", "table_name", *cols)
    rejected = None
    for table, names in BRONZE_COLUMNS.items():
        long_date = None
        for d in DATE_COLUMNS[table]:
            i = names.index(d)
            cond = F.coalesce(F.length(f"c{i}") > MAX_DATE_TEXT, F.lit(False))
            long_date = cond if long_date is None else (long_date | cond)
        branch = (F.col("table_name") == table) & long_date
        rejected = branch if rejected is None else (rejected | branch)
    known = F.col("table_name").isin(*BRONZE_COLUMNS)
    return parsed.withColumn("rejected", known & rejected).filter(known)


def accepted_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Accepted rows of one table, with the bronze text columns in order."""
    names = BRONZE_COLUMNS[table]
    return parsed.filter((F.col("table_name") == table) & ~F.col("rejected")).select(
        *[F.col(f"c{i}").alias(n) for i, n in enumerate(names)])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their file name, line number and table."""
    return parsed.filter("rejected").select("file_name", "line_number", "table_name", "line")


def load_counts(parsed: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per staged file: its table, rows loaded and rows rejected.

    With `lines`, files that hold no data line (a header only) are listed too, with zeros.
    """
    counts = parsed.groupBy("file_name", "table_name").agg(
        F.count_if(~F.col("rejected")).cast("long").alias("rows_loaded"),
        F.count_if("rejected").cast("long").alias("rows_rejected"))
    if lines is None:
        return counts
    files = (lines.select("file_name").distinct()
             .withColumn("table_name", file_table(F.col("file_name")))
             .filter(F.col("table_name").isin(*BRONZE_COLUMNS)))
    return files.join(counts, ["file_name", "table_name"], "left").select(
        "file_name", "table_name",
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"))


def read_csv_files(spark: SparkSession, paths: list[str], table: str, name: Column | None = None) -> DataFrame:
    """Rows of one table's CSV files, plain or gzip, with their file name (or `name`) and the rejection flag.

    The loader's rules hold, but a quoted field may hold line breaks. A file is
    therefore read by one task, row by row; `csv_ranges` splits large plain files.
    """
    names = BRONZE_COLUMNS[table]
    rows = (spark.read.schema(", ".join(f"`{c}` string" for c in names))
            .options(header=True, multiLine=True, enforceSchema=True, maxCharsPerColumn=-1, **_CSV_OPTIONS).csv(paths))
    return _checked(rows, F.col("_metadata.file_name") if name is None else name, table)


def parse_csv_records(records: DataFrame, table: str) -> DataFrame:
    """The rows of `read_csv_files` from records (path, text) of one table's files."""
    names = ", ".join(f"`{c}` string" for c in BRONZE_COLUMNS[table])
    fields = F.from_csv("text", names, {**_CSV_OPTIONS, "multiLine": "true", "maxCharsPerColumn": "-1"})
    return _checked(records.select("path", fields.alias("fields")).select("path", "fields.*"), F.substring_index("path", "/", -1), table)


def _checked(rows: DataFrame, file_name: Column, table: str) -> DataFrame:
    rows = rows.select(file_name.alias("file_name"), *[null_tokens(F.col(c)).alias(c) for c in BRONZE_COLUMNS[table]])
    too_long = [F.coalesce(F.length(d) > MAX_DATE_TEXT, F.lit(False)) for d in DATE_COLUMNS[table]]
    return rows.withColumn("rejected", F.array_contains(F.array(*too_long), True))


def csv_folder_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of a folder by the bronze table they are named after (`patients.csv`, `patients.csv.gz`)."""
    jvm = spark.sparkContext._jvm
    found = {}
    for table in BRONZE_COLUMNS:
        pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.csv*")
        fs = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        found[table] = [f.getPath().toString() for f in fs.globStatus(pattern) or []]
    return found


def csv_field(c: Column) -> Column:
    """One field as CSV text: NULL is empty; commas, quotes, line breaks or edge spaces are quoted."""
    needs_quotes = c.rlike(r'[,"\r\n]') | c.startswith(" ") | c.endswith(" ")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def csv_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """One line per row, as a single `value` column."""
    return df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in columns]).alias("value"))


def csv_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """The header line then one line per row, as a single `value` column with an order key."""
    header = df.sparkSession.createDataFrame([(",".join(columns), 0)], "value string, _ord int")
    return header.unionByName(csv_rows(df, columns).withColumn("_ord", F.lit(1)))


def single_csv_file(df: DataFrame, columns: list[str]) -> DataFrame:
    """The lines of one CSV file, header first, in a single partition for a text writer.

    Lines are formatted in parallel; one task then writes the single file,
    which a gzip stream requires. It passes the lines on as they come, the
    header together with the first, so it holds none of them.
    """
    lines = csv_lines(df, columns)
    header, rows = lines.filter("_ord = 0").select("value"), lines.filter("_ord = 1").select("value")
    if rows.isEmpty():
        return header.coalesce(1)
    # Ids count the rows from 0 in the only partition.
    first = F.monotonically_increasing_id() == 0
    return rows.repartition(1).select(
        F.when(first, F.concat(F.lit(",".join(columns) + "\n"), "value")).otherwise(F.col("value")).alias("value"))

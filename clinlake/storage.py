"""Tables published as committed segments, never deleted in place.

A table is a folder of segment folders:

- `base-<key>`: a full version, written by `replace`;
- `part-<base key>.<tag>.<key>`: rows appended after that base.

A segment counts only once Spark has written its `_SUCCESS` marker, so a
failed or half-written job never shows and the previous version stays
readable. The live rows are the latest base plus, for each tag appended
after it, the latest committed attempt of that tag. Re-running an
interrupted batch under the same tag therefore supersedes the earlier
attempt instead of adding its rows twice. Nothing is removed: superseded
segments stay until an operator prunes them.

Tables that belong together are written through a `batch`: its segments count
only once the batch's own file names them, so readers see all of them or none.

`update` changes the rows of some keys. From then on the table lies in buckets
by a hash of its key, and a base is a list of bucket folders: an update writes
the buckets it touches and lists the others where they are.

`merge` is for large tables of which a load replaces few rows. It leaves the rows
where they lie and writes only the files that hold a replaced row.
"""

from __future__ import annotations

import gzip
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.operators.keys import by_key, key_set
from clinlake.session import cut_lineage

_ZERO_KEY = "0" * 28
_BUCKET = "_bucket"
_LISTING = "_folders.json"


def _new_key() -> str:
    return f"{time.time_ns() // 1000:020d}{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of named tables in a shared file system (HDFS, object store, local)."""

    #: Name of the batch that new segments belong to, if any.
    _batch: str | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch(self) -> "Batch":
        """Tables written through `with store.batch() as b` appear together when the block ends without an error."""
        return Batch(self.spark, self.root)

    def _file(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), path

    def _write_text(self, path: str, text: str) -> None:
        self._write_bytes(path, text.encode())

    def _write_bytes(self, path: str, content: bytes) -> None:
        fs, path = self._file(path)
        out = fs.create(path, False)
        out.write(bytearray(content))
        out.close()

    def _segment(self, start: str) -> str:
        return f"{start}{_new_key()}" + (f"@{self._batch}" if self._batch else "")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        fs, path = self._file(self.table_path(name))
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            seg = st.getPath().getName()
            if st.isDirectory() and seg.startswith(("base-", "part-")) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(seg)
        batches = {seg.partition("@")[2] for seg in out} - {"", self._batch}
        open_ = {b for b in batches if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/_batches/{b}.json"))}
        return [seg for seg in out if seg.partition("@")[2] not in open_]

    def _live(self, name: str) -> tuple[str | None, list[str]]:
        segs = self._committed(name)
        bases = sorted(s for s in segs if s.startswith("base-"))
        base = bases[-1] if bases else None
        base_key = base[5:] if base else _ZERO_KEY
        latest: dict[str, str] = {}
        for s in segs:
            if not s.startswith("part-"):
                continue
            after, tag, key = s[5:].split(".", 2)
            if after == base_key and key > latest.get(tag, ("", ""))[0]:
                latest[tag] = (key, s)
        return base, sorted(s for _, s in latest.values())

    def exists(self, name: str) -> bool:
        base, parts = self._live(name)
        return base is not None or bool(parts)

    def paths(self, name: str) -> list[str]:
        """Folders holding the table's live rows."""
        base, parts = self._live(name)
        listing = self._listing(name, base)
        folders = [base] if base and not listing else listing.get("folders", [])
        return [f"{self.table_path(name)}/{s}" for s in folders + parts]

    def _listing(self, name: str, base: str | None) -> dict:
        """Folders and files of a base, the number of buckets if it has any, and the table's schema; empty for a base that holds its rows itself."""
        fs, path = self._file(f"{self.table_path(name)}/{base}/{_LISTING}")
        if not base or not fs.exists(path):
            return {}
        stream = fs.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's live rows as one DataFrame."""
        paths = self.paths(name)
        if not paths:
            listing = self._listing(name, self._live(name)[0])
            schema = schema or (T.StructType.fromJson(listing["schema"]) if listing else None)
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed data in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
        """Publish df as the table's new version; readers switch once it commits."""
        path = f"{self.table_path(name)}/{self._segment('base-')}"
        self._write(df, path, partition_by, fmt, options)
        return path

    def _joining(self, path: str):
        """The file system of a path if it can join files, else None."""
        fs, path = self._file(path)
        if path.toUri().getScheme() in (None, "file") and hasattr(fs, "getRawFileSystem"):
            fs = fs.getRawFileSystem()  # the layer above it keeps checksums and joins nothing
        return fs if fs.hasPathCapability(path, "fs.capability.paths.concat") else None

    def joins_files(self) -> bool:
        """Whether `replace_with_file` works in this store's file system."""
        return self._joining(self.root) is not None

    def replace_with_file(self, lines: DataFrame, name: str, first: str) -> str:
        """Publish the `first` line and then all `lines` as one gzip text file, the table's new version.

        Every task packs its own lines. Gzip files in a row are a gzip file
        themselves, so the file system only has to join them.
        """
        parts = f"{self.table_path(name)}/data-{_new_key()}"
        self._write(lines, parts, None, "text", {"compression": "gzip"})
        self._write_bytes(f"{parts}/first.gz", gzip.compress(f"{first}\n".encode()))
        path = f"{self.table_path(name)}/{self._segment('base-')}"
        fs, jvm = self._joining(self.root), self.spark.sparkContext._jvm
        folder, target = jvm.org.apache.hadoop.fs.Path(parts), jvm.org.apache.hadoop.fs.Path(f"{path}/part-00000.txt.gz")
        names = sorted(n for f in fs.listStatus(folder) if (n := f.getPath().getName()).startswith("part-"))
        joined = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(names) + 1)
        for i, part in enumerate(["first.gz", *names]):
            joined[i] = jvm.org.apache.hadoop.fs.Path(folder, part)
        fs.create(target, False).close()
        fs.concat(target, joined)
        self._write_text(f"{path}/_SUCCESS", "")
        fs.delete(folder, True)  # written above; some file systems copy the parts
        return path

    def update(self, name: str, key: list[str], gone: DataFrame, new: DataFrame, buckets: int = 64) -> int:
        """Replace the rows whose key columns equal a row of `gone` by the rows of `new`; returns the buckets written.

        Only buckets that hold such a key are read and written again. The first
        update of a table, and one after rows were appended, writes all of them.
        """
        base, parts = self._live(name)
        listing = {} if parts else self._listing(name, base)
        listing = listing if "buckets" in listing else {}
        count = listing.get("buckets", buckets)
        bucket = F.pmod(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key]), F.lit(count)).cast("int")
        hit = sorted(r[0] for r in gone.select(*key).union(new.select(*key)).select(bucket).distinct().collect())
        if not hit:
            return 0
        old, kept = self.read(name), []
        if listing:
            kept = [f for f in listing["folders"] if int(f.rpartition("=")[2]) not in hit]
            touched = [f"{self.table_path(name)}/{f}" for f in listing["folders"] if f not in kept]
            old = self.spark.read.schema(old.schema).parquet(*touched) if touched else old.limit(0)
        data = f"data-{_new_key()}"
        merged = by_key(old, gone, key, "left_anti").unionByName(new.select(*old.columns)).withColumn(_BUCKET, bucket)
        self._write(merged.repartition(_BUCKET), f"{self.table_path(name)}/{data}", [_BUCKET], "parquet", None)
        fs, path = self._file(f"{self.table_path(name)}/{data}")
        written = sorted(f"{data}/{f.getPath().getName()}" for f in fs.listStatus(path) if f.isDirectory())
        self._list(name, old.schema, kept + written, buckets=count)
        return len(hit) if listing else count

    def merge(self, name: str, key: str, new: DataFrame) -> DataFrame:
        """Put `new` rows in the place of rows with the same key; returns the rows they replaced.

        Only hashes of the keys are shuffled to find the replaced rows. Files that
        hold one are written again by the tasks that read them.
        """
        rows, hashed = self.read(name), F.xxhash64(key).alias("_hash")
        common = key_set(rows.select(hashed).join(new.select(hashed), "_hash", "left_semi"))
        alike = rows.select("*", F.col("_metadata.file_name").alias("_file"), hashed).join(common, "_hash", "left_semi").drop("_hash")
        old = cut_lineage(by_key(alike, new, [key]))
        hit = {r["_file"] for r in old.select("_file").distinct().collect()}
        if not hit:
            self.append(new.select(*rows.columns), name)
            return old.drop("_file")
        kept, touched = [], []
        for folder in self.paths(name):
            fs, path = self._file(folder)
            for file in fs.listStatus(path):
                file = file.getPath().getName()
                if not file.startswith(("_", ".")):
                    (touched if file in hit else kept).append(folder if folder.endswith(f"/{file}") else f"{folder}/{file}")
        left = by_key(self.spark.read.schema(rows.schema).parquet(*touched), key_set(old.select(key)), [key], "left_anti")
        data, top = f"data-{_new_key()}", len(self.table_path(name)) + 1
        self._write(left.unionByName(new.select(*rows.columns)), f"{self.table_path(name)}/{data}", None, "parquet", None)
        self._list(name, rows.schema, [f[top:] for f in kept] + [data])
        return old.drop("_file")

    def _list(self, name: str, schema: T.StructType, folders: list[str], **more: int) -> None:
        """Publish a base that consists of rows written elsewhere in the table's folder."""
        base = f"{self.table_path(name)}/{self._segment('base-')}"
        self._write_text(f"{base}/{_LISTING}", json.dumps({**more, "schema": schema.jsonValue(), "folders": folders}))
        self._write_text(f"{base}/_SUCCESS", "")

    def append(self, df: DataFrame, name: str, tag: str | None = None) -> str:
        """Add df's rows after the current base; a repeated tag supersedes its earlier attempt."""
        base, _ = self._live(name)
        base_key = base[5:] if base else _ZERO_KEY
        tag = tag if tag is not None else _new_key()
        if "." in tag:
            raise ValueError("append tags may not contain '.'")
        path = f"{self.table_path(name)}/{self._segment(f'part-{base_key}.{tag}.')}"
        self._write(df, path, None, "parquet", None)
        return path

    @staticmethod
    def _write(df: DataFrame, path: str, partition_by, fmt: str, options) -> None:
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.format(fmt).save(path)


class Batch(TableStore):
    """Writes to a store that appear all at once. The batch itself already reads them."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._batch = _new_key()
        self._written: list[str] = []

    def _segment(self, start: str) -> str:
        self._written.append(name := super()._segment(start))
        return name

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, error, *_) -> None:
        if error is None:
            self._write_text(f"{self.root}/_batches/{self._batch}.tmp", json.dumps({"segments": self._written}))
            fs, path = self._file(f"{self.root}/_batches/{self._batch}.tmp")
            fs.rename(path, self._file(f"{self.root}/_batches/{self._batch}.json")[1])

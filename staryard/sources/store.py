"""Stored tables that are published whole: immutable Parquet folders plus numbered manifests.

Layout of a table at ``path``::

    path/_manifests/0000000001.json     one manifest per published version
    path/data/<write id>/__part=<key>/  Parquet files written by one Spark job

A manifest names the schema and, for every partition key, the folder holding that
partition's rows. Writing a new version never touches the folders of older versions:
the job writes new folders, and only then publishes the manifest by an atomic rename.
Readers always read the highest published manifest, so the table is readable and whole
at every moment; a job stopped mid-write leaves unreferenced folders behind and the
previous version in place, and simply running it again gives the result of one clean run.

Tables can be partitioned by the month of a date column (NULL dates get a partition of
their own). A refresh then rewrites only the months it touches, and the latest business
date is read from the newest month alone.

This is deliberately small: one writer at a time, no transaction log replay, no
compaction. Where the catalog offers ``MERGE INTO`` (Delta Lake, Iceberg) that is the
better home for the same data; this store needs nothing beyond Parquet and a Hadoop
file system (HDFS, S3A, GCS or local).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.session import free_shuffles

PART_COLUMN = "__part"
NULL_PART = "__null__"
WHOLE_TABLE = "__all__"
_HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


class _FileSystem:
    """The few Hadoop FileSystem calls the store needs, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = root.getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def list_names(self, path: str, dirs_only: bool = False) -> list[str]:
        if not self.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(self._p(path)):
            if dirs_only and not status.isDirectory():
                continue
            out.append(status.getPath().getName())
        return out

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write ``text`` to a hidden file, then rename it to ``path``; fail if it exists."""
        target = self._p(path)
        if self._fs.exists(target):
            raise FileExistsError(f"{path} was published by another writer")
        tmp = self._p(f"{path.rsplit('/', 1)[0]}/.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, target):
            self._fs.delete(tmp, False)
            raise FileExistsError(f"could not publish {path}")

    def delete(self, path: str) -> None:
        self._fs.delete(self._p(path), True)

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))


@dataclass
class Manifest:
    """One published version of a stored table."""

    version: int
    schema: T.StructType
    parts: dict[str, list[str]]
    partition_by: str | None = None
    published_at: str = ""
    progress: dict = field(default_factory=dict)

    def folders(self, keys: list[str] | None = None) -> list[str]:
        """Folders of some partitions, or of all, below the table's path."""
        return [folder for key in (self.parts if keys is None else keys) for folder in self.parts[key]]

    def to_json(self) -> str:
        return json.dumps({
            "version": self.version, "schema": json.loads(self.schema.json()), "parts": self.parts,
            "partition_by": self.partition_by, "published_at": self.published_at,
            "progress": self.progress,
        }, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> Manifest:
        d = json.loads(text)
        return Manifest(d["version"], T.StructType.fromJson(d["schema"]), d["parts"], d.get("partition_by"),
                        d.get("published_at", ""), d.get("progress", {}))


@dataclass
class StagedWrite:
    """Folders written by one job and not yet published."""

    parts: dict[str, list[str]]
    schema: T.StructType


# Write folders that this process has made, by full path; only these are ever deleted.
_WRITTEN: set[str] = set()


def month_part(date_col: Column) -> Column:
    """Partition key of a row: ``YYYY-MM`` of the date, or the NULL partition."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(NULL_PART))


class StoredTable:
    """A table published by manifests; see the module notes."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._fs = _FileSystem(spark, self.path)

    # ----------------------------------------------------------------- reading
    def _manifest_dir(self) -> str:
        return f"{self.path}/_manifests"

    def current(self) -> Manifest | None:
        """The highest published manifest, or None when the table does not exist."""
        names = sorted(n for n in self._fs.list_names(self._manifest_dir()) if n.endswith(".json"))
        if not names:
            return None
        return Manifest.from_json(self._fs.read_text(f"{self._manifest_dir()}/{names[-1]}"))

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, parts: list[str] | None = None, manifest: Manifest | None = None) -> DataFrame:
        """Rows of the published version, optionally only some partitions."""
        m = manifest or self.current()
        if m is None:
            raise FileNotFoundError(f"no published table at {self.path}")
        keys = list(m.parts) if parts is None else [p for p in parts if p in m.parts]
        if not keys:
            return self.spark.createDataFrame([], m.schema)
        paths = [f"{self.path}/{folder}" for folder in m.folders(keys)]
        return (self.spark.read.schema(m.schema).option("recursiveFileLookup", "true")
                .parquet(*paths))

    def latest_date(self, manifest: Manifest | None = None):
        """Latest value of the partition date, read from the newest month only."""
        m = manifest or self.current()
        if m is None or not self.partition_by:
            return None
        months = sorted(k for k in m.parts if k != NULL_PART)
        if not months:
            return None
        row = self.read([months[-1]], m).agg(F.max(self.partition_by).alias("d")).first()
        return row["d"]

    # ----------------------------------------------------------------- writing
    def stage(self, df: DataFrame) -> StagedWrite:
        """Write ``df`` under a new folder, one sub-folder per partition; publish nothing.

        Rows that come with their partition key in ``PART_COLUMN`` are taken as dealt by month
        already and are written by the tasks that hold them.

        Files are compressed with zstd, which halves hashed keys; Spark's default leaves them as long as they are.
        """
        write_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        rel = f"data/{write_id}"
        target = f"{self.path}/{rel}"
        _WRITTEN.add(target)
        rows = df.drop(PART_COLUMN)
        if self.partition_by:
            if PART_COLUMN in df.columns:
                out = df
            else:
                # Range-partition on (month, row hash) before writing: each task then holds a
                # contiguous slice of months, so every month is written as a few files instead
                # of one per task, and a month holding a third of the rows is still split
                # across many tasks by the hash.
                out = df.withColumn(PART_COLUMN, month_part(F.col(self.partition_by)))
                n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                out = out.repartitionByRange(n, F.col(PART_COLUMN), F.xxhash64(*df.columns))
            with free_shuffles(self.spark):
                out.write.mode("errorifexists").option("compression", "zstd").partitionBy(PART_COLUMN).parquet(target)
            parts = {}
            for name in self._fs.list_names(target, dirs_only=True):
                if not name.startswith(f"{PART_COLUMN}="):
                    continue
                key = name.split("=", 1)[1]
                parts[NULL_PART if key == _HIVE_NULL else key] = [f"{rel}/{name}"]
        else:
            with free_shuffles(self.spark):
                rows.write.mode("errorifexists").option("compression", "zstd").parquet(target)
            parts = {WHOLE_TABLE: [rel]}
        return StagedWrite(parts, rows.schema)

    def publish(self, staged: StagedWrite, base: Manifest | None, replace_all: bool = False,
                schema: T.StructType | None = None, progress: dict | None = None) -> Manifest:
        """Publish staged folders on top of ``base`` (the version the job started from).

        With ``replace_all`` the new version holds only the staged partitions; otherwise
        staged partitions replace those of ``base`` and the rest are kept.
        """
        parts = {} if (replace_all or base is None) else dict(base.parts)
        parts.update(staged.parts)
        version = (base.version if base else 0) + 1
        m = Manifest(version, schema or staged.schema, dict(sorted(parts.items())), self.partition_by,
                     dt.datetime.now(dt.timezone.utc).isoformat(),
                     progress if progress is not None else (dict(base.progress) if base and not replace_all else {}))
        self._fs.mkdirs(self._manifest_dir())
        self._fs.publish_text(f"{self._manifest_dir()}/{version:010d}.json", m.to_json())
        return m

    def overwrite(self, df: DataFrame, progress: dict | None = None) -> Manifest:
        """Replace the whole table; the old version stays readable until this publishes."""
        base = self.current()
        return self.publish(self.stage(df), base, replace_all=True, progress=progress)

    def append(self, df: DataFrame, progress: dict | None = None) -> Manifest:
        """Add rows without touching stored ones; creates the table on first use."""
        base = self.current()
        staged = self.stage(df)
        if base is None:
            return self.publish(staged, None, progress=progress)
        parts = {key: base.parts.get(key, []) + folders for key, folders in staged.parts.items()}
        return self.publish(StagedWrite(parts, base.schema), base, schema=base.schema, progress=progress)

    def drop_superseded(self, keep: int = 2) -> list[str]:
        """Delete the folders that only versions before the last ``keep`` use; returns them.

        Only folders that this process wrote are deleted. What earlier processes left is
        for the warehouse's owner to remove.
        """
        names = sorted(n for n in self._fs.list_names(self._manifest_dir()) if n.endswith(".json"))
        manifests = [Manifest.from_json(self._fs.read_text(f"{self._manifest_dir()}/{n}")) for n in names]
        used = {"/".join(folder.split("/")[:2]) for m in manifests[-keep:] for folder in m.folders()}
        old = {"/".join(folder.split("/")[:2]) for m in manifests[:-keep] for folder in m.folders()} - used
        gone = [folder for folder in sorted(old) if f"{self.path}/{folder}" in _WRITTEN]
        for folder in gone:
            self._fs.delete(f"{self.path}/{folder}")
            _WRITTEN.discard(f"{self.path}/{folder}")
        return gone

    def truncate(self) -> Manifest:
        """Remove every row and keep the schema."""
        base = self.current()
        if base is None:
            raise FileNotFoundError(f"no published table at {self.path}")
        return self.publish(StagedWrite({}, base.schema), base, replace_all=True, schema=base.schema)

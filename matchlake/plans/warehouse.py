"""A versioned Parquet warehouse.

Parquet has no MERGE or UPDATE, and overwriting a path that is being read
destroys it.  So every table is a list of immutable Parquet *segments*, and a
*version* is a small manifest naming the segments of every table.  A load
writes new segments inside a ``Transaction`` and publishes them all at once by
writing the next manifest; until then readers keep seeing the previous
version, and a failed load leaves it untouched.  Appends add a segment,
rewrites replace a table's list with one new segment, and removals rewrite
only the segments that hold a removed row.  Published segments are never
modified, so a version can be cloned for free by copying its manifest into a
new root.  Nothing published is ever deleted here: a version can be withdrawn,
and ``unused_segments`` names the folders that their owner may then delete.

Writers don't lock each other out.  A manifest is written aside and renamed to
its version's name, which only one writer can take.  The other one gets a
``VersionConflict``, and ``Warehouse.change`` runs its work again on the newer
version.  This needs a file system whose rename is atomic, such as HDFS.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.schemas import PRIMARY_KEYS, TABLE_DDL, TABLE_SORT, table_schema

MANIFEST_DDL = "version BIGINT, table_name STRING, paths ARRAY<STRING>, oldest BIGINT"
#: When more rows than this are removed, their keys are too many to send to every task.
MANY_ROWS = 1 << 20
T = TypeVar("T")
#: A local file system checks a name and takes it in two steps, so threads of one process take turns.
_RENAMING = threading.Lock()


class VersionConflict(RuntimeError):
    """Another writer has published a version since this one's work began."""


class IntegrityError(RuntimeError):
    """A load found key or reference violations and published nothing."""


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = table_schema(name)
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it wants it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file under a path."""
    files, place = _file_system(spark, path)
    found, listed = [], files.listFiles(place, True)
    while listed.hasNext():
        status = listed.next()
        found.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
    return found


class Warehouse:
    """A warehouse root pinned to one published version."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Versions before this one are withdrawn.
        self.oldest = 1
        self.version, self.manifest = self._read_manifest(version)

    # ------------------------------------------------------------ manifests

    def _read_manifest(self, version: int | None) -> tuple[int, dict[str, list[str]]]:
        """The given version, or the newest one that was published whole.  A withdrawn version cannot be read."""
        files, folder = _file_system(self.spark, f"{self.root}/_manifest")
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        newest = True
        for name in sorted(names, reverse=True):
            if not newest and version != int(name[1:]):
                continue
            rows = self.spark.read.schema(MANIFEST_DDL).json(f"{self.root}/_manifest/{name}").collect()
            if not rows:
                continue
            if newest:
                newest, self.oldest = False, rows[0].oldest or 1
                if version is not None and version < self.oldest:
                    raise LookupError(f"version {version} of {self.root} was withdrawn")
            if version in (None, int(name[1:])):
                return int(name[1:]), {r.table_name: list(r.paths) for r in rows}
        return version or 0, {}

    def _publish(self, version: int, tables: dict[str, list[str]], withdraw: bool = False) -> None:
        """Take the given version, or raise ``VersionConflict`` when another writer has taken it."""
        oldest = version if withdraw else self.oldest
        rows = [
            json.dumps({"version": version, "table_name": name, "paths": paths, "oldest": oldest})
            for name, paths in sorted(tables.items())
        ]
        files, aside = _file_system(self.spark, f"{self.root}/_work/manifest-{uuid.uuid4().hex}")
        _, taken = _file_system(self.spark, f"{self.root}/_manifest/v{version:010d}")
        out = files.create(aside, False)
        out.write("\n".join(rows).encode())
        out.close()
        files.mkdirs(taken.getParent())
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(files.getUri(), self.spark._jsc.hadoopConfiguration())
        no_options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            with _RENAMING:
                context.rename(aside, taken, no_options)
        except Py4JJavaError as error:
            files.delete(aside, False)
            if not files.exists(taken):
                raise
            if self._read_manifest(version)[1]:
                raise VersionConflict(f"version {version} of {self.root} was published meanwhile") from error
            # nothing can be read there, so it was never a version; manifests appear whole
            self._publish(version + 1, tables, withdraw)
            return
        self.version, self.manifest, self.oldest = version, dict(tables), oldest

    def unused_segments(self) -> list[str]:
        """Folders under this root that no readable version uses, for their owner to delete.

        Clones elsewhere and loads that are still running may use them.
        """
        used = set()
        for version in range(self.oldest, self.version + 1):
            used |= {path for paths in self._read_manifest(version)[1].values() for path in paths}
        found = []
        for name in TABLE_DDL:
            files, folder = _file_system(self.spark, f"{self.root}/tables/{name}")
            if files.exists(folder):
                found += [f"{self.root}/tables/{name}/{status.getPath().getName()}" for status in files.listStatus(folder)]
        return sorted(set(found) - used)

    def refresh(self) -> "Warehouse":
        """Move to the newest published version."""
        self.version, self.manifest = self._read_manifest(None)
        return self

    # ------------------------------------------------------------ reading

    def read_paths(self, name: str, paths: list[str]) -> DataFrame:
        schema = table_schema(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def table(self, name: str) -> DataFrame:
        """A table as of this version; an empty typed table if it was never written."""
        return self.read_paths(name, self.manifest.get(name, []))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}

    def create_views(self) -> None:
        """Make every table of this version a temporary view, for ``spark.sql``."""
        for name in self.manifest:
            self.table(name).createOrReplaceTempView(name)

    def exists(self) -> bool:
        return self.version > 0

    # ------------------------------------------------------------ writing

    def create_tables(self) -> "Warehouse":
        """Publish version 1 with every table empty, unless the warehouse already exists."""
        if not self.exists():
            try:
                self._publish(1, {name: [] for name in TABLE_DDL})
            except VersionConflict:
                self.refresh()
        return self

    def begin(self) -> "Transaction":
        return Transaction(self)

    def change(self, work: Callable[["Transaction"], T], withdraw: bool = False) -> T:
        """Do ``work`` in a transaction and publish it; once more on the newer version whenever another writer was first.

        With ``withdraw`` no earlier version can be read afterwards.
        """
        while True:
            tx = self.begin()
            result = work(tx)
            try:
                tx.commit(withdraw)
                return result
            except VersionConflict:
                tx.abandon()
                self.refresh()

    def compact(self, names: list[str] | None = None, min_segments: int = 2) -> int:
        """Rewrite each table holding at least ``min_segments`` segments as one segment.

        Appending loads leave one segment per load in every appended table;
        compacting folds them into one, published as the next version.  Loads
        don't sort what they write: each of their files spans all keys anyway, and
        sorting whole documents would spill them to disk.  Here the rows
        are range-partitioned on the table's sort order followed by its key,
        so every file covers a narrow key range (tight min/max statistics)
        and a hot leading value still spreads over several files; adaptive
        execution sizes the files.  Nothing is deleted: earlier versions keep
        their segments.  Returns the version now current.
        """
        picked = [n for n in (names or sorted(self.manifest)) if len(self.manifest.get(n, [])) >= min_segments]
        if not picked:
            return self.version
        tx = self.begin()

        def rewrite(name: str) -> None:
            inside = TABLE_SORT.get(name, [])
            order = inside + [k for k in PRIMARY_KEYS.get(name, []) if k not in inside]
            rows = tx.table(name)
            if order:
                rows = rows.repartitionByRange(*order)
            tx.replace(name, rows.sortWithinPartitions(*inside) if inside else rows)

        concurrently(*(lambda n=n: rewrite(n) for n in picked))
        return tx.commit()

    def clone(self, root: str) -> "Warehouse":
        """A new warehouse at ``root`` whose first version shares this version's segments."""
        other = Warehouse(self.spark, root)
        if other.exists():
            raise ValueError(f"clone target {root} already holds a warehouse")
        other._publish(1, self.manifest)
        return other


def concurrently(*steps: Callable[[], object], workers: int = 6) -> list:
    """Run independent steps (each submitting its own Spark jobs) from driver threads.

    Results come back in order; the first failure is raised.  Small loads are
    dominated by per-job latency, which overlapping hides; large ones gain
    from keeping the cluster busy while another step plans or commits.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class Transaction:
    """New segments of one load, published together by ``commit``."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark
        self.base = wh.version
        self.tables = {name: list(wh.manifest.get(name, [])) for name in TABLE_DDL}
        self.id = uuid.uuid4().hex[:12]
        self._n = 0
        self._lock = threading.Lock()
        self._work: list[str] = []
        self._written: list[str] = []
        self.committed = False

    def _path(self, kind: str, name: str) -> str:
        with self._lock:
            self._n += 1
            n = self._n
        return f"{self.wh.root}/{kind}/{name}/{self.id}-{n:03d}"

    def table(self, name: str) -> DataFrame:
        """A table as this transaction sees it, uncommitted segments included."""
        return self.wh.read_paths(name, self.tables[name])

    def _write(self, name: str, df: DataFrame) -> str:
        path = self._path("tables", name)
        self._written.append(path)
        _conform(df, name).write.mode("errorifexists").parquet(path)
        return path

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df`` as a new segment of ``name``; returns the segment as written."""
        path = self._write(name, df)
        with self._lock:
            self.tables[name] = self.tables[name] + [path]
        return self.wh.read_paths(name, [path])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the whole content of ``name``; returns it as written."""
        path = self._write(name, df)
        with self._lock:
            self.tables[name] = [path]
        return self.wh.read_paths(name, [path])

    def remove(self, name: str, keys: DataFrame) -> DataFrame:
        """Take the rows whose key is in ``keys`` out of a table; returns them, to be read before the commit.

        ``keys`` holds one or more of the table's columns and is read several times.  Only segments with such a
        row are written again, so the cost follows the loads that are touched, not the table.
        """
        if not self.tables[name]:
            return self.table(name)
        columns = keys.columns
        keys = keys.distinct()
        segment = F.regexp_extract(F.col("_metadata.file_path"), "/([^/]+)/[^/]+$", 1)
        held = self.table(name).select(*columns, segment.alias("segment")).join(keys, columns, "left_semi")
        touched = {row.segment: row["count"] for row in held.groupBy("segment").count().collect()}
        if sum(touched.values()) > MANY_ROWS:
            # The keys are hashed, so whole documents are moved once and never sorted.
            keys = keys.hint("shuffle_hash")
        paths = [path for path in self.tables[name] if path.rsplit("/", 1)[1] in touched]
        before = self.wh.read_paths(name, paths)
        if paths:
            path = self._write(name, before.join(keys, columns, "left_anti"))
            with self._lock:
                self.tables[name] = [p for p in self.tables[name] if p not in paths] + [path]
        return before.join(keys, columns, "left_semi").select(before.columns)

    def materialize(self, df: DataFrame, tag: str) -> DataFrame:
        """Write an intermediate result and read it back, cutting its lineage; ``commit`` removes it."""
        path = self._path("_work", tag)
        self._work.append(path)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, withdraw: bool = False) -> int:
        """Publish every segment written so far as the next version."""
        if self.committed:
            raise RuntimeError("transaction already committed")
        self.wh._publish(self.base + 1, self.tables, withdraw)
        self.committed = True
        self._delete(self._work)
        return self.wh.version

    def abandon(self) -> None:
        """Delete everything that this transaction wrote."""
        if self.committed:
            raise RuntimeError("transaction already committed")
        self._delete(self._work + self._written)

    def _delete(self, paths: list[str]) -> None:
        for path in paths:
            files, folder = _file_system(self.spark, path)
            files.delete(folder, True)

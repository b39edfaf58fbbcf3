"""Path-based Parquet tables of one warehouse, under a root folder.

Each table is a Parquet dataset at ``<root>/<table>/<version>``. Facts are
appended to and partitioned by month. Replacing a table writes its next version
beside the one that is read. A finished and checked version is marked with a file
``_READY``, whatever committer Spark writes with, and readers take the newest
marked one. A write or check that fails leaves the old rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stellate.schemas import PARTITION_COLUMNS, REQUIRED_COLUMNS, TABLES


READY = "_READY"


def run_concurrently(*steps) -> list:
    """Run independent steps (each a function submitting Spark jobs) from
    threads, so their jobs share the cluster instead of queueing; the first
    error is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(s) for s in steps]
    return [f.result() for f in futures]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._replaced: set[str] = set()

    def path(self, table: str) -> str:
        """The folder of the version that readers see, or of the first one."""
        return f"{self.root}/{table}/{max(self._versions(table), default=1)}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _versions(self, table: str, finished: bool = True) -> list[int]:
        fs, jvm = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        if not fs.exists(folder):
            return []
        names = [int(f.getPath().getName()) for f in fs.listStatus(folder)]
        done = lambda n: fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/{n}/{READY}"))
        return [n for n in names if not finished or done(n)]

    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLES[table])

    def create_tables(self, tables=None) -> None:
        """Create every table that is absent, empty, with its declared schema.

        The small create jobs are submitted from threads so they run side by
        side instead of one after another.
        """
        absent = [t for t in (tables or TABLES) if not self.exists(t)]
        if not absent:
            return
        with ThreadPoolExecutor(max_workers=min(8, len(absent))) as pool:
            list(pool.map(self.truncate, absent))

    def read(self, table: str) -> DataFrame:
        """A table's rows; none if it was never created. A table that was
        created and can't be read is an error."""
        if not self.exists(table):
            return self.empty(table)
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def _write(self, df: DataFrame, table: str, path: str, mode: str) -> None:
        """Write rows in the table's schema. A null in a required column fails
        the write, and then none of its rows are stored."""
        required = REQUIRED_COLUMNS.get(table, ())

        def checked(field) -> Column:
            value = F.col(field.name).cast(field.dataType)
            if field.name in required:
                value = F.coalesce(value, F.raise_error(F.lit(f"{table}.{field.name} is null")).cast(field.dataType))
            return value.alias(field.name)

        df = df.select(*[checked(f) for f in TABLES[table].fields])
        parts = PARTITION_COLUMNS.get(table)
        if parts:
            # Adaptive rebalancing by the partition columns: files of a useful
            # size per month, a large month split over several tasks.
            df = df.hint("rebalance", *parts)
        w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if mode == "overwrite" else "static")
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(path)

    def _mark(self, path: str) -> None:
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{READY}"), True).close()

    def append(self, table: str, df: DataFrame, count: bool = False) -> int | None:
        """Append rows; with ``count``, return how many were written, observed
        during the write itself rather than by a second pass."""
        if not self.exists(table):
            self.truncate(table)
        if not count:
            self._write(df, table, self.path(table), "append")
            return None
        obs = Observation(f"rows-{table}-{uuid.uuid4().hex[:8]}")
        self._write(df.observe(obs, F.count(F.lit(1)).alias("rows")), table, self.path(table), "append")
        return int(obs.get["rows"])

    def overwrite(self, table: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> None:
        """Replace a table's rows; the new ones may be derived from the old.
        ``check`` gets the written rows before readers do, and raises if they
        are wrong.

        The version before stays for frames that still read it. The one before
        that goes, if this object wrote it.
        """
        version = max(self._versions(table, finished=False), default=0) + 1
        path = f"{self.root}/{table}/{version}"
        self._write(df, table, path, "errorifexists")
        if check:
            check(self.spark.read.schema(TABLES[table]).parquet(path))
        self._mark(path)
        self._replaced.add(f"{self.root}/{table}/{version}")
        old = f"{self.root}/{table}/{version - 2}"
        if old in self._replaced:
            fs, jvm = self._fs()
            fs.delete(jvm.org.apache.hadoop.fs.Path(old), True)
            self._replaced.discard(old)

    def drop_old_versions(self, table: str) -> list[str]:
        """Delete the copies of a table that readers don't see any more, so that
        values removed from it are gone. Frames that still read them fail.
        Only copies that this object wrote go; the folders of others are returned.
        """
        current = self.path(table)
        old = {f"{self.root}/{table}/{v}" for v in self._versions(table, finished=False)} - {current}
        fs, jvm = self._fs()
        for path in old & self._replaced:
            fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)
            self._replaced.discard(path)
            old.discard(path)
        return sorted(old)

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for; others aren't touched.
        ``df`` must not read the table itself, so pass a checkpointed frame."""
        self._write(df, table, self.path(table), "overwrite")

    def truncate(self, table: str) -> None:
        """Remove all rows, keeping the table and its schema."""
        self.overwrite(table, self.empty(table))

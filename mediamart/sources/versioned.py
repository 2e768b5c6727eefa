"""Tables published as numbered versions.

Each write goes to a new folder `v=000001`, `v=000002`, ... under the table
root and is visible only once Spark's committer has left its success marker.
Readers always see the newest committed version, so a write that stops part
way is never read, a merge can read the current version while writing the
next, and nothing is ever deleted to make room.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from mediamart.sources.sinks import committed, new_run_folder

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    """A Parquet table whose writes are new committed versions under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def under_work_root(cls, spark: SparkSession, name: str) -> VersionedTable:
        """A new, empty table under the shared work root."""
        return cls(spark, f"{new_run_folder(spark, name)}/{name}")

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def versions(self) -> list[int]:
        """All version numbers present, committed or not."""
        fs, p = self._fs_path(self.root)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if status.isDirectory() and m:
                found.append(int(m.group(1)))
        return sorted(found)

    def path_of(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def current_version(self) -> int | None:
        """Newest committed version, or None."""
        for v in reversed(self.versions()):
            if committed(self.spark, self.path_of(v)):
                return v
        return None

    def current_path(self) -> str | None:
        v = self.current_version()
        return None if v is None else self.path_of(v)

    def read(self) -> DataFrame | None:
        """The newest committed version, or None when nothing has been committed."""
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    def committed_versions(self) -> list[int]:
        """All committed version numbers."""
        return [v for v in self.versions() if committed(self.spark, self.path_of(v))]

    def read_versions(self, versions: list[int]) -> DataFrame | None:
        """The rows of several committed versions together, or None when none is asked for."""
        return self.spark.read.parquet(*map(self.path_of, versions)) if versions else None

    def read_all(self) -> DataFrame | None:
        """The rows of every committed version together, for tables that only gain rows."""
        return self.read_versions(self.committed_versions())

    def next_version(self) -> int:
        """The number after every version present, committed or not."""
        return max(self.versions(), default=0) + 1

    def write(self, df: DataFrame, partition_by: list[str] | None = None, version: int | None = None) -> str:
        """Write `df` as the next version, or as a given new one, and return its folder."""
        path = self.path_of(version or self.next_version())
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def replace_table(
    df: DataFrame,
    root: str,
    single_file: bool = False,
    partition_by: list[str] | None = None,
) -> str:
    """Replace the table at `root` with the rows of `df`; returns the new version's folder.

    The rows are written in parallel tasks (one file only when asked) as the
    next version, which readers see once it has committed. Earlier versions
    are left in place for readers still on them.
    """
    out = df.repartition(1) if single_file else df
    return VersionedTable(df.sparkSession, root).write(out, partition_by=partition_by)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at `root`."""
    df = VersionedTable(spark, root).read()
    if df is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return df

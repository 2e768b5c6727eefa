"""Shared folders, commit markers and catalog registration for the processed zone.

Tables themselves are written as committed versions (`mediamart.sources.versioned`);
a catalog entry moves to a version only after its write has committed, so a
reader never sees a half-written table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Frees a query's shuffle files as soon as its result has been written.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and for job output written under fresh run folders.

    The cluster names it in `spark.checkpoint.dir`; a session without that
    setting uses a folder of its warehouse, which all executors reach too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a fresh run folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read rather than a
    recomputation, and lets Spark drop the shuffle files behind the result.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is at `path`, on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished and left its success marker."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def quote_name(name: str) -> str:
    """Quote a catalog identifier after checking it is a plain name."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    fmt: str = "parquet",
    partitioned_by: list[str] | None = None,
    schema: StructType | None = None,
) -> str:
    """Create or replace a catalog table over a written folder; returns its qualified name.

    An existing unpartitioned entry is moved to the new folder in one metadata
    change, so readers see the old or the new version, never no table. A
    partitioned entry is created afresh (dropping an entry over an external
    location leaves its files alone) and has its partitions recovered from the
    folder, so new partitions are visible to SQL readers at once; give its `schema`
    when the folder may hold no rows to read it from.
    """
    db, tb = quote_name(database), quote_name(table)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if not partitioned_by and spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {db}.{tb} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {db}.{tb}")
        return f"{db}.{tb}"
    spark.sql(f"DROP TABLE IF EXISTS {db}.{tb}")
    columns = parts = ""
    if partitioned_by:
        schema = schema or spark.read.format(fmt).load(path).schema
        columns = " (" + ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ")"
        parts = f" PARTITIONED BY ({', '.join(quote_name(c) for c in partitioned_by)})"
    spark.sql(f"CREATE TABLE {db}.{tb}{columns} USING {fmt}{parts} LOCATION '{location}'")
    if partitioned_by:
        spark.sql(f"MSCK REPAIR TABLE {db}.{tb}")
    return f"{db}.{tb}"


def register_tables(spark: SparkSession, database: str, locations: dict[str, str]) -> list[str]:
    """Register several written folders by name for SQL."""
    return [register_table(spark, database, name, path) for name, path in locations.items()]

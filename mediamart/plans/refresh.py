"""Jobs that build, write, publish and register the star schema.

A full refresh builds the three tables from the raw zone, each write running
in parallel tasks with only the columns it needs read from the raw tables,
and only then moves the catalog to them. Each refresh writes into a run folder of
its own; a rerun with the same run id skips tables whose write already
committed and writes a new version of any table that stopped part way, so a
stopped refresh resumes without leaving a table empty, partial or doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.operators.feeds import latest_event_copies
from mediamart.plans import star
from mediamart.schemas import SNAPSHOT_FEEDS
from mediamart.sources.sinks import new_run_folder, register_table, store
from mediamart.sources.versioned import VersionedTable, replace_table
from mediamart.sources.tables import read_table

STAR_TABLES = ("dim_media", "dim_visitor", "fact_media_engagement")


def raw_tables(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The four raw tables the star schema is built from."""
    return {name: read_table(spark, raw_root, name) for name in (*SNAPSHOT_FEEDS, "play_events")}


def star_tables(
    spark: SparkSession, raw_root: str, read_raw: Callable[[SparkSession, str], dict[str, DataFrame]] = raw_tables
) -> dict[str, DataFrame]:
    """The three star-schema tables over the whole raw zone, as lazy DataFrames."""
    raw = read_raw(spark, raw_root)
    return {
        "dim_media": star.dim_media(raw["media_metadata"], raw["media_stats"]),
        "dim_visitor": star.dim_visitor(raw["play_events"]),
        "fact_media_engagement": star.fact_media_engagement(
            raw["play_events"], raw["media_stats"], raw["media_engagement"]
        ),
    }


def write_table(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at `root` and return the new version as read back."""
    return spark.read.parquet(replace_table(df, root, partition_by=partition_by))


@dataclass
class RefreshResult:
    """Where a refresh wrote its tables, their row counts and the validation report."""

    run_folder: str
    locations: dict[str, str]
    counts: DataFrame
    validation: DataFrame
    skipped: list[str] = field(default_factory=list)


def refresh(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    run_id: str | None = None,
    database: str | None = None,
    tables: tuple[str, ...] = STAR_TABLES,
    read_raw: Callable[[SparkSession, str], dict[str, DataFrame]] = raw_tables,
) -> RefreshResult:
    """Rebuild the star schema from the whole raw zone into `out_root/run=<run_id>`.

    Each table is a versioned folder. A table that already has a committed
    version for this run is kept, so rerunning a stopped refresh with its run id
    finishes only the missing tables; a write that stopped part way is never
    committed, never read, and is superseded by a new version. With `database`,
    the tables are registered for SQL after all writes commit. `tables`
    limits which tables this call builds; registration and validation happen
    once all three are committed, and the report is written beside them as
    `validation`. `read_raw` reads the raw zone: Parquet tables, or the folders
    that landing jobs fill (`plans.landed.landed_tables`).
    """
    run = run_id or uuid.uuid4().hex[:12]
    folder = f"{out_root.rstrip('/')}/run={run}"
    built = star_tables(spark, raw_root, read_raw)
    locations: dict[str, str] = {}
    skipped: list[str] = []
    for name in STAR_TABLES:
        table = VersionedTable(spark, f"{folder}/{name}")
        path = table.current_path()
        if path is not None:
            skipped.append(name)
            locations[name] = path
        elif name in tables:
            locations[name] = table.write(built[name])
    written = {name: spark.read.parquet(locations[name]) for name in STAR_TABLES if name in locations}
    if len(written) < len(STAR_TABLES):
        empty = spark.createDataFrame([], "check string, violations bigint")
        return RefreshResult(folder, locations, _counts(spark, written), empty, skipped)
    if database:
        for name, path in locations.items():
            register_table(spark, database, name, path)
    report = star.validate_tables(written["dim_media"], written["dim_visitor"], written["fact_media_engagement"])
    validation = write_table(spark, report, f"{folder}/validation")
    return RefreshResult(folder, locations, _counts(spark, written), validation, skipped)


def _counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB): the row count each star-schema table must have.
STAR_TABLE_COUNTS_SQL = f"""
SELECT 'dim_media' AS table_name, count(*) AS row_count FROM ({star.DIM_MEDIA_SQL})
UNION ALL SELECT 'dim_visitor', count(*) FROM ({star.DIM_VISITOR_SQL})
UNION ALL SELECT 'fact_media_engagement', count(*) FROM ({star.FACT_MEDIA_ENGAGEMENT_SQL})
"""


# Jobs of (spark, raw_root): each returns what it wrote, read back. With `out_root` a job
# replaces the table of its name there, else it writes under a fresh run folder.


def publish(spark: SparkSession, df: DataFrame, name: str, out_root: str | None) -> DataFrame:
    """Replace the table `name` under `out_root`, or write it under a fresh run folder; returns it."""
    return write_table(spark, df, f"{(out_root or new_run_folder(spark, name)).rstrip('/')}/{name}")


def build_dim_media(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Build the video dimension and write it as Parquet."""
    df = star.dim_media(read_table(spark, raw_root, "media_metadata"), read_table(spark, raw_root, "media_stats"))
    return publish(spark, df, "dim_media", out_root)


def build_dim_media_latest_metadata(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Build the video dimension from each video's newest metadata snapshot only."""
    df = star.dim_media(
        read_table(spark, raw_root, "media_metadata"),
        read_table(spark, raw_root, "media_stats"),
        latest_metadata_only=True,
    )
    return publish(spark, df, "dim_media", out_root)


def build_dim_visitor(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Build the visitor dimension and write it as Parquet."""
    df = star.dim_visitor(read_table(spark, raw_root, "play_events"))
    return publish(spark, df, "dim_visitor", out_root)


def _fact(spark: SparkSession, raw_root: str, dedupe: bool) -> DataFrame:
    return star.fact_media_engagement(
        read_table(spark, raw_root, "play_events"),
        read_table(spark, raw_root, "media_stats"),
        read_table(spark, raw_root, "media_engagement"),
        dedupe=dedupe,
    )


def build_fact_media_engagement(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Build the daily engagement fact and write it as Parquet."""
    return publish(spark, _fact(spark, raw_root, dedupe=False), "fact_media_engagement", out_root)


def build_fact_media_engagement_deduped(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Build the fact counting each re-fetched event once, and write it as Parquet."""
    return publish(spark, _fact(spark, raw_root, dedupe=True), "fact_media_engagement_deduped", out_root)


def daily_event_engagement(spark: SparkSession, raw_root: str) -> DataFrame:
    """Event rows and mean watched fraction per video, visitor and written day."""
    return star.daily_event_engagement(read_table(spark, raw_root, "play_events"))


def media_summary_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per video viewers and mean daily watched fraction, from the fact's rows.

    The report reads only the fact's event columns, and the fact's left joins
    match at most one row per video, so the rows come straight from the daily
    aggregate without the joins.
    """
    return star.media_summary(star.daily_event_engagement(read_table(spark, raw_root, "play_events")))


def media_summary_deduped(spark: SparkSession, raw_root: str) -> DataFrame:
    """The per-video report over the deduplicated fact's rows."""
    events = latest_event_copies(read_table(spark, raw_root, "play_events"))
    return star.media_summary(star.daily_event_engagement(events))


def validate_star_schema(spark: SparkSession, raw_root: str) -> DataFrame:
    """The validation report over freshly built tables, each built once for all checks."""
    t = {name: store(df, name) for name, df in star_tables(spark, raw_root).items()}
    return star.validate_tables(t["dim_media"], t["dim_visitor"], t["fact_media_engagement"])


def full_refresh(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rebuild, register and validate the star schema; one row per table with its size."""
    out = new_run_folder(spark, "refresh")
    return refresh(spark, raw_root, out, database="mediamart_refresh").counts


def register_analytics_tables(spark: SparkSession, raw_root: str, database: str = "mediamart") -> DataFrame:
    """Refresh, register the written folders under `database`, and count through SQL."""
    out = new_run_folder(spark, "refresh")
    result = refresh(spark, raw_root, out)
    for name, path in result.locations.items():
        register_table(spark, database, name, path)
    parts = [
        spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM `{database}`.`{name}`")
        for name in STAR_TABLES
    ]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def by_date_layout(fact: DataFrame) -> DataFrame:
    """Bring each event day together for writing; adaptive execution splits a busy day by its size.

    Without this every write task would hold every day and write one small file per day.
    """
    return fact.hint("rebalance", "date")


def write_fact_partitioned_by_date(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the fact partitioned by event day, register it, and read the written version back."""
    root = f"{new_run_folder(spark, 'fact_by_date')}/fact_media_engagement"
    fact = by_date_layout(_fact(spark, raw_root, dedupe=False))
    path = replace_table(fact, root, partition_by=["date"])
    register_table(
        spark, "mediamart_by_date", "fact_media_engagement", path, partitioned_by=["date"], schema=fact.schema
    )
    return spark.read.schema(fact.schema).parquet(path).select(*star.FACT_COLUMNS)

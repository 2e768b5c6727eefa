"""Feed preparation: keys and times from file names, latest snapshots, typed and
deduplicated events, and exploded delivery assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediamart.functions.columns import (
    asset_rank,
    country_code,
    iso_instant,
    snapshot_key,
    snapshot_time,
    written_date,
)
from mediamart.operators.picks import best_per_key, latest_per_key


def keyed_snapshots(df: DataFrame) -> DataFrame:
    """Snapshots with their video key and UTC time: the ones they landed with, else those
    carried by each row's file name."""
    keyed = df if "media_id" in df.columns else df.withColumn("media_id", snapshot_key("source_file"))
    return timed_snapshots(keyed)


def timed_snapshots(df: DataFrame) -> DataFrame:
    """Snapshots with their UTC time: the one they landed with, else that of their file name."""
    return df if "snapshot_ts" in df.columns else df.withColumn("snapshot_ts", snapshot_time("source_file"))


def landing_midpoint(df: DataFrame):
    """The time halfway between the first and last landed file, or None when no name holds a time."""
    t = snapshot_time("source_file")
    row = df.agg(F.min(t).alias("first"), F.max(t).alias("last")).first()
    return None if row["first"] is None else row["first"] + (row["last"] - row["first"]) / 2


def landed_by(df: DataFrame, time) -> DataFrame:
    """Rows of files landed up to `time`; files without a time in their name count as landed."""
    return df.filter(F.coalesce(snapshot_time("source_file") <= F.lit(time).cast("timestamp"), F.lit(True)))


def latest_snapshots(df: DataFrame, key: str = "media_id") -> DataFrame:
    """Each key's newest snapshot: greatest file-name time, then greatest file name."""
    return latest_per_key(df, [key], ["snapshot_ts", "source_file"])


def latest_stats(stats: DataFrame) -> DataFrame:
    """Newest stats snapshot per video key (the empty key included), kept whole."""
    return latest_snapshots(keyed_snapshots(stats)).select(
        "media_id",
        "snapshot_ts",
        "source_file",
        "load_count",
        "play_count",
        "play_rate",
        "hours_watched",
        "engagement",
        "visitors",
    )


def latest_engagement(engagement: DataFrame) -> DataFrame:
    """Newest engagement snapshot per video key (the empty key included)."""
    return latest_snapshots(keyed_snapshots(engagement)).select(
        "media_id", "snapshot_ts", "source_file", "engagement", "engagement_data"
    )


def latest_metadata(metadata: DataFrame) -> DataFrame:
    """Newest metadata snapshot per hashed_id, kept whole."""
    return latest_snapshots(timed_snapshots(metadata), key="hashed_id")


def explode_assets(metadata: DataFrame) -> DataFrame:
    """One row per delivery asset of each snapshot, with 0-based position and rank.

    Null or empty asset arrays give no rows; a null element gives a row of
    nulls ranked last.
    """
    return (
        timed_snapshots(metadata)
        .select(
            "source_file",
            "hashed_id",
            "snapshot_ts",
            "name",
            F.col("project.name").alias("project_name"),
            "created",
            F.posexplode("assets").alias("pos", "asset"),
        )
        .select(
            "source_file",
            "hashed_id",
            "snapshot_ts",
            "name",
            "project_name",
            "created",
            "pos",
            F.col("asset.type").alias("asset_type"),
            F.col("asset.url").alias("asset_url"),
            F.col("asset.file_size").alias("file_size"),
            asset_rank(F.col("asset.type")).alias("asset_rank"),
        )
    )


def best_assets(assets: DataFrame) -> DataFrame:
    """Preferred asset per video over all snapshots: lowest rank, newest snapshot,
    then lowest position."""
    return best_per_key(
        assets,
        ["hashed_id"],
        [
            F.col("asset_rank").asc(),
            F.col("snapshot_ts").desc_nulls_last(),
            F.col("source_file").desc(),
            F.col("pos").asc(),
        ],
    )


def typed_events(events: DataFrame) -> DataFrame:
    """Events with parsed receive instant, written event day, batch time and country code."""
    return events.select(
        "event_key",
        "media_id",
        "visitor_key",
        iso_instant("received_at").alias("received_ts"),
        written_date("received_at").alias("event_date"),
        "percent_viewed",
        "ip",
        country_code("country").alias("country_code"),
        snapshot_time("source_file").alias("batch_ts"),
        "source_file",
    )


def latest_event_copies(events: DataFrame) -> DataFrame:
    """One row per event_key: its copy in the batch that landed last.

    Copies within one batch are identical, so the file name settles any tie.
    """
    return latest_per_key(
        events.withColumn("_batch_ts", snapshot_time("source_file")), ["event_key"], ["_batch_ts", "source_file"]
    ).drop("_batch_ts")


def first_event_copies(events: DataFrame) -> DataFrame:
    """One row per event_key: its copy in the batch that landed first."""
    return best_per_key(
        events.withColumn("_batch_ts", snapshot_time("source_file")),
        ["event_key"],
        [F.col("_batch_ts").asc_nulls_last(), F.col("source_file").asc()],
    ).drop("_batch_ts")

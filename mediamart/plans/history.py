"""What was known of each video on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.functions.columns import utc_date, written_date
from mediamart.operators.feeds import keyed_snapshots, latest_event_copies, timed_snapshots
from mediamart.plans.refresh import publish, raw_tables
from mediamart.plans.sql_parts import date_sql, dedupe_latest_sql, key_sql, time_sql

DAY = ["media_id", "date"]


def last_of_day(snapshots: DataFrame, name: str, **fields: Column) -> DataFrame:
    """Each video's last snapshot of each UTC day, as one struct column `name`, nulls included."""
    usable = snapshots.filter((F.col("media_id") != F.lit("")) & F.col("snapshot_ts").isNotNull())
    newest = F.max_by(F.struct(*[c.alias(n) for n, c in fields.items()]), F.struct("snapshot_ts", "source_file"))
    return usable.groupBy("media_id", utc_date("snapshot_ts").alias("date")).agg(newest.alias(name))


def media_daily_history(raw: dict[str, DataFrame]) -> DataFrame:
    """Plays and viewers per video and day, with the counters, title and channel in force that day.

    A day is listed when the video has an event or a stats snapshot. Snapshots hold from their
    day until the next one, so later ones never change earlier days. Events and snapshots are
    cut to one row per video and day before they meet.
    """
    plays = (
        latest_event_copies(raw["play_events"])
        .select("media_id", written_date("received_at").alias("date"), "visitor_key", "percent_viewed")
        .dropna(subset=DAY)
        .groupBy(*DAY)
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("visitor_key").alias("viewers"),
            F.avg("percent_viewed").alias("avg_percent_viewed"),
        )
    )
    stats = last_of_day(
        keyed_snapshots(raw["media_stats"]),
        "stats",
        total_plays=F.col("play_count"),
        total_loads=F.col("load_count"),
        total_hours=F.col("hours_watched"),
    )
    engagement = last_of_day(
        keyed_snapshots(raw["media_engagement"]), "engaged", engagement=F.col("engagement")
    )
    metadata = last_of_day(
        timed_snapshots(raw["media_metadata"]).withColumn("media_id", F.col("hashed_id")),
        "described",
        title=F.col("name"),
        channel=F.col("project.name"),
    )
    days = plays.join(stats, DAY, "full").join(engagement, DAY, "full").join(metadata, DAY, "full")
    so_far = Window.partitionBy("media_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    in_force = days.withColumn("_listed", F.col("plays").isNotNull() | F.col("stats").isNotNull())
    for name in ("stats", "engaged", "described"):
        in_force = in_force.withColumn(name, F.last(name, ignorenulls=True).over(so_far))
    return in_force.filter("_listed").select(
        *DAY,
        F.coalesce("plays", F.lit(0)).alias("plays"),
        F.coalesce("viewers", F.lit(0)).alias("viewers"),
        "avg_percent_viewed",
        "stats.*",
        "engaged.*",
        "described.*",
    )


def build_media_daily_history(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Build the daily history of every video and write it as Parquet."""
    return publish(spark, media_daily_history(raw_tables(spark, raw_root)), "media_daily_history", out_root)


def _in_force_sql(table: str, key: str, columns: str) -> str:
    return f"""LEFT JOIN LATERAL (
  SELECT {columns} FROM {table} s
  WHERE {key} = d.media_id AND {time_sql('s.source_file')} < CAST(d.date + 1 AS TIMESTAMP)
  ORDER BY {time_sql('s.source_file')} DESC, s.source_file DESC LIMIT 1) ON true"""


MEDIA_DAILY_HISTORY_SQL = f"""
WITH ev AS (
  SELECT media_id, {date_sql('received_at')} AS date, visitor_key, percent_viewed FROM {dedupe_latest_sql()}
), daily AS (
  SELECT media_id, date, count(*) AS plays, count(DISTINCT visitor_key) AS viewers,
         avg(percent_viewed) AS avg_percent_viewed
  FROM ev WHERE media_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT media_id, date FROM daily
  UNION SELECT {key_sql('source_file')}, CAST({time_sql('source_file')} AS DATE) FROM media_stats
  WHERE {key_sql('source_file')} <> '' AND {time_sql('source_file')} IS NOT NULL
)
SELECT d.media_id, d.date, coalesce(plays, 0) AS plays, coalesce(viewers, 0) AS viewers, avg_percent_viewed,
       total_plays, total_loads, total_hours, engagement, title, channel
FROM d LEFT JOIN daily ON daily.media_id = d.media_id AND daily.date = d.date
{_in_force_sql('media_stats', key_sql('s.source_file'),
               'play_count AS total_plays, load_count AS total_loads, hours_watched AS total_hours')}
{_in_force_sql('media_engagement', key_sql('s.source_file'), 'engagement')}
{_in_force_sql('media_metadata', 's.hashed_id', 'name AS title, s.project.name AS channel')}
"""

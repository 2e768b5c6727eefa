"""Viewer behaviour: sessions, weekly cohorts, identity components and daily
play anomalies.

Per-visitor work is bucketed or reduced to one row per (visitor, week) before
any window or join, because one monitoring visitor appears in every batch.
Per-video series hold one row per day, so their windows stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.functions.columns import iso_instant, monday_of, utc_date, written_date
from mediamart.operators.feeds import latest_event_copies
from mediamart.operators.graph import components_by_attribute
from mediamart.operators.sessions import sessionize
from mediamart.plans.events import media_day_activity
from mediamart.plans.sql_parts import date_sql, dedupe_latest_sql, instant_sql
from mediamart.sources.sinks import work_root
from mediamart.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_events")


def visitor_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each visitor's distinct events grouped into sessions split by `gap_minutes` of inactivity.

    Distinct events are first reduced to one row per (visitor, instant, video)
    with a count, and that table is checkpointed to the shared folder: the
    session steps read it several times, and without the checkpoint each read
    would repeat the per-event deduplication and its shuffle.
    """
    work_root(spark)
    per_instant = (
        latest_event_copies(_events(spark, root))
        .select("visitor_key", "media_id", iso_instant("received_at").alias("received_ts"))
        .filter(F.col("visitor_key").isNotNull() & F.col("received_ts").isNotNull())
        .groupBy("visitor_key", "received_ts", "media_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    sessions = sessionize(per_instant, "visitor_key", "received_ts", gap_seconds=gap_minutes * 60)
    return sessions.groupBy("visitor_key", "session_start").agg(
        F.max("received_ts").alias("session_end"),
        F.sum("n").alias("events"),
        F.count_distinct("media_id").alias("videos"),
    )


VISITOR_SESSIONS_SQL = f"""
WITH ev AS (SELECT visitor_key, media_id, {instant_sql('received_at')} AS ts FROM {dedupe_latest_sql()}),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS st
      FROM ev WHERE visitor_key IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY visitor_key ORDER BY ts)),
n AS (SELECT *, sum(st) OVER (PARTITION BY visitor_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT visitor_key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(DISTINCT media_id) AS videos
FROM n GROUP BY visitor_key, sid
"""


def session_summary(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, visitors, mean length and mean events."""
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return sessions.groupBy(utc_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("visitor_key").alias("visitors"),
        F.avg(length).alias("avg_session_seconds"),
        F.avg("events").alias("avg_events"),
    )


def visitor_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily session counts, visitors, mean session length and depth, from visitor_sessions."""
    return session_summary(visitor_sessions(spark, root))


VISITOR_SESSION_SUMMARY_SQL = f"""
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions, count(DISTINCT visitor_key) AS visitors,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS avg_session_seconds,
       avg(events) AS avg_events
FROM ({VISITOR_SESSIONS_SQL}) GROUP BY 1
"""


def visitor_weekly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of visitors first seen in a week, how many are active in each later week."""
    active = (
        _events(spark, root)
        .select("visitor_key", monday_of(written_date("received_at")).alias("week"))
        .filter(F.col("visitor_key").isNotNull() & F.col("week").isNotNull())
        .distinct()
    )
    # A visitor has one row per active week, so the window per visitor is small;
    # the cohort size comes from a window over the aggregated counts.
    first = F.min("week").over(Window.partitionBy("visitor_key"))
    counted = (
        active.withColumn("cohort_week", first)
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    size = F.max(F.when(F.col("week_offset") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counted.select("cohort_week", "week_offset", "visitors", size.alias("cohort_size"))


_WEEK = f"({date_sql('received_at')} - CAST((isodow({date_sql('received_at')}) - 1) AS INTEGER))"

VISITOR_WEEKLY_COHORTS_SQL = f"""
WITH active AS (SELECT DISTINCT visitor_key, {_WEEK} AS week FROM play_events
                WHERE visitor_key IS NOT NULL AND {date_sql('received_at')} IS NOT NULL),
first AS (SELECT visitor_key, min(week) AS cohort_week FROM active GROUP BY 1),
c AS (SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS visitors
      FROM active a JOIN first f USING (visitor_key) GROUP BY 1, 2)
SELECT c.cohort_week, c.week_offset, c.visitors, s.visitors AS cohort_size
FROM c JOIN c AS s ON s.cohort_week = c.cohort_week AND s.week_offset = 0
"""


def visitor_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Visitor keys linked through shared IP addresses, grouped into connected components."""
    ev = _events(spark, root).filter(F.col("visitor_key").isNotNull())
    nodes = ev.select("visitor_key").distinct()
    edges = ev.filter(F.col("ip").isNotNull()).select("visitor_key", "ip")
    return components_by_attribute(nodes, edges, "visitor_key", "ip")


def daily_play_anomalies(
    spark: SparkSession,
    root: str,
    window_days: int = 28,
    min_prior_days: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Days whose distinct plays for a video stray more than `threshold` standard
    deviations from the video's trailing window; quiet days count as zero."""
    daily = media_day_activity(_events(spark, root)).select("media_id", "event_date", "distinct_events")
    # Each active day also stands for the quiet days up to the next active one,
    # so the series is built from the daily rows alone, without a join back.
    by_day = Window.partitionBy("media_id").orderBy("event_date")
    spans = daily.withColumn("_next", F.lead("event_date").over(by_day)).select(
        "media_id",
        "event_date",
        "distinct_events",
        F.explode(F.sequence("event_date", F.coalesce(F.date_sub("_next", 1), "event_date"))).alias("_day"),
    )
    series = spans.select(
        "media_id",
        F.col("_day").alias("event_date"),
        F.when(F.col("_day") == F.col("event_date"), F.col("distinct_events")).otherwise(F.lit(0)).cast("long")
        .alias("plays"),
        F.unix_date("_day").alias("_d"),
    )
    trailing = Window.partitionBy("media_id").orderBy("_d").rangeBetween(-window_days, -1)
    stats = series.select(
        "media_id",
        "event_date",
        "plays",
        F.count(F.lit(1)).over(trailing).alias("_prior"),
        F.avg("plays").over(trailing).alias("trailing_mean"),
        F.stddev_pop("plays").over(trailing).alias("trailing_stddev"),
    )
    z = F.when(F.col("trailing_stddev") != 0, (F.col("plays") - F.col("trailing_mean")) / F.col("trailing_stddev"))
    return (
        stats.filter(F.col("_prior") >= min_prior_days)
        .withColumn("z", z)
        .filter(F.col("z").isNotNull() & (F.abs(F.col("z")) > threshold))
        .drop("_prior")
    )


DAILY_PLAY_ANOMALIES_SQL = f"""
WITH daily AS (
  SELECT media_id, event_date, count(DISTINCT event_key) AS n
  FROM (SELECT media_id, {date_sql('received_at')} AS event_date, event_key FROM play_events)
  WHERE media_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2
), span AS (SELECT media_id, min(event_date) AS lo, max(event_date) AS hi FROM daily GROUP BY 1),
days AS (SELECT media_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date FROM span),
series AS (SELECT d.media_id, d.event_date, CAST(coalesce(x.n, 0) AS BIGINT) AS plays
           FROM days d LEFT JOIN daily x USING (media_id, event_date)),
w AS (SELECT *, count(*) OVER t AS prior, avg(plays) OVER t AS trailing_mean, stddev_pop(plays) OVER t AS trailing_stddev
      FROM series WINDOW t AS (PARTITION BY media_id ORDER BY event_date
                               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
z AS (SELECT *, CASE WHEN trailing_stddev <> 0 THEN (plays - trailing_mean) / trailing_stddev END AS z
      FROM w WHERE prior >= 7)
SELECT media_id, event_date, plays, trailing_mean, trailing_stddev, z FROM z WHERE z IS NOT NULL AND abs(z) > 3
"""

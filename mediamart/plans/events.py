"""Reports over landed viewer events.

Events arrive as batch files; a re-fetched event lands in several batches and
one video or visitor can hold a large share of all rows. Every report here is
a grouped aggregate with map-side partial aggregation, or a pick per event key
(a small group by construction), so a hot video or visitor never ends up whole
in one task. Distinct counts are shuffled on (group, value), which spreads a
hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.functions.columns import (
    country_code,
    hours_between,
    iso_instant,
    page_of_url,
    snapshot_time,
    utc_date,
    written_date,
)
from mediamart.operators.feeds import first_event_copies, latest_event_copies, latest_stats, typed_events
from mediamart.plans import star
from mediamart.plans.sql_parts import (
    country_sql,
    date_sql,
    dedupe_latest_sql,
    instant_sql,
    keyed_sql,
    latest_sql,
    time_sql,
)
from mediamart.sources.sinks import new_run_folder
from mediamart.sources.versioned import replace_table
from mediamart.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_events")


# --- typed rows and validation -------------------------------------------------


def typed_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed events as typed rows, repeats kept."""
    return typed_events(_events(spark, root))


TYPED_EVENTS_SQL = f"""
SELECT event_key, media_id, visitor_key, {instant_sql('received_at')} AS received_ts,
       {date_sql('received_at')} AS event_date, percent_viewed, ip, {country_sql('country')} AS country_code,
       {time_sql('source_file')} AS batch_ts, source_file
FROM play_events
"""


def bad_event_reason(df: DataFrame) -> DataFrame:
    """Add `reason`: the first rule a row breaks, or null for a placeable row."""
    return df.withColumn(
        "reason",
        F.when(F.col("media_id").isNull(), F.lit("null_media"))
        .when(iso_instant("received_at").isNull(), F.lit("bad_time"))
        .when(
            F.col("percent_viewed").isNotNull() & ~F.col("percent_viewed").between(0.0, 1.0),
            F.lit("percent_out_of_range"),
        ),
    )


def split_bad_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into rows downstream tables can place, unchanged, and quarantined rows."""
    judged = bad_event_reason(events)
    good = judged.filter(F.col("reason").isNull()).drop("reason")
    bad = judged.filter(F.col("reason").isNotNull()).select(
        "event_key", "source_file", "reason", "received_at", "percent_viewed"
    )
    return good, bad


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Write placeable events and quarantined events to a table each; return the quarantined ones."""
    good, bad = split_bad_events(_events(spark, root))
    folder = new_run_folder(spark, "quarantine")
    replace_table(good, f"{folder}/placeable_events")
    return spark.read.parquet(replace_table(bad, f"{folder}/quarantined_events"))


QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT event_key, source_file,
         CASE WHEN media_id IS NULL THEN 'null_media'
              WHEN {instant_sql('received_at')} IS NULL THEN 'bad_time'
              WHEN percent_viewed IS NOT NULL AND NOT (percent_viewed BETWEEN 0 AND 1) THEN 'percent_out_of_range'
         END AS reason, received_at, percent_viewed
  FROM play_events) WHERE reason IS NOT NULL
"""


def event_batch_audit(spark: SparkSession, root: str, cap: int = 100) -> DataFrame:
    """Per landed batch file: size against the cap, repeats, unparsable times and time spread."""
    ev = _events(spark, root).select("source_file", "event_key", iso_instant("received_at").alias("received_ts"))
    return (
        ev.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("event_key").alias("distinct_events"),
            F.count_if(F.col("received_ts").isNull()).cast("long").alias("bad_times"),
            F.min("received_ts").alias("min_received"),
            F.max("received_ts").alias("max_received"),
        )
        .select(
            "source_file",
            snapshot_time("source_file").alias("batch_ts"),
            "rows",
            "distinct_events",
            (F.col("rows") - F.col("distinct_events")).alias("repeated_rows"),
            (F.col("rows") > F.lit(cap)).alias("over_cap"),
            "bad_times",
            "min_received",
            "max_received",
        )
    )


EVENT_BATCH_AUDIT_SQL = f"""
WITH ev AS (SELECT source_file, event_key, {instant_sql('received_at')} AS ts FROM play_events)
SELECT source_file, {time_sql('source_file')} AS batch_ts, count(*) AS rows, count(DISTINCT event_key) AS distinct_events,
       count(*) - count(DISTINCT event_key) AS repeated_rows, count(*) > 100 AS over_cap,
       count(*) FILTER (WHERE ts IS NULL) AS bad_times, min(ts) AS min_received, max(ts) AS max_received
FROM ev GROUP BY source_file
"""


def orphan_media_events(spark: SparkSession, root: str) -> DataFrame:
    """Per video named by events but unknown to every metadata snapshot.

    Events are aggregated per video first, so the anti-join sees one row per
    video on each side.
    """
    per_video = (
        _events(spark, root)
        .filter(F.col("media_id").isNotNull())
        .select("media_id", "event_key", iso_instant("received_at").alias("received_ts"))
        .groupBy("media_id")
        .agg(
            F.count(F.lit(1)).alias("event_rows"),
            F.count_distinct("event_key").alias("distinct_events"),
            F.min("received_ts").alias("first_received"),
            F.max("received_ts").alias("last_received"),
        )
    )
    known = read_table(spark, root, "media_metadata").select(F.col("hashed_id").alias("media_id")).distinct()
    return per_video.join(known, "media_id", "left_anti")


ORPHAN_MEDIA_EVENTS_SQL = f"""
WITH ev AS (SELECT media_id, event_key, {instant_sql('received_at')} AS ts FROM play_events WHERE media_id IS NOT NULL)
SELECT media_id, count(*) AS event_rows, count(DISTINCT event_key) AS distinct_events,
       min(ts) AS first_received, max(ts) AS last_received
FROM ev WHERE media_id NOT IN (SELECT hashed_id FROM media_metadata)
GROUP BY media_id
"""


def refetch_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Events landed more than once: copies, batches, first and last batch, and
    whether the copies disagree on the watched fraction."""
    ev = _events(spark, root).select(
        "event_key", "source_file", "percent_viewed", snapshot_time("source_file").alias("batch_ts")
    )
    return (
        ev.groupBy("event_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("batches"),
            F.min("batch_ts").alias("first_batch_ts"),
            F.max("batch_ts").alias("last_batch_ts"),
            F.coalesce(F.min("percent_viewed") < F.max("percent_viewed"), F.lit(False)).alias("percent_changed"),
        )
        .filter(F.col("rows") > 1)
    )


REFETCH_DUPLICATE_REPORT_SQL = f"""
SELECT event_key, count(*) AS rows, count(DISTINCT source_file) AS batches,
       min({time_sql('source_file')}) AS first_batch_ts, max({time_sql('source_file')}) AS last_batch_ts,
       coalesce(min(percent_viewed) < max(percent_viewed), false) AS percent_changed
FROM play_events GROUP BY event_key HAVING count(*) > 1
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC landing day of each event's first landing: events and how late they arrived."""
    first = first_event_copies(_events(spark, root).select("event_key", "source_file", "received_at"))
    lagged = (
        first.select(snapshot_time("source_file").alias("batch_ts"), iso_instant("received_at").alias("received_ts"))
        .filter(F.col("received_ts").isNotNull())
        .withColumn("lag_hours", hours_between("batch_ts", "received_ts"))
    )
    return lagged.groupBy(utc_date("batch_ts").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_hours") > 24).cast("long").alias("late_1d"),
        F.count_if(F.col("lag_hours") > 24 * 7).cast("long").alias("late_7d"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY
      {time_sql('source_file')} ASC NULLS LAST, source_file ASC) AS rn FROM play_events) WHERE rn = 1
), lagged AS (
  SELECT {time_sql('source_file')} AS batch_ts, {instant_sql('received_at')} AS received_ts FROM first
)
SELECT CAST(batch_ts AS DATE) AS landing_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(batch_ts) - epoch_us(received_ts) > 24 * 3600000000) AS late_1d,
       count(*) FILTER (WHERE epoch_us(batch_ts) - epoch_us(received_ts) > 7 * 24 * 3600000000) AS late_7d,
       max((epoch_us(batch_ts) - epoch_us(received_ts)) / 3600000000.0) AS max_lag_hours
FROM lagged WHERE received_ts IS NOT NULL GROUP BY 1
"""


# --- activity per video and day -----------------------------------------------------


def media_day_activity(events: DataFrame) -> DataFrame:
    """Per video and written event day: rows, distinct events, distinct viewers, mean fraction."""
    return (
        events.select(
            "media_id", written_date("received_at").alias("event_date"), "event_key", "visitor_key", "percent_viewed"
        )
        .filter(F.col("media_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("media_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("event_rows"),
            F.count_distinct("event_key").alias("distinct_events"),
            F.count_distinct("visitor_key").alias("viewers"),
            F.avg("percent_viewed").alias("avg_percent_viewed"),
        )
    )


def daily_media_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per video and event day: event rows, distinct events, viewers and mean watched fraction."""
    return media_day_activity(_events(spark, root))


_DAILY_ACTIVITY = f"""
SELECT media_id, event_date, count(*) AS event_rows, count(DISTINCT event_key) AS distinct_events,
       count(DISTINCT visitor_key) AS viewers, avg(percent_viewed) AS avg_percent_viewed
FROM (SELECT media_id, {date_sql('received_at')} AS event_date, event_key, visitor_key, percent_viewed FROM play_events)
WHERE media_id IS NOT NULL AND event_date IS NOT NULL GROUP BY media_id, event_date
"""
DAILY_MEDIA_ACTIVITY_SQL = _DAILY_ACTIVITY


def top_per_group(df: DataFrame, group: str, by: str, tie: str, n: int) -> DataFrame:
    """Rank rows within each group by `by` descending, ties by `tie`, and keep ranks 1..n."""
    w = Window.partitionBy(group).orderBy(F.col(by).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def daily_top_media(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each day's n most watched videos by distinct plays."""
    daily = media_day_activity(_events(spark, root))
    return top_per_group(daily, "event_date", "distinct_events", "media_id", n).select(
        "event_date", "rank", "media_id", "distinct_events"
    )


DAILY_TOP_MEDIA_SQL = f"""
SELECT event_date, rank, media_id, distinct_events FROM (
  SELECT event_date, media_id, distinct_events,
         CAST(row_number() OVER (PARTITION BY event_date ORDER BY distinct_events DESC, media_id ASC) AS INTEGER) AS rank
  FROM ({_DAILY_ACTIVITY})) WHERE rank <= 10
"""


def hourly_media_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct events per video and UTC hour, over all landed events."""
    ev = (
        _events(spark, root)
        .select("media_id", "event_key", iso_instant("received_at").alias("received_ts"))
        .filter(F.col("received_ts").isNotNull() & F.col("media_id").isNotNull())
    )
    return (
        ev.groupBy("media_id", F.window("received_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("event_key").alias("distinct_events"))
        .select("media_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "plays", "distinct_events")
    )


HOURLY_MEDIA_PLAYS_SQL = f"""
SELECT media_id, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS plays, count(DISTINCT event_key) AS distinct_events
FROM (SELECT media_id, event_key, {instant_sql('received_at')} AS ts FROM play_events)
WHERE ts IS NOT NULL AND media_id IS NOT NULL GROUP BY 1, 2, 3
"""


# --- reports over distinct events (latest batch copy per event) ---------------------


def _distinct_events(spark: SparkSession, root: str) -> DataFrame:
    return latest_event_copies(_events(spark, root))


def country_viewing_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events and viewers per video and normalized viewer country, with each
    country's share of the video's events."""
    ev = _distinct_events(spark, root).filter(F.col("media_id").isNotNull())
    per = ev.groupBy("media_id", country_code("country").alias("country_code")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("visitor_key").alias("viewers")
    )
    # The video's total comes from a window over its aggregated rows (one per
    # country), so the events are read and deduplicated once.
    video_events = F.sum("events").over(Window.partitionBy("media_id"))
    return per.select(
        "media_id",
        "country_code",
        "events",
        "viewers",
        (F.col("events") / video_events).cast("double").alias("share"),
    )


COUNTRY_VIEWING_BREAKDOWN_SQL = f"""
WITH ev AS (SELECT media_id, {country_sql('country')} AS country_code, visitor_key
            FROM {dedupe_latest_sql()} WHERE media_id IS NOT NULL),
per AS (SELECT media_id, country_code, count(*) AS events, count(DISTINCT visitor_key) AS viewers
        FROM ev GROUP BY 1, 2)
SELECT media_id, country_code, events, viewers,
       CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY media_id) AS share FROM per
"""


def visitor_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: first and last event time, distinct events, videos and active days,
    and mean watched fraction over distinct events.

    Two aggregates with one row per visitor each, joined: one over all rows, one
    over each event's latest copy (a rank-1 pick, limited before its shuffle),
    so no window ever holds all copies of one event.
    """
    ev = _events(spark, root).filter(F.col("visitor_key").isNotNull())
    activity = ev.groupBy("visitor_key").agg(
        F.min(iso_instant("received_at")).alias("first_seen"),
        F.max(iso_instant("received_at")).alias("last_seen"),
        F.count_distinct("event_key").alias("events"),
        F.count_distinct("media_id").alias("videos"),
        F.count_distinct(written_date("received_at")).alias("active_days"),
    )
    depth = (
        latest_event_copies(ev.select("event_key", "visitor_key", "percent_viewed", "source_file"))
        .groupBy("visitor_key")
        .agg(F.avg("percent_viewed").alias("avg_percent_viewed"))
    )
    return activity.join(depth, "visitor_key", "left").select(
        "visitor_key", "first_seen", "last_seen", "events", "videos", "active_days", "avg_percent_viewed"
    )


VISITOR_ACTIVITY_PROFILE_SQL = f"""
WITH ev AS (
  SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY {time_sql('source_file')} DESC NULLS LAST,
         source_file DESC) = 1 AS latest
  FROM play_events WHERE visitor_key IS NOT NULL
)
SELECT visitor_key, min({instant_sql('received_at')}) AS first_seen, max({instant_sql('received_at')}) AS last_seen,
       count(DISTINCT event_key) AS events, count(DISTINCT media_id) AS videos,
       count(DISTINCT {date_sql('received_at')}) AS active_days,
       avg(CASE WHEN latest THEN percent_viewed END) AS avg_percent_viewed
FROM ev GROUP BY visitor_key
"""


def watch_bucket(percent: str = "percent_viewed") -> F.Column:
    """Quarter bucket of a watched fraction: 0..3, 4 above 1, -1 below 0."""
    p = F.col(percent)
    return (
        F.when(p < 0, F.lit(-1))
        .when(p < 0.25, F.lit(0))
        .when(p < 0.5, F.lit(1))
        .when(p < 0.75, F.lit(2))
        .when(p <= 1.0, F.lit(3))
        .otherwise(F.lit(4))
    )


def watch_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per video and quarter bucket of the watched fraction."""
    ev = _distinct_events(spark, root).filter(F.col("media_id").isNotNull() & F.col("percent_viewed").isNotNull())
    return ev.groupBy("media_id", watch_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("events"))


WATCH_DEPTH_HISTOGRAM_SQL = f"""
SELECT media_id, CASE WHEN percent_viewed < 0 THEN -1 WHEN percent_viewed < 0.25 THEN 0
                      WHEN percent_viewed < 0.5 THEN 1 WHEN percent_viewed < 0.75 THEN 2
                      WHEN percent_viewed <= 1 THEN 3 ELSE 4 END AS bucket, count(*) AS events
FROM {dedupe_latest_sql()} WHERE media_id IS NOT NULL AND percent_viewed IS NOT NULL GROUP BY 1, 2
"""


def completion_rate_per_media(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the share of measured distinct plays watched to the end."""
    ev = _distinct_events(spark, root).filter(F.col("media_id").isNotNull())
    agg = ev.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("percent_viewed").alias("measured"),
        F.count_if(F.col("percent_viewed") >= 1.0).cast("long").alias("completed"),
    )
    return agg.withColumn(
        "completion_rate",
        F.when(F.col("measured") > 0, F.col("completed").cast("double") / F.col("measured")),
    )


COMPLETION_RATE_PER_MEDIA_SQL = f"""
SELECT media_id, count(*) AS plays, count(percent_viewed) AS measured,
       count(*) FILTER (WHERE percent_viewed >= 1) AS completed,
       CASE WHEN count(percent_viewed) > 0
            THEN CAST(count(*) FILTER (WHERE percent_viewed >= 1) AS DOUBLE) / count(percent_viewed) END AS completion_rate
FROM {dedupe_latest_sql()} WHERE media_id IS NOT NULL GROUP BY media_id
"""


def embed_page_performance(spark: SparkSession, root: str) -> DataFrame:
    """Plays, videos, viewers and watch depth per embedding page (query string ignored)."""
    ev = _distinct_events(spark, root).filter(F.col("embed_url").isNotNull())
    return ev.groupBy(page_of_url("embed_url").alias("page")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("media_id").alias("videos"),
        F.count_distinct("visitor_key").alias("viewers"),
        F.avg("percent_viewed").alias("avg_percent_viewed"),
    )


_PAGE = r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/]*)(.*)$"
EMBED_PAGE_PERFORMANCE_SQL = f"""
WITH ev AS (SELECT regexp_replace(embed_url, '[?#].*$', '') AS u, media_id, visitor_key, percent_viewed
            FROM {dedupe_latest_sql()} WHERE embed_url IS NOT NULL),
pg AS (SELECT CASE WHEN regexp_extract(u, '{_PAGE}', 1) <> ''
                   THEN lower(regexp_extract(u, '{_PAGE}', 1)) || lower(regexp_extract(u, '{_PAGE}', 2))
                        || regexp_extract(u, '{_PAGE}', 3)
                   ELSE u END AS page, media_id, visitor_key, percent_viewed FROM ev)
SELECT page, count(*) AS plays, count(DISTINCT media_id) AS videos, count(DISTINCT visitor_key) AS viewers,
       avg(percent_viewed) AS avg_percent_viewed
FROM pg GROUP BY page
"""


def device_platform_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Plays, viewers and watch depth by viewer platform, browser and mobile flag."""
    ev = _distinct_events(spark, root)
    return ev.groupBy(
        F.col("user_agent_details.platform").alias("platform"),
        F.col("user_agent_details.browser").alias("browser"),
        F.col("user_agent_details.mobile").alias("mobile"),
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("visitor_key").alias("viewers"),
        F.avg("percent_viewed").alias("avg_percent_viewed"),
    )


DEVICE_PLATFORM_BREAKDOWN_SQL = f"""
SELECT user_agent_details.platform AS platform, user_agent_details.browser AS browser,
       user_agent_details.mobile AS mobile, count(*) AS plays, count(DISTINCT visitor_key) AS viewers,
       avg(percent_viewed) AS avg_percent_viewed
FROM {dedupe_latest_sql()} GROUP BY 1, 2, 3
"""


def conversion_rate_per_media(spark: SparkSession, root: str) -> DataFrame:
    """Per video, distinct plays that led to a lead conversion, and email conversions."""
    ev = _distinct_events(spark, root).filter(F.col("media_id").isNotNull())
    agg = ev.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("conversion_type").alias("conversions"),
        F.count_if(F.col("conversion_type").endswith("-email")).cast("long").alias("email_conversions"),
    )
    return agg.withColumn("conversion_rate", F.col("conversions").cast("double") / F.col("plays"))


CONVERSION_RATE_PER_MEDIA_SQL = f"""
SELECT media_id, count(*) AS plays, count(conversion_type) AS conversions,
       count(*) FILTER (WHERE ends_with(conversion_type, '-email')) AS email_conversions,
       CAST(count(conversion_type) AS DOUBLE) / count(*) AS conversion_rate
FROM {dedupe_latest_sql()} WHERE media_id IS NOT NULL GROUP BY media_id
"""


def visitor_attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    """Visitors seen with more than one IP address or normalized country."""
    ev = _events(spark, root).filter(F.col("visitor_key").isNotNull())
    agg = ev.groupBy("visitor_key").agg(
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_distinct(country_code("country")).alias("distinct_countries"),
    )
    return agg.filter((F.col("distinct_ips") > 1) | (F.col("distinct_countries") > 1))


VISITOR_ATTRIBUTE_DRIFT_SQL = f"""
SELECT visitor_key, count(DISTINCT ip) AS distinct_ips, count(DISTINCT {country_sql('country')}) AS distinct_countries
FROM play_events WHERE visitor_key IS NOT NULL GROUP BY visitor_key
HAVING count(DISTINCT ip) > 1 OR count(DISTINCT {country_sql('country')}) > 1
"""


def plays_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event plays per video against the play counter of its newest stats snapshot."""
    event_plays = (
        _events(spark, root)
        .filter(F.col("media_id").isNotNull())
        .groupBy("media_id")
        .agg(F.count_distinct("event_key").alias("event_plays"))
    )
    stats_plays = (
        latest_stats(read_table(spark, root, "media_stats"))
        .filter(F.col("media_id") != F.lit(""))
        .select("media_id", F.col("play_count").alias("stats_plays"))
    )
    joined = event_plays.join(stats_plays, "media_id", "full_outer")
    return joined.select(
        "media_id",
        "event_plays",
        "stats_plays",
        F.when(F.col("stats_plays") != 0, F.col("event_plays").cast("double") / F.col("stats_plays")).alias("ratio"),
    )


PLAYS_RECONCILIATION_SQL = f"""
WITH e AS (SELECT media_id, count(DISTINCT event_key) AS event_plays FROM play_events
           WHERE media_id IS NOT NULL GROUP BY media_id),
s AS (SELECT media_id, play_count AS stats_plays FROM {latest_sql(keyed_sql('media_stats'), 'media_id', '*')}
      WHERE media_id <> '')
SELECT coalesce(e.media_id, s.media_id) AS media_id, e.event_plays, s.stats_plays,
       CASE WHEN s.stats_plays <> 0 THEN CAST(e.event_plays AS DOUBLE) / s.stats_plays END AS ratio
FROM e FULL OUTER JOIN s ON e.media_id = s.media_id
"""


def channel_daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Daily videos, viewers, plays and watch depth per channel, from the fact and the
    video dimension. The fact is joined on one row per video."""
    metadata = read_table(spark, root, "media_metadata")
    stats = read_table(spark, root, "media_stats")
    fact = star.fact_media_engagement(_events(spark, root), stats, read_table(spark, root, "media_engagement"))
    dim = star.dim_media(metadata, stats).select("media_id", "channel")
    return (
        fact.filter(F.col("date").isNotNull())
        .join(dim, "media_id", "inner")
        .groupBy("channel", "date")
        .agg(
            F.count_distinct("media_id").alias("videos"),
            F.count_distinct("visitor_id").alias("viewers"),
            F.sum("play_count").alias("plays"),
            F.avg("watched_percent_event").alias("avg_watched"),
        )
    )


CHANNEL_DAILY_ENGAGEMENT_SQL = f"""
SELECT d.channel, f.date, count(DISTINCT f.media_id) AS videos, count(DISTINCT f.visitor_id) AS viewers,
       CAST(sum(f.play_count) AS BIGINT) AS plays, avg(f.watched_percent_event) AS avg_watched
FROM ({star.FACT_MEDIA_ENGAGEMENT_SQL}) f JOIN ({star.DIM_MEDIA_SQL}) d ON d.media_id = f.media_id
WHERE f.date IS NOT NULL GROUP BY 1, 2
"""


# --- approximate reports -----------------------------------------------------------


def approx_unique_viewers_per_media(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per video; sketches merge map-side."""
    ev = _events(spark, root).filter(F.col("media_id").isNotNull())
    return ev.groupBy("media_id").agg(F.approx_count_distinct("visitor_key", rsd).alias("approx_viewers"))


def approx_daily_unique_viewers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewers per written event day."""
    ev = _events(spark, root).select(written_date("received_at").alias("event_date"), "visitor_key")
    return (
        ev.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.approx_count_distinct("visitor_key", rsd).alias("approx_viewers"))
    )


def approx_watch_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the watched fraction of distinct events."""
    ev = _distinct_events(spark, root).filter(F.col("media_id").isNotNull() & F.col("percent_viewed").isNotNull())
    q = F.percentile_approx("percent_viewed", [0.5, 0.9], accuracy)
    return (
        ev.groupBy("media_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("media_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# Exact answers the approximate reports are checked against.
EXACT_UNIQUE_VIEWERS_PER_MEDIA_SQL = """
SELECT media_id, count(DISTINCT visitor_key) AS viewers FROM play_events WHERE media_id IS NOT NULL GROUP BY 1
"""

EXACT_DAILY_UNIQUE_VIEWERS_SQL = f"""
SELECT event_date, count(DISTINCT visitor_key) AS viewers
FROM (SELECT {date_sql('received_at')} AS event_date, visitor_key FROM play_events)
WHERE event_date IS NOT NULL GROUP BY 1
"""

WATCH_VALUES_SQL = f"""
SELECT media_id, list(percent_viewed ORDER BY percent_viewed) AS vals
FROM {dedupe_latest_sql()} WHERE media_id IS NOT NULL AND percent_viewed IS NOT NULL GROUP BY 1
"""

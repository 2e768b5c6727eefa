"""The star schema: video dimension, visitor dimension and daily engagement fact,
plus the published per-video viewer report and the validation report.

Builders take and return DataFrames; reading and writing stay outside them.
Aggregation happens before every join, so each join sees one row per video
on its small side, and no join is forced to broadcast: adaptive execution
picks the strategy from the real sizes and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediamart.functions.columns import iso_instant, written_date
from mediamart.operators.feeds import (
    best_assets,
    explode_assets,
    latest_engagement,
    latest_event_copies,
    latest_metadata,
    latest_stats,
)
from mediamart.operators.picks import first_non_null
from mediamart.plans.sql_parts import date_sql, instant_sql, keyed_sql, latest_sql, time_sql

DIM_MEDIA_COLUMNS = [
    "media_id",
    "title",
    "url",
    "channel",
    "created_at",
    "play_count",
    "play_rate",
    "hours_watched",
    "engagement",
    "visitors_count",
    "load_count",
]

FACT_COLUMNS = [
    "media_id",
    "visitor_id",
    "date",
    "play_count",
    "play_rate",
    "total_watch_time",
    "watched_percent_event",
    "watched_percent_media",
]


def dim_media(metadata: DataFrame, stats: DataFrame, latest_metadata_only: bool = False) -> DataFrame:
    """One row per video with assets and stats: the best delivery asset and the
    descriptive fields of its snapshot, joined to the newest stats snapshot.

    By default the asset is chosen across all snapshots, so title and channel
    can be stale; with `latest_metadata_only` everything comes from the newest
    metadata snapshot. Counters are cast to 32-bit ints, null when out of range.
    """
    meta = latest_metadata(metadata) if latest_metadata_only else metadata
    return dimension_rows(best_assets(explode_assets(meta)), latest_stats(stats))


def dimension_rows(best: DataFrame, current: DataFrame) -> DataFrame:
    """Join best-asset rows (one per hashed_id) to latest-stats rows (one per key) into
    dimension rows; a video missing from either side is left out."""
    described = best.select(
        F.col("hashed_id").alias("media_id"),
        F.col("name").alias("title"),
        F.col("asset_url").alias("url"),
        F.col("project_name").alias("channel"),
        F.col("created").alias("created_at"),
    )
    return described.join(current, "media_id", "inner").select(
        "media_id",
        "title",
        "url",
        "channel",
        "created_at",
        F.col("play_count").try_cast("int").alias("play_count"),
        F.col("play_rate").try_cast("double").alias("play_rate"),
        F.col("hours_watched").try_cast("double").alias("hours_watched"),
        F.col("engagement").try_cast("double").alias("engagement"),
        F.col("visitors").try_cast("int").alias("visitors_count"),
        F.col("load_count").try_cast("int").alias("load_count"),
    )


def dim_visitor(events: DataFrame) -> DataFrame:
    """One row per visitor key (null included) with its first-seen IP and country.

    Each attribute comes from the earliest row where it is not null, by parsed
    receive instant; unparsable times come last and ties go to the smallest value.
    """
    picked = first_non_null(
        events.select("visitor_key", "ip", "country", iso_instant("received_at").alias("received_ts")),
        ["visitor_key"],
        ["ip", "country"],
        F.col("received_ts"),
    )
    return picked.select(F.col("visitor_key").alias("visitor_id"), F.col("ip").alias("ip_address"), "country")


def daily_event_engagement(events: DataFrame) -> DataFrame:
    """Event part of the fact: rows and mean watched fraction per video, visitor and
    written day. Null keys form groups; the count includes rows with a null fraction."""
    return (
        events.select("media_id", "visitor_key", written_date("received_at").alias("date"), "percent_viewed")
        .groupBy("media_id", "visitor_key", "date")
        .agg(F.count(F.lit(1)).alias("play_count"), F.avg("percent_viewed").alias("watched_percent_event"))
        .withColumnRenamed("visitor_key", "visitor_id")
    )


def enrich_fact(daily: DataFrame, stats: DataFrame, engagement: DataFrame) -> DataFrame:
    """Add today's video-level metrics to every fact row of the video.

    They repeat on each row whatever its date, so they must not be summed.
    """
    video_stats = latest_stats(stats).select(
        "media_id",
        F.col("play_rate").try_cast("double").alias("play_rate"),
        F.col("hours_watched").try_cast("double").alias("total_watch_time"),
    )
    video_engagement = latest_engagement(engagement).select(
        "media_id", F.col("engagement").try_cast("double").alias("watched_percent_media")
    )
    return (
        daily.join(video_stats, "media_id", "left").join(video_engagement, "media_id", "left").select(*FACT_COLUMNS)
    )


def fact_media_engagement(
    events: DataFrame, stats: DataFrame, engagement: DataFrame, dedupe: bool = False
) -> DataFrame:
    """Daily engagement per video, visitor and day, with video-level metrics.

    By default every landed row counts, so a re-fetched event counts once per
    batch holding it. With `dedupe` each event counts once, from the batch that
    landed last.
    """
    ev = latest_event_copies(events) if dedupe else events
    return enrich_fact(daily_event_engagement(ev), stats, engagement)


def media_summary(fact: DataFrame) -> DataFrame:
    """Per video: distinct non-null viewers and the plain mean of daily watched means."""
    return fact.groupBy("media_id").agg(
        F.count_distinct("visitor_id").alias("unique_viewers"),
        F.avg("watched_percent_event").alias("avg_percent_viewed"),
    )


def validate_tables(dim_media_df: DataFrame, dim_visitor_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Six data checks with the number of offending rows each.

    Duplicate counts are partial aggregates; membership checks count the fact's rows
    per key before they join the dimension, with nulls matching nulls.
    """
    def dup_rows(df: DataFrame, keys: list[str]) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations"))
        )

    def unknown(col: str, dim: DataFrame, dim_col: str) -> DataFrame:
        rows = fact.groupBy(F.col(col).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
        missing = rows.join(dim, rows["_key"].eqNullSafe(dim[dim_col]), "left_anti")
        return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"))

    null_keys = fact.agg(
        F.count_if(F.col("media_id").isNull() | F.col("visitor_id").isNull() | F.col("date").isNull())
        .cast("long")
        .alias("violations")
    )
    parts = [
        ("dim_media_duplicate_key", dup_rows(dim_media_df, ["media_id"])),
        ("dim_visitor_duplicate_key", dup_rows(dim_visitor_df, ["visitor_id"])),
        ("fact_duplicate_grain", dup_rows(fact, ["media_id", "visitor_id", "date"])),
        ("fact_null_key", null_keys),
        ("fact_unknown_media", unknown("media_id", dim_media_df, "media_id")),
        ("fact_unknown_visitor", unknown("visitor_id", dim_visitor_df, "visitor_id")),
    ]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check"), F.col("violations").cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    assert out is not None
    return out


# Reference SQL (DuckDB) over the raw tables registered as views by their names.

_LATEST_STATS = latest_sql(keyed_sql("media_stats"), "media_id", "*")
_LATEST_ENGAGEMENT = latest_sql(keyed_sql("media_engagement"), "media_id", "*")

DIM_MEDIA_SQL = f"""
WITH assets AS (
  SELECT hashed_id, name, project.name AS channel, created, source_file,
         {time_sql('source_file')} AS snapshot_ts,
         unnest(assets) AS a, generate_subscripts(assets, 1) - 1 AS pos
  FROM media_metadata
), ranked AS (
  SELECT *, CASE a.type WHEN 'Mp4VideoFile' THEN 1 WHEN 'HdMp4VideoFile' THEN 2
                        WHEN 'OriginalFile' THEN 3 ELSE 4 END AS asset_rank
  FROM assets
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hashed_id
      ORDER BY asset_rank, snapshot_ts DESC NULLS LAST, source_file DESC, pos) AS rn
    FROM ranked) WHERE rn = 1
)
SELECT b.hashed_id AS media_id, b.name AS title, b.a.url AS url, b.channel, b.created AS created_at,
       try_cast(l.play_count AS INTEGER) AS play_count, l.play_rate, l.hours_watched, l.engagement,
       try_cast(l.visitors AS INTEGER) AS visitors_count, try_cast(l.load_count AS INTEGER) AS load_count
FROM best b JOIN {_LATEST_STATS} l ON l.media_id = b.hashed_id
"""

DIM_MEDIA_LATEST_METADATA_SQL = f"""
WITH meta AS {latest_sql(f"(SELECT *, {time_sql('source_file')} AS snapshot_ts FROM media_metadata)", "hashed_id", "*")},
assets AS (
  SELECT hashed_id, name, project.name AS channel, created, unnest(assets) AS a,
         generate_subscripts(assets, 1) - 1 AS pos
  FROM meta
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hashed_id ORDER BY
      CASE a.type WHEN 'Mp4VideoFile' THEN 1 WHEN 'HdMp4VideoFile' THEN 2 WHEN 'OriginalFile' THEN 3 ELSE 4 END,
      pos) AS rn
    FROM assets) WHERE rn = 1
)
SELECT b.hashed_id AS media_id, b.name AS title, b.a.url AS url, b.channel, b.created AS created_at,
       try_cast(l.play_count AS INTEGER) AS play_count, l.play_rate, l.hours_watched, l.engagement,
       try_cast(l.visitors AS INTEGER) AS visitors_count, try_cast(l.load_count AS INTEGER) AS load_count
FROM best b JOIN {_LATEST_STATS} l ON l.media_id = b.hashed_id
"""

DIM_VISITOR_SQL = f"""
WITH ev AS (SELECT visitor_key, ip, country, {instant_sql('received_at')} AS ts FROM play_events)
SELECT visitor_key AS visitor_id,
       first(ip ORDER BY ts ASC NULLS LAST, ip ASC) FILTER (WHERE ip IS NOT NULL) AS ip_address,
       first(country ORDER BY ts ASC NULLS LAST, country ASC) FILTER (WHERE country IS NOT NULL) AS country
FROM ev GROUP BY visitor_key
"""


def _fact_sql(events: str) -> str:
    return f"""
WITH f AS (
  SELECT media_id, visitor_key AS visitor_id, {date_sql('received_at')} AS date,
         count(*) AS play_count, avg(percent_viewed) AS watched_percent_event
  FROM {events} GROUP BY 1, 2, 3
)
SELECT f.media_id, f.visitor_id, f.date, f.play_count, ls.play_rate, ls.hours_watched AS total_watch_time,
       f.watched_percent_event, le.engagement AS watched_percent_media
FROM f LEFT JOIN {_LATEST_STATS} ls ON ls.media_id = f.media_id
       LEFT JOIN {_LATEST_ENGAGEMENT} le ON le.media_id = f.media_id
"""


_DEDUPED_EVENTS = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_key
    ORDER BY {time_sql('source_file')} DESC NULLS LAST, source_file DESC) AS rn FROM play_events) WHERE rn = 1)"""

FACT_MEDIA_ENGAGEMENT_SQL = _fact_sql("play_events")

DAILY_EVENT_ENGAGEMENT_SQL = f"""
SELECT media_id, visitor_key AS visitor_id, {date_sql('received_at')} AS date,
       count(*) AS play_count, avg(percent_viewed) AS watched_percent_event
FROM play_events GROUP BY 1, 2, 3
"""
FACT_MEDIA_ENGAGEMENT_DEDUPED_SQL = _fact_sql(_DEDUPED_EVENTS)

MEDIA_SUMMARY_SQL = f"""
SELECT media_id, count(DISTINCT visitor_id) AS unique_viewers, avg(watched_percent_event) AS avg_percent_viewed
FROM ({FACT_MEDIA_ENGAGEMENT_SQL}) GROUP BY media_id
"""

MEDIA_SUMMARY_DEDUPED_SQL = f"""
SELECT media_id, count(DISTINCT visitor_id) AS unique_viewers, avg(watched_percent_event) AS avg_percent_viewed
FROM ({FACT_MEDIA_ENGAGEMENT_DEDUPED_SQL}) GROUP BY media_id
"""

VALIDATE_STAR_SCHEMA_SQL = f"""
WITH dm AS ({DIM_MEDIA_SQL}), dv AS ({DIM_VISITOR_SQL}), fact AS ({FACT_MEDIA_ENGAGEMENT_SQL})
SELECT 'dim_media_duplicate_key' AS "check",
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dm GROUP BY media_id) WHERE n > 1)::BIGINT AS violations
UNION ALL SELECT 'dim_visitor_duplicate_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dv GROUP BY visitor_id) WHERE n > 1)::BIGINT
UNION ALL SELECT 'fact_duplicate_grain',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM fact GROUP BY media_id, visitor_id, date) WHERE n > 1)::BIGINT
UNION ALL SELECT 'fact_null_key',
       (SELECT count(*) FROM fact WHERE media_id IS NULL OR visitor_id IS NULL OR date IS NULL)::BIGINT
UNION ALL SELECT 'fact_unknown_media',
       (SELECT count(*) FROM fact WHERE NOT EXISTS (SELECT 1 FROM dm WHERE dm.media_id IS NOT DISTINCT FROM fact.media_id))::BIGINT
UNION ALL SELECT 'fact_unknown_visitor',
       (SELECT count(*) FROM fact WHERE NOT EXISTS (SELECT 1 FROM dv WHERE dv.visitor_id IS NOT DISTINCT FROM fact.visitor_id))::BIGINT
"""

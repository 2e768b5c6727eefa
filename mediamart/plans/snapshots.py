"""Reports over the per-poll snapshot feeds: file-name parsing, latest snapshots,
assets, stats history and feed monitoring.

Snapshots of one video form a short time series (one row per poll), so
windows partitioned by video stay small whatever the total volume. Per-video
results are computed before any join, so joins see one row per video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.functions.columns import (
    asset_rank,
    is_clean_snapshot_file,
    snapshot_key,
    snapshot_time,
    utc_date,
)
from mediamart.operators.feeds import (
    best_assets,
    explode_assets,
    keyed_snapshots,
    landed_by,
    landing_midpoint,
    latest_engagement,
    latest_metadata,
    latest_stats,
    timed_snapshots,
)
from mediamart.plans import star
from mediamart.plans.sql_parts import key_sql, keyed_sql, latest_sql, time_sql
from mediamart.sources.tables import read_table
from mediamart.sources.versioned import VersionedTable

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- file names and latest snapshots ---------------------------------------------------


def parse_snapshot_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Video key and UTC snapshot time carried by every landed snapshot file name."""
    parts = [
        _read(spark, root, feed).select(
            F.lit(feed).alias("feed"),
            "source_file",
            snapshot_key("source_file").alias("media_id"),
            snapshot_time("source_file").alias("snapshot_ts"),
        )
        for feed in ("media_metadata", "media_stats", "media_engagement")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


PARSE_SNAPSHOT_FILE_NAMES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, source_file, {key_sql('source_file')} AS media_id, "
    f"{time_sql('source_file')} AS snapshot_ts FROM {t}"
    for t in ("media_metadata", "media_stats", "media_engagement")
)


def latest_stats_per_media(spark: SparkSession, root: str) -> DataFrame:
    """Each video key's newest stats snapshot, whole."""
    return latest_stats(_read(spark, root, "media_stats"))


_LATEST_STATS = latest_sql(keyed_sql("media_stats"), "media_id", "*")
_LATEST_ENGAGEMENT = latest_sql(keyed_sql("media_engagement"), "media_id", "*")

LATEST_STATS_PER_MEDIA_SQL = f"""
SELECT media_id, snapshot_ts, source_file, load_count, play_count, play_rate, hours_watched, engagement, visitors
FROM {_LATEST_STATS}
"""


def latest_engagement_per_media(spark: SparkSession, root: str) -> DataFrame:
    """Each video key's newest engagement snapshot."""
    return latest_engagement(_read(spark, root, "media_engagement"))


LATEST_ENGAGEMENT_PER_MEDIA_SQL = f"""
SELECT media_id, snapshot_ts, source_file, engagement, engagement_data FROM {_LATEST_ENGAGEMENT}
"""


def latest_metadata_per_media(spark: SparkSession, root: str) -> DataFrame:
    """Each video's newest metadata snapshot with its current title and channel."""
    return latest_metadata(_read(spark, root, "media_metadata")).select(
        "hashed_id",
        "snapshot_ts",
        "name",
        F.col("project.name").alias("project_name"),
        "created",
        F.when(F.col("assets").isNotNull(), F.size("assets")).alias("asset_count"),
    )


_LATEST_METADATA = latest_sql(
    f"(SELECT *, {time_sql('source_file')} AS snapshot_ts FROM media_metadata)", "hashed_id", "*"
)

LATEST_METADATA_PER_MEDIA_SQL = f"""
SELECT hashed_id, snapshot_ts, name, project.name AS project_name, created,
       CAST(len(assets) AS INTEGER) AS asset_count
FROM {_LATEST_METADATA}
"""


# --- assets ------------------------------------------------------------------------


def explode_media_assets(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery asset of each metadata snapshot, with position and rank."""
    return explode_assets(_read(spark, root, "media_metadata")).select(
        "source_file", "hashed_id", "pos", "asset_type", "asset_url", "file_size", "asset_rank"
    )


_RANK = "CASE a.type WHEN 'Mp4VideoFile' THEN 1 WHEN 'HdMp4VideoFile' THEN 2 WHEN 'OriginalFile' THEN 3 ELSE 4 END"

EXPLODE_MEDIA_ASSETS_SQL = f"""
SELECT source_file, hashed_id, pos, a.type AS asset_type, a.url AS asset_url, a.file_size AS file_size,
       {_RANK} AS asset_rank
FROM (SELECT source_file, hashed_id, unnest(assets) AS a, CAST(generate_subscripts(assets, 1) - 1 AS INTEGER) AS pos
      FROM media_metadata)
"""


def best_asset_per_media(spark: SparkSession, root: str) -> DataFrame:
    """Each video's preferred delivery asset across all its metadata snapshots."""
    return best_assets(explode_assets(_read(spark, root, "media_metadata"))).select(
        "hashed_id",
        "source_file",
        "snapshot_ts",
        "pos",
        "asset_type",
        "asset_url",
        "asset_rank",
        F.col("name").alias("title"),
        F.col("project_name").alias("channel"),
    )


BEST_ASSET_PER_MEDIA_SQL = f"""
SELECT hashed_id, source_file, snapshot_ts, pos, asset_type, asset_url, asset_rank, title, channel FROM (
  SELECT *, row_number() OVER (PARTITION BY hashed_id ORDER BY asset_rank, snapshot_ts DESC NULLS LAST,
                               source_file DESC, pos) AS rn
  FROM (SELECT hashed_id, source_file, {time_sql('source_file')} AS snapshot_ts, pos, a.type AS asset_type,
               a.url AS asset_url, {_RANK} AS asset_rank, name AS title, channel
        FROM (SELECT *, project.name AS channel, unnest(assets) AS a,
                     CAST(generate_subscripts(assets, 1) - 1 AS INTEGER) AS pos FROM media_metadata)))
WHERE rn = 1
"""


def snapshot_best_url(assets: str = "assets") -> F.Column:
    """URL of the best asset within one snapshot: lowest rank, then lowest position."""
    ranked = F.transform(
        F.col(assets),
        lambda a, i: F.struct(asset_rank(a.getField("type")).alias("r"), i.alias("p"), a.getField("url").alias("u")),
    )
    return F.array_min(ranked).getField("u")


# --- dimension audits ---------------------------------------------------------------


def cast_stats_overflow_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per stats counter: values present, values a 32-bit cast turns into null, and the maximum."""
    counters = ("load_count", "play_count", "visitors")
    measures = [
        F.struct(
            F.lit(c).alias("field"),
            F.count(c).alias("rows_non_null"),
            F.count_if(~F.col(c).between(INT_MIN, INT_MAX)).cast("long").alias("out_of_int_range"),
            F.max(c).alias("max_value"),
        )
        for c in counters
    ]
    return _read(spark, root, "media_stats").agg(F.array(*measures).alias("m")).select(F.inline("m"))


CAST_STATS_OVERFLOW_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count({c}) AS rows_non_null, "
    f"count(*) FILTER (WHERE {c} NOT BETWEEN {INT_MIN} AND {INT_MAX}) AS out_of_int_range, "
    f"max({c}) AS max_value FROM media_stats"
    for c in ("load_count", "play_count", "visitors")
)


def dim_media_dropouts(spark: SparkSession, root: str) -> DataFrame:
    """Videos with metadata that the video dimension leaves out, and why."""
    per_video = (
        _read(spark, root, "media_metadata")
        .groupBy("hashed_id")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.coalesce(F.max(F.coalesce(F.size("assets") > 0, F.lit(False))), F.lit(False)).alias("has_assets"),
        )
    )
    stats_keys = (
        _read(spark, root, "media_stats")
        .select(snapshot_key("source_file").alias("hashed_id"))
        .distinct()
        .withColumn("has_stats", F.lit(True))
    )
    joined = per_video.join(stats_keys, "hashed_id", "left").withColumn(
        "has_stats", F.coalesce("has_stats", F.lit(False))
    )
    return joined.filter(~(F.col("has_assets") & F.col("has_stats"))).select(
        "hashed_id",
        F.when(~F.col("has_assets") & ~F.col("has_stats"), F.lit("no_assets_no_stats"))
        .when(~F.col("has_assets"), F.lit("no_assets"))
        .otherwise(F.lit("no_stats"))
        .alias("reason"),
        "snapshots",
    )


DIM_MEDIA_DROPOUTS_SQL = f"""
WITH v AS (SELECT hashed_id, count(*) AS snapshots, coalesce(bool_or(coalesce(len(assets) > 0, false)), false) AS a
           FROM media_metadata GROUP BY hashed_id),
s AS (SELECT DISTINCT {key_sql('source_file')} AS hashed_id FROM media_stats),
j AS (SELECT v.*, s.hashed_id IS NOT NULL AS st FROM v LEFT JOIN s ON s.hashed_id = v.hashed_id)
SELECT hashed_id, CASE WHEN NOT a AND NOT st THEN 'no_assets_no_stats' WHEN NOT a THEN 'no_assets' ELSE 'no_stats' END
       AS reason, snapshots
FROM j WHERE NOT (a AND st)
"""


def stale_title_report(spark: SparkSession, root: str) -> DataFrame:
    """Videos whose dimension title or channel differs from their newest metadata snapshot."""
    metadata = _read(spark, root, "media_metadata")
    dim = star.dim_media(metadata, _read(spark, root, "media_stats")).select("media_id", "title", "channel")
    latest = latest_metadata(metadata).select(
        F.col("hashed_id").alias("media_id"),
        F.col("name").alias("latest_title"),
        F.col("project.name").alias("latest_channel"),
    )
    j = dim.join(latest, "media_id", "inner")
    differs = ~(F.col("title").eqNullSafe(F.col("latest_title")) & F.col("channel").eqNullSafe(F.col("latest_channel")))
    return j.filter(differs).select(
        "media_id",
        F.col("title").alias("dim_title"),
        "latest_title",
        F.col("channel").alias("dim_channel"),
        "latest_channel",
    )


STALE_TITLE_REPORT_SQL = f"""
SELECT d.media_id, d.title AS dim_title, l.name AS latest_title, d.channel AS dim_channel,
       l.project.name AS latest_channel
FROM ({star.DIM_MEDIA_SQL}) d JOIN {_LATEST_METADATA} l ON l.hashed_id = d.media_id
WHERE d.title IS DISTINCT FROM l.name OR d.channel IS DISTINCT FROM l.project.name
"""


def odd_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Stats and engagement files whose names are not a clean key, time and '.json'."""
    known = _read(spark, root, "media_metadata").select(F.col("hashed_id").alias("parsed_key")).distinct()
    known = known.withColumn("known", F.lit(True))
    parts = [
        _read(spark, root, feed)
        .filter(~is_clean_snapshot_file("source_file"))
        .select(F.lit(feed).alias("feed"), "source_file", snapshot_key("source_file").alias("parsed_key"))
        for feed in ("media_stats", "media_engagement")
    ]
    odd = parts[0].unionByName(parts[1])
    return odd.join(known, "parsed_key", "left").select(
        "feed", "source_file", "parsed_key", F.coalesce("known", F.lit(False)).alias("known")
    )


_CLEAN = r"^[a-z0-9]+_\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}\.json$"
ODD_SNAPSHOT_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, source_file, {key_sql('source_file')} AS parsed_key, "
    f"{key_sql('source_file')} IN (SELECT hashed_id FROM media_metadata) AS known FROM {t} "
    f"WHERE NOT (regexp_matches(source_file, '{_CLEAN}') AND {time_sql('source_file')} IS NOT NULL)"
    for t in ("media_stats", "media_engagement")
)


# --- history of metadata ----------------------------------------------------------------


def described_snapshots(metadata: DataFrame) -> DataFrame:
    """What each metadata snapshot says of its video: title, channel and best asset URL."""
    return timed_snapshots(metadata).select(
        "hashed_id",
        "snapshot_ts",
        "source_file",
        F.col("name").alias("title"),
        F.col("project.name").alias("channel"),
        snapshot_best_url().alias("url"),
    )


def metadata_versions(snaps: DataFrame) -> DataFrame:
    """Slowly changing history of title, channel and best asset URL per video.

    A new version starts whenever the triple differs from the previous snapshot
    (nulls equal). Windows run per video over its snapshots only.
    """
    order = Window.partitionBy("hashed_id").orderBy(F.col("snapshot_ts").asc_nulls_first(), "source_file")
    prev = [F.lag(c).over(order) for c in ("title", "channel", "url")]
    same = (
        F.col("title").eqNullSafe(prev[0]) & F.col("channel").eqNullSafe(prev[1]) & F.col("url").eqNullSafe(prev[2])
    )
    starts = snaps.withColumn("_new", F.when(F.row_number().over(order) == 1, True).otherwise(~same))
    numbered = starts.withColumn(
        "_version", F.sum(F.col("_new").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = numbered.groupBy("hashed_id", "_version").agg(
        F.min_by(F.struct("snapshot_ts", "title", "channel", "url"), F.struct("snapshot_ts", "source_file")).alias("v"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    per_video = Window.partitionBy("hashed_id").orderBy("_version")
    return versions.select(
        "hashed_id",
        F.col("v.snapshot_ts").alias("valid_from"),
        F.lead(F.col("v.snapshot_ts")).over(per_video).alias("valid_to"),
        F.col("v.title").alias("title"),
        F.col("v.channel").alias("channel"),
        F.col("v.url").alias("url"),
        F.lead("_version").over(per_video).isNull().alias("is_current"),
        "snapshots",
    )


def asset_url_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a video's preferred delivery URL between consecutive metadata
    snapshots, as re-encodes show up: the snapshot, the previous URL and the new one.

    A snapshot without assets has no URL; moving to or from none counts as a change.
    """
    snaps = timed_snapshots(_read(spark, root, "media_metadata")).select(
        "hashed_id", "snapshot_ts", "source_file", snapshot_best_url().alias("url")
    )
    order = Window.partitionBy("hashed_id").orderBy(F.col("snapshot_ts").asc_nulls_first(), "source_file")
    with_prev = snaps.withColumn("previous_url", F.lag("url").over(order)).withColumn(
        "_n", F.row_number().over(order)
    )
    return with_prev.filter((F.col("_n") > 1) & ~F.col("url").eqNullSafe(F.col("previous_url"))).select(
        "hashed_id", "snapshot_ts", "source_file", "previous_url", "url"
    )


def merge_by_key(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `updates`, plus stored rows whose key `updates` does not hold (nulls match)."""
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = stored.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def merge_metadata_history(metadata: DataFrame, arrivals: VersionedTable, history: VersionedTable) -> DataFrame:
    """Merge snapshots into the stored history, whenever they arrive; returns the history.

    `arrivals` keeps what each snapshot said, so a late snapshot can split a stored version.
    Only videos whose stored versions cover fewer snapshots than have arrived are worked out
    again, which also finishes a merge that stopped after recording its arrivals. The result
    equals one build over all snapshots.
    """
    new, known = described_snapshots(metadata), arrivals.read_all()
    if known is not None:
        new = new.join(known.select("source_file"), "source_file", "left_anti").select(*known.columns)
    if known is None or not new.isEmpty():
        arrivals.write(new)
    known, stored = arrivals.read_all(), history.read()
    assert known is not None
    if stored is None:
        history.write(metadata_versions(known))
    else:
        covered = stored.groupBy("hashed_id").agg(F.sum("snapshots").alias("n"))
        arrived = known.groupBy("hashed_id").agg(F.count(F.lit(1)).alias("n"))
        behind = arrived.exceptAll(covered).select(F.col("hashed_id").alias("_behind"))
        changed = known.join(behind, known["hashed_id"].eqNullSafe(behind["_behind"]), "left_semi")
        if changed.isEmpty():
            return stored
        history.write(merge_by_key(stored, metadata_versions(changed), ["hashed_id"]))
    merged = history.read()
    assert merged is not None
    return merged


def media_metadata_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the history from the earlier snapshots, merge the later ones into it, return it."""
    metadata = _read(spark, root, "media_metadata")
    history = VersionedTable.under_work_root(spark, "media_metadata_history")
    arrivals = VersionedTable(spark, f"{history.root}_arrivals")
    merge_metadata_history(landed_by(metadata, landing_midpoint(metadata)), arrivals, history)
    return merge_metadata_history(metadata, arrivals, history)


MEDIA_METADATA_HISTORY_SQL = f"""
WITH snaps AS (
  SELECT hashed_id, {time_sql('source_file')} AS snapshot_ts, source_file, name AS title, project.name AS channel,
         (SELECT u FROM (SELECT {_RANK.replace('a.type', 'x.a.type')} AS r, x.i AS p, x.a.url AS u
                         FROM (SELECT unnest(assets) AS a, generate_subscripts(assets, 1) AS i) x)
          ORDER BY r, p LIMIT 1) AS url
  FROM media_metadata
), flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN title IS NOT DISTINCT FROM lag(title) OVER w AND channel IS NOT DISTINCT FROM lag(channel) OVER w
                      AND url IS NOT DISTINCT FROM lag(url) OVER w THEN 0 ELSE 1 END AS new
  FROM snaps WINDOW w AS (PARTITION BY hashed_id ORDER BY snapshot_ts ASC NULLS FIRST, source_file)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY hashed_id ORDER BY snapshot_ts ASC NULLS FIRST, source_file
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM flagged
), versions AS (
  SELECT hashed_id, version, arg_min(snapshot_ts, (snapshot_ts, source_file)) AS valid_from,
         arg_min(title, (snapshot_ts, source_file)) AS title, arg_min(channel, (snapshot_ts, source_file)) AS channel,
         arg_min(url, (snapshot_ts, source_file)) AS url, count(*) AS snapshots
  FROM numbered GROUP BY hashed_id, version
)
SELECT hashed_id, valid_from, lead(valid_from) OVER (PARTITION BY hashed_id ORDER BY version) AS valid_to,
       title, channel, url, lead(version) OVER (PARTITION BY hashed_id ORDER BY version) IS NULL AS is_current,
       snapshots
FROM versions
"""


ASSET_URL_CHANGES_SQL = f"""
WITH snaps AS (
  SELECT hashed_id, {time_sql('source_file')} AS snapshot_ts, source_file,
         (SELECT u FROM (SELECT {_RANK.replace('a.type', 'x.a.type')} AS r, x.i AS p, x.a.url AS u
                         FROM (SELECT unnest(assets) AS a, generate_subscripts(assets, 1) AS i) x)
          ORDER BY r, p LIMIT 1) AS url
  FROM media_metadata
), w AS (
  SELECT *, lag(url) OVER o AS previous_url, row_number() OVER o AS n
  FROM snaps WINDOW o AS (PARTITION BY hashed_id ORDER BY snapshot_ts ASC NULLS FIRST, source_file)
)
SELECT hashed_id, snapshot_ts, source_file, previous_url, url FROM w
WHERE n > 1 AND url IS DISTINCT FROM previous_url
"""


# --- engagement ----------------------------------------------------------------------


def engagement_feed_vs_stats(spark: SparkSession, root: str) -> DataFrame:
    """Latest engagement of the engagement feed against the engagement field of the latest stats."""
    s = (
        latest_stats(_read(spark, root, "media_stats"))
        .filter(F.col("media_id") != "")
        .select("media_id", F.col("engagement").alias("stats_engagement"), F.lit(True).alias("_s"))
    )
    e = (
        latest_engagement(_read(spark, root, "media_engagement"))
        .filter(F.col("media_id") != "")
        .select("media_id", F.col("engagement").alias("feed_engagement"), F.lit(True).alias("_e"))
    )
    j = s.join(e, "media_id", "full_outer")
    return j.select(
        "media_id",
        "stats_engagement",
        "feed_engagement",
        (F.col("feed_engagement") - F.col("stats_engagement")).alias("difference"),
        F.when(F.col("_s").isNotNull() & F.col("_e").isNotNull(), F.lit("both"))
        .when(F.col("_s").isNotNull(), F.lit("stats_only"))
        .otherwise(F.lit("feed_only"))
        .alias("source"),
    )


ENGAGEMENT_FEED_VS_STATS_SQL = f"""
WITH s AS (SELECT media_id, engagement FROM {_LATEST_STATS} WHERE media_id <> ''),
e AS (SELECT media_id, engagement FROM {_LATEST_ENGAGEMENT} WHERE media_id <> '')
SELECT coalesce(s.media_id, e.media_id) AS media_id, s.engagement AS stats_engagement, e.engagement AS feed_engagement,
       e.engagement - s.engagement AS difference,
       CASE WHEN s.media_id IS NOT NULL AND e.media_id IS NOT NULL THEN 'both'
            WHEN s.media_id IS NOT NULL THEN 'stats_only' ELSE 'feed_only' END AS source
FROM s FULL OUTER JOIN e ON s.media_id = e.media_id
"""


def retention_curve_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each video's latest audience-retention curve as (point, percent) rows."""
    latest = latest_engagement(_read(spark, root, "media_engagement")).filter(F.col("media_id") != "")
    return latest.select("media_id", F.posexplode("engagement_data").alias("point", "percent"))


RETENTION_CURVE_LATEST_SQL = f"""
SELECT media_id, CAST(generate_subscripts(engagement_data, 1) - 1 AS INTEGER) AS point, unnest(engagement_data) AS percent
FROM {_LATEST_ENGAGEMENT} WHERE media_id <> ''
"""


# --- stats history ---------------------------------------------------------------------


def _timed_stats(spark: SparkSession, root: str) -> DataFrame:
    return keyed_snapshots(_read(spark, root, "media_stats")).filter(
        (F.col("media_id") != "") & F.col("snapshot_ts").isNotNull()
    )


def stats_poll_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per video: first and last stats poll, snapshots, poll days, missing days and longest gap."""
    stats = _timed_stats(spark, root).withColumn("poll_date", utc_date("snapshot_ts"))
    per_video = stats.groupBy("media_id").agg(
        F.min("snapshot_ts").alias("first_ts"),
        F.max("snapshot_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    days = stats.select("media_id", "poll_date").distinct()
    order = Window.partitionBy("media_id").orderBy("poll_date")
    gaps = days.withColumn("_gap", F.datediff("poll_date", F.lag("poll_date").over(order))).groupBy("media_id").agg(
        F.count(F.lit(1)).alias("poll_days"),
        (F.datediff(F.max("poll_date"), F.min("poll_date")) + 1).alias("_span"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_days"),
    )
    return per_video.join(gaps, "media_id").select(
        "media_id",
        "first_ts",
        "last_ts",
        "snapshots",
        "poll_days",
        (F.col("_span") - F.col("poll_days")).cast("long").alias("missing_days"),
        F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
    )


_TIMED_STATS = f"(SELECT * FROM {keyed_sql('media_stats')} WHERE media_id <> '' AND snapshot_ts IS NOT NULL)"

STATS_POLL_COVERAGE_SQL = f"""
WITH s AS (SELECT media_id, snapshot_ts, CAST(snapshot_ts AS DATE) AS d FROM {_TIMED_STATS}),
days AS (SELECT DISTINCT media_id, d FROM s),
g AS (SELECT media_id, d, d - lag(d) OVER (PARTITION BY media_id ORDER BY d) AS gap FROM days),
gv AS (SELECT media_id, count(*) AS poll_days, max(d) - min(d) + 1 AS span, coalesce(max(gap), 0) AS longest
       FROM g GROUP BY media_id)
SELECT s.media_id, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, count(*) AS snapshots,
       any_value(gv.poll_days) AS poll_days, CAST(any_value(gv.span) - any_value(gv.poll_days) AS BIGINT) AS missing_days,
       CAST(any_value(gv.longest) AS INTEGER) AS longest_gap_days
FROM s JOIN gv ON gv.media_id = s.media_id GROUP BY s.media_id
"""


def snapshot_deltas(stats: DataFrame) -> DataFrame:
    """Per-interval growth of each video's cumulative counters between consecutive polls."""
    order = Window.partitionBy("media_id").orderBy("snapshot_ts", "source_file")
    prev = {c: F.lag(c).over(order) for c in ("play_count", "load_count", "visitors", "hours_watched")}
    return stats.select(
        "media_id",
        "snapshot_ts",
        "source_file",
        F.lag("snapshot_ts").over(order).alias("prev_ts"),
        (F.col("play_count") - prev["play_count"]).alias("play_delta"),
        (F.col("load_count") - prev["load_count"]).alias("load_delta"),
        (F.col("visitors") - prev["visitors"]).alias("visitors_delta"),
        (F.col("hours_watched") - prev["hours_watched"]).alias("hours_delta"),
    )


def stats_snapshot_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per stats snapshot, the growth since the video's previous poll."""
    return snapshot_deltas(_timed_stats(spark, root))


_DELTAS = f"""
SELECT media_id, snapshot_ts, source_file, lag(snapshot_ts) OVER w AS prev_ts,
       play_count - lag(play_count) OVER w AS play_delta, load_count - lag(load_count) OVER w AS load_delta,
       visitors - lag(visitors) OVER w AS visitors_delta, hours_watched - lag(hours_watched) OVER w AS hours_delta
FROM {_TIMED_STATS} WINDOW w AS (PARTITION BY media_id ORDER BY snapshot_ts, source_file)
"""
STATS_SNAPSHOT_DELTAS_SQL = _DELTAS


def stats_counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Stats snapshots where a cumulative counter went down since the previous poll."""
    d = snapshot_deltas(_timed_stats(spark, root))
    return d.filter((F.col("play_delta") < 0) | (F.col("load_delta") < 0) | (F.col("visitors_delta") < 0)).select(
        "media_id",
        "snapshot_ts",
        "source_file",
        F.concat_ws(
            ",",
            F.when(F.col("play_delta") < 0, F.lit("play_count")),
            F.when(F.col("load_delta") < 0, F.lit("load_count")),
            F.when(F.col("visitors_delta") < 0, F.lit("visitors")),
        ).alias("counters"),
    )


STATS_COUNTER_REGRESSIONS_SQL = f"""
SELECT media_id, snapshot_ts, source_file,
       concat_ws(',', CASE WHEN play_delta < 0 THEN 'play_count' END, CASE WHEN load_delta < 0 THEN 'load_count' END,
                 CASE WHEN visitors_delta < 0 THEN 'visitors' END) AS counters
FROM ({_DELTAS}) WHERE play_delta < 0 OR load_delta < 0 OR visitors_delta < 0
"""


# --- channel reports over the video dimension -----------------------------------------------


def _dim(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_media(_read(spark, root, "media_metadata"), _read(spark, root, "media_stats"))


def top_media_per_channel(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n most played videos of each channel by the latest stats counter."""
    from mediamart.plans.events import top_per_group

    dim = _dim(spark, root).filter(F.col("channel").isNotNull() & F.col("play_count").isNotNull())
    return top_per_group(dim, "channel", "play_count", "media_id", n).select(
        "channel", "rank", "media_id", "title", "play_count"
    )


TOP_MEDIA_PER_CHANNEL_SQL = f"""
SELECT channel, rank, media_id, title, play_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY play_count DESC, media_id) AS INTEGER) AS rank
  FROM ({star.DIM_MEDIA_SQL}) WHERE channel IS NOT NULL AND play_count IS NOT NULL) WHERE rank <= 10
"""


def channel_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Channel totals of the video dimension."""
    return (
        _dim(spark, root)
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("videos"),
            F.sum(F.col("play_count").cast("long")).alias("plays"),
            F.sum(F.col("load_count").cast("long")).alias("loads"),
            F.sum("hours_watched").alias("hours"),
            F.avg("engagement").alias("avg_engagement"),
        )
    )


CHANNEL_ROLLUP_SQL = f"""
SELECT channel, count(*) AS videos, CAST(sum(play_count) AS BIGINT) AS plays, CAST(sum(load_count) AS BIGINT) AS loads,
       sum(hours_watched) AS hours, avg(engagement) AS avg_engagement
FROM ({star.DIM_MEDIA_SQL}) GROUP BY channel
"""


# --- feed monitoring ------------------------------------------------------------------


def snapshot_feed_freshness(spark: SparkSession, root: str, stale_after_days: int = 2) -> DataFrame:
    """Per feed and video: the latest snapshot and how many days it lags the feed's newest poll.

    The per-feed maximum is one row per feed, a bounded side for the join.
    """
    meta = timed_snapshots(_read(spark, root, "media_metadata")).select(
        F.lit("media_metadata").alias("feed"), F.col("hashed_id").alias("media_id"), "snapshot_ts"
    )
    others = [
        keyed_snapshots(_read(spark, root, feed)).select(F.lit(feed).alias("feed"), "media_id", "snapshot_ts")
        for feed in ("media_stats", "media_engagement")
    ]
    allf = meta.unionByName(others[0]).unionByName(others[1]).filter(
        (F.col("media_id") != "") & F.col("snapshot_ts").isNotNull()
    )
    last = allf.groupBy("feed", "media_id").agg(F.max("snapshot_ts").alias("last_ts"))
    feed_max = last.groupBy("feed").agg(F.max("last_ts").alias("_feed_max"))
    j = last.join(F.broadcast(feed_max), "feed")
    behind = F.datediff(utc_date("_feed_max"), utc_date("last_ts"))
    return j.select(
        "feed", "media_id", "last_ts", behind.alias("days_behind"), (behind > stale_after_days).alias("stale")
    )


SNAPSHOT_FEED_FRESHNESS_SQL = f"""
WITH allf AS (
  SELECT 'media_metadata' AS feed, hashed_id AS media_id, {time_sql('source_file')} AS ts FROM media_metadata
  UNION ALL SELECT 'media_stats', {key_sql('source_file')}, {time_sql('source_file')} FROM media_stats
  UNION ALL SELECT 'media_engagement', {key_sql('source_file')}, {time_sql('source_file')} FROM media_engagement
), last AS (SELECT feed, media_id, max(ts) AS last_ts FROM allf WHERE media_id <> '' AND ts IS NOT NULL GROUP BY 1, 2),
fm AS (SELECT feed, max(last_ts) AS m FROM last GROUP BY feed)
SELECT l.feed, l.media_id, l.last_ts, CAST(CAST(fm.m AS DATE) - CAST(l.last_ts AS DATE) AS INTEGER) AS days_behind,
       CAST(fm.m AS DATE) - CAST(l.last_ts AS DATE) > 2 AS stale
FROM last l JOIN fm ON fm.feed = l.feed
"""

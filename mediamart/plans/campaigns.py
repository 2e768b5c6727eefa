"""Where viewers come from: marketing campaigns and the pages that embed a video."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.functions.columns import MICROS_PER_HOUR, iso_instant, page_of_url, written_date
from mediamart.operators.feeds import latest_event_copies
from mediamart.plans.sql_parts import date_sql, dedupe_latest_sql, instant_sql
from mediamart.sources.sinks import store
from mediamart.sources.tables import read_table

CAMPAIGN = ["utm_source", "utm_campaign"]


def query_parameter(url: Column | str, name: str) -> Column:
    """The value, as written, of a URL parameter's first occurrence; null when absent or empty."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    value = F.regexp_extract(query, rf"(?:^|&){name}(?:=([^&]*))?(?:&|$)", 1)
    return F.when(value != F.lit(""), value)


def last_campaign_before(touches: DataFrame) -> DataFrame:
    """Add `_earlier`: the last campaign that reached the same visitor before each row.

    Rows carry `visitor_key`, `_at` (microseconds) and `_touch`, a struct that sorts by time
    (null for rows without a campaign). A visitor is cut into hours: one window looks back
    inside the hour, another over one row per hour, so no window holds all rows of a busy visitor.
    """
    hourly = touches.withColumn("_hour", F.floor(F.col("_at") / F.lit(MICROS_PER_HOUR)))
    in_hour = Window.partitionBy("visitor_key", "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    hours_before = Window.partitionBy("visitor_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        hourly.groupBy("visitor_key", "_hour")
        .agg(F.max("_touch").alias("_last"))
        .select("visitor_key", "_hour", F.max("_last").over(hours_before).alias("_carried"))
    )
    return (
        hourly.withColumn("_recent", F.max("_touch").over(in_hour))
        .join(carried, ["visitor_key", "_hour"])
        .withColumn("_earlier", F.coalesce("_recent", "_carried"))
        .drop("_hour", "_recent", "_carried")
    )


def attribute_conversions(events: DataFrame) -> DataFrame:
    """Plays, viewers and credited conversions per campaign, from events that count once each.

    A conversion belongs to its own campaign, else to the last one that reached its viewer
    before it, else to none. The row of null source and null campaign holds the rest.
    """
    ev = store(
        events.select(
            "event_key",
            "visitor_key",
            F.unix_micros(iso_instant("received_at")).alias("_at"),
            F.col("conversion_type").isNotNull().alias("_converted"),
            *[query_parameter("embed_url", name).alias(name) for name in CAMPAIGN],
        ),
        "campaign_events",
    )
    tagged = F.coalesce(*CAMPAIGN).isNotNull()
    traceable = F.col("visitor_key").isNotNull() & F.col("_at").isNotNull()
    searching = F.col("_converted") & ~tagged & traceable
    touches = ev.filter(searching | (tagged & traceable)).withColumn(
        "_touch", F.when(tagged, F.struct("_at", "event_key", *CAMPAIGN))
    )
    credited = (
        last_campaign_before(touches)
        .filter(searching)
        .select(*[F.col(f"_earlier.{name}").alias(name) for name in CAMPAIGN])
        .unionByName(ev.filter(F.col("_converted") & ~searching).select(*CAMPAIGN))
    )
    zero = F.lit(0).cast("long")
    reach = ev.groupBy(*CAMPAIGN).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("visitor_key").alias("viewers"), zero.alias("conversions")
    )
    credits = credited.groupBy(*CAMPAIGN).agg(
        zero.alias("plays"), zero.alias("viewers"), F.count(F.lit(1)).alias("conversions")
    )
    totals = [F.sum(c).alias(c) for c in ("plays", "viewers", "conversions")]
    return reach.unionByName(credits).groupBy(*CAMPAIGN).agg(*totals)


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns compared by plays, viewers and the lead conversions credited to them."""
    return attribute_conversions(latest_event_copies(read_table(spark, root, "play_events")))


def _parameter_sql(name: str) -> str:
    query = r"regexp_extract(embed_url, '^[^?#]*\?([^#]*)', 1)"
    return f"nullif(regexp_extract({query}, '(?:^|&){name}(?:=([^&]*))?(?:&|$)', 1), '')"


CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH ev AS (
  SELECT event_key, visitor_key, conversion_type IS NOT NULL AS converted, {instant_sql('received_at')} AS at,
         {_parameter_sql('utm_source')} AS s, {_parameter_sql('utm_campaign')} AS c
  FROM {dedupe_latest_sql()}
), credited AS (
  SELECT CASE WHEN e.s IS NULL AND e.c IS NULL THEN t.s ELSE e.s END AS s,
         CASE WHEN e.s IS NULL AND e.c IS NULL THEN t.c ELSE e.c END AS c
  FROM ev e LEFT JOIN ev t ON t.visitor_key = e.visitor_key AND t.at < e.at AND (t.s IS NOT NULL OR t.c IS NOT NULL)
  WHERE e.converted
  QUALIFY row_number() OVER (PARTITION BY e.event_key ORDER BY t.at DESC NULLS LAST, t.event_key DESC) = 1
)
SELECT s AS utm_source, c AS utm_campaign, CAST(sum(p) AS BIGINT) AS plays,
       count(DISTINCT v) AS viewers, CAST(sum(n) AS BIGINT) AS conversions
FROM (SELECT s, c, 1 AS p, visitor_key AS v, 0 AS n FROM ev UNION ALL SELECT s, c, 0, NULL, 1 FROM credited)
GROUP BY 1, 2
"""


def embed_page_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Plays per embedding page and day, beside those of the same day a week before.

    Days without plays between a page's first and last count as zero. Windows run over one
    row per day of a page.
    """
    events = latest_event_copies(read_table(spark, root, "play_events"))
    daily = (
        events.select(page_of_url("embed_url").alias("page"), written_date("received_at").alias("day"))
        .dropna()
        .groupBy("page", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = Window.partitionBy("page").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.col("day"))
    filled = daily.withColumn("_until", until).select(
        "page", "n", F.posexplode(F.sequence("day", "_until")).alias("_gap", "event_date")
    )
    plays = filled.select("page", "event_date", F.when(F.col("_gap") == 0, F.col("n")).otherwise(0).alias("plays"))
    before = F.lag("plays", 7).over(Window.partitionBy("page").orderBy("event_date"))
    change = F.col("plays") - F.col("plays_week_before")
    return plays.withColumn("plays_week_before", before).select(
        "page",
        "event_date",
        "plays",
        "plays_week_before",
        change.alias("change"),
        F.when(F.col("plays_week_before") != 0, change / F.col("plays_week_before")).alias("change_rate"),
    )


EMBED_PAGE_DAILY_TREND_SQL = f"""
WITH raw AS (
  SELECT regexp_replace(embed_url, '[?#].*$', '', 's') AS u, {date_sql('received_at')} AS d FROM {dedupe_latest_sql()}
), daily AS (
  SELECT CASE WHEN regexp_matches(u, '^[A-Za-z][A-Za-z0-9+.-]*://')
              THEN lower(regexp_extract(u, '^[^:]*://[^/]*')) || regexp_replace(u, '^[^:]*://[^/]*', '') ELSE u END AS page,
         d, count(*) AS n
  FROM raw WHERE u IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
), days AS (
  SELECT page, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS event_date
  FROM daily GROUP BY page
), filled AS (
  SELECT c.page, c.event_date, coalesce(n, 0) AS plays FROM days c LEFT JOIN daily ON daily.page = c.page AND d = event_date
)
SELECT a.page, a.event_date, a.plays, b.plays AS plays_week_before, a.plays - b.plays AS change,
       (a.plays - b.plays) / CAST(nullif(b.plays, 0) AS DOUBLE) AS change_rate
FROM filled a LEFT JOIN filled b ON b.page = a.page AND b.event_date = a.event_date - 7
"""

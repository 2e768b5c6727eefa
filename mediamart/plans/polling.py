"""How the polled API endpoints behave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.functions.columns import MICROS_PER_DAY, utc_date
from mediamart.sources.tables import read_table


def endpoint_latency(requests: DataFrame) -> DataFrame:
    """Per endpoint and day of a polling run's start: repeated and unanswered requests, reply
    latency, and how far one run's fetches spread.

    The 95th percentile is exact; it holds a count per distinct latency, not per request.
    """
    days = requests.groupBy("poll_id").agg(utc_date(F.min("sent_at")).alias("day"))
    dated = requests.join(days, "poll_id").withColumn(
        "_latency", (F.unix_micros("fetched_at") - F.unix_micros("sent_at")) / F.lit(1000.0)
    )
    fetched = F.unix_micros("fetched_at")
    runs = dated.groupBy("feed", "day", "poll_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("fetched_at").alias("replies"),
        F.count_distinct("media_id").alias("videos"),
        ((F.max(fetched) - F.min(fetched)) / F.lit(1_000_000.0)).alias("spread_s"),
    )
    per_day = runs.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("requests").alias("requests"),
        F.sum(F.col("requests") - F.col("replies")).alias("no_reply"),
        F.sum(F.col("requests") - F.col("videos")).alias("retries"),
        F.max("spread_s").alias("max_spread_s"),
    )
    latency = dated.groupBy("feed", "day").agg(
        F.avg("_latency").alias("avg_latency_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY _latency)").alias("p95_latency_ms"),
    )
    return per_day.join(latency, ["feed", "day"]).select(
        "feed", "day", "runs", "requests", "no_reply", "retries", "avg_latency_ms", "p95_latency_ms", "max_spread_s"
    )


def reply_latency_by_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """Latency, spread and retries of the polled endpoints per day."""
    return endpoint_latency(read_table(spark, root, "poll_requests"))


REPLY_LATENCY_BY_ENDPOINT_SQL = """
WITH r AS (
  SELECT p.*, day, (epoch_us(fetched_at) - epoch_us(sent_at)) / 1000.0 AS ms
  FROM poll_requests p JOIN (
    SELECT poll_id, CAST(min(sent_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM poll_requests GROUP BY 1) USING (poll_id)
), spread AS (
  SELECT feed, day, poll_id, (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1000000.0 AS s
  FROM r GROUP BY ALL
)
SELECT feed, day, count(DISTINCT poll_id) AS runs, count(*) AS requests, count(*) - count(fetched_at) AS no_reply,
       count(*) - count(DISTINCT (poll_id, media_id)) AS retries, avg(ms) AS avg_latency_ms,
       quantile_disc(ms, 0.95) AS p95_latency_ms,
       (SELECT max(s) FROM spread x WHERE x.feed = r.feed AND x.day = r.day) AS max_spread_s
FROM r GROUP BY feed, day
"""


# --- load on the API -----------------------------------------------------------------

_MINUTE = 60_000_000


def _part(at: str, length: int) -> Column:
    return F.expr(f"{at} div {length}L")


def open_requests(requests: DataFrame) -> DataFrame:
    """`day`, `at` and how many requests were `open` from each instant at which that changes, and from every midnight.

    `day` counts from 1970-01-01 and `at` in microseconds. Changes are summed per
    instant, and what was open before comes from sums per day and per minute,
    so no window holds more than one minute's instants.
    """
    sent, fetched = F.unix_micros("sent_at"), F.unix_micros("fetched_at")
    steps = F.array(
        F.struct(sent.alias("at"), (fetched > sent).cast("long").alias("change")),
        F.struct(fetched.alias("at"), F.lit(-1).cast("long").alias("change")),
        F.struct((_part("unix_micros(sent_at)", MICROS_PER_DAY) * MICROS_PER_DAY).alias("at"), F.lit(0).cast("long").alias("change")),
    )
    answered = F.when(fetched > sent, steps).otherwise(F.filter(steps, lambda s: (s["change"] == 0) & s["at"].isNotNull()))
    changes = requests.select(F.inline(answered)).groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.withColumns({"day": _part("at", MICROS_PER_DAY), "minute": _part("at", _MINUTE)})

    def before(window) -> Column:
        return F.coalesce(F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    days = changes.groupBy("day").agg(F.sum("change").alias("change"))
    days = days.select("day", before(Window.orderBy("day")).alias("day_begin"))
    minutes = changes.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    minutes = minutes.select("day", "minute", before(Window.partitionBy("day").orderBy("minute")).alias("minute_begin"))
    inside = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.withColumn("inside", F.sum("change").over(inside))
        .join(minutes, ["day", "minute"])
        .join(days, "day")
        .select("day", "at", (F.col("day_begin") + F.col("minute_begin") + F.col("inside")).alias("open"))
    )


def sent_within_a_minute(requests: DataFrame) -> DataFrame:
    """`day`, `at` and how many requests were `sent` in the 60 seconds from each instant at which one was.

    Every instant is also lent to the clock minute before its own, as spans reach into the next one.
    """
    instants = requests.groupBy(F.unix_micros("sent_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    own = _part("at", _MINUTE)
    dealt = instants.select("at", "n", F.explode(F.array(own, own - 1)).alias("minute"))
    span = Window.partitionBy("minute").orderBy("at").rangeBetween(0, _MINUTE - 1)
    counted = dealt.withColumn("sent", F.sum("n").over(span)).where(F.col("minute") == own)
    return counted.select(_part("at", MICROS_PER_DAY).alias("day"), "at", "sent")


def api_load(requests: DataFrame) -> DataFrame:
    """Per UTC day on which requests were sent: the most open at once and when, the most sent within 60 seconds, and refusals."""
    days = requests.groupBy(_part("unix_micros(sent_at)", MICROS_PER_DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 429).alias("rate_limited")
    )
    peaks = open_requests(requests).groupBy("day").agg(F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("peak"))
    busiest = sent_within_a_minute(requests).groupBy("day").agg(F.max("sent").alias("busiest_minute"))
    return days.join(peaks, "day").join(busiest, "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "requests",
        F.col("peak.open").alias("peak_open"),
        F.when(F.col("peak.open") > 0, F.timestamp_micros(-F.col("peak.earliest"))).alias("peak_at"),
        "busiest_minute",
        "rate_limited",
    )


def peak_open_requests(spark: SparkSession, root: str) -> DataFrame:
    """How close polling came to the API's limits, per day."""
    return api_load(read_table(spark, root, "poll_requests"))


PEAK_OPEN_REQUESTS_SQL = """
WITH r AS (
  SELECT *, epoch_us(sent_at) AS s, CASE WHEN fetched_at > sent_at THEN epoch_us(fetched_at) END AS f,
         epoch_us(sent_at) // 86400000000 AS d
  FROM poll_requests
), moments AS (
  SELECT DISTINCT d, s AS t FROM r UNION SELECT DISTINCT d, d * 86400000000 FROM r
), opened AS (
  SELECT d, t, (SELECT count(*) FROM r WHERE f IS NOT NULL AND s <= t AND f > t) AS n FROM moments
), spans AS (
  SELECT d, count(*) OVER (ORDER BY s RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n FROM r
)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, count(*) AS requests,
       (SELECT max(n) FROM opened o WHERE o.d = r.d) AS peak_open,
       (SELECT CASE WHEN max(n) > 0 THEN make_timestamptz(arg_min(t, (-n, t))) END FROM opened o WHERE o.d = r.d) AS peak_at,
       (SELECT max(n) FROM spans x WHERE x.d = r.d) AS busiest_minute,
       count(*) FILTER (status = 429) AS rate_limited
FROM r GROUP BY d
"""

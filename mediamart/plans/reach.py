"""How many viewers each video reaches in a week and in four, from stored daily summaries.

Each merge stores one sketch of viewers for every video and day of the new
batches. Sketches of several days can be united, so that a viewer who comes back
counts once, and any range of days is answered without reading events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.functions.columns import written_date
from mediamart.operators.feeds import landed_by, landing_midpoint
from mediamart.plans.incremental import StateKind, merge_new_events
from mediamart.sources.tables import read_table
from mediamart.sources.versioned import VersionedTable

#: Sketches hold up to 2 ** 12 registers: a standard error of about 1.6%, and less below a few hundred viewers.
SKETCH_BITS = 12


def daily_viewers(events: DataFrame) -> DataFrame:
    """A sketch of viewers per video and written day; rows without video or day are left out."""
    dated = events.select("media_id", written_date("received_at").alias("event_date"), "visitor_key")
    return (
        dated.where("media_id is not null and event_date is not null")
        .groupBy("media_id", "event_date")
        .agg(F.hll_sketch_agg("visitor_key", F.lit(SKETCH_BITS)).alias("viewers"))
    )


def combine_daily_viewers(sketches: DataFrame) -> DataFrame:
    """One sketch per video and day from those of several merges."""
    return sketches.groupBy("media_id", "event_date").agg(F.hll_union_agg("viewers").alias("viewers"))


DAILY_VIEWERS = StateKind(daily_viewers, combine_daily_viewers)


def _union(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def reach(summaries: DataFrame, periods: dict[str, int]) -> DataFrame:
    """Estimated viewers per video and calendar day, from its first to its last, over the periods ending that day.

    `periods` maps each output column to a number of days. Sketches of 1, 2, 4, ...
    days are built by uniting two halves, and a period is put together from
    those, so a day takes a few unions and not one for each day of the period.
    A video's window holds one row for each calendar day.
    """
    ends = summaries.groupBy("media_id").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    days = ends.select("media_id", F.explode(F.sequence("first", "last")).alias("event_date"))
    rows = days.join(summaries, ["media_id", "event_date"], "left")
    order = Window.partitionBy("media_id").orderBy("event_date")
    rows = rows.withColumn("_1", F.col("viewers"))
    span = 1
    while 2 * span <= max(periods.values()):
        rows = rows.withColumn(f"_{2 * span}", _union(F.col(f"_{span}"), F.lag(f"_{span}", span).over(order)))
        span *= 2
    for name, length in periods.items():
        whole, covered = None, 0
        for bit in reversed(range(length.bit_length())):
            if length >> bit & 1:
                part = F.lag(f"_{1 << bit}", covered).over(order)
                whole, covered = part if whole is None else _union(whole, part), covered + (1 << bit)
        rows = rows.withColumn(name, F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).cast("long"))
    return rows.select("media_id", "event_date", *periods)


def viewer_reach_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Viewers each video reached in the 7 and 28 days up to each day.

    The earlier half of the batches is summarised first and the rest merged
    into it, as a daily run would.
    """
    events = read_table(spark, root, "play_events")
    state = VersionedTable.under_work_root(spark, "daily_viewers")
    merge_new_events(landed_by(events, landing_midpoint(events)), state, DAILY_VIEWERS)
    return reach(merge_new_events(events, state, DAILY_VIEWERS), {"reach_7d": 7, "reach_28d": 28})


EXACT_REACH_SQL = r"""
WITH e AS (
  SELECT DISTINCT media_id, visitor_key,
         CAST(try_strptime(regexp_extract(received_at, '^(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS d
  FROM play_events WHERE media_id IS NOT NULL
), days AS (
  SELECT media_id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS event_date
  FROM e WHERE d IS NOT NULL GROUP BY media_id
)
SELECT media_id, event_date, count(DISTINCT visitor_key) FILTER (d > event_date - 7) AS reach_7d,
       count(DISTINCT visitor_key) AS reach_28d
FROM days LEFT JOIN e USING (media_id)
WHERE d BETWEEN event_date - 27 AND event_date
GROUP BY media_id, event_date
"""

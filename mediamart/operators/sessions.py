"""Gap-based sessions that stay spread out when one key holds most rows.

A plain window partitioned by visitor puts every event of a visitor in one
task; a monitoring visitor that appears everywhere would then hold a large
share of all rows in that task. Here each visitor's events are cut into time
buckets and every window runs per (visitor, bucket). What crosses a bucket
border, the last event time and the last session start of earlier buckets,
travels through one small row per (visitor, bucket). The result is exactly
that of the per-visitor window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add `session_start`: a new session begins at a key's first row and whenever
    the time since the key's previous row exceeds `gap_seconds`.

    Sessions are found on the distinct (key, time) pairs, a partial aggregate
    that folds repeated instants map-side; rows then get their session start
    through an equi-join on (key, time), where adaptive execution splits any
    skewed pair.
    """
    instants = df.select(key, ts).distinct()
    starts = _session_starts(instants, key, ts, gap_seconds, bucket_seconds)
    return df.join(starts, [key, ts])


def _session_starts(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    """Session start of each distinct (key, time) pair, with windows per (key, bucket)."""
    bucket_micros = bucket_seconds * 1_000_000
    gap_micros = gap_seconds * 1_000_000
    e = df.withColumn("_b", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)))

    buckets = e.groupBy(key, "_b").agg(F.max(ts).alias("_bmax"))
    across = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn("_prev_bmax", F.lag("_bmax").over(across)).select(key, "_b", "_prev_bmax")

    within = Window.partitionBy(key, "_b").orderBy(F.col(ts))
    prev = F.coalesce(F.lag(ts).over(within), F.col("_prev_bmax"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    flagged = e.join(buckets, [key, "_b"]).withColumn("_start", prev.isNull() | (gap > F.lit(gap_micros)))
    flagged = flagged.withColumn(
        "_last_start_in",
        F.max(F.when(F.col("_start"), F.col(ts))).over(within.rowsBetween(Window.unboundedPreceding, 0)),
    )

    starts = flagged.groupBy(key, "_b").agg(F.max(F.when(F.col("_start"), F.col(ts))).alias("_bstart"))
    starts = starts.withColumn(
        "_carried", F.max("_bstart").over(across.rowsBetween(Window.unboundedPreceding, -1))
    ).select(key, "_b", "_carried")

    out = flagged.join(starts, [key, "_b"]).withColumn(
        "session_start", F.coalesce(F.col("_last_start_in"), F.col("_carried"))
    )
    return out.select(key, ts, "session_start")

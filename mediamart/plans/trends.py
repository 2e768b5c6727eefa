"""Lasting changes in how often a video is played.

A video's days are split into the periods whose means describe them best, at a
price for every period that grows with the ordinary difference between one day
and the next. A new period thus begins only where plays stay on another level.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.functions.columns import iso_instant, utc_date
from mediamart.operators.feeds import latest_event_copies
from mediamart.sources.tables import read_table


def period_starts(plays: np.ndarray, shortest: int = 7, price: float = 3.0) -> list[int]:
    """First positions of the periods that split a series of daily plays at the least cost.

    The cost is the squared distance of each day from its period's mean, and for each period
    `price` * ln(days) * half the mean squared difference between consecutive days. Of equal
    splits, the one with fewest periods wins, then the one whose periods start earliest.
    """
    days = len(plays)
    if days < 2 * shortest:
        return [0]
    plays = plays.astype(float)
    per_period = price * np.log(days) * np.mean(np.diff(plays) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(values)]) for values in (plays, plays**2))
    equal = 1e-9 * max(1.0, squares[-1])
    cost, periods, following = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[days] = 0.0
    for start in range(days - shortest, -1, -1):
        ends = np.arange(start + shortest, days + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + per_period + cost[ends]
        best = ends[total <= total.min() + equal]
        end = best[np.argmin(periods[best])]
        cost[start], periods[start], following[start] = total[end - ends[0]], periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def _periods(daily: pd.DataFrame) -> pd.DataFrame:
    first = daily["day"].min()
    at = np.array([(day - first).days for day in daily["day"]])
    plays = np.zeros(at.max() + 1, np.int64)
    plays[at] = daily["n"]
    starts = period_starts(plays)
    ends = [*starts[1:], len(plays)]
    means = [float(plays[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
    return pd.DataFrame({
        "media_id": daily["media_id"].iloc[0],
        "first_day": [first + dt.timedelta(days=a) for a in starts],
        "last_day": [first + dt.timedelta(days=b - 1) for b in ends],
        "mean_plays": means,
        "change": [None, *np.diff(means).tolist()],
    })


def trend_changes(events: DataFrame) -> DataFrame:
    """Per video its periods of steady plays, from events that count once each.

    Rows without a video or a parsed time are left out. Days without plays
    between a video's first and last count as zero. One task sees one row for each day of a video.
    """
    daily = events.select("media_id", utc_date(iso_instant("received_at")).alias("day")).dropna()
    daily = daily.groupBy("media_id", "day").agg(F.count(F.lit(1)).alias("n"))
    return daily.groupBy("media_id").applyInPandas(
        _periods, "media_id string, first_day date, last_day date, mean_plays double, change double"
    )


def play_trend_changes(spark: SparkSession, root: str) -> DataFrame:
    """Since when each video draws lastingly more or fewer plays."""
    return trend_changes(latest_event_copies(read_table(spark, root, "play_events")))

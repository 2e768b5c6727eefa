"""Deterministic one-row-per-key picks.

Every pick carries a total order, so the answer does not depend on scan
order or partitioning. Window picks keep only rank 1, which Spark turns into
a `WindowGroupLimit` on both sides of the shuffle: a key holding a large share
of the rows is cut down to one row per map task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def best_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key under `order_by`, which must break all ties."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str]) -> DataFrame:
    """Keep each key's newest row whole, nulls included; null order values rank oldest."""
    return best_per_key(df, keys, [F.col(c).desc_nulls_last() for c in newest_first])


def first_per_key(df: DataFrame, keys: Sequence[str], oldest_first: Sequence[str]) -> DataFrame:
    """Keep each key's oldest row whole; null order values rank newest."""
    return best_per_key(df, keys, [F.col(c).asc_nulls_last() for c in oldest_first])


def first_non_null(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order_by: Column) -> DataFrame:
    """One row per key with, for each column independently, its value on the earliest row
    where it is not null.

    `order_by` orders the rows; rows with a null order come last and remaining
    ties go to the smallest value. The pick is a partial aggregate, so a hot key
    is combined on the map side before the shuffle.
    """
    late = order_by.isNull()
    aggs = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(late.alias("late"), order_by.alias("at"), F.col(c).alias("v"))))
        .getField("v")
        .alias(c)
        for c in cols
    ]
    return df.groupBy(*keys).agg(*aggs)

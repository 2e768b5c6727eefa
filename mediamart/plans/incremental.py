"""Incremental maintenance of the star schema as new raw files land.

Every stored table keeps a mergeable state next to its visible columns:

* the fact keeps, per (video, visitor, day), the row count and the sum and
  count of non-null watched fractions;
* the visitor dimension keeps, per attribute, the order value of the chosen
  row, so a new row wins only when it is earlier by the same rule;
* latest snapshots and best assets keep their whole winning row, so a merge
  is a union and the same pick.

A merge of events reads and writes only what the new batch files add: their
partial results become one more version of the state, and readers combine the
versions. Now and then a merge folds all versions into one, so that readers
never combine many.

The names of the batch files are written first, under the version number that
their partial results will get. They count only once that version has
committed, so a merge that stops at any point leaves the state as it was, and
running it again merges every batch exactly once, however late it lands.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.functions.columns import iso_instant, snapshot_time, written_date
from mediamart.operators.feeds import (
    best_assets,
    explode_assets,
    landed_by,
    landing_midpoint,
    latest_snapshots,
    latest_stats,
)
from mediamart.plans import star
from mediamart.sources.tables import read_table
from mediamart.sources.versioned import VersionedTable

FACT_KEYS = ["media_id", "visitor_id", "date"]


# --- fact -----------------------------------------------------------------------


def fact_state(events: DataFrame) -> DataFrame:
    """Mergeable partial aggregates of the fact's event columns."""
    return (
        events.select(
            "media_id",
            F.col("visitor_key").alias("visitor_id"),
            written_date("received_at").alias("date"),
            "percent_viewed",
        )
        .groupBy(*FACT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("play_count"),
            F.sum("percent_viewed").alias("pv_sum"),
            F.count("percent_viewed").alias("pv_count"),
        )
    )


def combine_fact_state(partials: DataFrame) -> DataFrame:
    """One row per key from the partial aggregates of several merges."""
    sums = [F.sum(c).alias(c) for c in ("play_count", "pv_sum", "pv_count")]
    return partials.groupBy(*FACT_KEYS).agg(*sums)


def fact_from_state(state: DataFrame, stats: DataFrame, engagement: DataFrame) -> DataFrame:
    """The visible fact: mean watched fraction from the state, video-level columns refreshed."""
    daily = state.select(
        *FACT_KEYS,
        "play_count",
        F.when(F.col("pv_count") > 0, F.col("pv_sum") / F.col("pv_count")).alias("watched_percent_event"),
    )
    return star.enrich_fact(daily, stats, engagement)


@dataclass(frozen=True)
class StateKind:
    """How one kind of event state is built from events, and combined from the results of several merges."""

    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


FACT_STATE = StateKind(fact_state, combine_fact_state)

#: Merges between two foldings of an event state.
FOLD_AFTER = 16


def merged_batches(state: VersionedTable) -> VersionedTable:
    """The batch files that each version of an event state adds, under the state's version numbers."""
    return VersionedTable(state.spark, f"{state.root}_batches")


def folded_state(state: VersionedTable) -> VersionedTable:
    """Event states in one piece; version n holds all versions of `state` up to n."""
    return VersionedTable(state.spark, f"{state.root}_folded")


def read_state(state: VersionedTable, kind: StateKind) -> DataFrame | None:
    """The event state with one row per key, or None before the first merge."""
    folded = folded_state(state)
    upto = folded.current_version() or 0
    parts = [part for part in (folded.read(), state.read_versions(_since(state, upto))) if part is not None]
    if not parts:
        return None
    return kind.combine(reduce(DataFrame.unionByName, parts))


def _since(state: VersionedTable, version: int) -> list[int]:
    return [v for v in state.committed_versions() if v > version]


def merge_new_events(
    events: DataFrame, state: VersionedTable, kind: StateKind, fold_after: int = FOLD_AFTER
) -> DataFrame:
    """Merge the batch files that the stored state does not cover yet; returns the current state."""
    log, merges = merged_batches(state), state.committed_versions()
    covered, new = log.read_versions(merges), events
    if covered is not None:
        new = events.join(covered, events["source_file"].eqNullSafe(covered["source_file"]), "left_anti")
    if not merges or not new.isEmpty():
        version = max(state.next_version(), log.next_version())
        log.write(new.select("source_file").distinct(), version=version)
        state.write(kind.summarise(new), version=version)
        folded = folded_state(state)
        if len(_since(state, folded.current_version() or 0)) >= fold_after:
            folded.write(read_state(state, kind), version=version)
    current = read_state(state, kind)
    assert current is not None
    return current


def _merge_in_two_steps(events: DataFrame, name: str, kind: StateKind, cutoff) -> DataFrame:
    """State of the batches landed by `cutoff`, then merged with all others, then once more (a no-op)."""
    state = VersionedTable.under_work_root(events.sparkSession, name)
    early = landed_by(events, cutoff if cutoff is not None else landing_midpoint(events))
    merge_new_events(early, state, kind)
    merge_new_events(events, state, kind)
    return merge_new_events(events, state, kind)


def incremental_fact_merge(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Build the fact from batches up to `cutoff`, merge all later batches, merge again
    (a no-op), and return the fact; it equals a full rebuild."""
    events = read_table(spark, root, "play_events")
    state = _merge_in_two_steps(events, "fact_state", FACT_STATE, cutoff)
    return fact_from_state(state, read_table(spark, root, "media_stats"), read_table(spark, root, "media_engagement"))


# --- visitor dimension ------------------------------------------------------------


def visitor_state(events: DataFrame) -> DataFrame:
    """Per visitor and attribute, the (lateness, time, value) of its earliest non-null row."""
    ts = iso_instant("received_at")
    picks = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(ts.isNull().alias("late"), ts.alias("at"), F.col(c).alias("v"))))
        .alias(c)
        for c in ("ip", "country")
    ]
    return events.groupBy(F.col("visitor_key").alias("visitor_id")).agg(*picks)


def combine_visitor_state(picks: DataFrame) -> DataFrame:
    """Per visitor and attribute, the earliest of the rows that several merges picked."""
    return picks.groupBy("visitor_id").agg(F.min("ip").alias("ip"), F.min("country").alias("country"))


def dim_visitor_from_state(state: DataFrame) -> DataFrame:
    return state.select("visitor_id", F.col("ip.v").alias("ip_address"), F.col("country.v").alias("country"))


VISITOR_STATE = StateKind(visitor_state, combine_visitor_state)


def upsert_dim_visitor(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Build the visitor dimension from early batches, merge the later ones (twice), return it."""
    events = read_table(spark, root, "play_events")
    return dim_visitor_from_state(_merge_in_two_steps(events, "visitor_state", VISITOR_STATE, cutoff))


# --- latest stats and the video dimension ---------------------------------------------


def merge_latest(stored: DataFrame, new: DataFrame, key: str = "media_id") -> DataFrame:
    """Keep, per key, the greater of the stored and new rows by (snapshot_ts, source_file)."""
    return latest_snapshots(stored.unionByName(new.select(*stored.columns)), key=key)


def _snapshot_slices(df: DataFrame) -> list[DataFrame]:
    """Early files, then later files, then files whose name carries no time (late arrivals)."""
    t, cut = snapshot_time("source_file"), F.lit(landing_midpoint(df)).cast("timestamp")
    return [df.filter(t <= cut), df.filter(t > cut), df.filter(t.isNull())]


def upsert_latest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the latest-stats table through three merges of arriving files; returns it."""
    stats = read_table(spark, root, "media_stats")
    table = VersionedTable.under_work_root(spark, "latest_stats")
    for part in _snapshot_slices(stats):
        stored = table.read()
        new = latest_stats(part)
        table.write(new if stored is None else merge_latest(stored, new))
    out = table.read()
    assert out is not None
    return out


def upsert_dim_media(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the video dimension from arriving metadata and stats files; returns it.

    The stored state is each video's best asset row and latest stats row; a
    merge picks again among stored and new rows with the builder's own order.
    """
    metadata = read_table(spark, root, "media_metadata")
    stats = read_table(spark, root, "media_stats")
    assets_table = VersionedTable.under_work_root(spark, "best_assets")
    stats_table = VersionedTable(spark, f"{assets_table.root}_latest_stats")
    dim_table = VersionedTable(spark, f"{assets_table.root}_dim_media")
    meta_parts = _snapshot_slices(metadata)
    stats_parts = _snapshot_slices(stats)
    for meta_part, stats_part in zip(meta_parts, stats_parts):
        new_assets = best_assets(explode_assets(meta_part))
        stored_assets = assets_table.read()
        assets_table.write(
            new_assets
            if stored_assets is None
            else latest_or_best(stored_assets, new_assets)
        )
        new_stats = latest_stats(stats_part)
        stored_stats = stats_table.read()
        stats_table.write(new_stats if stored_stats is None else merge_latest(stored_stats, new_stats))
        dim_table.write(dim_from_state(assets_table.read(), stats_table.read()))
    out = dim_table.read()
    assert out is not None
    return out


def latest_or_best(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Best asset per video among the stored and new winners."""
    return best_assets(stored.unionByName(new.select(*stored.columns)))


def dim_from_state(assets: DataFrame | None, stats: DataFrame | None) -> DataFrame:
    """The video dimension from best-asset and latest-stats state tables."""
    assert assets is not None and stats is not None
    return star.dimension_rows(assets, stats)

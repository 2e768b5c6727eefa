"""Merges that stop part way, arrive in any order, or start from nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mediamart.functions.columns import iso_instant
from mediamart.plans import incremental as inc
from mediamart.plans import snapshots
from mediamart.schemas import MEDIA_METADATA, PLAY_EVENTS, RAW_TABLES
from mediamart.sources.tables import source_file_column
from mediamart.sources.versioned import VersionedTable
from tests.oracle import rows_of_spark, same_rows


def _events(spark, batches):
    """Events made up for the test: (batch file, number of events)."""
    rows = [
        {"event_key": f"{file}-{i}", "media_id": "aaa1", "visitor_key": f"v{i % 2}", "source_file": file,
         "received_at": "2025-06-18T01:00:00Z", "percent_viewed": 0.5}
        for file, n in batches for i in range(n)
    ]
    return spark.createDataFrame(rows, PLAY_EVENTS)


FIRST, SECOND, LATE, UNTIMED = (
    "all_events_2025-06-18T06-00-00.json",
    "all_events_2025-06-19T06-00-00.json",
    "all_events_2025-06-17T06-00-00.json",
    "notes.json",
)


@pytest.mark.parametrize("kind", [inc.FACT_STATE, inc.VISITOR_STATE], ids=["fact", "visitor"])
@pytest.mark.parametrize("stop_at", ["batches", "state", "folded"])
def test_a_stopped_merge_counts_every_batch_once(spark, monkeypatch, stop_at, kind):
    state = VersionedTable.under_work_root(spark, "event_state")
    early, everything = _events(spark, [(FIRST, 3)]), _events(spark, [(FIRST, 3), (SECOND, 4), (LATE, 2), (UNTIMED, 1)])
    inc.merge_new_events(early, state, kind, fold_after=2)
    stopped = {"batches": inc.merged_batches(state), "state": state, "folded": inc.folded_state(state)}[stop_at].root
    write = VersionedTable.write

    def stop(table, *args, **kwargs):
        if table.root == stopped:
            raise RuntimeError("stopped")
        return write(table, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "write", stop)
        with pytest.raises(RuntimeError):
            inc.merge_new_events(everything, state, kind, fold_after=2)
    for _ in range(2):
        merged = inc.merge_new_events(everything, state, kind, fold_after=2)
        assert same_rows(rows_of_spark(merged), rows_of_spark(kind.summarise(everything)))


def test_a_merge_stores_only_what_new_batches_add(spark):
    state = VersionedTable.under_work_root(spark, "fact_state")
    batches = [(f"all_events_2025-06-{day}T06-00-00.json", day - 9) for day in range(10, 15)]
    for n in range(1, 6):
        events = _events(spark, batches[:n])
        merged = inc.merge_new_events(events, state, inc.FACT_STATE, fold_after=3)
        assert same_rows(rows_of_spark(merged), rows_of_spark(inc.fact_state(events)))
    added = [state.read_versions([v]).agg(F.sum("play_count")).first()[0] for v in state.committed_versions()]
    assert added == [1, 2, 3, 4, 5]
    assert inc.folded_state(state).committed_versions() == [3]


def _snapshots(spark, titles):
    """Metadata snapshots made up for the test: title by day of June 2025."""
    rows = [
        {"source_file": f"aaa1_2025-06-{day:02d}T06-00-00.json", "hashed_id": "aaa1", "name": title}
        for day, title in titles.items()
    ]
    return spark.createDataFrame(rows, MEDIA_METADATA)


@pytest.mark.parametrize("arrivals", [[(1, 2, 4, 5), (3,)], [(5,), (3, 4), (1, 2)], [(1,), (2,), (3, 4, 5)]])
def test_history_is_the_same_however_snapshots_arrive(spark, arrivals):
    titles = {1: "A", 2: "A", 3: "B", 4: "A", 5: "A"}
    history = VersionedTable.under_work_root(spark, "history")
    known = VersionedTable(spark, f"{history.root}_arrivals")
    for days in arrivals:
        merged = snapshots.merge_metadata_history(_snapshots(spark, {d: titles[d] for d in days}), known, history)
    got = merged.select(F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "title", "is_current", "snapshots")
    assert rows_of_spark(got) == [(1, 3, "A", False, 2), (3, 4, "B", False, 1), (4, None, "A", True, 2)]


def test_a_stopped_history_merge_is_finished_by_the_next(spark, monkeypatch):
    history = VersionedTable.under_work_root(spark, "history")
    known = VersionedTable(spark, f"{history.root}_arrivals")
    snapshots.merge_metadata_history(_snapshots(spark, {1: "A"}), known, history)
    both = _snapshots(spark, {1: "A", 2: "B"})

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(snapshots, "merge_by_key", stop)
        with pytest.raises(RuntimeError):
            snapshots.merge_metadata_history(both, known, history)
    assert snapshots.merge_metadata_history(both, known, history).count() == 2


@pytest.fixture()
def empty_root(spark, scratch):
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_merges_of_empty_tables_give_no_rows(spark, empty_root):
    jobs = (inc.incremental_fact_merge, inc.upsert_dim_visitor, inc.upsert_latest_stats, inc.upsert_dim_media,
            snapshots.media_metadata_history)
    assert [job(spark, empty_root).count() for job in jobs] == [0] * len(jobs)


def test_overflow_audit_lists_its_counters_without_rows(spark, empty_root):
    assert snapshots.cast_stats_overflow_audit(spark, empty_root).count() == 3


def test_instants_in_every_iso_form(spark):
    forms = {
        "2025-06-18T10:00:00+05": "2025-06-18 05:00:00",
        "2025-06-18T10:00:00.5-0530": "2025-06-18 15:30:00.5",
        "2025-06-18T10:00Z": "2025-06-18 10:00:00",
        "2025-06-18T10:00": "2025-06-18 10:00:00",
        "2025-06-18": None,
        "2025-06-18T25:00:00Z": None,
    }
    rows = spark.createDataFrame([(f,) for f in forms], "t string")
    got = {r["t"]: r["ts"] for r in rows.select("t", iso_instant("t").cast("string").alias("ts")).collect()}
    assert got == forms


def test_a_batch_keeps_the_name_of_its_folder(spark, scratch):
    spark.createDataFrame([("e1", FIRST)], "event_key string, source_file string").write.partitionBy(
        "source_file"
    ).json(f"{scratch}/events")
    read = source_file_column(spark.read.schema("event_key string, source_file string").json(f"{scratch}/events"))
    assert rows_of_spark(read.select("event_key", "source_file")) == [("e1", FIRST)]

"""Streaming jobs over small landed batches built here, restarted between two landings,
against brute-force answers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from mediamart.schemas import PLAY_EVENTS
from mediamart.streaming import events as streams

T0 = dt.datetime(2025, 6, 1, 0, 0, 0)


def _iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.000Z")


def _batch(t: dt.datetime) -> str:
    return t.strftime("all_events_%Y-%m-%dT%H-%M-%S.json")


def _row(key, media, visitor, received, pct, batch_time):
    return (key, media, visitor, received, pct, None, None, None, None, None, None, _batch(batch_time))


def _waves():
    b = [T0 + dt.timedelta(hours=6 * i) for i in range(8)]
    first = [
        _row("e1", "m1", "v1", _iso(T0 + dt.timedelta(minutes=5)), 0.5, b[0]),
        _row("e2", "m1", "v2", _iso(T0 + dt.timedelta(minutes=50)), None, b[0]),
        _row("e2", "m1", "v2", _iso(T0 + dt.timedelta(minutes=50)), None, b[0]),
        _row("e3", "m2", None, "junk", 0.25, b[1]),
        _row("e4", None, "v1", _iso(T0 + dt.timedelta(hours=7)), 1.0, b[1]),
        _row("e1", "m1", "v1", _iso(T0 + dt.timedelta(minutes=5)), 0.75, b[2]),
        _row("e5", "m2", "v3", _iso(T0 + dt.timedelta(hours=40)), 0.125, b[3]),
    ]
    second = [
        # Far behind the newest receive time seen so far: dropped by the watermark.
        _row("e6", "m1", "v1", _iso(T0 + dt.timedelta(hours=2)), 0.5, b[4]),
        _row("e7", "m2", "v2", _iso(T0 + dt.timedelta(hours=30)), 0.5, b[4]),
        _row("e5", "m2", "v3", _iso(T0 + dt.timedelta(hours=40)), 0.5, b[5]),
        _row("e8", "m1", None, _iso(T0 + dt.timedelta(hours=41)), None, b[6]),
    ]
    return first, second


def _run_twice(spark, scratch, run):
    first, second = _waves()
    source = os.path.join(scratch, "raw")
    for wave in (first, second):
        streams.land_event_batches(spark.createDataFrame(wave, PLAY_EVENTS), source)
        run(source)
    run(source)
    return first + second


def test_landing_writes_one_file_per_batch(spark, scratch):
    first, _ = _waves()
    source = os.path.join(scratch, "raw")
    streams.land_event_batches(spark.createDataFrame(first, PLAY_EVENTS), source)
    folders = [d for d in os.listdir(source) if d.startswith("source_file=")]
    assert len(folders) == len({r[-1] for r in first})
    for d in folders:
        assert len([f for f in os.listdir(os.path.join(source, d)) if f.endswith(".json")]) == 1


def test_typed_ingest_exactly_once(spark, scratch):
    table, ck = os.path.join(scratch, "typed"), os.path.join(scratch, "ck")
    rows = _run_twice(spark, scratch, lambda src: streams.ingest_typed_events(spark, src, table, ck))
    got = spark.read.parquet(table)
    assert got.count() == len(rows)
    assert sorted(r["event_key"] for r in got.collect()) == sorted(r[0] for r in rows)


def test_typed_table_shortens_keys_that_never_repeat(spark, scratch):
    table, source = os.path.join(scratch, "typed"), os.path.join(scratch, "raw")
    keys = spark.range(20_000).selectExpr("sha2(cast(id AS string), 256) AS event_key", f"'{_batch(T0)}' AS source_file")
    keys.coalesce(1).write.json(source)
    streams.ingest_typed_events(spark, source, table, os.path.join(scratch, "ck"))
    files = [os.path.join(table, f) for f in os.listdir(table) if f.startswith("part-")]
    assert sum(map(os.path.getsize, files)) < 20_000 * 64 * 0.7
    assert spark.read.parquet(table).select("event_key").distinct().count() == 20_000


def test_dedupe_keeps_earliest_batch_copy(spark, scratch):
    table, ck = os.path.join(scratch, "dedupe"), os.path.join(scratch, "ck")
    rows = _run_twice(spark, scratch, lambda src: streams.dedupe_events(spark, src, table, ck))
    got = {r["event_key"]: (r["percent_viewed"], r["source_file"]) for r in streams.deduped_events_table(spark, table).collect()}
    want = {}
    for r in sorted(rows, key=lambda r: r[-1]):
        want.setdefault(r[0], (r[4], r[-1]))
    assert got == want


def test_update_logs_shorten_keys_in_no_order(spark, scratch):
    keys = spark.range(20_000).selectExpr("sha2(cast(id AS string), 256) AS event_key")
    streams.append_update_log(os.path.join(scratch, "log"))(keys.coalesce(1), 0)
    files = [os.path.join(scratch, "log", f) for f in os.listdir(os.path.join(scratch, "log")) if f.startswith("part-")]
    assert sum(map(os.path.getsize, files)) < 20_000 * 64 * 0.7
    assert streams.read_update_log(spark, os.path.join(scratch, "log"), ["event_key"], "event_key string").count() == 20_000


def test_daily_engagement_counts_late_rows(spark, scratch):
    table, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "ck")
    rows = _run_twice(spark, scratch, lambda src: streams.maintain_daily_engagement(spark, src, table, ck))
    got = {(r["media_id"], r["visitor_id"], r["date"]): (r["play_count"], r["watched_percent_event"])
           for r in streams.daily_engagement_table(spark, table).collect()}
    groups = {}
    for r in rows:
        day = dt.date.fromisoformat(r[3][:10]) if r[3] and r[3][:4].isdigit() else None
        groups.setdefault((r[1], r[2], day), []).append(r[4])
    want = {}
    for k, vals in groups.items():
        measured = [v for v in vals if v is not None]
        want[k] = (len(vals), sum(measured) / len(measured) if measured else None)
    assert got == want


def test_stream_state_is_kept_on_disk(spark, scratch):
    before = {name: spark.conf.get(name, None) for name in streams.STATE_ON_DISK}
    source = os.path.join(scratch, "raw")
    streams.land_event_batches(spark.createDataFrame(_waves()[0], PLAY_EVENTS), source)
    for job in (streams.maintain_daily_engagement, streams.dedupe_events):
        query = job(spark, source, os.path.join(scratch, job.__name__), os.path.join(scratch, f"ck_{job.__name__}"))
        (state,) = query.lastProgress["stateOperators"]
        assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert {name: spark.conf.get(name, None) for name in streams.STATE_ON_DISK} == before


def test_streams_begun_with_state_in_memory_resume(spark, scratch, monkeypatch):
    first, second = _waves()
    source, table, ck = (os.path.join(scratch, name) for name in ("raw", "daily", "ck"))
    streams.land_event_batches(spark.createDataFrame(first, PLAY_EVENTS), source)
    with monkeypatch.context() as patch:
        patch.setattr(streams, "STATE_ON_DISK", {})
        streams.maintain_daily_engagement(spark, source, table, ck)
    streams.land_event_batches(spark.createDataFrame(second, PLAY_EVENTS), source)
    streams.maintain_daily_engagement(spark, source, table, ck)
    plays = {(r["media_id"], r["visitor_id"], r["date"]): r["play_count"]
             for r in streams.daily_engagement_table(spark, table).collect()}
    assert sum(plays.values()) == len(first + second)
    assert plays["m1", "v1", T0.date()] == 3


def _hourly_brute(rows):
    """Files in landing order, each judged by the newest time of earlier files."""
    playable = [r for r in rows if r[1] is not None and r[3] not in (None, "", "junk")]
    by_batch = {}
    for r in playable:
        by_batch.setdefault(r[-1], []).append(r)
    newest, want, late = None, {}, []
    for name in sorted(by_batch):
        mark = None if newest is None else newest - dt.timedelta(hours=24)
        for r in by_batch[name]:
            t = dt.datetime.strptime(r[3], "%Y-%m-%dT%H:%M:%S.000Z")
            start = t.replace(minute=0, second=0, microsecond=0)
            if mark is not None and start + dt.timedelta(hours=1) <= mark:
                late.append(r[0])
                continue
            want[(r[1], start)] = want.get((r[1], start), 0) + 1
        batch_max = max(dt.datetime.strptime(r[3], "%Y-%m-%dT%H:%M:%S.000Z") for r in by_batch[name])
        newest = batch_max if newest is None else max(newest, batch_max)
    return want, late


def test_hourly_plays_drop_rows_behind_the_watermark(spark, scratch):
    table, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "ck")
    rows = _run_twice(spark, scratch, lambda src: streams.count_hourly_plays(spark, src, table, ck))
    got = {(r["media_id"], r["window_start"]): r["plays"] for r in streams.hourly_plays_table(spark, table).collect()}
    want, late = _hourly_brute(rows)
    assert late == ["e6"]
    assert got == want
    dropped = streams.late_rows_table(spark, table)
    assert dropped is not None and [r["event_key"] for r in dropped.collect()] == ["e6"]


def test_few_late_files_leave_the_events_where_they_lie(spark, capsys):
    landed = [T0 + dt.timedelta(minutes=i) for i in range(5000)]
    late = T0 - dt.timedelta(hours=1)
    rows = [(f"e{i}", "m", late if i == 4000 else t, _batch(t), t) for i, t in enumerate(landed)]
    batch = spark.createDataFrame(
        rows, "event_key string, media_id string, received_ts timestamp, source_file string, _batch_ts timestamp"
    ).selectExpr("*", "date_trunc('hour', received_ts) AS window_start", "window_start + INTERVAL 1 HOUR AS window_end")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        batch = batch.persist()
        marks = streams.marks_of_late_files(batch, None, 24).persist()
        assert [r["source_file"] for r in marks.collect()] == [_batch(landed[4000])]
        timely, behind = streams.split_late_rows(batch, marks)
        for part in (timely, behind):
            part.explain()
            plan = capsys.readouterr().out.split("InMemoryTableScan")[0]
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert timely.count() == 4999
        assert [r["event_key"] for r in behind.collect()] == ["e4000"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        marks.unpersist()
        batch.unpersist()

"""Writers, versioned tables, landing round trips and refresh idempotence."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import StructType

from mediamart.functions.columns import snapshot_key
from mediamart.plans import ingest, refresh, star
from mediamart.sources.tables import read_table
from mediamart.sources.versioned import VersionedTable, read_current, replace_table
from tests.conftest import data_dir


def test_replace_table_publishes_new_versions(spark, scratch):
    root = os.path.join(scratch, "t")
    first = replace_table(spark.range(3).toDF("x"), root)
    second = replace_table(spark.range(5).toDF("x"), root, single_file=True)
    assert read_current(spark, root).count() == 5
    assert spark.read.parquet(first).count() == 3
    assert first != second and len([f for f in os.listdir(second) if f.startswith("part-")]) == 1


def test_uncommitted_version_is_never_read(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    table.write(spark.range(2).toDF("x"))
    # Files of a write that stopped before committing: no success marker.
    broken = table.path_of(2)
    spark.range(100).toDF("x").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert table.current_version() == 1
    assert table.read().count() == 2
    assert table.write(spark.range(4).toDF("x")).endswith("v=000003")
    assert table.read().count() == 4


def test_refresh_twice_gives_identical_tables(spark, scratch):
    root = data_dir("odd")
    a = refresh.refresh(spark, root, os.path.join(scratch, "a"))
    b = refresh.refresh(spark, root, os.path.join(scratch, "b"))
    for name in refresh.STAR_TABLES:
        ra = sorted(map(str, spark.read.parquet(a.locations[name]).collect()))
        rb = sorted(map(str, spark.read.parquet(b.locations[name]).collect()))
        assert ra == rb, name
    assert sorted(a.counts.collect()) == sorted(b.counts.collect())


def test_resumed_refresh_keeps_committed_tables(spark, scratch):
    root = data_dir("odd")
    out = os.path.join(scratch, "r")
    refresh.refresh(spark, root, out, run_id="x", tables=("dim_media",))
    resumed = refresh.refresh(spark, root, out, run_id="x")
    assert resumed.skipped == ["dim_media"]
    full = refresh.refresh(spark, root, os.path.join(scratch, "full"))
    assert sorted(resumed.counts.collect()) == sorted(full.counts.collect())


def test_landing_round_trip_and_rerun(spark, scratch):
    replies = read_table(spark, data_dir("odd"), "api_replies")
    accepted = ingest.accept_replies(replies)
    raw = os.path.join(scratch, "raw")
    assert ingest.land_snapshots(accepted, raw) == 1
    assert ingest.land_snapshots(accepted, raw) == 0
    landed = ingest.read_landed(spark, raw)
    assert sorted(r["request_id"] for r in landed.collect()) == sorted(r["request_id"] for r in accepted.collect())
    files = {r["source_file"] for r in landed.select("source_file").distinct().collect()}
    on_disk = {f for _, _, names in os.walk(raw) for f in names if f.startswith("part-")}
    assert files == on_disk
    empty = accepted.limit(0)
    assert ingest.land_snapshots(empty, os.path.join(scratch, "none")) == 0
    assert not os.path.exists(os.path.join(scratch, "none"))


def test_older_stats_snapshot_changes_nothing(spark):
    root = data_dir("odd")
    metadata = read_table(spark, root, "media_metadata")
    stats = read_table(spark, root, "media_stats")
    before = sorted(map(str, star.dim_media(metadata, stats).collect()))
    # A made-up snapshot older than every landed one, for a video that has stats.
    key = star.dim_media(metadata, stats).first()["media_id"]
    old = spark.createDataFrame(
        [(f"{key}_2000-01-01T00-00-00.json", 1, 1, 0.1, 0.1, 0.1, 1)], stats.schema
    )
    after = sorted(map(str, star.dim_media(metadata, stats.unionByName(old)).collect()))
    assert before == after


def test_written_dates_ignore_offsets(spark):
    from mediamart.functions.columns import iso_instant, written_date

    df = spark.createDataFrame(
        [("2025-06-18T23:30:00-05:00",), ("2025-06-18T10:00:00",), ("2025-06-18",), ("junk",), ("",), (None,)],
        "t string",
    )
    got = df.select(written_date("t").alias("d"), iso_instant("t").alias("i")).collect()
    assert [r["d"] for r in got] == [dt.date(2025, 6, 18)] * 3 + [None] * 3
    assert got[0]["i"] == dt.datetime(2025, 6, 19, 4, 30) and got[1]["i"] == dt.datetime(2025, 6, 18, 10, 0)
    assert got[2]["i"] is None


def test_json_snapshot_scan_tags_file_names(spark, scratch):
    from mediamart.schemas import MEDIA_STATS
    from mediamart.sources.tables import scan_json_snapshots

    folder = os.path.join(scratch, "stats")
    os.makedirs(folder)
    # A key with a leading space, as an untrimmed video list can produce.
    with open(os.path.join(folder, " abc_2025-01-02T03-04-05.json"), "w") as fh:
        fh.write('{"play_count": 3}\n')
    with open(os.path.join(folder, "xyz_2025-01-02T03-04-05.json"), "w") as fh:
        fh.write('{"play_count": "not a number"}\n')
    schema = MEDIA_STATS.__class__([f for f in MEDIA_STATS.fields if f.name != "source_file"])
    scanned = scan_json_snapshots(spark, folder, schema)
    got = {r["source_file"]: r["play_count"] for r in scanned.collect()}
    # File names come back URL-encoded and a mistyped value becomes null.
    assert got == {"%20abc_2025-01-02T03-04-05.json": 3, "xyz_2025-01-02T03-04-05.json": None}
    keys = {r[0] for r in scanned.select(snapshot_key("source_file")).collect()}
    assert keys == {"20abc", "xyz"}


def test_corrupt_snapshot_file_is_kept_and_flagged(spark, scratch):
    from mediamart.schemas import MEDIA_ENGAGEMENT
    from mediamart.sources.tables import scan_json_batches, scan_json_snapshots

    folder = os.path.join(scratch, "eng")
    os.makedirs(folder)
    # Made-up landed files: one good, one truncated.
    with open(os.path.join(folder, "abc_2025-01-02T03-04-05.json"), "w") as fh:
        fh.write('{"engagement": 0.5}\n')
    with open(os.path.join(folder, "abc_2025-01-03T03-04-05.json"), "w") as fh:
        fh.write('{"engagement": 0.\n')
    schema = MEDIA_ENGAGEMENT.__class__([f for f in MEDIA_ENGAGEMENT.fields if f.name != "source_file"])
    rows = {r["source_file"]: r for r in scan_json_snapshots(spark, folder, schema, keep_corrupt=True).collect()}
    assert rows["abc_2025-01-02T03-04-05.json"]["_corrupt_record"] is None
    bad = rows["abc_2025-01-03T03-04-05.json"]
    assert bad["engagement"] is None and bad["_corrupt_record"] is not None

    batches = os.path.join(scratch, "events")
    os.makedirs(batches)
    with open(os.path.join(batches, "all_events_2025-01-02T03-04-05.json"), "w") as fh:
        fh.write('[{"event_key": "a"}, {"event_key": "b"}]\n')
    with open(os.path.join(batches, "all_events_2025-01-03T03-04-05.json"), "w") as fh:
        fh.write("[]\n")
    got = scan_json_batches(spark, batches, StructType.fromDDL("event_key string"))
    assert sorted((r["event_key"], r["source_file"]) for r in got.collect()) == [
        ("a", "all_events_2025-01-02T03-04-05.json"),
        ("b", "all_events_2025-01-02T03-04-05.json"),
    ]


def test_registering_again_moves_the_table_to_the_new_version(spark, scratch):
    from mediamart.sources.sinks import register_table

    root = os.path.join(scratch, "t")
    first = replace_table(spark.range(3).toDF("x"), root)
    register_table(spark, "mediamart_test", "t", first)
    assert spark.sql("SELECT count(*) FROM mediamart_test.t").first()[0] == 3
    second = replace_table(spark.range(7).toDF("x"), root)
    register_table(spark, "mediamart_test", "t", second)
    assert spark.sql("SELECT count(*) FROM mediamart_test.t").first()[0] == 7

"""Hand-worked cases over a raw zone of real JSON files: the star schema, file
names, reply acceptance and event paging."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mediamart.functions.columns import snapshot_key, snapshot_time
from mediamart.plans import ingest, star
from mediamart.schemas import MEDIA_ENGAGEMENT, MEDIA_METADATA, MEDIA_STATS, PLAY_EVENTS
from mediamart.sources.tables import scan_json_batches, scan_json_snapshots
from tests.golden_zone import write_zone


def no_file(schema):
    """The declared schema without `source_file`, which the scan adds from the file name."""
    return schema.__class__([f for f in schema.fields if f.name != "source_file"])


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    root = write_zone(str(tmp_path_factory.mktemp("zone")))
    return {
        "metadata": scan_json_snapshots(spark, f"{root}/media_metadata", no_file(MEDIA_METADATA)),
        "stats": scan_json_snapshots(spark, f"{root}/media_stats", no_file(MEDIA_STATS)),
        "engagement": scan_json_snapshots(spark, f"{root}/media_engagement", no_file(MEDIA_ENGAGEMENT)),
        "events": scan_json_batches(spark, f"{root}/events", no_file(PLAY_EVENTS)),
    }


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_dim_media(zone):
    got = rows(star.dim_media(zone["metadata"], zone["stats"]), ["media_id"])
    assert got == [
        ("aaa1", "Intro v2", "a-one", "Web", "2025-01-01T10:00:00Z", 10, 0.5, 2.5, 0.6, 15, 20),
        ("bbb2", "Demo", "b-hd", "Social", "2025-01-02T10:00:00Z", 2, 0.25, None, 0.2, 6, 8),
        ("eee5", "Odd", "e-untyped", None, None, 0, 0.0, 0.0, 0.0, 0, None),
    ]


def test_dim_media_latest_metadata_only(zone):
    got = star.dim_media(zone["metadata"], zone["stats"], latest_metadata_only=True)
    bbb2 = got.filter("media_id = 'bbb2'").select("title", "url").first()
    assert tuple(bbb2) == ("Demo v2", "b-new")


def test_dim_visitor(zone):
    got = rows(star.dim_visitor(zone["events"]), [F.col("visitor_id").asc_nulls_last()])
    assert got == [
        ("v1", "192.0.2.8", "US"),
        ("v2", None, None),
        ("v3", "198.51.100.4", "GB"),
        (None, "192.0.2.7", "DE"),
    ]


def test_dim_visitor_ignores_row_order(zone):
    shuffled = zone["events"].repartition(5).orderBy(F.rand(7))
    a = set(map(tuple, star.dim_visitor(zone["events"]).collect()))
    b = set(map(tuple, star.dim_visitor(shuffled).collect()))
    assert a == b


def _fact_rows(df):
    out = []
    for r in df.collect():
        vals = list(r)
        for i in (6,):
            vals[i] = None if vals[i] is None else round(vals[i], 6)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_fact_media_engagement(zone):
    fact = star.fact_media_engagement(zone["events"], zone["stats"], zone["engagement"])
    d18, d19 = dt.date(2025, 6, 18), dt.date(2025, 6, 19)
    want = [
        ("aaa1", "v1", d18, 3, 0.5, 2.5, 0.583333, 0.45),
        ("aaa1", "v1", d19, 1, 0.5, 2.5, 1.0, 0.45),
        ("aaa1", None, d19, 1, 0.5, 2.5, 0.5, 0.45),
        ("bbb2", "v2", d18, 1, 0.25, None, None, None),
        ("ddd4", "v3", None, 1, None, None, 0.0, 0.9),
        ("zzz9", "v3", d18, 1, None, None, 0.125, None),
    ]
    assert _fact_rows(fact) == sorted(want, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_fact_dedupe_counts_refetched_event_once(zone):
    fact = star.fact_media_engagement(zone["events"], zone["stats"], zone["engagement"], dedupe=True)
    row = fact.filter("media_id = 'aaa1' AND visitor_id = 'v1' AND date = '2025-06-18'").first()
    assert row["play_count"] == 2 and row["watched_percent_event"] == 0.5
    assert fact.agg(F.sum("play_count")).first()[0] == 7


def test_media_summary(zone):
    fact = star.fact_media_engagement(zone["events"], zone["stats"], zone["engagement"])
    got = {r["media_id"]: (r["unique_viewers"], r["avg_percent_viewed"]) for r in star.media_summary(fact).collect()}
    assert got["aaa1"][0] == 1 and round(got["aaa1"][1], 6) == 0.694444
    assert got["bbb2"] == (1, None)
    assert got["ddd4"] == (1, 0.0)
    assert got["zzz9"] == (1, 0.125)
    assert len(got) == 4


def test_validation_report(zone):
    fact = star.fact_media_engagement(zone["events"], zone["stats"], zone["engagement"])
    report = star.validate_tables(star.dim_media(zone["metadata"], zone["stats"]), star.dim_visitor(zone["events"]), fact)
    got = dict(report.collect())
    assert got == {
        "dim_media_duplicate_key": 0,
        "dim_visitor_duplicate_key": 0,
        "fact_duplicate_grain": 0,
        "fact_null_key": 2,
        "fact_unknown_media": 2,
        "fact_unknown_visitor": 0,
    }


def test_file_name_rules(spark):
    names = [
        ("abc_2025-01-02T03-04-05.json", "abc"),
        ("ABc9_2025-01-02T03-04-05.json", "c9"),
        ("all_events_2025-01-02T03-04-05.json", "events"),
        ("%20abc_2025-01-02T03-04-05.json", "20abc"),
        ("notes.json", ""),
        ("abc_2025-02-30T03-04-05.json", "abc"),
    ]
    df = spark.createDataFrame([(n,) for n, _ in names], "f string")
    got = df.select("f", snapshot_key("f").alias("k"), snapshot_time("f").alias("t")).collect()
    assert [(r["f"], r["k"]) for r in got] == names
    times = {r["f"]: r["t"] for r in got}
    assert times["abc_2025-01-02T03-04-05.json"] == dt.datetime(2025, 1, 2, 3, 4, 5)
    assert times["notes.json"] is None and times["abc_2025-02-30T03-04-05.json"] is None


def test_reply_acceptance(spark):
    ts = dt.datetime(2025, 6, 18, 6, 0, 0)
    replies = [
        ("r1", 200, '{"engagement":0}'),
        ("r2", 200, "{}"),
        ("r3", 200, "[]"),
        ("r4", 200, "null"),
        ("r5", 200, '{"engagement":0.'),
        ("r6", 404, '{"engagement":0.5}'),
        ("r7", 200, "0"),
        ("r8", 200, '""'),
        ("r9", 200, "   "),
        ("r10", 200, None),
        ("r11", 200, '{"a":1} trailing'),
        ("r12", 200, "false"),
        ("r13", 200, "0.0"),
    ]
    df = spark.createDataFrame(
        [(rid, "media_engagement", "m1", ts, st, body) for rid, st, body in replies],
        "request_id string, feed string, media_id string, fetched_at timestamp, status int, body string",
    )
    assert [r["request_id"] for r in ingest.accept_replies(df).collect()] == ["r1"]
    reasons = dict((r["request_id"], r["reason"]) for r in ingest.rejected_replies(df).collect())
    assert reasons == {
        "r2": "empty_payload",
        "r3": "empty_payload",
        "r4": "empty_payload",
        "r5": "malformed_json",
        "r6": "http_status",
        "r7": "empty_payload",
        "r8": "empty_payload",
        "r9": "no_body",
        "r10": "no_body",
        "r11": "malformed_json",
        "r12": "empty_payload",
        "r13": "empty_payload",
    }


def _page(run, page, status, keys):
    body = None if keys is None else "[" + ",".join(f'{{"event_key":"{k}"}}' for k in keys) + "]"
    return (run, page, status, body, dt.datetime(2025, 6, 18, 6, 0, page))


def test_paging_goldens(spark):
    pages = spark.createDataFrame(
        [
            _page("r1", 1, 200, ["a", "b"]),
            _page("r1", 2, 200, ["c", "d"]),
            _page("r2", 1, 200, ["a"]),
            _page("r2", 2, 500, None),
            _page("r2", 3, 200, ["b"]),
            _page("r3", 1, 200, ["a"]),
            _page("r3", 2, 200, []),
            _page("r3", 3, 200, ["b"]),
            _page("r4", 1, 401, None),
        ],
        "run_id string, page int, status int, body string, fetched_at timestamp",
    )
    kept = ingest.cap_per_run(ingest.flatten_pages(pages), 3)
    got = sorted((r["run_id"], r["event_key"]) for r in kept.collect())
    assert got == [("r1", "a"), ("r1", "b"), ("r1", "c"), ("r2", "a"), ("r3", "a")]
    flat = ingest.flatten_pages(pages)
    assert flat.filter("run_id = 'r1'").count() == 4
    assert flat.filter("run_id = 'r4'").count() == 0


def test_batch_names_carry_utc_time_in_any_session_zone(spark):
    pages = spark.createDataFrame(
        [("r1", 1, 200, '[{"event_key":"a"}]', dt.datetime(2025, 6, 18, 6, 0, 5))],
        "run_id string, page int, status int, body string, fetched_at timestamp",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc_name = ingest.run_batches(pages).first()["source_file"]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo_name = ingest.run_batches(pages).first()["source_file"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc_name == tokyo_name == "all_events_2025-06-18T06-00-05.json"

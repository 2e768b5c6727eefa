"""From raw API replies to the star schema, worked out by hand; all replies are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from mediamart.plans import ingest, landed
from mediamart.schemas import RAW_TABLES
from tests.oracle import rows_of_spark

DAY = dt.datetime(2025, 6, 18, 6, tzinfo=dt.timezone.utc)


def _reply(request, feed, body, micros=0, status=200, media="aaa1"):
    return (request, feed, media, DAY + dt.timedelta(microseconds=micros), status, body)


REPLIES = [
    _reply("r1", "media_metadata", '{"hashed_id":"aaa1","name":"Old","assets":[{"type":"Mp4VideoFile","url":"u-old"}]}'),
    _reply(
        "r2",
        "media_metadata",
        '{"hashed_id":"aaa1","name":"New","project":{"name":"Web"},"assets":[7,{"type":"Mp4VideoFile","url":"u-new"}]}\n',
        micros=1,
    ),
    _reply("r3", "media_stats", '{"play_count":5,"play_rate":0.5,"hours_watched":2}', micros=5),
    _reply("r4", "media_stats", '{"play_count":5,"play_rate":0.75,"play_rate":0.25,"hours_watched":"2"}', micros=5),
    _reply("r5", "media_stats", '{"play_rate":0.9}', micros=9, status=500),
    _reply("r6", "media_engagement", '{"engagement":0.4}'),
    _reply("r7", "media_engagement", "[1]", micros=3),
]

EVENTS = [
    3,
    {"event_key": "e1", "media_id": "aaa1", "visitor_key": "v1", "received_at": "2025-06-18T01:00:00Z",
     "percent_viewed": 0.5, "ip": "192.0.2.1", "country": "US"},
    {"event_key": "e2", "media_id": "zzz9", "received_at": "2025-06-18T02:00:00Z", "ip": "192.0.2.2"},
]

PAGES = [
    ("run1", 1, 200, json.dumps(EVENTS) + "\n", DAY),
    ("run1", 2, 200, "[]", DAY),
    ("run1", 3, 200, '[{"event_key":"after the end"}]', DAY),
    ("run2", 1, 500, None, DAY),
]

DATE = dt.date(2025, 6, 18)
EXPECTED = {
    ("aaa1", "v1", DATE, 1, 0.25, None, 0.5, 0.4, "New", "u-new", "Web", "192.0.2.1", "US"),
    ("zzz9", None, DATE, 1, None, None, None, None, None, None, None, "192.0.2.2", None),
    (None, None, None, 1, None, None, None, None, None, None, None, "192.0.2.2", None),
}


def _zone(spark, root, replies, pages):
    for name, rows in (("api_replies", replies), ("event_pages", pages)):
        spark.createDataFrame(rows, RAW_TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_replies_become_a_star_schema_and_a_rerun_changes_nothing(spark, scratch):
    root = _zone(spark, scratch, REPLIES, PAGES)
    for _ in range(2):
        rows = landed.star_schema_from_api_replies(spark, root, f"{scratch}/out").collect()
        assert len(rows) == 3 and {tuple(r) for r in rows} == EXPECTED
    batches = ingest.read_event_batches(spark, f"{scratch}/out/raw/events")
    assert {r["source_file"] for r in batches.collect()} == {"all_events_2025-06-18T06-00-00.json"}
    assert ingest.read_landed(spark, f"{scratch}/out/raw/snapshots").count() == 6


def test_nothing_landed_reads_as_no_rows(spark, scratch):
    root = _zone(spark, scratch, [], [])
    jobs = (ingest.land_snapshots_job, ingest.ingest_api_replies, ingest.ingest_event_pages,
            landed.star_schema_from_api_replies)
    assert [rows_of_spark(job(spark, root)) for job in jobs] == [[], [], [], []]


def test_rejected_replies_are_recorded_once(spark, scratch):
    replies = spark.createDataFrame(REPLIES, RAW_TABLES["api_replies"])
    for _ in range(2):
        ingest.record_rejected(replies, f"{scratch}/rejected")
    assert [r["request_id"] for r in spark.read.parquet(f"{scratch}/rejected").collect()] == ["r5"]

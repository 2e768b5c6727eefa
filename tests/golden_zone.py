"""A small raw zone of landed JSON files, written for the golden tests.

All values are made up for the tests. Each entry is a path relative to the
zone root and the file's whole content.
"""

from __future__ import annotations

import os

FILES = {
    "media_metadata/aaa1_2025-06-18T06-00-00.json": '{"hashed_id":"aaa1","id":1,"name":"Intro","created":"2025-01-01T10:00:00Z","project":{"name":"Web"},"assets":[{"type":"OriginalFile","url":"a-orig"},{"type":"HdMp4VideoFile","url":"a-hd"},{"type":"Mp4VideoFile","url":"a-old"}]}',
    "media_metadata/aaa1_2025-06-19T06-00-00.json": '{"hashed_id":"aaa1","id":1,"name":"Intro v2","created":"2025-01-01T10:00:00Z","project":{"name":"Web"},"assets":[{"type":"Other","url":"a-img"},{"type":"Mp4VideoFile","url":"a-one"},{"type":"Mp4VideoFile","url":"a-two"}]}',
    "media_metadata/bbb2_2025-06-18T06-00-00.json": '{"hashed_id":"bbb2","id":2,"name":"Demo","created":"2025-01-02T10:00:00Z","project":{"name":"Social"},"assets":[{"type":"OriginalFile","url":"b-orig"},{"type":"HdMp4VideoFile","url":"b-hd"}]}',
    "media_metadata/bbb2_2025-06-19T06-00-00.json": '{"hashed_id":"bbb2","id":2,"name":"Demo v2","created":"2025-01-02T10:00:00Z","project":{"name":"Social"},"assets":[{"type":"OriginalFile","url":"b-new"}]}',
    "media_metadata/ccc3_2025-06-19T06-00-00.json": '{"hashed_id":"ccc3","id":3,"name":"No assets","assets":[]}',
    "media_metadata/ddd4_2025-06-19T06-00-00.json": '{"hashed_id":"ddd4","id":4,"name":"No stats","assets":[{"type":"Mp4VideoFile","url":"d-mp4"}]}',
    "media_metadata/eee5_2025-06-19T06-00-00.json": '{"hashed_id":"eee5","id":5,"name":"Odd","assets":[{"url":"e-untyped"},{"type":"Other","url":"e-img"}]}',
    "media_stats/aaa1_2025-06-18T06-00-00.json": '{"load_count":10,"play_count":4,"play_rate":0.4,"hours_watched":1.5,"engagement":0.3,"visitors":8}',
    "media_stats/aaa1_2025-06-19T06-00-00.json": '{"load_count":20,"play_count":10,"play_rate":0.5,"hours_watched":2.5,"engagement":0.6,"visitors":15}',
    "media_stats/bbb2_2025-06-18T06-00-00.json": '{"load_count":4,"play_count":1,"play_rate":0.2,"hours_watched":0.5,"engagement":0.1,"visitors":3}',
    "media_stats/bbb2_2025-06-19T06-00-00.json": '{"load_count":8,"play_count":2,"play_rate":0.25,"engagement":0.2,"visitors":6}',
    "media_stats/ccc3_2025-06-19T06-00-00.json": '{"load_count":1,"play_count":1,"play_rate":1.0,"hours_watched":0.1,"engagement":0.9,"visitors":1}',
    "media_stats/eee5_2025-06-19T06-00-00.json": '{"load_count":3000000000,"play_count":0,"play_rate":0,"hours_watched":0,"engagement":0,"visitors":0}',
    "media_stats/notes.json": '{"play_count":999}',
    "media_engagement/aaa1_2025-06-18T06-00-00.json": '{"engagement":0.35}',
    "media_engagement/aaa1_2025-06-19T06-00-00.json": '{"engagement":0.45}',
    "media_engagement/ddd4_2025-06-19T06-00-00.json": '{"engagement":0.9}',
    "events/all_events_2025-06-18T06-00-00.json": '[{"event_key":"e2","media_id":"aaa1","visitor_key":"v1","received_at":"2025-06-18T02:00:00.000Z","percent_viewed":0.75,"ip":"192.0.2.8","country":"CA"},{"event_key":"e1","media_id":"aaa1","visitor_key":"v1","received_at":"2025-06-18T01:00:00.000Z","percent_viewed":0.25,"country":"US"},{"event_key":"e3","media_id":"bbb2","visitor_key":"v2","received_at":"2025-06-18T03:00:00.000Z"}]',
    "events/all_events_2025-06-19T06-00-00.json": '[{"event_key":"e2","media_id":"aaa1","visitor_key":"v1","received_at":"2025-06-18T02:00:00.000Z","percent_viewed":0.75,"ip":"192.0.2.8","country":"CA"},{"event_key":"e4","media_id":"aaa1","visitor_key":"v1","received_at":"2025-06-19T01:00:00.000Z","percent_viewed":1.0,"ip":"192.0.2.1","country":"BR"},{"event_key":"e5","media_id":"aaa1","received_at":"2025-06-19T02:00:00.000Z","percent_viewed":0.5,"ip":"192.0.2.7","country":"DE"},{"event_key":"e6","media_id":"zzz9","visitor_key":"v3","received_at":"2025-06-18T23:30:00-05:00","percent_viewed":0.125,"ip":"198.51.100.4","country":"GB"},{"event_key":"e7","media_id":"ddd4","visitor_key":"v3","received_at":"junk","percent_viewed":0.0,"ip":"198.51.100.3","country":"FR"}]',
}


def write_zone(root: str) -> str:
    for rel, content in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(content + "\n")
    return root

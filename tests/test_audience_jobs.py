"""Reach from stored summaries, load on the API and the ranking of videos, against exact and plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from mediamart.plans import incremental, journeys, polling, reach
from mediamart.plans.sql_parts import dedupe_latest_sql, instant_sql
from mediamart.sources.tables import read_table
from mediamart.sources.versioned import VersionedTable
from tests.conftest import data_dir
from tests.oracle import diff, duck, rows_of_spark, rows_of_sql, same_rows


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_reach_is_near_the_exact_count(spark, dataset):
    root = data_dir(dataset)
    got = {(r[0], r[1]): tuple(r[2:]) for r in reach.viewer_reach_by_period(spark, root).collect()}
    want = {(r[0], r[1]): r[2:] for r in duck(root).execute(reach.EXACT_REACH_SQL).fetchall()}
    assert want.keys() <= got.keys() and all(got[key] == (0, 0) for key in got.keys() - want.keys())
    for i in (0, 1):
        errors = [abs(got[key][i] - exact[i]) / exact[i] for key, exact in want.items() if exact[i]]
        assert sum(errors) / len(errors) <= 0.03
        assert all(abs(got[key][i] - exact[i]) <= 0.1 * exact[i] + 2 for key, exact in want.items())


def test_viewers_of_several_days_and_merges_count_once(spark):
    rows = [("v", f"p{i}", f"2025-03-0{day}T10:00:00Z", f"all_events_2025-03-0{day}T12-00-00.json") for day in (1, 3) for i in range(5 * day)]
    rows += [("v", None, "2025-03-05T10:00:00Z", "late.json"), (None, "x", "2025-03-05T10:00:00Z", "late.json"), ("v", "x", "junk", "late.json")]
    events = spark.createDataFrame(rows, "media_id string, visitor_key string, received_at string, source_file string")
    state = VersionedTable.under_work_root(spark, "reach_test")
    incremental.merge_new_events(events.where("source_file != 'late.json'"), state, reach.DAILY_VIEWERS)
    merged = incremental.merge_new_events(events, state, reach.DAILY_VIEWERS)
    got = reach.reach(merged, {"two": 2, "three": 3}).orderBy("event_date").collect()
    assert [(r["event_date"].day, r["two"], r["three"]) for r in got] == [(1, 5, 5), (2, 5, 5), (3, 15, 15), (4, 15, 15), (5, 0, 15)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_api_load_equals_the_overlaps_of_all_requests(spark, dataset):
    root = data_dir(dataset)
    got, want = rows_of_spark(polling.peak_open_requests(spark, root)), rows_of_sql(duck(root), polling.PEAK_OPEN_REQUESTS_SQL)
    assert same_rows(got, want), diff(got, want)


def test_ranking_equals_a_plain_walk(spark):
    root = data_dir("odd")
    rows = duck(root).execute(
        f"SELECT visitor_key, epoch_us({instant_sql('received_at')}) AS received, event_key, media_id FROM {dedupe_latest_sql()} "
        "WHERE visitor_key IS NOT NULL AND media_id IS NOT NULL AND received IS NOT NULL ORDER BY 1, 2, 3"
    ).fetchall()
    moves, nodes = defaultdict(Counter), sorted({row[3] for row in rows})
    for before, after in zip(rows, rows[1:], strict=False):
        if before[0] == after[0] and before[3] != after[3]:
            moves[before[3]][after[3]] += 1
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(150):
        lost = sum(score[node] for node in nodes if node not in moves)
        new = dict.fromkeys(nodes, (0.15 + 0.85 * lost) / len(nodes))
        for origin, targets in moves.items():
            for target, n in targets.items():
                new[target] += 0.85 * score[origin] * n / targets.total()
        score = new
    got = {r["media_id"]: r for r in journeys.next_video_rank(spark, root).collect()}
    assert {node: r["score"] for node, r in got.items()} == pytest.approx(score, rel=1e-5)
    assert {node: r["departures"] for node, r in got.items()} == {node: moves[node].total() for node in nodes}
    assert {node: r["arrivals"] for node, r in got.items()} == {node: sum(own[node] for own in moves.values()) for node in nodes}


def test_jobs_over_no_rows(spark):
    events, requests = (read_table(spark, data_dir("odd"), name).where("false") for name in ("play_events", "poll_requests"))
    assert polling.api_load(requests).isEmpty()
    assert reach.reach(reach.daily_viewers(events), {"reach_7d": 7}).isEmpty()
    moves = spark.createDataFrame([], "origin string, target string, n long")
    assert journeys.rank(spark.createDataFrame([], "node string"), moves).isEmpty()


def test_each_event_knows_the_video_before_it(spark):
    rng = random.Random(4)
    rows = [(f"v{rng.randrange(4)}", f"m{rng.randrange(5)}", f"e{i:03}", f"2025-06-01T0{rng.randrange(4)}:{rng.randrange(3)}0:00Z") for i in range(120)]
    rows += [(None, "m1", "x1", "2025-06-01T00:00:00Z"), ("v1", None, "x2", "2025-06-01T00:00:00Z"), ("v1", "m1", "x3", "never")]
    expected, last = [], {}
    for visitor, media, _, _ in sorted(rows[:120], key=lambda row: (row[3], row[2])):
        expected.append((media, last.get(visitor)))
        last[visitor] = media
    events = spark.createDataFrame(rows, "visitor_key string, media_id string, event_key string, received_at string")
    seen = journeys.visits(events)
    assert seen.columns == ["media_id", "previous"]
    assert sorted(map(tuple, seen.collect()), key=str) == sorted(expected, key=str)

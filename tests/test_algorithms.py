"""Custom operators against brute-force answers on small built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from mediamart.operators.graph import components_by_attribute, connected_components
from mediamart.operators.sessions import sessionize
from mediamart.plans import events
from tests.conftest import data_dir

BASE = dt.datetime(2025, 6, 1, 0, 0, 0)


def _sessions_brute(rows, gap):
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    out = set()
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.add((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((k, start, prev, n))
    return out


def test_sessions_match_per_visitor_scan(spark):
    rng = random.Random(3)
    rows = []
    # A hot visitor spread over many hour buckets, with gaps on both sides of 30 minutes.
    t = BASE
    for _ in range(400):
        t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 45, 90]))
        rows.append(("hot", t))
    rows.append(("hot", t))  # a repeated instant
    rows.append(("edge", BASE))
    rows.append(("edge", BASE + dt.timedelta(minutes=30)))
    rows.append(("edge", BASE + dt.timedelta(minutes=60, microseconds=1)))
    for v in range(20):
        t = BASE + dt.timedelta(hours=rng.randint(0, 200))
        for _ in range(rng.randint(1, 15)):
            t += dt.timedelta(minutes=rng.randint(0, 70))
            rows.append((f"v{v}", t))
    df = spark.createDataFrame(rows, "k string, ts timestamp").repartition(7)
    got = (
        sessionize(df, "k", "ts", gap_seconds=1800, bucket_seconds=3600)
        .groupBy("k", "session_start")
        .agg(F.max("ts").alias("end"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert {(r["k"], r["session_start"], r["end"], r["n"]) for r in got} == _sessions_brute(
        rows, dt.timedelta(minutes=30)
    )


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for n, a in edges:
        by_attr.setdefault(a, []).append(n)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"v{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), f"ip{rng.randint(0, 90)}") for _ in range(110)]
    # A chain that needs several rounds, and a hub sharing one address with many keys.
    edges += [(f"c{i}", f"chain{i}") for i in range(8)] + [(f"c{i + 1}", f"chain{i}") for i in range(8)]
    edges += [("hub", f"ip{i}") for i in range(0, 90, 9)]
    all_nodes = sorted(set(nodes) | {n for n, _ in edges} | {"lonely"})
    got = components_by_attribute(
        spark.createDataFrame([(n,) for n in all_nodes], "visitor_key string"),
        spark.createDataFrame(edges, "visitor_key string, ip string"),
        "visitor_key",
        "ip",
    ).collect()
    want = _components_brute(all_nodes, edges)
    assert {r["visitor_key"]: (r["component_id"], r["component_size"]) for r in got} == want


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 1001).selectExpr("id AS a", "id - 1 AS b")
    got = connected_components(chain, "a", "b").collect()
    assert {r["node"] for r in got} == set(range(1001))
    assert {r["component"] for r in got} == {0}


def test_components_without_edges(spark):
    none = spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")
    assert connected_components(none, "a", "b").collect() == []


def test_visitor_identity_components_over_odd_rows(spark):
    from mediamart.plans.behaviour import visitor_identity_components
    from mediamart.sources.tables import read_table

    root = data_dir("odd")
    got = {r["visitor_key"]: (r["component_id"], r["component_size"])
           for r in visitor_identity_components(spark, root).collect()}
    ev = read_table(spark, root, "play_events").filter("visitor_key IS NOT NULL")
    nodes = [r[0] for r in ev.select("visitor_key").distinct().collect()]
    edges = [(r[0], r[1]) for r in ev.filter("ip IS NOT NULL").select("visitor_key", "ip").distinct().collect()]
    assert got == _components_brute(nodes, edges)


def test_approx_viewers_within_error_bounds(spark):
    root = data_dir("sf0.01")
    approx = {r[0]: r[1] for r in events.approx_unique_viewers_per_media(spark, root).collect()}
    exact = {
        r[0]: r[1]
        for r in events._events(spark, root)
        .filter("media_id IS NOT NULL")
        .groupBy("media_id")
        .agg(F.count_distinct("visitor_key"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    errors = []
    for k, e in exact.items():
        assert abs(approx[k] - e) <= 0.10 * e + 2
        if e:
            errors.append(abs(approx[k] - e) / e)
    assert sum(errors) / len(errors) <= 0.03


def test_approx_daily_viewers_within_error_bounds(spark):
    from mediamart.functions.columns import written_date

    root = data_dir("sf0.01")
    approx = {r[0]: r[1] for r in events.approx_daily_unique_viewers(spark, root).collect()}
    exact = {
        r[0]: r[1]
        for r in events._events(spark, root)
        .select(written_date("received_at").alias("d"), "visitor_key")
        .filter("d IS NOT NULL")
        .groupBy("d")
        .agg(F.count_distinct("visitor_key"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - e) / e for k, e in exact.items() if e]
    assert all(abs(approx[k] - e) <= 0.10 * e + 2 for k, e in exact.items())
    assert sum(errors) / len(errors) <= 0.03


def test_approx_percentiles_rank_bounds(spark):
    from mediamart.operators.feeds import latest_event_copies

    root = data_dir("sf0.01")
    got = {r["media_id"]: r for r in events.approx_watch_percentiles(spark, root).collect()}
    values = (
        latest_event_copies(events._events(spark, root))
        .filter("media_id IS NOT NULL AND percent_viewed IS NOT NULL")
        .groupBy("media_id")
        .agg(F.sort_array(F.collect_list("percent_viewed")).alias("v"))
        .collect()
    )
    assert set(got) == {r["media_id"] for r in values}
    for r in values:
        vals, n = r["v"], len(r["v"])
        row = got[r["media_id"]]
        assert row["n"] == n
        slack = max(1.0, 0.01 * n)
        for q, p in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo = sum(1 for x in vals if x < p) + 1
            hi = sum(1 for x in vals if x <= p)
            assert p in vals
            assert lo - slack <= q * n <= hi + slack

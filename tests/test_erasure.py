"""Erasing viewers from events that are made up here."""

from __future__ import annotations

from pyspark.sql import functions as F

from mediamart.plans.erasure import without_viewers


def test_events_without_address_or_visitor_are_kept_and_spread_over_the_tasks(spark):
    rows = [(f"e{i}", None if i % 2 else f"v{i}", None) for i in range(400)]
    rows += [("x1", "v1000", " Asked@Example.test "), ("x2", "v1000", None), ("x3", None, "asked@example.test"), ("x4", None, "other@example.test")]
    events = spark.createDataFrame(rows, "event_key string, visitor_key string, email string")
    requests = spark.createDataFrame([("asked@example.test",), (None,)], "email string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = without_viewers(events, requests).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r["event_key"] for r in kept} == {f"e{i}" for i in range(400)} | {"x4"} and len(kept) == 401
    tasks = [r["task"] for r in kept]
    assert max(map(tasks.count, set(tasks))) < 120

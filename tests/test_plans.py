"""Physical plans: work stays in the JVM, scans are pruned, picks are limited per key."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from mediamart.operators.feeds import latest_stats
from mediamart.plans import events, star
from mediamart.sources.tables import read_table
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_plan_has_no_python_and_prunes_columns(spark):
    root = data_dir("sf0.001")
    fact = star.fact_media_engagement(
        read_table(spark, root, "play_events"),
        read_table(spark, root, "media_stats"),
        read_table(spark, root, "media_engagement"),
    )
    p = plan(fact)
    assert "EvalPython" not in p and "PythonUDF" not in p
    scans = [line for line in p.splitlines() if line.strip().startswith("ReadSchema") and "percent_viewed" in line]
    assert scans and all("embed_url" not in s and "user_agent_details" not in s for s in scans)


def test_latest_pick_is_limited_before_the_shuffle(spark):
    p = plan(latest_stats(read_table(spark, data_dir("sf0.001"), "media_stats")))
    assert "WindowGroupLimit" in p


def test_filters_reach_the_scan(spark):
    p = plan(events.orphan_media_events(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(media_id)]" in p, p


def test_dim_visitor_reads_four_columns(spark):
    p = plan(star.dim_visitor(read_table(spark, data_dir("sf0.001"), "play_events")))
    read = [line for line in p.splitlines() if line.strip().startswith("ReadSchema")]
    fields = [line.split("struct<", 1)[1].rstrip(">").split(",") for line in read]
    assert fields and all(sorted(f.split(":")[0] for f in fs) == ["country", "ip", "received_at", "visitor_key"]
                          for fs in fields), read


def test_best_asset_and_run_cap_are_limited_per_key(spark):
    from mediamart.operators.feeds import best_assets, explode_assets
    from mediamart.plans.ingest import cap_per_run, flatten_pages

    root = data_dir("sf0.001")
    assert "WindowGroupLimit" in plan(best_assets(explode_assets(read_table(spark, root, "media_metadata"))))
    assert "WindowGroupLimit" in plan(cap_per_run(flatten_pages(read_table(spark, root, "event_pages"))))


def test_partitioned_fact_layout_bounds_files_per_day(spark, scratch):
    import os

    from mediamart.plans.refresh import by_date_layout
    from mediamart.sources.versioned import replace_table

    root = data_dir("sf0.001")
    fact = star.fact_media_engagement(
        read_table(spark, root, "play_events"),
        read_table(spark, root, "media_stats"),
        read_table(spark, root, "media_engagement"),
    )
    path = replace_table(by_date_layout(fact), os.path.join(scratch, "fact"), partition_by=["date"])
    days = [d for d in os.listdir(path) if d.startswith("date=")]
    assert days
    for d in days:
        assert len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]) <= 2

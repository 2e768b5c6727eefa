"""Properties of the table builders on generated events, odd rows included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediamart.plans import star

SCHEMA = (
    "event_key string, media_id string, visitor_key string, received_at string, percent_viewed double, "
    "ip string, country string, source_file string"
)

times = st.sampled_from(
    [
        "2025-06-18T01:00:00.000Z",
        "2025-06-18T23:30:00-05:00",
        "2025-06-19T00:00:00Z",
        "2025-06-19T08:15:00+09:00",
        "junk",
        "",
        None,
    ]
)
rows = st.lists(
    st.tuples(
        st.sampled_from(["e1", "e2", "e3", "e4", "e5"]),
        st.sampled_from(["m1", "m2", None]),
        st.sampled_from(["v1", "v2", None]),
        times,
        st.sampled_from([0.0, 0.25, 0.5, 1.0, 1.5, None]),
        st.sampled_from(["10.0.0.1", "10.0.0.2", None]),
        st.sampled_from(["US", " us", "GB", None]),
        st.sampled_from(["all_events_2025-06-18T06-00-00.json", "all_events_2025-06-19T06-00-00.json"]),
    ),
    min_size=1,
    max_size=25,
)


def _copies_consistent(rs):
    """Rows with equal event_key and batch file are copies of one another."""
    first = {}
    out = []
    for r in rs:
        first.setdefault((r[0], r[7]), r)
        out.append(first[(r[0], r[7])])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_fact_invariants(spark, rs):
    rs = _copies_consistent(rs)
    events = spark.createDataFrame(rs, SCHEMA)
    stats = spark.createDataFrame([], "source_file string, load_count bigint, play_count bigint, play_rate double, "
                                      "hours_watched double, engagement double, visitors bigint")
    engagement = spark.createDataFrame([], "source_file string, engagement double, engagement_data array<double>")
    fact = star.fact_media_engagement(events, stats, engagement)
    assert fact.agg(F.sum("play_count")).first()[0] == len(rs)
    grain = fact.groupBy("media_id", "visitor_id", "date").count().filter("count > 1").count()
    assert grain == 0
    deduped = star.fact_media_engagement(events, stats, engagement, dedupe=True)
    assert deduped.agg(F.sum("play_count")).first()[0] == len({r[0] for r in rs})
    shuffled = star.fact_media_engagement(events.repartition(3).orderBy(F.rand(1)), stats, engagement)
    assert sorted(map(str, fact.collect())) == sorted(map(str, shuffled.collect()))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_dim_visitor_invariants(spark, rs):
    rs = _copies_consistent(rs)
    events = spark.createDataFrame(rs, SCHEMA)
    dim = star.dim_visitor(events)
    assert dim.count() == len({r[2] for r in rs})
    again = star.dim_visitor(events.repartition(4).orderBy(F.rand(2)))
    assert sorted(map(str, dim.collect())) == sorted(map(str, again.collect()))
    # Repeating every row changes nothing.
    doubled = star.dim_visitor(events.unionByName(events))
    assert sorted(map(str, dim.collect())) == sorted(map(str, doubled.collect()))


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from mediamart.plans import events, ingest, snapshots
    from tests.conftest import data_dir

    root = data_dir("odd")
    jobs = [
        events.typed_events_job,
        events.hourly_media_plays,
        events.late_arrival_report,
        snapshots.stats_poll_coverage,
        snapshots.snapshot_feed_freshness,
        ingest.reply_error_rates,
        ingest.reply_payload_to_feed_rows,
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [sorted(map(str, job(spark, root).collect())) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = [sorted(map(str, job(spark, root).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for job, a, b in zip(jobs, utc, other):
        assert a == b, job.__name__


def test_results_do_not_depend_on_ansi_mode(spark):
    from mediamart.plans import events, ingest, refresh, snapshots
    from tests.conftest import data_dir

    root = data_dir("odd")
    jobs = [
        refresh.build_dim_media,
        events.typed_events_job,
        snapshots.cast_stats_overflow_audit,
        ingest.reply_payload_to_feed_rows,
        ingest.reject_reply_reasons,
    ]
    mode = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = [sorted(map(str, job(spark, root).collect())) for job in jobs]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = [sorted(map(str, job(spark, root).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", mode)
    for job, a, b in zip(jobs, strict, lenient):
        assert a == b, job.__name__

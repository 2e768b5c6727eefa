"""Erasing viewers who ask for deletion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediamart.plans import star
from mediamart.plans.refresh import publish


def normal_email(email: Column | str) -> Column:
    """An address as it is compared: without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def _link(visitor_key: Column) -> Column:
    """A visitor key as events are linked by it; events without one have links of their own, so they never meet in one task."""
    return F.concat(F.lit("visitor "), visitor_key)


def without_viewers(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Events of everyone but the requested viewers, unchanged.

    `requests` holds an `email` each. An event goes when its address is requested, or when its
    visitor key occurs with a requested address on any event. Other addresses of such a key
    request nothing further, and events without a key are linked to none.
    """
    asked = requests.select(normal_email("email").alias("_email")).dropna().distinct()
    addressed = events.where("email is not null").withColumn("_email", normal_email("email"))
    viewers = addressed.join(asked, "_email", "left_semi").select(_link(F.col("visitor_key")).alias("_link")).dropna().distinct()
    # Most events have no address, so only the others are looked up by it.
    kept = addressed.join(asked, "_email", "left_anti").drop("_email").unionByName(events.where("email is null"))
    linked = kept.withColumn("_link", F.coalesce(_link(F.col("visitor_key")), F.concat(F.lit("event "), "event_key")))
    return linked.join(viewers, "_link", "left_anti").select(*events.columns)


def erase_viewers(
    events: DataFrame, requests: DataFrame, stats: DataFrame, engagement: DataFrame, out_root: str | None = None
) -> DataFrame:
    """Rewrite the events without the requested viewers and rebuild the tables that held them.

    Returns the remaining events. Each table becomes a new committed version, events first, so a
    stop part way leaves none partial and a rerun on the remaining events completes the rest.
    Earlier versions still hold the erased rows until the warehouse's retention removes them.
    """
    spark = events.sparkSession
    remaining = publish(spark, without_viewers(events, requests), "play_events", out_root)
    publish(spark, star.dim_visitor(remaining), "dim_visitor", out_root)
    publish(spark, star.fact_media_engagement(remaining, stats, engagement), "fact_media_engagement", out_root)
    return remaining

"""Declared schemas of the raw zone tables.

Every reader in the package passes one of these, so no job pays for an
inference pass and a mistyped value becomes null instead of changing a type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROJECT = _struct(("name", StringType()), ("id", LongType()))

ASSET = _struct(("type", StringType()), ("url", StringType()), ("file_size", LongType()))

USER_AGENT = _struct(
    ("browser", StringType()),
    ("browser_version", StringType()),
    ("platform", StringType()),
    ("mobile", BooleanType()),
)

# One landed metadata snapshot per video and poll.
MEDIA_METADATA = _struct(
    ("source_file", StringType()),
    ("hashed_id", StringType()),
    ("id", LongType()),
    ("name", StringType()),
    ("type", StringType()),
    ("created", StringType()),
    ("updated", StringType()),
    ("duration", DoubleType()),
    ("description", StringType()),
    ("project", PROJECT),
    ("assets", ArrayType(ASSET, True)),
)

# One landed stats snapshot per video and poll; the key lives in source_file.
MEDIA_STATS = _struct(
    ("source_file", StringType()),
    ("load_count", LongType()),
    ("play_count", LongType()),
    ("play_rate", DoubleType()),
    ("hours_watched", DoubleType()),
    ("engagement", DoubleType()),
    ("visitors", LongType()),
)

# One landed engagement snapshot per video and poll.
MEDIA_ENGAGEMENT = _struct(
    ("source_file", StringType()),
    ("engagement", DoubleType()),
    ("engagement_data", ArrayType(DoubleType(), True)),
)

# The seven event fields an event object of the statistics API carries.
EVENT_OBJECT = _struct(
    ("event_key", StringType()),
    ("media_id", StringType()),
    ("visitor_key", StringType()),
    ("received_at", StringType()),
    ("percent_viewed", DoubleType()),
    ("ip", StringType()),
    ("country", StringType()),
)

# Viewer events as landed in batch files: one row per event object of a batch.
PLAY_EVENTS = _struct(
    *[(f.name, f.dataType) for f in EVENT_OBJECT.fields],
    ("embed_url", StringType()),
    ("conversion_type", StringType()),
    ("email", StringType()),
    ("user_agent_details", USER_AGENT),
    ("source_file", StringType()),
)

# Raw replies of the per-video endpoints.
API_REPLIES = _struct(
    ("request_id", StringType()),
    ("feed", StringType()),
    ("media_id", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

# Raw pages of event-paging runs.
EVENT_PAGES = _struct(
    ("run_id", StringType()),
    ("page", IntegerType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)

# Requests of polling runs, with the time of their reply if one came.
POLL_REQUESTS = _struct(
    ("poll_id", StringType()),
    ("request_id", StringType()),
    ("feed", StringType()),
    ("media_id", StringType()),
    ("sent_at", TimestampType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
)

RAW_TABLES: dict[str, StructType] = {
    "media_metadata": MEDIA_METADATA,
    "media_stats": MEDIA_STATS,
    "media_engagement": MEDIA_ENGAGEMENT,
    "play_events": PLAY_EVENTS,
    "api_replies": API_REPLIES,
    "event_pages": EVENT_PAGES,
    "poll_requests": POLL_REQUESTS,
}

SNAPSHOT_FEEDS = ("media_metadata", "media_stats", "media_engagement")

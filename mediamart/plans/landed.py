"""The star schema from landed API replies.

Landing keeps every accepted reply and event batch as JSON. Here the landed
folders are read back as the raw tables the star schema is built from: payload
fields are typed by kind, and a snapshot keeps the video key and fetch time it
landed with instead of taking them from a file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediamart.functions.replies import STRICT_JSON, is_json_object
from mediamart.plans import refresh
from mediamart.plans.ingest import (
    accept_replies,
    land_event_batches,
    land_snapshots,
    read_event_batches,
    read_landed,
    typed_value,
)
from mediamart.plans.star import FACT_COLUMNS
from mediamart.schemas import ASSET, MEDIA_STATS
from mediamart.sources.sinks import new_run_folder
from mediamart.sources.tables import read_table

SNAPSHOT_KEYS = ["source_file", "media_id", "snapshot_ts"]


def land_raw(replies: DataFrame, pages: DataFrame, raw_root: str) -> None:
    """Land accepted replies under `raw_root/snapshots` and event batches under `raw_root/events`.

    What has landed before is skipped, so a rerun adds nothing.
    """
    land_snapshots(accept_replies(replies), f"{raw_root}/snapshots")
    land_event_batches(pages, f"{raw_root}/events")


def _payloads(landed: DataFrame, feed: str, fields: str) -> DataFrame:
    """Payload objects of one feed with their fields, in the form of its snapshot table.

    The request id stands in for the file name that settles equal times.
    """
    objects = landed.filter((F.col("feed") == F.lit(feed)) & is_json_object("payload"))
    return objects.select(
        F.col("request_id").alias("source_file"),
        "media_id",
        F.col("fetched_at").alias("snapshot_ts"),
        F.from_json("payload", fields, STRICT_JSON).alias("_p"),
    )


def _asset(element: Column) -> Column:
    """One delivery asset; an element that is no object has null fields."""
    fields = F.from_json(element, ", ".join(f"{f.name} variant" for f in ASSET.fields), STRICT_JSON)
    return F.struct(
        *[typed_value(fields.getField(f.name), f.dataType.simpleString()).alias(f.name) for f in ASSET.fields]
    )


def landed_tables(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The raw tables of the star schema, read from landed folders only.

    Payloads that are no JSON objects give no row; absent fields and fields of
    another kind are null.
    """
    landed = read_landed(spark, f"{raw_root}/snapshots")
    metadata = _payloads(
        landed,
        "media_metadata",
        "hashed_id variant, name variant, created variant, project struct<name: variant>, assets array<string>",
    )
    metrics = [f for f in MEDIA_STATS.fields if f.name != "source_file"]
    stats = _payloads(landed, "media_stats", ", ".join(f"{f.name} variant" for f in metrics))
    engagement = _payloads(landed, "media_engagement", "engagement variant, engagement_data array<double>")
    return {
        "media_metadata": metadata.select(
            "source_file",
            "snapshot_ts",
            *[typed_value(F.col(f"_p.{c}"), "string").alias(c) for c in ("hashed_id", "name", "created")],
            F.struct(typed_value(F.col("_p.project.name"), "string").alias("name")).alias("project"),
            F.transform("_p.assets", _asset).alias("assets"),
        ),
        "media_stats": stats.select(
            *SNAPSHOT_KEYS, *[typed_value(F.col(f"_p.{f.name}"), f.dataType.simpleString()).alias(f.name) for f in metrics]
        ),
        "media_engagement": engagement.select(
            *SNAPSHOT_KEYS, typed_value(F.col("_p.engagement"), "double").alias("engagement"), "_p.engagement_data"
        ),
        "play_events": read_event_batches(spark, f"{raw_root}/events"),
    }


def described_fact(fact: DataFrame, media: DataFrame, visitors: DataFrame) -> DataFrame:
    """Fact rows with the title, URL and channel of their video and the first-seen address and
    country of their visitor; a row without either stays, and the null visitor matches itself."""
    video = media.select("media_id", "title", "url", "channel")
    viewer = visitors.withColumnRenamed("visitor_id", "_viewer")
    joined = fact.join(video, "media_id", "left").join(viewer, F.col("visitor_id").eqNullSafe(F.col("_viewer")), "left")
    return joined.select(*FACT_COLUMNS, "title", "url", "channel", "ip_address", "country")


def star_schema_from_api_replies(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land replies and event pages, build the star schema from what landed, and read it joined.

    With `out_root`, landed folders and tables are kept there: a rerun lands nothing twice
    and replaces the three tables.
    """
    folder = (out_root or new_run_folder(spark, "from_replies")).rstrip("/")
    land_raw(read_table(spark, root, "api_replies"), read_table(spark, root, "event_pages"), f"{folder}/raw")
    tables = {
        name: refresh.write_table(spark, df, f"{folder}/{name}")
        for name, df in refresh.star_tables(spark, f"{folder}/raw", landed_tables).items()
    }
    return described_fact(tables["fact_media_engagement"], tables["dim_media"], tables["dim_visitor"])

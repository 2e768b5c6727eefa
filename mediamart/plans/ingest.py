"""Landing jobs for raw API replies and paged event replies.

The polling client itself is a single-machine tool; what it decides about
each reply is a data rule, applied here to tables of replies and pages on the
executors. A reply is judged alone. A paging run stops at its first failed,
malformed or empty page, keeps at most a fixed number of events, and lands
them as one batch. A run's stop page is a grouped minimum joined back to its
pages, and the cap keeps the first rows of each run with a rank limit applied
before the shuffle, so even a run with very many pages is never gathered
whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mediamart.functions.columns import utc_date, utc_second
from mediamart.functions.replies import STRICT_JSON, is_json_object, with_page_stop_reason, with_reply_reason
from mediamart.schemas import EVENT_OBJECT, PLAY_EVENTS
from mediamart.sources.sinks import exists, new_run_folder
from mediamart.sources.tables import read_table, scan_json_batches, scan_json_snapshots

EVENTS_PER_RUN = 100

REPLY_COLUMNS = ["request_id", "feed", "media_id", "fetched_at", "status", "body"]
EVENT_FIELDS = [f.name for f in EVENT_OBJECT.fields]
PAGE_EVENT_COLUMNS = ["run_id", "page", "pos", *EVENT_FIELDS]

# Which payload fields belong to which snapshot feed.
FEED_FIELDS = {
    "load_count": ("bigint", ("media_stats",)),
    "play_count": ("bigint", ("media_stats",)),
    "visitors": ("bigint", ("media_stats",)),
    "play_rate": ("double", ("media_stats",)),
    "hours_watched": ("double", ("media_stats",)),
    "engagement": ("double", ("media_stats", "media_engagement")),
    "name": ("string", ("media_metadata",)),
    "hashed_id": ("string", ("media_metadata",)),
}

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_replies")


# --- replies ---------------------------------------------------------------------


def accept_replies(replies: DataFrame) -> DataFrame:
    """Replies a landing job keeps: status 200 and a complete, non-empty JSON body."""
    judged = with_reply_reason(replies)
    return judged.filter(F.col("reason").isNull()).select(*replies.columns)


def rejected_replies(replies: DataFrame) -> DataFrame:
    """Every rejected reply with the first reason that applies."""
    return with_reply_reason(replies).filter(F.col("reason").isNotNull()).select(
        "request_id", "feed", "media_id", "fetched_at", "status", "reason"
    )


def accept_replies_job(spark: SparkSession, root: str) -> DataFrame:
    """The per-video API replies a landing job would keep."""
    return accept_replies(_replies(spark, root)).select(*REPLY_COLUMNS)


def reject_reply_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report: each rejected reply with its reason."""
    return rejected_replies(_replies(spark, root))


def reply_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily reliability per endpoint: replies, failures by status class, and acceptance."""
    r = with_reply_reason(_replies(spark, root)).withColumn("_accepted", F.col("reason").isNull())
    return r.groupBy("feed", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("status") == 200).cast("long").alias("ok_status"),
        F.count_if("_accepted").cast("long").alias("accepted"),
        F.count_if(F.col("status").between(400, 499)).cast("long").alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).cast("long").alias("server_errors"),
        (F.count_if("_accepted") / F.count(F.lit(1))).cast("double").alias("accept_rate"),
    )


def typed_value(value: Column, kind: str) -> Column:
    """A JSON value (variant) as the declared kind, else null; integers out of range are null."""
    k = F.schema_of_variant(value)
    if kind == "bigint":
        integral = k.isin(*_INTEGER_KINDS) | k.rlike(r"^DECIMAL\(\d+,0\)$")
        return F.when(integral, F.try_variant_get(value, "$", "bigint"))
    if kind == "double":
        numeric = k.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(value, "$", "double"))
    return F.when(k == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def reply_feed_rows(accepted: DataFrame) -> DataFrame:
    """Typed snapshot-feed rows of accepted replies whose body is a JSON object."""
    declared = ", ".join(f"{name} variant" for name in FEED_FIELDS)
    objects = accepted.filter(is_json_object("body")).withColumn("_fields", F.from_json("body", declared, STRICT_JSON))
    fields = [
        F.when(F.col("feed").isin(*feeds), typed_value(F.col(f"_fields.{name}"), kind)).cast(kind).alias(name)
        for name, (kind, feeds) in FEED_FIELDS.items()
    ]
    return objects.select(
        "request_id", "feed", "media_id", utc_second("fetched_at").alias("snapshot_ts"), *fields
    )


def reply_payload_to_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parse accepted replies into typed rows of the three snapshot feeds."""
    return reply_feed_rows(accept_replies(_replies(spark, root)))


# --- landing ----------------------------------------------------------------------

LANDED_SCHEMA = (
    "request_id string, media_id string, snapshot_ts timestamp, fetched_at timestamp, payload string, "
    "feed string, ingest_date date"
)
# Times keep their microseconds in the landed files.
_LANDED_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def landed_payloads(accepted: DataFrame) -> DataFrame:
    """Accepted replies in the landed layout: key, UTC fetch second and exact fetch time as columns."""
    return accepted.select(
        "request_id",
        "media_id",
        utc_second("fetched_at").alias("snapshot_ts"),
        "fetched_at",
        F.col("body").alias("payload"),
        "feed",
        utc_date("fetched_at").alias("ingest_date"),
    )


def read_landed(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read back landed payloads, one folder per feed and fetch day, with each row's file.

    A landing that has written nothing yet reads as no rows.
    """
    schema = StructType.fromDDL(LANDED_SCHEMA)
    if not exists(spark, raw_root):
        return spark.createDataFrame([], schema.add("source_file", "string"))
    return scan_json_snapshots(spark, raw_root, schema)


def land_snapshots(accepted: DataFrame, raw_root: str) -> int:
    """Append accepted payloads under `raw_root/feed=<feed>/ingest_date=<day>/`.

    Replies already landed (same request id) are skipped, so a rerun adds no
    second copy; an empty batch writes nothing. Returns 1 when a write happened.
    """
    spark = accepted.sparkSession
    batch = landed_payloads(accepted)
    if exists(spark, raw_root):
        # Only the fetch days this batch lands in can hold earlier copies; the
        # few day values prune the landed folders, so the check does not grow
        # with the whole raw zone.
        days = [r[0] for r in batch.select("ingest_date").distinct().collect()]
        done = (
            read_landed(spark, raw_root)
            .filter(F.col("ingest_date").isin(days))
            .select("request_id", "ingest_date")
        )
        batch = batch.join(done, ["request_id", "ingest_date"], "left_anti")
    if batch.isEmpty():
        return 0
    # Adaptive execution splits a busy feed's day into files by its size.
    laid_out = batch.hint("rebalance", "feed", "ingest_date")
    laid_out.write.mode("append").option("timestampFormat", _LANDED_TIMES).partitionBy("feed", "ingest_date").json(raw_root)
    return 1


def record_rejected(replies: DataFrame, path: str) -> None:
    """Append rejected replies and their reasons to the quarantine table at `path`, each once."""
    spark = replies.sparkSession
    rejected = rejected_replies(replies)
    if exists(spark, path):
        known = spark.read.schema(rejected.schema).parquet(path).select("request_id")
        rejected = rejected.join(known, "request_id", "left_anti")
    rejected.write.mode("append").parquet(path)


def land_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Land accepted replies in a fresh raw folder and read them back."""
    raw = f"{new_run_folder(spark, 'raw')}/snapshots"
    land_snapshots(accept_replies(_replies(spark, root)), raw)
    return read_landed(spark, raw).select("feed", "media_id", "snapshot_ts", "ingest_date", "payload")


def landed_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Land accepted replies and list each landed payload with the file it was read from."""
    raw = f"{new_run_folder(spark, 'raw')}/snapshots"
    land_snapshots(accept_replies(_replies(spark, root)), raw)
    return read_landed(spark, raw).select("feed", "media_id", "snapshot_ts", "source_file")


def ingest_api_replies(spark: SparkSession, root: str) -> DataFrame:
    """Land accepted replies (twice, to show a rerun adds nothing), record rejects,
    and return the landed rows."""
    folder = new_run_folder(spark, "raw")
    replies = _replies(spark, root)
    for _ in range(2):
        land_snapshots(accept_replies(replies), f"{folder}/snapshots")
        record_rejected(replies, f"{folder}/rejected_replies")
    return read_landed(spark, f"{folder}/snapshots").select("request_id", "feed", "media_id", "snapshot_ts",
                                                            F.col("payload").alias("body"))


# --- paging -----------------------------------------------------------------------


def _judged_pages(pages: DataFrame) -> DataFrame:
    """Pages with their stop reason and the first stopping page of their run.

    The stop page is a grouped minimum (combined map-side) joined back on the
    run, so a run with very many pages is never gathered into one window.
    """
    judged = with_page_stop_reason(pages)
    stops = judged.groupBy("run_id").agg(
        F.min(F.when(F.col("stop_reason").isNotNull(), F.col("page"))).alias("stop_page")
    )
    return judged.join(stops, "run_id")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Event rows of each run's pages before its first stopping page, in page order.

    One row per array element with the run, page, 0-based position and the
    event fields as written; absent or mistyped fields are null.
    """
    kept = _judged_pages(pages).filter(F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page")))
    elements = kept.select(
        "run_id", "page", F.posexplode(F.from_json("body", "array<string>", STRICT_JSON)).alias("pos", "_element")
    )
    # Elements are read one by one, so one that is no object costs no other event.
    events = elements.withColumn("_event", F.from_json("_element", EVENT_OBJECT))
    return events.select("run_id", "page", "pos", *[F.col(f"_event.{c}").alias(c) for c in EVENT_FIELDS])


def cap_per_run(events: DataFrame, n: int = EVENTS_PER_RUN) -> DataFrame:
    """The first n events of each run by page then position, cutting inside a page."""
    w = Window.partitionBy("run_id").orderBy("page", "pos")
    return events.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= n).drop("_n")


def flatten_event_pages(spark: SparkSession, root: str) -> DataFrame:
    """All events of each run before its first failed or empty page, without a cap."""
    return flatten_pages(read_table(spark, root, "event_pages"))


def cap_events_per_run(spark: SparkSession, root: str, n: int = EVENTS_PER_RUN) -> DataFrame:
    """The first n flattened events of each paging run."""
    return cap_per_run(flatten_pages(read_table(spark, root, "event_pages")), n)


def batch_names(pages: DataFrame) -> DataFrame:
    """The batch file name of each run, from its first fetch in UTC whatever the session time zone."""
    fetched = F.to_utc_timestamp(F.min("fetched_at"), F.current_timezone())
    name = F.concat(F.lit("all_events_"), F.date_format(fetched, "yyyy-MM-dd'T'HH-mm-ss"), F.lit(".json"))
    return pages.groupBy("run_id").agg(name.alias("source_file"))


def run_batches(pages: DataFrame, n: int = EVENTS_PER_RUN) -> DataFrame:
    """Kept events of each run tagged with their batch file name."""
    return cap_per_run(flatten_pages(pages), n).join(batch_names(pages), "run_id")


def read_event_batches(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landed event batches read back, each row with its batch name, run, page and position.

    A landing that has written nothing yet reads as no rows.
    """
    schema = StructType.fromDDL("run_id string, page int, pos int")
    for field in [*EVENT_OBJECT.fields, PLAY_EVENTS["source_file"]]:
        schema = schema.add(field)
    return scan_json_batches(spark, raw_root, schema) if exists(spark, raw_root) else spark.createDataFrame([], schema)


def land_event_batches(pages: DataFrame, raw_root: str, n: int = EVENTS_PER_RUN) -> int:
    """Append one batch per run under `raw_root/source_file=<batch name>/`; nothing for empty runs.

    Runs already landed are skipped; only folders named like one of this call's batches are
    searched for them. Returns 1 when a write happened.
    """
    spark = pages.sparkSession
    if exists(spark, raw_root):
        named = read_event_batches(spark, raw_root).join(batch_names(pages), ["source_file", "run_id"], "left_semi")
        pages = pages.join(named.select("run_id").distinct(), "run_id", "left_anti")
    batches = run_batches(pages, n)
    if batches.isEmpty():
        return 0
    batches.write.mode("append").partitionBy("source_file").json(raw_root)
    return 1


def ingest_event_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land each run's kept events as one batch, and return the kept events."""
    folder = f"{new_run_folder(spark, 'raw')}/events"
    land_event_batches(read_table(spark, root, "event_pages"), folder)
    return read_event_batches(spark, folder).select(*PAGE_EVENT_COLUMNS)


def paging_run_health(spark: SparkSession, root: str, n: int = EVENTS_PER_RUN) -> DataFrame:
    """Per paging run: pages, where and why paging stopped, and events flattened and kept."""
    judged = _judged_pages(read_table(spark, root, "event_pages"))
    size = F.json_array_length("body")
    before_stop = F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))
    return (
        judged.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.min("stop_page").alias("stop_page"),
            F.min_by("stop_reason", F.when(F.col("stop_reason").isNotNull(), F.col("page"))).alias("stop_reason"),
            F.coalesce(F.sum(F.when(before_stop, size)), F.lit(0)).cast("long").alias("events_flattened"),
            F.count_if(F.col("page") > F.col("stop_page")).cast("long").alias("pages_after_stop"),
        )
        .select(
            "run_id",
            "pages",
            "stop_page",
            "stop_reason",
            "events_flattened",
            F.least(F.col("events_flattened"), F.lit(n).cast("long")).alias("events_kept"),
            "pages_after_stop",
        )
    )


# Reference SQL (DuckDB) over the raw tables registered as views by their names.

_JSON = "(CASE WHEN json_valid(body) THEN json(body) END)"
_EMPTY = f"""coalesce({_JSON} IN ('{{}}', '[]', 'null', 'false', '""')
     OR (json_type({_JSON}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast({_JSON} AS DOUBLE) = 0), false)"""
_ACCEPTED = f"""(status = 200 AND body IS NOT NULL AND regexp_matches(body, '\\S') AND coalesce(json_valid(body), false)
     AND NOT {_EMPTY})"""

ACCEPT_REPLIES_SQL = f"SELECT request_id, feed, media_id, fetched_at, status, body FROM api_replies WHERE {_ACCEPTED}"

REJECT_REPLY_REASONS_SQL = f"""
SELECT * FROM (
  SELECT request_id, feed, media_id, fetched_at, status,
         CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
              WHEN body IS NULL OR NOT regexp_matches(body, '\\S') THEN 'no_body'
              WHEN NOT json_valid(body) THEN 'malformed_json'
              WHEN {_EMPTY} THEN 'empty_payload' END AS reason
  FROM api_replies) WHERE reason IS NOT NULL
"""

REPLY_ERROR_RATES_SQL = f"""
SELECT feed, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS replies,
       count(*) FILTER (WHERE status = 200) AS ok_status, count(*) FILTER (WHERE {_ACCEPTED}) AS accepted,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       CAST(count(*) FILTER (WHERE {_ACCEPTED}) AS DOUBLE) / count(*) AS accept_rate
FROM api_replies GROUP BY 1, 2
"""


def _field_sql(name: str, kind: str, feeds: tuple[str, ...]) -> str:
    t = f"json_type({_JSON}, '$.{name}')"
    x = f"json_extract_string({_JSON}, '$.{name}')"
    if kind == "bigint":
        val = f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN try_cast({x} AS BIGINT) END"
    elif kind == "double":
        val = f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST({x} AS DOUBLE) END"
    else:
        val = f"CASE WHEN {t} = 'VARCHAR' THEN {x} END"
    in_feed = ", ".join(f"'{f}'" for f in feeds)
    return f"CASE WHEN feed IN ({in_feed}) THEN {val} END AS {name}"


_SECOND = "date_trunc('second', fetched_at AT TIME ZONE 'UTC')"

REPLY_PAYLOAD_TO_FEED_ROWS_SQL = f"""
SELECT request_id, feed, media_id, {_SECOND} AS snapshot_ts,
       {", ".join(_field_sql(n, k, f) for n, (k, f) in FEED_FIELDS.items())}
FROM api_replies WHERE {_ACCEPTED} AND json_type({_JSON}) = 'OBJECT'
"""

LAND_SNAPSHOTS_SQL = f"""
SELECT feed, media_id, {_SECOND} AS snapshot_ts, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
       body AS payload
FROM api_replies WHERE {_ACCEPTED}
"""

INGEST_API_REPLIES_SQL = f"""
SELECT request_id, feed, media_id, {_SECOND} AS snapshot_ts, body FROM api_replies WHERE {_ACCEPTED}
"""

_GOOD_PAGE = "status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0"
_STOP_REASON = """CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
       WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'malformed_body'
       WHEN json_array_length(body) = 0 THEN 'empty_page' END"""


def _event_field_sql(name: str, kind: str) -> str:
    if kind == "double":
        return (
            f"CASE WHEN json_type(e, '$.{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(e, '$.{name}') AS DOUBLE) END AS {name}"
        )
    return f"json_extract_string(e, '$.{name}') AS {name}"


_FLATTENED = f"""
WITH judged AS (
  SELECT *, min(CASE WHEN NOT coalesce({_GOOD_PAGE}, false) THEN page END) OVER (PARTITION BY run_id) AS stop_page
  FROM event_pages
), kept AS (SELECT * FROM judged WHERE stop_page IS NULL OR page < stop_page),
el AS (SELECT run_id, page, unnest(json_extract(body, '$[*]')) AS e,
              CAST(generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS INTEGER) AS pos FROM kept)
SELECT run_id, page, pos,
       {", ".join(_event_field_sql(f.name, f.dataType.simpleString()) for f in EVENT_OBJECT.fields)}
FROM el
"""
FLATTEN_EVENT_PAGES_SQL = _FLATTENED

CAP_EVENTS_PER_RUN_SQL = f"""
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page, pos) AS n FROM ({_FLATTENED})) WHERE n <= 100
"""
INGEST_EVENT_PAGES_SQL = CAP_EVENTS_PER_RUN_SQL

PAGING_RUN_HEALTH_SQL = f"""
WITH judged AS (
  SELECT *, {_STOP_REASON} AS reason FROM event_pages
), runs AS (
  SELECT run_id, min(CASE WHEN reason IS NOT NULL THEN page END) AS stop_page FROM judged GROUP BY run_id
)
SELECT j.run_id, count(*) AS pages, CAST(any_value(r.stop_page) AS INTEGER) AS stop_page,
       arg_min(j.reason, CASE WHEN j.reason IS NOT NULL THEN j.page END) AS stop_reason,
       CAST(coalesce(sum(CASE WHEN r.stop_page IS NULL OR j.page < r.stop_page THEN json_array_length(j.body) END), 0)
            AS BIGINT) AS events_flattened,
       least(CAST(coalesce(sum(CASE WHEN r.stop_page IS NULL OR j.page < r.stop_page
                               THEN json_array_length(j.body) END), 0) AS BIGINT), 100) AS events_kept,
       count(*) FILTER (WHERE j.page > r.stop_page) AS pages_after_stop
FROM judged j JOIN runs r ON r.run_id = j.run_id GROUP BY j.run_id
"""

"""Structured Streaming jobs over landed event batch files.

The raw events folder holds one file per landed batch, in a partition folder
named by the batch (`source_file=all_events_<time>.json`), and the file
source reads them oldest first. Every job checkpoints its progress, so a
restart resumes where it stopped: the file sink makes the typed table exactly
once, and keyed update logs make the deduplicated events and the aggregate
tables exact however often a micro-batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from mediamart.functions.columns import iso_instant, snapshot_time, utc_date, written_date
from mediamart.operators.feeds import typed_events
from mediamart.schemas import PLAY_EVENTS
from mediamart.sources.sinks import committed, exists

DEDUPED_COLUMNS = [
    "event_key",
    "media_id",
    "visitor_key",
    "received_at",
    "percent_viewed",
    "ip",
    "country",
    "conversion_type",
    "source_file",
]


def land_event_batches(events: DataFrame, folder: str) -> None:
    """Append landed events under `folder`, one JSON file per batch file name."""
    events.repartition("source_file").write.mode("append").partitionBy("source_file").json(folder)


def event_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed event batches as a stream with the declared schema, oldest files first.

    The source by default passes over files a week older than the newest; here a
    century, so that no landed file is left out.
    """
    return (
        spark.readStream.schema(PLAY_EVENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .json(folder)
    )


#: Keeps the state of a stream on the executors' disks, so that its keys may outgrow their memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(spark: SparkSession, writer) -> StreamingQuery:
    """Start a stream with its state on disk, unless the session says where state is kept.

    A stream holds on to the settings of its start, and a restarted one to those of its checkpoint.
    """
    added = [name for name in STATE_ON_DISK if spark.conf.get(name, None) is None]
    for name in added:
        spark.conf.set(name, STATE_ON_DISK[name])
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        for name in added:
            spark.conf.unset(name)


def _run(spark: SparkSession, writer, until_done: bool) -> StreamingQuery:
    query = _start(spark, writer)
    if until_done:
        query.awaitTermination()
    return query


# --- typed ingest and deduplication (exactly once through the file sink) -------------


def ingest_typed_events(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 1000
) -> StreamingQuery:
    """Append every landed row, typed, to a Parquet table; each input row lands once."""
    typed = typed_events(event_stream(spark, source, files_per_trigger))
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table)
    # The more events a file holds, the fewer keys and batch names repeat in it; zstd shortens each one.
    return _run(spark, writer.option("compression", "zstd").outputMode("append"), True)


def dedupe_events(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 1000
) -> StreamingQuery:
    """Keep each event key once, as the copy of the earliest batch that holds it.

    The state store keeps, per key, the smallest (batch time, batch file,
    fields) seen so far, so the answer does not depend on how many batch files
    a micro-batch reads or in which order they arrive. Keys are remembered
    without a time limit. Each micro-batch appends the keys it touched to a
    keyed update log, read back with `deduped_events_table`.
    """
    ev = event_stream(spark, source, files_per_trigger)
    first = ev.groupBy("event_key").agg(
        F.min(
            F.struct(
                snapshot_time("source_file").alias("batch_ts"),
                *[F.col(c) for c in DEDUPED_COLUMNS if c not in ("event_key",)],
            )
        ).alias("first")
    )
    writer = first.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        append_update_log(table)
    )
    return _run(spark, writer, True)


def deduped_events_table(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of the deduplicated event stream."""
    fields = [c for c in DEDUPED_COLUMNS if c != "event_key"]
    first = StructType([StructField("batch_ts", TimestampType())] + [PLAY_EVENTS[c] for c in fields])
    schema = StructType([StructField("event_key", StringType()), StructField("first", first)])
    state = read_update_log(spark, table, ["event_key"], schema)
    return state.select("event_key", *[F.col(f"first.{c}").alias(c) for c in fields])


# --- keyed update logs for aggregates in update mode -----------------------------------


def append_update_log(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink appending each micro-batch's updated rows with its batch id.

    A replayed micro-batch appends the same rows under the same id, so reading
    the newest batch id per key gives the same table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Keys come in no order, which only a codec that shortens single characters makes smaller.
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path, compression="zstd")

    return write


def read_update_log(spark: SparkSession, path: str, keys: list[str], schema: str | StructType) -> DataFrame:
    """The current table of an update log: each key's row from its newest micro-batch."""
    if isinstance(schema, StructType):
        full: str | StructType = StructType([*schema.fields, StructField("_batch_id", LongType())])
    else:
        full = f"{schema}, _batch_id bigint"
    log = spark.read.schema(full).parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch_id").desc())
    return log.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n", "_batch_id")


DAILY_STATE_SCHEMA = "media_id string, visitor_id string, date date, play_count bigint, pv_sum double, pv_count bigint"


def maintain_daily_engagement(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 1000
) -> StreamingQuery:
    """Keep per (video, visitor, day) row counts and watched-fraction sums current.

    No watermark: a late event still updates its day. Each micro-batch appends
    the groups it changed to a keyed update log.
    """
    ev = event_stream(spark, source, files_per_trigger)
    agg = (
        ev.select(
            "media_id",
            F.col("visitor_key").alias("visitor_id"),
            written_date("received_at").alias("date"),
            "percent_viewed",
        )
        .groupBy("media_id", "visitor_id", "date")
        .agg(
            F.count(F.lit(1)).alias("play_count"),
            F.sum("percent_viewed").alias("pv_sum"),
            F.count("percent_viewed").alias("pv_count"),
        )
    )
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        append_update_log(table)
    )
    return _run(spark, writer, True)


def daily_engagement_table(spark: SparkSession, table: str) -> DataFrame:
    """The current daily engagement rows of the update log."""
    state = read_update_log(spark, table, ["media_id", "visitor_id", "date"], DAILY_STATE_SCHEMA)
    return state.select(
        "media_id",
        "visitor_id",
        "date",
        "play_count",
        F.when(F.col("pv_count") > 0, F.col("pv_sum") / F.col("pv_count")).alias("watched_percent_event"),
    )


# --- hourly plays with a watermark ----------------------------------------------------

HOURLY_SCHEMA = "media_id string, window_start timestamp, window_end timestamp, plays bigint"
LATE_SCHEMA = "event_key string, media_id string, received_ts timestamp, source_file string"
PROGRESS_SCHEMA = "max_received timestamp"


def _playable(ev: DataFrame) -> DataFrame:
    return ev.select("event_key", "media_id", iso_instant("received_at").alias("received_ts"), "source_file").filter(
        F.col("received_ts").isNotNull() & F.col("media_id").isNotNull()
    )


def with_newest_before(files: DataFrame, carried) -> DataFrame:
    """Add `_newest_before`: the newest receive time of all files that landed before each one,
    those of earlier micro-batches (`carried`) included.

    One window runs over the files of a landing day and one over the days, so none holds every file.
    """
    dated = files.withColumn("_day", F.coalesce(utc_date("_batch_ts"), F.lit("0001-01-01").cast("date")))
    within = Window.partitionBy("_day").orderBy(F.col("_batch_ts").asc_nulls_first(), "source_file")
    days_before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("_day").agg(F.max("_file_max").alias("_day_max"))
    days = days.select("_day", F.max("_day_max").over(days_before).alias("_days_max"))
    same_day = F.max("_file_max").over(within.rowsBetween(Window.unboundedPreceding, -1))
    return (
        dated.withColumn("_same_day", same_day)
        .join(days, "_day")
        .withColumn("_newest_before", F.greatest("_same_day", "_days_max", F.lit(carried).cast("timestamp")))
        .drop("_day", "_same_day", "_days_max")
    )


def marks_of_late_files(batch: DataFrame, carried, delay_hours: int) -> DataFrame:
    """The files of a micro-batch that hold late rows, each with its watermark (`_mark`).

    A file holds late rows when its oldest hour window ends at or before its watermark.
    """
    files = batch.groupBy("source_file").agg(
        F.max("received_ts").alias("_file_max"),
        F.min("window_end").alias("_oldest_end"),
        F.first("_batch_ts").alias("_batch_ts"),
    )
    mark = F.col("_newest_before") - F.expr(f"INTERVAL {delay_hours} HOURS")
    marked = with_newest_before(files, carried).withColumn("_mark", mark)
    return marked.filter(F.col("_oldest_end") <= F.col("_mark")).select("source_file", "_mark")


def split_late_rows(batch: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of a micro-batch within the watermark of their file, and those behind it.

    `marks` need only name the files that hold late rows. Rows of no file are left out.
    """
    late = F.col("window_end") <= F.col("_mark")
    judged = batch.filter(F.col("source_file").isNotNull()).join(marks, "source_file", "left")
    return judged.filter(~F.coalesce(late, F.lit(False))), batch.join(marks, "source_file").filter(late)


def count_hourly_plays(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    delay_hours: int = 24,
    files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Hourly plays per video under a watermark `delay_hours` behind the newest receive time.

    Batch files count as triggers: a row is dropped when its hour window ends
    at or before the watermark in force when its file arrives, that is the
    newest receive time of all earlier files minus the delay. A micro-batch may
    read many files; it orders them by landing time and gives each file the
    watermark of the files before it, so the result equals one trigger per
    file. Spark's own `withWatermark` aggregation is not used because it only
    guarantees that rows within the delay are counted: a row far behind the
    watermark may still be aggregated, while this job must drop it exactly and
    keep it aside. Kept rows are appended as partial counts and dropped rows to a side
    table `<table>_late`, both keyed by micro-batch id, so a replayed
    micro-batch changes nothing. The running newest receive time is stored per
    micro-batch id, so each micro-batch reads only its predecessor's.
    """
    progress, late_table = f"{table}_progress", f"{table}_late"

    def write(batch: DataFrame, batch_id: int) -> None:
        carried = _carried_max(spark, progress, batch_id)
        batch = batch.persist()
        marks = marks_of_late_files(batch, carried, delay_hours).persist()
        marks.count()  # Its size is then known: when few files hold late rows, the events are joined where they lie.
        timely, late = split_late_rows(batch, marks)
        kept = timely.groupBy("media_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("plays"))
        kept.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)
        late = late.select("event_key", "media_id", "received_ts", "source_file")
        # Counted per distinct row, so a replayed micro-batch collapses while rows
        # repeated inside a batch keep their multiplicity.
        counted = late.groupBy(*late.columns).agg(F.count(F.lit(1)).alias("_n"))
        counted.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(late_table)
        _record_max(spark, progress, batch_id, batch, carried)
        marks.unpersist()
        batch.unpersist()

    hour = F.window("received_ts", "1 hour")
    ev = _playable(event_stream(spark, source, files_per_trigger)).select(
        "event_key",
        "media_id",
        "received_ts",
        "source_file",
        snapshot_time("source_file").alias("_batch_ts"),
        hour.getField("start").alias("window_start"),
        hour.getField("end").alias("window_end"),
    )
    writer = ev.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(spark, writer, True)


def _progress_path(progress: str, batch_id: int) -> str:
    return f"{progress}/batch={batch_id:012d}"


def _carried_max(spark: SparkSession, progress: str, batch_id: int):
    """Newest receive time of all micro-batches before `batch_id`, from the previous
    batch's running maximum (micro-batch ids are consecutive)."""
    prev = _read_optional(spark, _progress_path(progress, batch_id - 1), PROGRESS_SCHEMA)
    if prev is None:
        return None
    row = prev.agg(F.max("max_received").alias("m")).first()
    return None if row is None else row["m"]


def _record_max(spark: SparkSession, progress: str, batch_id: int, batch: DataFrame, carried) -> None:
    """Store the running maximum after `batch_id`; a replay adds only an identical row."""
    path = _progress_path(progress, batch_id)
    if committed(spark, path):
        return
    newest = batch.agg(F.max("received_ts").alias("m")).first()["m"]
    values = [v for v in (carried, newest) if v is not None]
    running = max(values) if values else None
    spark.createDataFrame([(running,)], PROGRESS_SCHEMA).write.mode("append").parquet(path)


def _read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else None


def hourly_plays_table(spark: SparkSession, table: str) -> DataFrame:
    """Hourly plays: partial counts summed per video and hour, replays collapsed."""
    log = spark.read.schema(f"{HOURLY_SCHEMA}, _batch_id bigint").parquet(table).dropDuplicates()
    return log.groupBy("media_id", "window_start", "window_end").agg(F.sum("plays").alias("plays"))


def late_rows_table(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows dropped as late, one per input row."""
    late = _read_optional(spark, f"{table}_late", f"{LATE_SCHEMA}, _n bigint, _batch_id bigint")
    if late is None:
        return None
    once = late.dropDuplicates()
    return once.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int")))).drop(
        "_copy", "_n", "_batch_id"
    )

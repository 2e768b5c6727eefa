"""Where viewers go from one video to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.functions.columns import MICROS_PER_HOUR, iso_instant
from mediamart.operators.feeds import latest_event_copies
from mediamart.sources.sinks import store
from mediamart.sources.tables import read_table

#: Steps computed between two looks at how far the scores still move.
_STEPS = 4


def visits(events: DataFrame) -> DataFrame:
    """`media_id` and the visitor's `previous` video for each event, from events that count once each.

    Rows without a visitor, a video or a parsed time are left out. A visitor is
    cut into hours: one window looks back inside the hour, another over one row
    per hour, so no window holds all rows of a busy visitor. Events are dealt to
    their hours once, for both.
    """
    rows = events.select(
        "visitor_key", "media_id", "event_key", F.unix_micros(iso_instant("received_at")).alias("_at")
    ).where("visitor_key is not null and media_id is not null and _at is not null")
    rows = rows.withColumn("_hour", F.expr(f"_at div {MICROS_PER_HOUR}L"))
    in_hour = Window.partitionBy("visitor_key", "_hour").orderBy("_at", "event_key")
    hours = Window.partitionBy("visitor_key").orderBy("_hour")
    rows = rows.withColumn("previous", F.lag("media_id").over(in_hour)).withColumn("_next", F.lead("media_id").over(in_hour))
    rows = store(rows.select("visitor_key", "_hour", "media_id", "previous", F.col("_next").isNull().alias("_last")), "visits")
    ends = rows.where("previous is null or _last").groupBy("visitor_key", "_hour").agg(
        F.max(F.when(F.col("previous").isNull(), F.col("media_id"))).alias("media_id"),
        F.max(F.when(F.col("_last"), F.col("media_id"))).alias("_final"),
    )
    first = ends.select("media_id", F.lag("_final").over(hours).alias("previous"))
    return rows.where("previous is not null").select("media_id", "previous").unionByName(first)


def rank(nodes: DataFrame, moves: DataFrame, follow: float = 0.85, error: float = 1e-5) -> DataFrame:
    """`node` and `score`: the long-run share of steps spent on each node by someone who wanders along the moves.

    `nodes` has `node`, once each; `moves` has `origin`, `target` and their number
    `n`. Each step follows a move with probability `follow`, else goes anywhere.
    Whoever is on a node without moves goes anywhere too: that only scales all
    scores alike, so it is left to the final division by their sum. Each round
    brings the scores nearer by a known factor, and rounds go on until every
    score must be within the relative `error`.
    """
    total = moves.groupBy("origin").agg(F.sum("n").alias("total"))
    shares = store(moves.join(total, "origin").select("origin", "target", (follow * F.col("n") / F.col("total")).alias("share")), "moves")
    anywhere = store(nodes.select("node", F.lit(1.0 - follow).alias("score")), "nodes")
    # Scores of 1 have the right sum from the start, except for nodes without moves.
    scores, left = anywhere.withColumn("score", F.lit(1.0)), follow**_STEPS
    while True:
        before = scores
        for _ in range(_STEPS):
            arriving = shares.join(scores, shares["origin"] == scores["node"])
            arriving = arriving.select(F.col("target").alias("node"), (F.col("score") * F.col("share")).alias("score"))
            # Stored scores have a known size, so Spark can bring them to the moves instead of dealing out all moves again.
            scores = store(arriving.unionByName(anywhere).groupBy("node").agg(F.sum("score").alias("score")), "scores")
        change = F.sum(F.abs(F.col("score") - F.col("old"))).alias("change")
        moved = scores.join(before.withColumnRenamed("score", "old"), "node").agg(change, F.sum("score").alias("sum")).first()
        # No score is below 1 - follow, and half of the error is left for their sum.
        if (moved["change"] or 0.0) * left / (1 - left) <= error / 2 * (1 - follow):
            return scores.select("node", (F.col("score") / F.lit(moved["sum"] or 1.0)).alias("score"))


def next_video_rank(spark: SparkSession, root: str) -> DataFrame:
    """Videos by where viewers who keep watching end up, with the moves into and out of each."""
    seen = visits(latest_event_copies(read_table(spark, root, "play_events")))
    steps = seen.groupBy(F.col("previous").alias("origin"), F.col("media_id").alias("target"))
    steps = store(steps.agg(F.count(F.lit(1)).alias("n")), "journeys")
    moves = steps.where("origin != target")
    scores = rank(steps.select(F.col("target").alias("node")).distinct(), moves)
    ends = moves.select(F.inline(F.array(
        F.struct(F.col("target").alias("node"), F.col("n").alias("arrivals"), F.lit(0).cast("long").alias("departures")),
        F.struct(F.col("origin").alias("node"), F.lit(0).cast("long").alias("arrivals"), F.col("n").alias("departures")),
    )))
    counts = ends.groupBy("node").agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
    return scores.join(counts, "node", "left").select(
        F.col("node").alias("media_id"),
        "score",
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        F.coalesce("departures", F.lit(0)).alias("departures"),
    )

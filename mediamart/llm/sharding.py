"""Shuffled shards of a corpus, written in two passes with DataFrame functions only.

The first pass scatters records over buckets that fit in memory, by a seeded
hash. The second shuffles every bucket (Spark's `shuffle` is a Fisher-Yates
shuffle of an array) and numbers the records of a shard bucket by bucket, which
together is a uniform shuffle of the shard.

A record's shard is the one with the highest hash of (id, shard). It depends on
nothing but the id and the number of shards, and an added shard takes records
only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediamart.llm.common import table

#: Bytes of text that one bucket holds on average.
BUCKET_BYTES = 12 << 20


def _draw(key: Column, shard: int, seed: int) -> Column:
    return F.struct(F.xxhash64(key, F.lit(shard), F.lit(seed)).alias("draw"), F.lit(shard).alias("shard"))


def size_of(text: Column) -> Column:
    """Bytes a record takes: its UTF-8 text and 16 more."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shuffle_into_shards(
    docs: DataFrame, shards: int = 40, key: str = "doc_id", seed: int = 17, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Every row of `docs` with its `shard`, `grown_shard` and `slot`.

    `grown_shard` is the shard it would have with one more. Slots number the
    rows of a shard from 0 without gaps, in shuffled order, and are the same on
    every run. Rows with a null key share a shard, as do repeated rows. An
    input column with one of the three names is replaced. An empty table gives
    an empty result.

    Each bucket is one task. On very large corpora, raise `bucket_bytes` as far
    as the executors' memory allows to keep the number of tasks down.
    """
    docs = docs.drop("shard", "grown_shard", "slot")
    total = docs.agg(F.sum(size_of(F.col("text")))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    mixed = F.xxhash64(F.lit(seed), *docs.columns)
    scattered = docs.select(
        F.greatest(*(_draw(F.col(key), s, seed) for s in range(shards))).alias("first"),
        _draw(F.col(key), shards, seed).alias("added"),
        F.pmod(mixed, F.lit(buckets)).alias("bucket"),
        mixed.alias("mixed"),
        F.struct(*docs.columns).alias("record"),
    ).select(
        F.col("first.shard").alias("shard"),
        "bucket",
        "mixed",
        F.struct("record", F.greatest("first", "added")["shard"].alias("grown_shard")).alias("entry"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = scattered.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    places = places.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    shuffled = (
        scattered.repartition(shards * buckets, "shard", "bucket")
        .sortWithinPartitions("shard", "bucket", "mixed")
        .groupBy("shard", "bucket")
        .agg(F.shuffle(F.collect_list("entry"), F.lit(seed)).alias("entries"))
    )
    return (
        shuffled.join(places, ["shard", "bucket"])
        .select("shard", "begin", F.posexplode("entries").alias("at", "entry"))
        .select("entry.record.*", "shard", "entry.grown_shard", (F.col("begin") + F.col("at")).alias("slot"))
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write shuffled rows as one folder per shard, each file in slot order."""
    shuffled.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document when the corpus is shuffled into 40 shards."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(table(spark, root, "documents")).select(
        "doc_id",
        size_of(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )

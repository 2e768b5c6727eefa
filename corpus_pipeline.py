"""From raw documents to shuffled training shards.

Each stage is a function of (spark, docs, root): it reads the previous stage's
documents and, from `root`, whatever else it needs. `run` applies them in order
and stores every result, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediamart.llm import decontamination, mixing, quality_cnn, sharding, simhash
from mediamart.llm.common import table
from mediamart.sources.sinks import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_cnn.good_documents(docs, table(spark, root, "documents"), table(spark, root, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_per_group(docs)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.without_questions(docs, table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in the proportions of the training mix; some come twice, some not at all."""
    return mixing.mixed_documents(docs)


def shuffle_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its shard and its place in it."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_questions),
    ("mixing", mix_sources),
    ("sharding", shuffle_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the `documents` table of `root`."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), f"corpus-{name}")
    return docs

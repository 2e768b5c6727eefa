"""Shared helpers of the corpus operators: table reads, bounded label samples, functions of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds; null ids fall in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to `per_class` documents of each label value (0 and 1) as `text`, `label`.

    The choice follows a seeded hash of the id, so it is the same on every run.
    The chosen ids number at most 2 * `per_class`, which bounds the broadcast
    that fetches their texts without shuffling the corpus.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null").distinct()
    order = [F.xxhash64("doc_id", F.lit(label)), "doc_id"]
    picked = [known.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    chosen = picked[0].unionByName(picked[1])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def map_texts(
    df: DataFrame,
    text: str,
    outputs: dict[str, str],
    start: Callable[[], Callable[[bytes], tuple]],
) -> DataFrame:
    """Replace the text column by columns computed from each whole text.

    `start` runs once per task and returns the function that turns UTF-8 bytes
    into one value per output column. A null text reads as an empty one. All
    other columns of `df` pass through untouched, one Arrow batch at a time; one
    that has the name of an output is replaced by it.
    """
    kept = [c for c in df.columns if c != text and c not in outputs]
    fields = [df.schema[c] for c in kept] + [StructField(c, _type_of(t)) for c, t in outputs.items()]
    schema = StructType(fields)
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            rows = [work(value.as_py() or b"") for value in batch.column(len(kept))]
            made = [
                pa.array([row[i] for row in rows], types.field(len(kept) + i).type) for i in range(len(outputs))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], schema=types)

    return df.select(*kept, F.col(text).cast("binary")).mapInArrow(run, schema)


def keep_texts(df: DataFrame, text: str, start: Callable[[], Callable[[bytes], bool]]) -> DataFrame:
    """The rows of `df` whose whole text passes a test, all columns unchanged; a null text reads as an empty one."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = start()
        for batch in batches:
            yield batch.filter(pa.array([test((v.as_py() or "").encode()) for v in batch.column(at)], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def _type_of(name: str) -> DataType:
    return StructType.fromDDL(f"c {name}")["c"].dataType


def text_key() -> Column:
    """Hash of the text; with the id it names a document even where ids are null or repeated."""
    return F.xxhash64("text")

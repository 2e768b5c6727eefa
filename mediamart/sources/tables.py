"""Readers of the raw zone.

The raw zone holds one table per feed, each row a landed file (snapshot
feeds) or an element of a landed batch file (events). Tables are read with
their declared schemas, so Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mediamart.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of a raw table under a raw-zone root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema."""
    declared = schema if schema is not None else RAW_TABLES[name]
    return spark.read.schema(declared).parquet(table_path(root, name))


CORRUPT_RECORD = "_corrupt_record"


def scan_json_snapshots(
    spark: SparkSession, path: str, schema: StructType | None = None, keep_corrupt: bool = False
) -> DataFrame:
    """Read a folder of one-object JSON snapshot files, tagging each row with its file name.

    Parsing is permissive: a mistyped value becomes null and a corrupt file
    yields a row of nulls, which is kept. With `keep_corrupt` the raw text of
    such rows is in `_corrupt_record` (null for good rows). Without a schema
    the reader infers one, which costs a pass over the data.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_RECORD)
    if schema is not None:
        if keep_corrupt and CORRUPT_RECORD not in schema.fieldNames():
            schema = StructType([*schema.fields, StructField(CORRUPT_RECORD, StringType(), True)])
        reader = reader.schema(schema)
    df = reader.json(path)
    return source_file_column(df)


def scan_json_batches(
    spark: SparkSession, path: str, schema: StructType | None = None, keep_corrupt: bool = False
) -> DataFrame:
    """Read files that each hold a JSON array: one row per element, tagged with its file.

    An empty array gives no rows.
    """
    return scan_json_snapshots(spark, path, schema, keep_corrupt)


def source_file_column(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the landed file name of each row, read from the scan's hidden metadata column.

    A name the rows already carry is kept: batches landed in one folder each are
    named by that folder, whatever files a write put into it. The hidden
    `_metadata` column, unlike `input_file_name()`, keeps filters pushed down and
    survives joins. File names come back URL-encoded, so a key with a leading
    space reads as `%20...`.
    """
    file_name = F.col("_metadata.file_name")
    return df.withColumn(name, F.coalesce(F.col(name), file_name) if name in df.columns else file_name)

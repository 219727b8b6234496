"""Ingestion of landed extract files whose layouts differ by year.

Landed files are ';'-separated text with a header line, grouped in one folder per layout
(`<landing>/layout=<name>/`). Every file carries its release columns, source_file and
published_at, next to the record columns of its layout. Later layouts add columns, so the
layouts are read one by one with an all-text schema declared from their header and unioned by
column name; a column missing from a layout is null in its rows. The raw table is written
partitioned by the birth-year token of source_file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from natalstat.sources.extracts import file_year

SEPARATOR = ";"
# Text form of published_at in landed files (ISO 8601 with offset).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
YEAR_TOKEN = "file_year"
CSV_OPTIONS = {
    "header": "true",
    "sep": SEPARATOR,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}


def layout_folders(spark: SparkSession, landing: str) -> list[str]:
    """Layout folders under landing, from the landed file paths (file contents are not read)."""
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).select("path")
    folders = paths.select(F.regexp_extract("path", r"^(.*/layout=[^/]+)/", 1).alias("folder")).where(F.col("folder") != "")
    return sorted(r[0] for r in folders.distinct().collect())


def layout_header(spark: SparkSession, folder: str) -> list[str]:
    """Column names of a layout, from the header line of its files."""
    return spark.read.options(**CSV_OPTIONS).csv(folder).columns


def read_layout(spark: SparkSession, folder: str) -> DataFrame:
    """One layout's files with every column as text, names in lower case."""
    header = layout_header(spark, folder)
    schema = StructType([StructField(name, StringType()) for name in header])
    # Each file's own header is compared with the schema: one with another column order is an error.
    df = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(folder)
    return df.select(*[F.col(f"`{name}`").alias(name.lower()) for name in header])


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """All layouts unioned by (lower-case) column name; published_at as a timestamp."""
    parts = [read_layout(spark, folder) for folder in layout_folders(spark, landing)]
    if not parts:
        raise FileNotFoundError(f"no layout folders under {landing}")
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return raw.withColumn("published_at", F.to_timestamp("published_at", TIMESTAMP_FORMAT))


def ingest(spark: SparkSession, landing: str, target: str, columns: list[str]) -> DataFrame:
    """Write the landed rows as the raw table partitioned by birth-year token; read it back.

    columns fixes the order and the full set of output columns (absent ones become null).
    """
    raw = read_landed(spark, landing)
    present = set(raw.columns)
    shaped = raw.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])
    (
        shaped.withColumn(YEAR_TOKEN, file_year())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(YEAR_TOKEN)
        .parquet(target)
    )
    return spark.read.parquet(target).select(*columns)

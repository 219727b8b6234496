"""Monthly birth and case counts per state from a stream of releases, frozen once a month closes.

Files arrive in the order in which their releases were published. Spark's state keeps the record numbers of recent
releases, so a re-sent record counts once, and forgets them when the watermark passes. Each micro-batch adds its
counts per release and month under its own batch id; a batch that is replayed after a stop replaces its own
counts. What the counts come to follows from the releases alone: for every month, the last release before it closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from natalstat.functions import parse_registry_date
from natalstat.sources.extracts import RECORD_KEY, file_state, file_year
from natalstat.streaming.extracts import RAW_SCHEMA

#: Months after which a month closes, and how far files may arrive out of order.
OPEN_MONTHS, DISORDER = 24, "30 days"

RELEASE = ["uf", "year", "published_at"]
COUNTS = "uf string, year string, published_at timestamp, month date, births long, cases long, batch long"
SET_ASIDE = "uf string, year string, published_at timestamp, month date, source_file string, CONTADOR string, batch long"


def is_open(month: Column | str, open_months: int) -> Column:
    """Whether a release was published before the month closed, at midnight UTC in any session's time zone."""
    return F.unix_micros("published_at") < F.unix_date(F.add_months(month, open_months)).cast("long") * 86_400_000_000


def _replace(rows: DataFrame, batch: int, path: str) -> None:
    """Write the rows as the only ones of their batch."""
    tagged = rows.withColumn("batch", F.lit(batch).cast("long"))
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def start_monthly_counts(spark: SparkSession, landing: str, store: str, open_months: int = OPEN_MONTHS, files_per_batch: int = 1_000, disorder: str = DISORDER) -> StreamingQuery:
    """Count what has landed since the last start, and stop; progress is saved below store.

    Records for months that had closed by their publication are set aside in a table of their own.
    """
    for name, schema in (("counts", COUNTS), ("set_aside", SET_ASIDE)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch").parquet(f"{store}/{name}")
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    records = stream.withWatermark("published_at", disorder).dropDuplicatesWithinWatermark(RECORD_KEY)
    month = F.trunc(parse_registry_date("DTNASC"), "month")
    rows = records.select(file_state().alias("uf"), file_year().alias("year"), "published_at", month.alias("month"), *RECORD_KEY, F.col("CODANOMAL").isNotNull().alias("case"))

    def count(batch: DataFrame, number: int) -> None:
        batch.persist()
        counts = batch.groupBy(*RELEASE, "month").agg(F.count("*").alias("births"), F.count_if("case").alias("cases"))
        _replace(counts, number, f"{store}/counts")
        _replace(batch.where(~is_open("month", open_months)).drop("case"), number, f"{store}/set_aside")
        batch.unpersist()

    return rows.writeStream.foreachBatch(count).option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start()


def monthly_counts(spark: SparkSession, store: str, open_months: int = OPEN_MONTHS) -> DataFrame:
    """(uf, month, births, cases, as_of) by the last release of each state and year that came before the month closed.

    Births that this release lacks no longer count, even where an earlier one had them.
    """
    counts = spark.read.schema(COUNTS).parquet(f"{store}/counts").groupBy(*RELEASE, "month").agg(F.sum("births").alias("births"), F.sum("cases").alias("cases"))
    months = counts.where("month is not null").select("uf", "year", "month").distinct()
    in_time = counts.select(*RELEASE).distinct().join(months, ["uf", "year"]).where(is_open("month", open_months))
    last = in_time.groupBy("uf", "year", "month").agg(F.max("published_at").alias("published_at"))
    found = counts.join(last, [*RELEASE, "month"]).groupBy("uf", "month")
    return found.agg(F.sum("births").alias("births"), F.sum("cases").alias("cases"), F.max("published_at").alias("as_of"))


def records_set_aside(spark: SparkSession, store: str) -> DataFrame:
    """Records that arrived for closed months."""
    return spark.read.schema(SET_ASIDE).parquet(f"{store}/set_aside").drop("batch")

"""Raw extract rows: release tokens, supersession of older releases and re-sent copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstat.functions.text import to_int
from natalstat.operators.keys import block_of
from natalstat.session import stored

# Record identity within the extracts: rows equal in these columns are whole copies.
RECORD_KEY = ["source_file", "CONTADOR"]


def file_state(source_file: Column | str = "source_file") -> Column:
    """State of residence: the second '_'-separated token of the landed file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.try_element_at(F.split(c, "_"), F.lit(2))


def file_year(source_file: Column | str = "source_file") -> Column:
    """Birth year of the release, as text: the third '_'-separated token of the file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.try_element_at(F.split(c, "_"), F.lit(3))


def latest_releases(raw: DataFrame) -> DataFrame:
    """Latest published_at per (state, year) of the file names.

    One row per state-year, so its size is bounded by states times years, not by records;
    map-side partial aggregation keeps the shuffle to one row per state-year per task.
    """
    return (
        raw.select(file_state().alias("_state"), file_year().alias("_year"), "published_at")
        .groupBy("_state", "_year")
        .agg(F.max("published_at").alias("published_at"))
    )


def current_release_filter(raw: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """Rows of the latest release of each state-year, copies included.

    Earlier releases are superseded entirely, even for records the latest release lacks.
    The state-year table is broadcast: it has one row per distinct (state, year) token pair
    of the file names, so it is bounded by the number of landed files, never by records.
    A caller that already has a small table with the source_file and published_at of all raw
    rows gives it as releases; else the raw rows are read once more for the latest ones.
    """
    latest = F.broadcast(latest_releases(raw if releases is None else releases))
    tagged = raw.withColumns({"_state": file_state(), "_year": file_year()})
    cond = (
        tagged["_state"].eqNullSafe(latest["_state"])
        & tagged["_year"].eqNullSafe(latest["_year"])
        & (tagged["published_at"] == latest["published_at"])
    )
    return tagged.join(latest, cond, "left_semi").drop("_state", "_year")


def with_record_blocks(raw: DataFrame) -> DataFrame:
    """Rows with the record number as an integer (_contador) and its block (_block)."""
    return raw.withColumn("_contador", to_int(F.col("CONTADOR"))).withColumn("_block", block_of("_contador"))


def record_window() -> Window:
    """Records of one file block in record-number order; copies of a record sit together."""
    return Window.partitionBy("source_file", "_block").orderBy(
        F.col("_contador").asc_nulls_last(), F.col("CONTADOR").asc_nulls_last()
    )


def first_copies(blocked: DataFrame) -> DataFrame:
    """The first row of every record (source_file, CONTADOR) of rows with record blocks.

    Rows are hash-partitioned on (source_file, block) and sorted in record order once; a
    row is kept when the row before it holds another record number. There is no map-side
    partial aggregation (re-sent copies are rare, so it would save almost nothing), and no
    task holds more than one block of a file however large the file is.
    """
    prev = F.lag("CONTADOR").over(record_window())
    return blocked.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("CONTADOR"))
    ).drop("_prev")


def split_resent(raw: DataFrame, unclear: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of records that occur once, and those of records that occur several times or for which unclear holds.

    Only record keys are counted and moved. Those that repeat are written first, so that Spark sends a short list
    around and leaves the wide rows where they are.
    """
    unclear = F.lit(False) if unclear is None else F.coalesce(unclear, F.lit(False))
    repeated = raw.groupBy(*RECORD_KEY).count().where("count > 1").select(*[F.col(c).alias(f"resent_{c}") for c in RECORD_KEY])
    repeated = stored(repeated, "resent")
    same = [F.col(c).eqNullSafe(F.col(f"resent_{c}")) for c in RECORD_KEY]
    clear = raw.where(~unclear)
    return clear.join(repeated, same, "left_anti"), clear.join(repeated, same, "left_semi").unionByName(raw.where(unclear))


def current_rows(raw: DataFrame) -> DataFrame:
    """Rows of the latest release of each state-year, each record once, columns unchanged."""
    return first_copies(with_record_blocks(current_release_filter(raw))).drop("_contador", "_block")

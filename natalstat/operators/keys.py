"""Stable surrogate keys 1..N without a global window over the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one file are numbered in blocks of this many record numbers, so that no single
# window partition grows with the size of a file, however large one file is.
BLOCK_RECORDS = 1 << 20


def block_of(record_number: str) -> F.Column:
    """Block index of a record number; non-numeric record numbers share block -1."""
    return F.coalesce(F.floor(F.col(record_number) / F.lit(BLOCK_RECORDS)).cast("long"), F.lit(-1).cast("long"))


def add_surrogate_key(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    block_col: str,
    key: str = "entry",
    start: int | F.Column = 0,
    partitioned: bool = False,
) -> DataFrame:
    """Number rows start+1 … start+N in (group_col, block_col, order_cols) order.

    The rows are expected to be unique in (group_col, order_cols), and block_col a function
    of the order columns. Rows are hash-partitioned once on (group_col, block_col); the
    per-block row number window and the per-block counts both run on that partitioning.
    The running offsets are a window over the small table of block counts only (one row per
    block). Rerunning on the same rows gives the same numbering. Pass partitioned=True when
    df is already hash-partitioned on (group_col, block_col), as after a deduplication that
    was partitioned that way, to reuse that shuffle.
    """
    parts = df if partitioned else df.repartition(group_col, block_col)
    w = Window.partitionBy(group_col, block_col).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    numbered = parts.withColumn("_rn", F.row_number().over(w))
    counts = parts.groupBy(group_col, block_col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(group_col, block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    out = numbered.join(offsets, [group_col, block_col], "inner")
    return out.withColumn(key, (start_col + F.col("_off") + F.col("_rn")).cast("long")).drop("_rn", "_off")

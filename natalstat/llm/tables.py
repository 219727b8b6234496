"""Shared helpers: input columns of documents, folds, and tables kept in the shared folder."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from natalstat.llm.words import CHUNK_CHARS, powers, slices
from natalstat.session import run_folder


def remainder(column: str, parts: int) -> Column:
    """crc32 of the column as text, modulo parts: a stable split of rows into folds."""
    return F.crc32(F.col(column).cast("string")) % parts


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the session's shared folder and read back.

    Cuts the lineage so that a lost executor rereads files, and gives the planner the true size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Size of the bitmap that finds rows by key.
BITS = 1 << 22


def among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key occurs in the one column of wanted, and a few others, without moving rows.

    The wanted keys become a bitmap, which has the same size for any number of them. An exact join has to
    follow; it then finds little to move.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(BITS))
    word, bit = lambda name: F.floor(place(name) / 64), lambda name: (place(name) % 64).cast("int")
    name = wanted.columns[0]
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit(name))
    mask = wanted.groupBy(word(name).alias("_word")).agg(F.bit_or(one).alias("_mask"))
    near = rows.withColumn("_word", word(key)).join(F.broadcast(mask), "_word")
    return near.where(F.getbit("_mask", bit(key)) == 1).select(*rows.columns)


def hashed_share(column: str, salt: int, share: Column | float) -> Column:
    """True for about that share of the rows, chosen by a hash of the column."""
    return F.pmod(F.xxhash64(F.col(column), F.lit(salt)), F.lit(1_000_000)) < F.lit(1_000_000) * share


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    Python workers live on between tasks; without this each keeps the most that any of its tasks needed, and
    the tables that keys of words are made with, which later jobs may never ask for.
    """
    powers.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_slices(function: Callable[[pa.Array], pa.Array], parts: Iterator[pa.Array], size: int) -> Iterator[pa.Array]:
    """The function's results for about size bytes of text at a time, each given back before the next is made."""
    for part in parts:
        yield from map(function, slices(part, size))


def per_text(function: Callable[[Any, pa.Array], pa.Array], result: pa.DataType, state: Any, size: int = CHUNK_CHARS) -> Callable:
    """A column function that applies function(state, texts) to a text column, about size bytes at a time.

    The state, such as a fitted model, is sent once to each executor. Results go back to Spark as they come, so that
    neither side holds those of a whole batch of rows.
    """
    shared = SparkSession.active().sparkContext.broadcast(state)

    def batches(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from in_slices(functools.partial(function, shared.value), parts, size)
        release_memory()

    return F.arrow_udf(batches, from_arrow_type(result)).asNondeterministic()

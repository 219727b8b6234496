"""Hard negatives: for each anchor and each of its best positives, the best rows of other labels that score less.

Anchors are compared with all rows in blocks of bounded size: a block is sent to every task, which reads its own
rows in place. Sign codes give limits for the score of each pair; only pairs whose limits reach into what is still
wanted are scored in whole numbers. A task returns the few best of its rows for each anchor, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalstat.llm.sign_codes import Codes, encode, limits, rotation
from natalstat.llm.tables import stored
from natalstat.llm.vectors import common_length, matrix
from natalstat.session import run_folder

#: Anchors of a block, on average at most; pairs that a task looks at together.
BLOCK, PAIRS = 8_192, 1 << 20
#: Sign codes of each row and of each anchor.
ROW_CODES, ANCHOR_CODES = 3, 4
#: Scores are below this, and above its negative.
FAR = 1 << 62


@dataclass
class Wanted:
    """Searches: each wants the count best rows with low <= score <= high for its anchor, of equal or other labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray  # index of the anchor of each search, in rising order
    low: np.ndarray
    high: np.ndarray
    same: bool
    count: int


class Best:
    """The best rows found so far for each search."""

    def __init__(self, wanted: Wanted) -> None:
        self.wanted = wanted
        self.search, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))
        self.least = wanted.low.copy()  # a row has to score that much
        self.first = np.searchsorted(wanted.anchor, np.arange(len(wanted.ids) + 1))

    def add(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        searches = np.diff(self.first)[anchor]
        each = np.repeat(np.arange(len(anchor)), searches)
        search = self.first[anchor][each] + np.arange(len(each)) - np.repeat(np.cumsum(searches) - searches, searches)
        keep = (score[each] >= self.least[search]) & (score[each] <= self.wanted.high[search])
        search = np.concatenate([self.search, search[keep]])
        score, row = np.concatenate([self.score, score[each][keep]]), np.concatenate([self.row, row[each][keep]])
        order = np.lexsort((row, -score, search))
        search, score, row = search[order], score[order], row[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        keep = place < self.wanted.count
        self.search, self.score, self.row = search[keep], score[keep], row[keep]
        full = place == self.wanted.count - 1
        self.least[search[full]] = score[full]

    def reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that any search of each anchor still wants."""
        low, high = np.full(len(self.wanted.ids), FAR), np.full(len(self.wanted.ids), -FAR)
        np.minimum.at(low, self.wanted.anchor, self.least)
        np.maximum.at(high, self.wanted.anchor, self.wanted.high)
        return low, high


def _columns(codes: Codes) -> list[pa.Array]:
    lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x[0].size).cast(pa.list_(pa.array(x.reshape(-1)).type))
    return [lists(codes.signs.view(np.int64)), lists(codes.alignment), *map(pa.array, (codes.rest, codes.coded, codes.length))]


def _index(rows: DataFrame, width: int) -> DataFrame:
    """The rows (id, label, vector) with their sign codes."""
    turn = rotation(width)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = encode(matrix(batch.column("vector")), turn, ROW_CODES)
                yield pa.record_batch([*batch.columns, *_columns(codes)], [*batch.schema.names, "signs", "alignment", "rest", "coded", "length"])

    given = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(code, f"{given}, signs array<long>, alignment array<float>, rest float, coded float, length float")


def _search(index: DataFrame, wanted: Wanted, width: int) -> DataFrame:
    """(search, score, id, place): the best rows of every search, place counting from 1."""
    context = index.sparkSession.sparkContext
    shared = context.broadcast((wanted, encode(wanted.vectors, rotation(width), ANCHOR_CODES)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, anchors = shared.value
        best, step, most = Best(wanted), 32, max(1, PAIRS // len(wanted.ids))
        for batch in batches:
            ids, labels, vectors = batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector"))
            signs = matrix(batch.column("signs")).view(np.uint64).reshape(len(ids), ROW_CODES, -1)
            codes = Codes(signs, matrix(batch.column("alignment")), *(batch.column(c).to_numpy() for c in ("rest", "coded", "length")))
            at = 0
            while at < len(ids):
                part = slice(at, at + min(step, most))
                at, step = part.stop, step * 2  # the first rows, for which all is wanted, in small parts
                low, high = best.reach()
                guess, off = limits(anchors, codes[part], width)
                near = (guess + off >= low[:, None].astype(np.float32) * 1.0) & (guess - off <= high[:, None].astype(np.float32))
                near &= (wanted.labels[:, None] == labels[part]) == wanted.same
                near &= wanted.ids[:, None] != ids[part]
                anchor, row = np.nonzero(near)
                score = np.einsum("ij,ij->i", wanted.vectors[anchor], vectors[part][row])
                best.add(anchor, score, ids[part][row])
        yield pa.record_batch([pa.array(best.search), pa.array(best.score), pa.array(best.row)], ["search", "score", "id"])

    found = index.mapInArrow(scan, "search long, score long, id long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted.count)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(df: DataFrame, key: str, label: str, vector: str, anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score low to high percent as much.

    The score of two rows is the product of their vectors, arrays of whole numbers without nulls; of equal scores the
    lower key is better. anchor names a boolean column. Positives are the best other rows of the anchor's label,
    as many as positives says or as there are; negatives have another label, and rank counts them from 1.

    Rows with a null label or vector, or a vector of another length than most, take no part. The key must be a
    whole number that identifies the row; other columns are ignored. Scores must fit in 62 bits.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.col(anchor).alias("anchor"))
    rows = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull())
    width = common_length(rows, "vector")
    rows = rows.where((F.size("vector") == width) & (F.size("vector") > 0))
    index = stored(_index(rows, width), "sign-codes") if width > 0 else rows
    anchors = index.where("anchor")
    path, blocks = run_folder(spark, "hard-negatives"), -(-anchors.count() // BLOCK)
    spark.createDataFrame([], RESULT).write.parquet(path)
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "label", "vector").toArrow()
        if not own.num_rows:
            continue
        ids, labels, vectors = own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"].combine_chunks())
        every = np.arange(len(ids))
        first = _search(index, Wanted(ids, labels, vectors, every, np.full(len(ids), -FAR), np.full(len(ids), FAR), True, positives), width)
        first = first.toArrow().sort_by([("search", "ascending"), ("place", "ascending")])
        of, positive, score = (first[c].to_numpy() for c in ("search", "id", "score"))
        least, most = -(-low * score // 100), high * score // 100
        if not len(of):
            continue
        found = _search(index, Wanted(ids, labels, vectors, of, least, most, False, negatives), width)
        pairs = spark.createDataFrame(pa.table({"search": np.arange(len(of)), "anchor_id": ids[of], "positive_id": positive, "positive_score": score}))
        named = found.join(F.broadcast(pairs), "search").withColumnsRenamed({"id": "negative_id", "score": "negative_score", "place": "rank"})
        named.select(*spark.read.schema(RESULT).parquet(path).columns).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)

"""Exact similarity join of texts on their word shingles, and the groups that the links form.

Texts are rows of a sparse matrix, shingles its columns, in the order of their hashes. Two texts can
only reach the similarity if they share a certain number of the first columns of either, a number that
follows from their sizes; texts with equal sets are one row. Counting shared columns thus drops most
rows before any are compared. The rest falls into clusters without a common column. Clusters are
gathered into blocks of bounded size, or dealt to several if they are larger, and a task multiplies the
matrix of a block, or of two, by its transpose: the overlap of every pair. Of the links found it returns
only what connects each row to the lowest one it is linked to, so that the output stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalstat.llm.components import components
from natalstat.llm.tables import among, release_memory, stored
from natalstat.llm.words import U64, blank_words, mix, slices

WORDS = 5
#: Similarity from which two texts are linked, in hundredths.
PERCENT = 75
#: Hundredths of a set's columns that are matched beyond the least needed, so that as many must be shared.
SPARE = 5
#: Matrix entries and rows that a block holds at most, but for one longer text; columns multiplied at a time.
BLOCK, ROWS, SLICE = 2_000_000, 2_000, 4_096
#: Bytes of text that are taken apart at a time.
PART = 1_000_000


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of the texts and the text of each; repeats included.

    A text of fewer words has one shingle of all its words, a text without words has none.
    """
    found = blank_words(texts)
    count = np.bincount(found.doc, minlength=found.texts)
    last = (np.cumsum(count) - 1)[found.doc]
    at = np.arange(len(found.keys))
    keep = (at + words - 1 <= last) | (at == last - count[found.doc] + 1)
    at, last = at[keep], last[keep]
    total = np.zeros(len(at), U64)
    for k in range(words):
        total = np.where(at + k <= last, mix(total + found.keys[np.minimum(at + k, last)]), total)
    return total, found.doc[keep]


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text in the order of their hashes, with their text and the size of every set."""
    keys, doc = shingles(texts)
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    keys, doc = keys[first], doc[first]
    return keys, doc, np.bincount(doc, minlength=len(texts))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))


def _rows(docs: DataFrame, percent: int, whole: bool) -> DataFrame:
    """(id, size, content, grams): content identifies the set; grams holds all its columns or the first ones."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1), PART):
                keys, doc, size = _sets(texts)
                edges = np.concatenate([[0], np.cumsum(size)])
                sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(keys + U64(99)))])
                node = mix(sums[edges[1:]] - sums[edges[:-1]] + size.astype(U64))
                part = size if whole else np.where(size > 0, size - -(-size * percent // 100) + 1 + size * SPARE // 100, 0)
                grams = _lists(keys[np.arange(len(keys)) - edges[doc] < part[doc]], part)
                ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                yield pa.record_batch([ids, pa.array(size, pa.int64()), pa.array(node.view(np.int64)), grams], ["id", "size", "content", "grams"])
        release_memory()

    return docs.mapInArrow(rows, "id long, size long, content long, grams array<long>")


def _shared(columns: DataFrame) -> DataFrame:
    """(gram, rows): the columns that several rows have, and how many have them.

    They are counted before they are moved, and stored, so that Spark can split a very common one in joins.
    """
    return stored(columns.groupBy("gram").agg(F.count("*").alias("rows")).where("rows > 1"), "shared")


def _matched(sets: DataFrame, percent: int) -> DataFrame:
    """The rows (id, size) whose columns are shared with others to at least percent of the size.

    Columns go by part of their hash: two that coincide can only keep a row too many.
    """
    columns = sets.select("id", F.explode("grams").alias("gram")).withColumn("gram", F.shiftrightunsigned("gram", 24))
    shared = _shared(columns).select("gram")
    counts = among(columns, "gram", shared).join(shared, "gram").groupBy("id").count().join(sets.select("id", "size"), "id")
    return stored(counts.where(F.col("count") * 100 >= F.col("size") * percent).select("id"), "matched")


def _lowest(link: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest row that every row is connected to."""
    label = np.arange(len(link))
    while True:
        lower = np.minimum(label, np.where(link, label, len(link)).min(axis=1, initial=len(link)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _overlaps(grams: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The number of columns that every two rows share; grams holds the columns row by row."""
    _, column, rows = np.unique(grams, return_inverse=True, return_counts=True)
    shared = rows > 1
    row, at = np.repeat(np.arange(len(size)), size), (np.cumsum(shared) - 1)[column]
    keep = np.flatnonzero(shared[column])
    keep = keep[np.argsort(at[keep], kind="stable")]
    row, at = row[keep], at[keep]
    overlap = np.zeros((len(size), len(size)), np.float32)
    for low in range(0, int(shared.sum()), SLICE):
        part = slice(*np.searchsorted(at, (low, low + SLICE)))
        matrix = np.zeros((len(size), min(SLICE, int(shared.sum()) - low)), np.float32)
        matrix[row[part], at[part] - low] = 1
        overlap += matrix @ matrix.T
    return overlap


def _multiply(percent: int):
    def links(block: pa.Table) -> pa.Table:
        block = block.sort_by("component")
        component, ids, size = (block[c].to_numpy() for c in ("component", "id", "size"))
        grams = block["grams"].combine_chunks().flatten().to_numpy()
        edges = np.concatenate([[0], np.cumsum(size)])
        cuts = np.flatnonzero(np.diff(component, prepend=component[0] - 1, append=component[-1] + 1))
        lowest = ids.copy()
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            own = size[low:high]
            overlap = _overlaps(grams[edges[low] : edges[high]], own)
            lowest[low:high] = ids[low + _lowest(overlap * 100 >= (own[:, None] + own - overlap) * percent)]
        moved = lowest != ids
        return pa.table({"a": ids[moved], "b": lowest[moved]})

    return links


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """(id, component): rows that may be linked, directly or not, have the same component.

    Linked rows share a column among the rarest of either, as many as their size leaves over.
    """
    columns = sets.select("id", "size", F.explode("grams").alias("gram"))
    shared = columns.join(_shared(columns), "gram")
    # Columns that no other row has are the rarest, so they use up places first.
    left = F.count("*").over(Window.partitionBy("id")) - F.ceil(F.col("size") * percent / 100) + 1
    nth = F.row_number().over(Window.partitionBy("id").orderBy("rows", "gram"))
    rare = stored(shared.select("id", "gram", left.alias("left"), nth.alias("nth")).where("nth <= left").select("id", "gram"), "rare")
    first = stored(rare.groupBy("gram").agg(F.min("id").alias("b")), "first")
    met = rare.join(first, "gram").select(F.col("id").alias("a"), "b")
    return stored(components(met.where("a != b").distinct()).withColumnRenamed("node", "id"), "clusters")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the rows of (id, size, grams) that connect all that are linked at all."""
    sets = sets.join(_clusters(sets, percent), "id")
    weight = F.sum(F.col("size") + BLOCK // ROWS)
    sized = stored(sets.groupBy("component").agg(weight.alias("weight")), "sizes")
    small = F.col("weight") <= BLOCK
    total = sized.agg(F.sum(F.when(small, F.col("weight")))).first()[0] or 0
    parts = F.ceil(F.col("weight") * 2 / BLOCK)
    own = F.pmod(F.xxhash64("id"), parts)
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), parts - 1), own)
    other = F.explode(F.when(small, F.array(F.lit(-1).cast("long"))).otherwise(others))
    dealt = sets.join(sized, "component").select("*", own.alias("own"), other.alias("other"))
    key = [
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(total // BLOCK + 1))).otherwise(F.col("component")).alias("cluster"),
        F.when(small, -1).otherwise(F.least("own", "other")).alias("low"),
        F.when(small, -1).otherwise(F.greatest("own", "other")).alias("high"),
    ]
    blocks = dealt.select(*key, "component", "id", "size", "grams").groupBy("cluster", "low", "high")
    return blocks.applyInArrow(_multiply(percent), "a long, b long")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """For every text: n_shingles and component_id, the smallest key it is linked to, itself included.

    Texts with equal, non-empty shingle sets are linked, and those whose sets have a Jaccard similarity
    of percent hundredths or more. A null or blank text has no shingles and no link. The key must be a
    whole number. Every row comes back once, also where rows are repeated; other columns of docs are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = stored(_rows(texts, percent, False), "shingles")
    filled = rows.where("size > 0")
    first = stored(filled.groupBy("content", "size").agg(F.min("id").alias("first")), "contents")
    same = ["id", "content", "size"]
    copies = stored(filled.select(same).join(first, ["content", "size"]).where("id != first").select(*same, "first").distinct(), "copies")
    active = _matched(filled.join(copies, same, "left_anti"), SPARE)
    sets = stored(_rows(among(texts, "id", active), percent, True).join(active, "id", "left_semi"), "sets")
    sets = stored(sets.join(_matched(sets, percent), "id", "left_semi"), "sets")
    groups = components(_links(sets, percent)).withColumnRenamed("node", "first")
    found = rows.select(same).join(copies, same, "left").withColumn("first", F.coalesce("first", "id"))
    named = found.join(groups, "first", "left")
    return named.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))

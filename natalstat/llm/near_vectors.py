"""Links between near-equal embeddings of the same label, and the groups that they form.

Equal vectors are counted as one. The others are coded by a product quantiser and dealt to its inverted lists:
every vector to its own, and its code of a few bytes also to the lists that may hold a near one. Table lookups
within a list leave the vectors that may have a link there, and only these are compared in full. A list of
many vectors is cut into blocks that are compared two by two, so no task holds more than two blocks. Pairs are
never written: a block returns the number of links of each vector and the lowest one it is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.llm.components import components
from natalstat.llm.quantiser import Quantiser
from natalstat.llm.tables import stored
from natalstat.llm.vectors import common_length, is_finite, matrix

#: Cosine from which two vectors are linked.
COSINE = 0.98
#: Vectors that the quantiser is fitted to, at most.
SAMPLE = 8_192
#: Part of the linking distance within which another list's border counts. The difference of near copies points
#: anywhere, so in 64 dimensions it crosses a border by more than this once in 100,000 times.
REACH = 0.6
#: Vectors of a block, on average at most.
BLOCK = 2_048
#: A vector with more copies than this part of all rows is joined without moving the copies.
HOT = 1 / 1_000


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _coded(rows: DataFrame, quantiser: Quantiser, radius: float) -> DataFrame:
    """The rows with home, code, error and lists, the own list and those in which others may be near.

    Of two lists only one receives the codes of the other, so that no pair is met twice.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(matrix(batch.column("vector")))
            home, codes, error = quantiser.encode(units)
            near = quantiser.probes(units, home, radius, REACH)
            there, here = np.arange(near.shape[1]), home[:, None]
            near &= (there == here) | (((there + here) % 2 == 0) == (there < here))
            edges = np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.nonzero(near)[1].astype(np.int32)))
            code = pa.array([c.tobytes() for c in codes], pa.binary())
            found = [pa.array(home.astype(np.int32)), code, pa.array(error), lists]
            yield pa.record_batch([*batch.columns, *found], [*batch.schema.names, "home", "code", "error", "lists"])

    given = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(code, f"{given}, home int, code binary, error double, lists array<int>")


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows (label, list, own, ...) dealt to pairs of blocks, with left, right and the block they go to.

    In the block (low, high) the own rows of part low are on the left and all rows of part high on the right.
    Lists with a single row are dropped.
    """
    sizes = rows.groupBy("label", "list").count().where("count > 1")
    sizes = sizes.select("label", "list", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    pair = lambda low, high, left, right: F.struct(low.alias("low"), high.alias("high"), left.alias("left"), right.alias("right"))
    each: Column = F.sequence(F.lit(0), F.col("parts") - 1)
    rights = F.transform(each, lambda i: pair(i, part, F.col("own") & (i == part), F.lit(True)))
    lefts = F.transform(F.filter(each, lambda i: F.col("own") & (i != part)), lambda i: pair(part, i, F.lit(True), F.lit(False)))
    dealt = rows.join(sizes, ["label", "list"]).withColumn("_at", F.explode(F.concat(rights, lefts))).select(*rows.columns, "_at.*")
    return dealt.withColumn("block", F.struct("label", "list", "low", "high"))  # one column, or a list's blocks stay together


def _sides(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    return block.filter(block["left"]), block.filter(block["right"])


def _candidates(quantiser: Quantiser, radius: float) -> Callable[[pa.Table], pa.Table]:
    def find(block: pa.Table) -> pa.Table:
        left, right = _sides(block)
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        near = np.zeros((len(ids), len(others)), bool)
        if near.size:
            code = np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(len(others), -1)
            away = quantiser.distances(_units(matrix(left["vector"].combine_chunks())), right["home"].to_numpy(), code)
            near = (away <= radius + right["error"].to_numpy() + 1e-6) & (ids[:, None] != others)
        found = np.unique(np.concatenate([ids[near.any(axis=1)], others[near.any(axis=0)]]))
        return pa.table({"id": found, "list": np.full(len(found), block["list"][0].as_py(), np.int32)})

    return find


def _lowest(link: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest id that each row and each column of a matrix of links is connected to."""
    rows, columns = ids.copy(), others.copy()
    open_rows, open_columns = link.any(axis=1), link.any(axis=0)
    while open_rows.any():
        reached, beside = np.zeros(len(ids), bool), np.zeros(len(others), bool)
        front = np.zeros(len(ids), bool)
        front[np.argmax(open_rows)] = True
        while front.any():
            open_rows &= ~front
            reached |= front
            new = link[front].any(axis=0) & open_columns
            open_columns &= ~new
            beside |= new
            front = link[:, new].any(axis=1) & open_rows
        rows[reached] = columns[beside] = min(ids[reached].min(), others[beside].min())
    return rows, columns


def _links(cosine: float) -> Callable[[pa.Table], pa.Table]:
    def count(block: pa.Table) -> pa.Table:
        left, right = _sides(block)
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        link = np.zeros((len(ids), len(others)), bool)
        if link.size:
            link = _units(matrix(left["vector"].combine_chunks())) @ _units(matrix(right["vector"].combine_chunks())).T >= cosine
            link &= ids[:, None] != others
        guests = ~right["own"].to_numpy(zero_copy_only=False)  # own rows of the right are counted when they are on the left
        found = np.concatenate([link @ right["copies"].to_numpy(), (left["copies"].to_numpy() @ link) * guests])
        lowest = np.concatenate(_lowest(link, ids, others))
        ids = np.concatenate([ids, others])
        keep = (found > 0) | (lowest != ids)
        return pa.table({"id": ids[keep], "links": found[keep], "lowest": lowest[keep]})

    return count


def _linked(rows: DataFrame, cosine: float) -> DataFrame:
    """(id, links, component) of the different vectors (id, label, vector, copies) that have a link."""
    radius = math.sqrt(2 - 2 * cosine)
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    empty = rows.sparkSession.createDataFrame([], "id long, links long, component long")
    if sample.num_rows < 2:
        return empty
    quantiser = Quantiser.fit(_units(matrix(sample["vector"].combine_chunks())))
    coded = stored(_coded(rows, quantiser, radius), "coded")
    entries = coded.withColumn("list", F.explode("lists")).withColumn("own", F.col("list") == F.col("home"))
    entries = entries.select("id", "label", "list", "own", "home", "code", "error", F.when(F.col("own"), F.col("vector")).alias("vector"))
    blocks = _blocks(entries).groupBy("block")
    near = stored(blocks.applyInArrow(_candidates(quantiser, radius), "id long, list int").distinct(), "near")
    full = near.join(coded.select("id", "label", "home", "vector", "copies"), "id").withColumn("own", F.col("list") == F.col("home"))
    blocks = _blocks(full.drop("home")).groupBy("block")
    found = stored(blocks.applyInArrow(_links(cosine), "id long, links long, lowest long"), "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    return found.groupBy("id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "id"), "id")


def near_groups(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """For every row: n_links, the others linked to it; component_id, the lowest key it is connected to; kept.

    Rows are linked when their labels are equal and the cosine of their vectors is cosine or more. Without a
    label, or with a vector that is null, empty, zero, not finite throughout or of another length than most,
    a row has no links and is its own component. kept is true for the lowest key of each component. The key
    must be a whole number that identifies the row; other columns are ignored.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    useful = is_finite("vector") & F.exists("vector", lambda c: c != 0) & F.col("label").isNotNull()
    length = common_length(rows.where(useful), "vector")
    useful = F.coalesce(useful & (F.size("vector") == length), F.lit(False))
    content = ["content", "check"]  # two hashes that together stand for label and vector
    hashes = [F.xxhash64("label", "vector").alias("content"), F.xxhash64("vector", "label").alias("check")]
    used = rows.where(useful).select("*", *hashes)
    first = F.min_by(F.struct("id", "label", "vector"), "id").alias("first")
    groups = stored(used.groupBy(*content).agg(first, F.count("*").alias("copies")), "contents")
    linked = _linked(groups.select("first.*", "copies"), cosine)
    found = groups.select(*content, "copies", F.col("first.id").alias("id")).join(linked, "id", "left")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    found = stored(found.select(*content, "copies", links.alias("n_links"), F.coalesce("component", "id").alias("component_id")), "found")
    hot = F.broadcast(found.where(F.col("copies") > HOT * used.count()))  # at most 1 / HOT rows
    ids = used.select("id", *content)
    near = ids.join(hot, content).unionByName(ids.join(hot, content, "left_anti").join(found, content))
    alone = rows.where(~useful).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    result = near.select("id", "n_links", "component_id").unionByName(alone)
    return result.select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))

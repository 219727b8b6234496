"""Token ids in files of fixed-width bits, readable from any place.

A file is a row of blocks. A block packs its ids in as many bits as the largest id of the vocabulary
needs: 64 ids fill just as many 64-bit words as an id has bits, so that any run of ids is found by
arithmetic and unpacked with a few vector operations. The end of the file lists where each text's ids
start and where each block does.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalstat.llm.tables import stored
from natalstat.llm.words import U64, slices
from natalstat.session import run_folder

MAGIC = b"IDBITS01"
GROUP = 64
#: Bytes of text whose ids make up a block.
PART = 3_000_000


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """The ids in words of 64 bits, each id in so many bits; the last group is filled with zeros."""
    rows = np.zeros((-(-len(ids) // GROUP), GROUP), U64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), bits), U64)
    for j in range(GROUP):
        word, shift = divmod(j * bits, 64)
        out[:, word] |= rows[:, j] << U64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= rows[:, j] >> U64(64 - shift)
    return out.reshape(-1)


def unpack(words: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from start to stop of packed words."""
    first = start // GROUP
    rows = words[first * bits : -(-stop // GROUP) * bits].reshape(-1, bits)
    out = np.empty((len(rows), GROUP), np.uint32)
    for j in range(GROUP):
        word, shift = divmod(j * bits, 64)
        value = rows[:, word] >> U64(shift)
        if shift + bits > 64:
            value = value | (rows[:, word + 1] << U64(64 - shift))
        out[:, j] = value & U64((1 << bits) - 1)
    return out.reshape(-1)[start - first * GROUP : stop - first * GROUP]


class Index(NamedTuple):
    """For every text its key, block, first id in the block and number of ids; for every block its place."""

    bits: int
    keys: np.ndarray
    block: np.ndarray
    start: np.ndarray
    count: np.ndarray
    places: np.ndarray


def write_file(path: str, bits: int, blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[int, int]:
    """Write blocks of (keys, number of ids of each text, all ids); returns how many texts and ids."""
    system, name = fs.FileSystem.from_uri(path)
    keys, block, start, count, places = [], [], [], [], [len(MAGIC)]
    with system.open_output_stream(name) as file:
        file.write(MAGIC)
        for key, size, ids in blocks:
            words = pack(ids, bits)
            file.write(words.astype("<u8").tobytes())
            block.append(np.full(len(key), len(places) - 1))
            places.append(places[-1] + words.nbytes)
            keys.append(key)
            start.append(np.cumsum(size) - size)
            count.append(size)
        tail = [np.concatenate([*x, np.zeros(0, np.int64)]).astype("<i8") for x in (keys, block, start, count, [places])]
        for part in tail:
            file.write(part.tobytes())
        file.write(np.array([bits, len(tail[0]), len(places)], "<i8").tobytes())
    return len(tail[0]), int(tail[3].sum())


def read_index(file: pa.NativeFile) -> Index:
    """What the end of the file says about its texts and blocks."""
    size = file.size()
    bits, texts, places = np.frombuffer(file.read_at(24, size - 24), "<i8").tolist()
    length = 8 * (4 * texts + places)
    data = np.frombuffer(file.read_at(length, size - 24 - length), "<i8")
    return Index(bits, *(data[k * texts : (k + 1) * texts] for k in range(4)), data[4 * texts :])


def read_text(file: pa.NativeFile, index: Index, nth: int) -> np.ndarray:
    """The ids of one text, reading only the words that hold them."""
    start, stop = int(index.start[nth]), int(index.start[nth] + index.count[nth])
    first, last = start // GROUP, -(-stop // GROUP)
    place = int(index.places[index.block[nth]]) + first * index.bits * 8
    words = np.frombuffer(file.read_at((last - first) * index.bits * 8, place), "<u8")
    return unpack(words, index.bits, start - first * GROUP, stop - first * GROUP)


def write_ids(docs: DataFrame, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], largest: int, files: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of every text in the order of the key; returns (file, low, texts, ids, start).

    encode turns texts into all their ids and the number of each text. Every attempt of a task writes
    a file of its own and only those of finished tasks are returned, so a lost executor leaves no gap
    and no repetition. start is the number of ids in the files before.
    """
    folder, bits = run_folder(docs.sparkSession, "ids"), max(1, int(largest).bit_length())
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low: list[int] = []

        def blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                at = 0
                for texts in slices(batch.column(1), PART):
                    keys = batch.column(0).slice(at, len(texts)).to_numpy()
                    at += len(texts)
                    low.append(int(keys[0]))
                    ids, count = encode(texts)
                    yield keys, count, ids

        path = f"{folder}/{uuid.uuid4().hex}.ids"
        texts, ids = write_file(path, bits, blocks())
        if texts:
            yield pa.record_batch([pa.array([path]), pa.array([low[0]]), pa.array([texts]), pa.array([ids])], ["file", "low", "texts", "ids"])

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange(files, "key").sortWithinPartitions("key")
    written = stored(ordered.mapInArrow(write, "file string, low long, texts long, ids long"), "files")
    before = Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_ids(files: DataFrame) -> DataFrame:
    """For every text of the files: key, start (ids before it in all files), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    index = read_index(file)
                    first = start + np.cumsum(index.count) - index.count
                    for block, (low, high) in enumerate(zip(index.places[:-1], index.places[1:], strict=True)):
                        own = slice(*np.searchsorted(index.block, (block, block + 1)))
                        words = np.frombuffer(file.read_at(int(high - low), int(low)), "<u8")
                        at, count = index.start[own], index.count[own]
                        ids = memoryview(unpack(words, index.bits, 0, int(count.sum())).astype("<u4"))
                        check = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), count.tolist(), strict=True)]
                        columns = [index.keys[own], first[own], count, np.array(check, np.int64)]
                        yield pa.record_batch([pa.array(c) for c in columns], ["key", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")

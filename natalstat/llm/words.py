"""Words of many texts as flat numpy arrays, hashed without a Python loop over words."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_CHARS = 2_000_000


class Words(NamedTuple):
    """Words of a run of texts: values[start:end] holds one word, doc is its text's index."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    keys: np.ndarray
    texts: int


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole result."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


@functools.lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, U64), np.full(n, INVERSE, U64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_keys(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of codes[start:end] for every span, from one running sum."""
    size = 1 << max(20, int(len(codes)).bit_length())
    up, down = powers(size)
    total = np.zeros(len(codes) + 1, U64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text index of the runs of true values, none crossing a text's edge."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    if len(cuts) < 2:
        return (np.zeros(0, np.int64),) * 3
    starts, ends = cuts[:-1], cuts[1:]
    keep = inside[starts]
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_words(texts: list[str | None]) -> Words:
    """Runs of letters of the lower-cased texts; values are code points. Null counts as empty."""
    lower = [(t or "").lower() for t in texts]
    values = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in lower], dtype=np.int64)])
    starts, ends, doc = runs(letters()[values], offsets)
    return Words(values, starts, ends, doc, span_keys(mix(values.astype(U64) + U64(1)), starts, ends), len(texts))


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CODES = mix(_FOLD.astype(U64) + U64(257))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def blank_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, A to Z lower-cased; values are UTF-8 bytes. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    values = np.frombuffer(data, np.uint8)[first:last] if data is not None else np.zeros(0, np.uint8)
    starts, ends, doc = runs(~_BLANK[values], offsets - first)
    return Words(values, starts, ends, doc, span_keys(_CODES[values], starts, ends), len(texts))


def slices(texts: pa.Array, size: int = CHUNK_CHARS) -> Iterator[pa.Array]:
    """Consecutive parts of about size bytes of text each; a longer text is a part of its own."""
    if pa.types.is_struct(texts.type):  # the last field is the text
        sizes = pc.binary_length(texts.field(texts.type.num_fields - 1))
    else:
        sizes = pc.binary_length(texts)
    total = np.cumsum(np.asarray(sizes.fill_null(0)), dtype=np.int64)
    at = 0
    while at < len(texts):
        floor = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, floor + size, side="right")))
        yield texts.slice(at, to - at)
        at = to

"""Byte-pair encoding and decoding for a lower-casing vocabulary with word ends.

The distinct words of many texts lie in one flat array of symbols. In every round each word merges its
pair of lowest rank, wherever it occurs; ranks are found by binary search over sorted pair keys. The
result equals the tokenizers library's for the same vocabulary file.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from natalstat.llm.pieces import split, spread
from natalstat.llm.tables import per_text

END = "</w>"
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
IDS = pa.list_(pa.int32())


class Vocabulary(NamedTuple):
    """pairs: sorted keys of two ids; rank and merged: what belongs to each. first, last: ids of single bytes."""

    tokens: list[str]
    special: dict[str, int]
    pairs: np.ndarray
    rank: np.ndarray
    merged: np.ndarray
    first: np.ndarray
    last: np.ndarray


@functools.lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary and merges of a tokenizers file."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    ids = data["model"]["vocab"]
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    tokens = [""] * (max(*ids.values(), *special.values()) + 1)
    for name, at in (ids | special).items():
        tokens[at] = name
    merges = data["model"]["merges"]
    keys = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    letters = byte_letters()
    return Vocabulary(
        tokens, special, keys[order], order, np.array([ids[a + b] for a, b in merges])[order],
        np.array([ids[c] for c in letters]), np.array([ids[c + END] for c in letters]),
    )


def _normal(text: str) -> list[str]:
    """Words of the composed, lower-cased text; a capital sigma becomes the same letter everywhere."""
    text = text if text.isascii() else unicodedata.normalize("NFC", text)
    return PATTERN.findall(text.replace("Σ", "σ").lower())


def _merge(vocabulary: Vocabulary, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All symbols after merging, with the word of each, words in order."""
    done = []
    none = len(vocabulary.rank)
    while len(symbols):
        keys = (symbols[:-1] << 32) | symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, keys), none - 1)
        rank = np.where((vocabulary.pairs[at] == keys) & (word[:-1] == word[1:]), vocabulary.rank[at], none)
        start = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.minimum.reduceat(np.append(rank, none), start)
        length = np.diff(np.append(start, len(word)))
        open_ = np.repeat(lowest < none, length)
        done.append((symbols[~open_], word[~open_]))
        chosen = np.append(rank, none) == np.repeat(lowest, length)
        chosen &= open_
        places = np.flatnonzero(chosen)
        run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        nth = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
        places = places[nth % 2 == 0]  # in a run of equal symbols every other pair merges
        symbols = symbols.copy()
        symbols[places] = vocabulary.merged[at[places]]
        open_[places + 1] = False
        symbols, word = symbols[open_], word[open_]
    symbols, word = (np.concatenate(x) if done else np.zeros(0, np.int64) for x in (zip(*done, strict=True) if done else ((), ())))
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """The ids of every text; null and blank texts have none."""
    pieces = split(texts.to_pylist(), _normal, list(vocabulary.special))
    data = [b"" if p in vocabulary.special else p.encode("utf-8", "replace") for p in pieces.names]
    size = np.array([len(d) for d in data], np.int64)
    flat = np.frombuffer(b"".join(data), np.uint8)
    word = np.repeat(np.arange(len(data)), size)
    symbols = vocabulary.first[flat]
    ends = np.cumsum(size)[size > 0] - 1
    symbols[ends] = vocabulary.last[flat[ends]]
    ids, word = _merge(vocabulary, symbols, word)
    whole = np.flatnonzero(size == 0)
    at = np.searchsorted(word, whole)
    ids = np.insert(ids, at, [vocabulary.special[pieces.names[i]] for i in whole])
    out, count = spread(pieces, ids, np.bincount(np.insert(word, at, whole), minlength=len(data)))
    offsets = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.astype(np.int32)))


def decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """The tokens of every list of ids, parted by spaces; null lists give an empty text."""
    name = vocabulary.tokens.__getitem__
    return pa.array([" ".join(map(name, x.tolist())) if x is not None else "" for x in _lists(ids)], pa.string())


def _lists(ids: pa.Array) -> list[np.ndarray]:
    ids = ids.fill_null([]) if ids.null_count else ids
    offsets, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
    return [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def encoded(vocabulary: Vocabulary, text: str | Column = "text") -> Column:
    """The ids of a text column, an array of int."""
    return per_text(encode, IDS, vocabulary)(text)


def round_trip(vocabulary: Vocabulary, text: str | Column = "text") -> Column:
    """A struct of a text column's ids and the text decoded from them."""
    kind = pa.struct({"ids": IDS, "decoded": pa.string()})
    return per_text(_both, kind, vocabulary)(text)


def _both(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = encode(vocabulary, texts)
    return pa.StructArray.from_arrays([ids, decode(vocabulary, ids)], ["ids", "decoded"])

"""Texts as sequences of distinct pieces, so that a tokenizer handles each different piece once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Pieces(NamedTuple):
    """names: the distinct pieces, known ones first; order: the piece at every place; count: the places of each text."""

    names: list[str]
    order: np.ndarray
    count: np.ndarray


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def split(texts: list[str | None], pieces: Callable[[str], list[str]], special: list[str], seen: Numbers | None = None) -> Pieces:
    """The pieces of every text; special strings stay whole. Null counts as empty. New pieces are added to seen."""
    seen = Numbers() if seen is None else seen
    order: list[int] = []
    count = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        before = len(order)
        parts = cut(text, special) if text and any(s in text for s in special) else [text or ""]
        for part in parts:
            order.extend(map(seen.__getitem__, [part] if part in special else pieces(part)))
        count[i] = len(order) - before
    return Pieces(list(seen), np.array(order, np.int64), count)


def cut(text: str, special: list[str]) -> list[str]:
    """The text cut before and after every special string, the leftmost first."""
    parts = []
    while text:
        found = min(((text.find(s), s) for s in special if s in text), default=None)
        if found is None:
            return [*parts, text]
        at, name = found
        parts += [text[:at], name] if at else [name]
        text = text[at + len(name) :]
    return parts


def spread(pieces: Pieces, ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row and the number of each text, from the ids of the distinct pieces."""
    first = np.cumsum(size) - size
    times = size[pieces.order]
    jump = first[pieces.order] - (np.cumsum(times) - times)
    out = ids[np.repeat(jump, times) + np.arange(int(times.sum()))]
    edges = np.concatenate([[0], np.cumsum(times)])[np.concatenate([[0], np.cumsum(pieces.count)])]
    return out, np.diff(edges)

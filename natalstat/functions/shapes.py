"""Reading polygons in well-known binary form (WKB)."""

from __future__ import annotations

import struct

import numpy as np

POLYGON, MULTIPOLYGON = 3, 6


def rings(data: bytes) -> list[np.ndarray]:
    """The rings of a polygon or multipolygon, each as rows of longitude and latitude."""

    def shape(at: int) -> int:
        order = "<" if data[at] else ">"
        kind, parts = struct.unpack_from(f"{order}II", data, at + 1)
        if kind not in (POLYGON, MULTIPOLYGON):
            raise ValueError(f"shape of type {kind}, not a polygon or multipolygon")
        at += 9
        for _ in range(parts):
            if kind == MULTIPOLYGON:
                at = shape(at)
                continue
            (points,) = struct.unpack_from(f"{order}I", data, at)
            found.append(np.frombuffer(data, f"{order}f8", 2 * points, at + 4).reshape(-1, 2).astype(float))
            at += 4 + 16 * points
        return at

    found: list[np.ndarray] = []
    shape(0)
    return found


def edges(data: bytes) -> np.ndarray:
    """The edges of all rings, as rows of x1, y1, x2, y2."""
    return np.concatenate([np.zeros((0, 4)), *[np.column_stack([ring, np.roll(ring, -1, axis=0)]) for ring in rings(data)]])

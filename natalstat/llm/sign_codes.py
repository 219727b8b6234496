"""Codes of signs for vectors, with limits between which the true product of two vectors lies.

A vector is turned by a random rotation and replaced by the signs of its entries times one number, its alignment
with them. What that leaves over is coded in the same way, several times. The product of two vectors is estimated
from the bits in which their signs differ; by the Cauchy-Schwarz inequality the estimate misses it by at most what
the lengths of the two remainders allow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Codes:
    """For each vector: packed signs (vector, code, word), alignments (vector, code), lengths of remainder, code and vector."""

    signs: np.ndarray
    alignment: np.ndarray
    rest: np.ndarray
    coded: np.ndarray
    length: np.ndarray

    def __getitem__(self, at: slice) -> Codes:
        return Codes(self.signs[at], self.alignment[at], self.rest[at], self.coded[at], self.length[at])


def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(0).standard_normal((width, width)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray, codes: int) -> Codes:
    turned = vectors.astype(float) @ turn
    rest, signs, alignment = turned.copy(), [], []
    words = -(-turned.shape[1] // 64)
    for _ in range(codes):
        up = rest >= 0
        share = np.abs(rest).mean(axis=1)
        rest -= np.where(up, share[:, None], -share[:, None])
        packed = np.zeros((len(up), words * 8), np.uint8)
        bits = np.packbits(up, axis=1)
        packed[:, : bits.shape[1]] = bits
        signs.append(packed.view(np.uint64))
        alignment.append(share)
    lengths = [np.linalg.norm(x, axis=1).astype(np.float32) for x in (rest, turned - rest, turned)]
    return Codes(np.stack(signs, axis=1), np.stack(alignment, axis=1).astype(np.float32), *lengths)


def limits(left: Codes, right: Codes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of the products of every two vectors of that width, and the most that each can be off."""
    guess = np.zeros((len(left.rest), len(right.rest)), np.float32)
    for i in range(left.signs.shape[1]):
        for j in range(right.signs.shape[1]):
            differ = sum(np.bitwise_count(a[:, None] ^ b) for a, b in zip(left.signs[:, i].T, right.signs[:, j].T, strict=True))
            agree = np.float32(width) - 2 * differ.astype(np.float32)
            agree *= left.alignment[:, i, None]
            agree *= right.alignment[:, j]
            guess += agree
    off = left.coded[:, None] * right.rest + left.rest[:, None] * right.length
    return guess, off + left.length[:, None] * (right.length * np.float32(1e-5))  # what single precision may lose

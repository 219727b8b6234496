"""Inverted lists with product-quantised residuals, for unit vectors.

Each vector belongs to the list of its nearest centre. What is left after the centre is cut into parts, and
each part is replaced by the nearest of 256 code words: one byte. The distance of a whole vector to a coded
one comes from a table of products with the code words, and misses the true distance by at most the error
that is kept with each code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Inverted lists, parts of a vector, code words of a part, rounds of fitting.
LISTS, PARTS, WORDS, ROUNDS = 128, 8, 256, 8


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _means(points: np.ndarray, count: int) -> np.ndarray:
    """Centres of at most count clusters of the points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:count]]
    for _ in range(ROUNDS):
        home = _nearest(points, centres)
        size = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    centres: np.ndarray
    words: list[np.ndarray]
    cuts: list[slice]

    @classmethod
    def fit(cls, sample: np.ndarray) -> Quantiser:
        """Fit to a sample of unit vectors, at least one."""
        centres = _means(sample, LISTS)
        rest = sample - centres[_nearest(sample, centres)]
        edges = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
        cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return cls(centres, [_means(rest[:, cut], WORDS) for cut in cuts], cuts)

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, code and coding error of each vector."""
        home = _nearest(units, self.centres)
        rest = units - self.centres[home]
        code = np.column_stack([_nearest(rest[:, cut], words) for cut, words in zip(self.cuts, self.words, strict=True)])
        error = np.linalg.norm(units - self._decode(home, code), axis=1)
        return home, code.astype(np.uint8), error

    def _decode(self, home: np.ndarray, code: np.ndarray) -> np.ndarray:
        return self.centres[home] + np.column_stack([words[c] for words, c in zip(self.words, code.T, strict=True)])

    def probes(self, units: np.ndarray, home: np.ndarray, radius: float, reach: float) -> np.ndarray:
        """For each vector, the lists that may hold others within the radius, its own one included.

        A vector can be in another list only beyond the plane halfway between both centres. With reach 1 every
        list whose plane is nearer than the radius counts; with less, only those nearer than that part of it.
        """
        apart = np.sqrt(np.maximum(((self.centres[:, None] - self.centres) ** 2).sum(axis=2), 0))
        far = (self.centres**2).sum(axis=1) - 2 * units @ self.centres.T
        beyond = far - far[np.arange(len(units)), home][:, None]  # twice the way to the plane, times the way between the centres
        return beyond <= 2 * reach * radius * apart[home]

    def distances(self, units: np.ndarray, home: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Distance of every vector to every coded one."""
        product = (units @ self.centres.T)[:, home]
        for words, cut, at in zip(self.words, self.cuts, code.T, strict=True):
            product += (units[:, cut] @ words.T)[:, at]
        own = (self._decode(home, code) ** 2).sum(axis=1)
        return np.sqrt(np.maximum((units**2).sum(axis=1)[:, None] + own - 2 * product, 0))

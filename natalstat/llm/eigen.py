"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits in memory."""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this part of the largest one get orthogonal vectors by hand.
CLOSE = 1e-3
#: Steps of inverse iteration; each one wins about as many digits as the eigenvalue has.
STEPS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of the matrix turned by Householder reflections, and the turn itself."""
    a, turn = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        side = -np.copysign(length, mirror[0])
        mirror[0] -= side
        mirror /= np.linalg.norm(mirror)
        rest = a[k + 1 :, k + 1 :]
        moved = 2 * rest @ mirror
        moved -= (mirror @ moved) * mirror
        rest -= np.outer(mirror, moved) + np.outer(moved, mirror)
        a[k, k + 1] = side
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1).copy(), turn


def _below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each number: the negative pivots of the Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, count = np.full(len(at), 1.0), np.zeros(len(at), int)
    for value, before in zip(diagonal, np.concatenate([[0.0], side]), strict=True):
        pivot = value - at - before**2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues in falling order, each halved down to the last digit."""
    reach = np.abs(np.concatenate([side, [0.0]])) + np.abs(np.concatenate([[0.0], side]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)  # so many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        under = _below(diagonal, side, middle) <= wanted
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Column j solves (T - shifts[j]) x = right[:, j], by elimination with row exchange."""
    size = len(diagonal)
    tiny = max(np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(side).max(initial=0)), 1e-50)
    side = np.concatenate([side, [0.0]])
    rows, right = np.zeros((size, 3, len(shifts))), right.copy()
    now = np.stack([diagonal[0] - shifts, np.full(len(shifts), side[0]), np.zeros(len(shifts))])
    for i in range(size - 1):
        after = np.stack([np.full(len(shifts), side[i]), diagonal[i + 1] - shifts, np.full(len(shifts), side[i + 1])])
        swap = np.abs(after[0]) > np.abs(now[0])
        rows[i], after = np.where(swap, after, now), np.where(swap, now, after)
        right[i], right[i + 1] = np.where(swap, right[i + 1], right[i]), np.where(swap, right[i], right[i + 1])
        rows[i, 0] = np.where(np.abs(rows[i, 0]) < tiny, tiny, rows[i, 0])
        factor = after[0] / rows[i, 0]
        right[i + 1] -= factor * right[i]
        now = np.stack([after[1] - factor * rows[i, 1], after[2] - factor * rows[i, 2], np.zeros(len(shifts))])
    rows[-1] = now
    rows[-1, 0] = np.where(np.abs(now[0]) < tiny, tiny, now[0])
    found = np.zeros((size + 2, len(shifts)))
    for i in reversed(range(size)):
        found[i] = (right[i] - rows[i, 1] * found[i + 1] - rows[i, 2] * found[i + 2]) / rows[i, 0]
    return found[:size]


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and, as columns, their unit eigenvectors."""
    count = min(count, len(matrix))
    diagonal, side, turn = tridiagonal(matrix)
    values = largest_values(diagonal, side, count)
    gaps = np.flatnonzero(values[:-1] - values[1:] > CLOSE * np.abs(values).max(initial=0)) + 1
    clusters = np.split(np.arange(count), gaps)
    found = np.random.default_rng(0).standard_normal((len(matrix), count))
    for _ in range(STEPS):
        found = _solve(diagonal, side, values, found)
        found /= np.abs(found).max(axis=0)
        for cluster in clusters:
            found[:, cluster] = np.linalg.qr(found[:, cluster])[0]
    return values, turn @ found

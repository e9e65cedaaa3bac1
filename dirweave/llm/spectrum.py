"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The factors L D L^T of a shifted matrix tell how many eigenvalues lie above the shift: as many as
D has positive ones. Such counts enclose one eigenvalue after the other, so each gets its right
number, and Rayleigh quotient iteration then finds it, with its vector, in a few steps.
"""

from __future__ import annotations

import numpy as np


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    Each step takes the largest diagonal entry as pivot or, where that is small, a pair of rows
    whose block has one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        sizes = np.abs(rest)
        single = int(sizes.diagonal().argmax())
        largest = sizes[single, single]
        np.fill_diagonal(sizes, 0)
        pair = np.unravel_index(sizes.argmax(), sizes.shape)
        if largest == sizes[pair] == 0:
            break
        pivot = [single] if largest >= 0.64 * sizes[pair] else list(pair)
        above += len(pivot) == 2 or rest[single, single] > 0
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues in falling order, at most ``most``, and their unit vectors as rows.

    ``matrix`` is positive semidefinite. Eigenvalues within rounding of zero are left out.
    Equal eigenvalues get orthogonal vectors of their common space.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.001
    rounding = np.finfo(float).eps * (size + 8) * top
    if not top:
        return np.empty(0), np.empty((0, size))
    counts = {64 * rounding: count_above(matrix, 64 * rounding), top: 0}

    def enclose(k: int) -> tuple[float, float]:
        return max(s for s, n in counts.items() if n >= k), min(s for s, n in counts.items() if n < k)

    def halve(low: float, high: float) -> None:
        counts[(low + high) / 2] = count_above(matrix, (low + high) / 2)

    values, vectors = [], np.empty((0, size))
    start = np.random.default_rng(0).standard_normal((min(most, counts[64 * rounding]), size))
    for k, vector in enumerate(start, 1):
        low, high = enclose(k)
        while (counts[low] != k or counts[high] != k - 1) and high - low > 4 * rounding:
            halve(low, high)
            low, high = enclose(k)
        shift, before = (low + high) / 2, np.inf
        for _ in range(500):
            try:
                vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue
                shift += rounding
                continue
            for _ in range(2):
                vector = vector - vectors.T @ (vectors @ vector)
                vector = vector / np.linalg.norm(vector)
            shift = float(vector @ matrix @ vector)
            inside = low - rounding <= shift <= high + rounding
            error = np.linalg.norm(matrix @ vector - shift * vector)
            if inside and (error <= rounding or before <= 2 * error <= 1000 * rounding):
                break  # exact, or as exact as rounding lets it become
            before = error
            if not inside:  # on the way to a neighbour: enclose more closely and start from the middle
                if high - low > 4 * rounding:
                    halve(low, high)
                    low, high = enclose(k)
                shift = (low + high) / 2
        else:
            raise ArithmeticError(f"eigenvalue {k} does not converge")
        values.append(shift)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors

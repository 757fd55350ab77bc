"""The largest singular values of a small square matrix, and their right singular vectors.

Householder reflections make the matrix bidiagonal. The dqds algorithm then
finds the squares of all its singular values: a sweep moves the diagonal on
after subtracting a shift that is never more than the least value left, so
nothing cancels. Last, each vector comes from a twisted factorisation of the
tridiagonal matrix less its value, joined where the two halves fit best.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = float(np.finfo(np.float64).eps)


def _reflect(rows: np.ndarray) -> np.ndarray:
    """Mirror the rows so that the first column is left with its first entry alone; returns the mirror's axis."""
    axis = rows[:, 0].copy()
    axis[0] += math.copysign(np.linalg.norm(axis), axis[0])
    size = np.linalg.norm(axis)
    if size:
        axis /= size
        rows -= 2 * np.outer(axis, axis @ rows)
    return axis


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U'AV, and V."""
    a, right = np.array(matrix, np.float64), np.eye(len(matrix))
    for k in range(len(a)):
        _reflect(a[k:, k:])
        if k < len(a) - 2:
            axis = _reflect(a[k:, k + 1 :].T)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ axis, axis)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the next q and e, and the pivots on the way. A negative pivot means that the shift was too large."""
    pivot, new_q, new_e, pivots = q[0] - shift, [], [], []
    for above, below in zip(e, q[1:]):
        pivots.append(pivot)
        new_q.append(pivot + above)
        ratio = below / new_q[-1] if new_q[-1] else 0.0
        new_e.append(above * ratio)
        pivot = pivot * ratio - shift
    return [*new_q, pivot], new_e, [*pivots, pivot]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found, small = [], (8 * _EPS) ** 2
    waiting = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while waiting:
        q, e, below = waiting.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= small * (below + max(q[i], q[i + 1]))), None)
            if cut is not None:
                waiting.append((q[: cut + 1], e[:cut], below))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, pivots = _sweep(q, e, 0.0)
            # The inverses of an unshifted sweep's pivots add up to the trace of the inverse matrix.
            shift = (1 - 1e-6) / sum(1 / p for p in pivots) if min(pivots) > 0 else 0.0
            while shift > small * below:
                moved = _sweep(q, e, shift)
                if min(moved[2]) >= 0:
                    q, e, below = moved[0], moved[1], below + shift
                    break
                shift /= 4
        found.append(below + max(q[0], 0.0))
    return np.sort(np.array(found))[::-1]


def _twisted_vectors(main: np.ndarray, side: np.ndarray, value: float):
    """Solutions of (T - value) z = 0 but for one row, the row that fits best first."""
    n, tiny = len(main), _EPS * (np.abs(main).max() + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    down, up = main - value, main - value
    solid = lambda x: x if abs(x) > tiny * _EPS else tiny * _EPS
    for i in range(1, n):
        down[i] -= side[i - 1] ** 2 / solid(down[i - 1])
        up[n - 1 - i] -= side[n - 1 - i] ** 2 / solid(up[n - i])
    for twist in np.argsort(np.abs(down + up - (main - value)), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -side[i] * z[i + 1] / solid(down[i])
        for i in range(twist + 1, n):
            z[i] = -side[i - 1] * z[i - 1] / solid(up[i])
        yield z / np.linalg.norm(z)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the largest singular values of a square matrix, and their right singular vectors as columns.

    Values that are zero but for rounding are left out. Equal values get
    vectors at right angles to each other.
    """
    diagonal, upper, right = bidiagonal(matrix)
    values = squared_singular_values(diagonal, upper)
    values = values[:count][values[:count] > len(matrix) * _EPS**1.5 * values[0]]
    main = diagonal**2 + np.append(0, upper) ** 2
    vectors = np.zeros((len(matrix), len(values)))
    for k, value in enumerate(values):
        near = vectors[:, :k][:, values[:k] - value <= 1e-3 * value]
        for z in _twisted_vectors(main, diagonal[:-1] * upper, value):
            rest = z - near @ (near.T @ z)
            if (size := np.linalg.norm(rest)) > 0.1:
                vectors[:, k] = rest / size
                break
    return values, right @ vectors

"""Singular values and right singular vectors of a small triangular matrix, by way of a bidiagonal one.

Householder reflections turn the matrix into an upper bidiagonal B.  Its singular
values come from differential quotient-difference steps with shifts, which only
multiply, divide and add positive numbers and so keep the small values as
accurate as the large ones.  A vector comes from two factorisations of
B'B - value**2, one from each end, joined ("twisted") at the row where they
fit best.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and the orthogonal V, with ``matrix`` = U B V'."""
    a, n = np.array(matrix, dtype=float), len(matrix)
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray | None:
        """The unit normal of the reflection that maps ``x`` onto its first axis."""
        size = np.abs(x).max()
        if size == 0 or not np.any(x[1:]):
            return None
        u = x / size
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        return u / np.linalg.norm(u)

    for k in range(n):
        if (u := mirror(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2 and (u := mirror(a[k, k + 1:])) is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd step: the next q and e, and the running d whose signs tell whether ``shift`` was too large."""
    d, all_d, new_q, new_e = q[0] - shift, [], [], []
    all_d.append(d)
    for k in range(len(e)):
        total = d + e[k]
        ratio = q[k + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
        all_d.append(d)
    return new_q + [d], new_e, all_d


def squared_values(q: list[float], e: list[float]) -> list[float]:
    """Squared singular values of the bidiagonal matrix with squared entries ``q`` and ``e``, unordered.

    The sum of 1/d over a step without shift is the trace of the inverse, so
    its reciprocal never exceeds the smallest value: a safe shift, ever closer.
    """
    found, parts = [], [(list(q), list(e), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        for _ in range(100 * len(q) + 100):
            small = [k for k, x in enumerate(e) if x <= _EPS * _EPS * (moved + min(q[k], q[k + 1]))]
            if small or len(q) == 1:
                break
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            q, e, d = _step(q, e, 0.0)
            shift = 1.0 / sum(1.0 / x for x in d) if min(d) > 0 else 0.0
            while True:
                next_q, next_e, d = _step(q, e, shift)
                if min(d) >= 0 or shift == 0.0:
                    break
                shift = shift * (1 - 1e-8) if shift > _EPS * moved else 0.0
            q, e, moved = next_q, next_e, moved + shift
        else:
            raise ArithmeticError("the singular values did not converge")
        if len(q) == 1:
            found.append(moved + q[0])
            continue
        k = small[-1]
        parts += [(q[:k + 1], e[:k], moved), (q[k + 1:], e[k + 1:], moved)]
    return found


def _twisted(d: np.ndarray, low: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The unit eigenvector of L D L' for ``value``, orthogonal to ``others`` of nearly the same value."""
    n, tiny = len(d), _EPS * _EPS * value
    down, up, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s[0] = -value
    for k in range(n - 1):
        pivot = (d[k] + s[k]) or tiny
        down[k] = d[k] * low[k] / pivot
        s[k + 1] = down[k] * low[k] * s[k] - value
    p[-1] = d[-1] - value
    for k in range(n - 2, -1, -1):
        pivot = (d[k] * low[k] ** 2 + p[k + 1]) or tiny
        up[k] = low[k] * d[k] / pivot
        p[k] = p[k + 1] * d[k] / pivot - value
    best = None
    for k in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        left = z
        for _ in range(2):
            for other in others:
                left = left - other * (other @ left)
        size = np.linalg.norm(left)
        if best is None or size > 2 * best[0]:
            best = size, left / (size or 1.0)
        if best[0] > 0.1:  # a twist elsewhere is only needed where two values agree to the last digits
            break
    return best[1]


def largest_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values, falling, and their right singular vectors as columns.

    Values that vanish next to the largest are left out, so fewer may come back.
    """
    size = np.abs(matrix).max(initial=0.0)
    if size == 0 or count < 1:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside, v = bidiagonalise(matrix / size)
    norm = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0))
    beside = np.where(np.abs(beside) > _EPS * norm, beside * np.copysign(1.0, diagonal[:-1]), 0.0)
    diagonal = np.maximum(np.abs(diagonal), _EPS * norm)  # a row times -1 changes left vectors only
    cuts = [0, *(np.flatnonzero(beside == 0) + 1), len(matrix)]
    found = [(value, a, b) for a, b in zip(cuts, cuts[1:])
             for value in squared_values((diagonal[a:b] ** 2).tolist(), (beside[a:b - 1] ** 2).tolist())]
    found.sort(reverse=True)
    least = (len(matrix) * _EPS) ** 2 * found[0][0]
    values, vectors = [], []
    for value, a, b in found[:count]:
        if value <= least:
            break
        near = [z[a:b] for other, z in zip(values, vectors) if other - value <= 1e-3 * other and np.any(z[a:b])]
        z = np.zeros(len(matrix))
        z[a:b] = _twisted(diagonal[a:b] ** 2, beside[a:b - 1] / diagonal[a:b - 1], value, near)
        values.append(value)
        vectors.append(z)
    return size * np.sqrt(values), v @ np.array(vectors).T

"""Singular values and directions of a small triangular matrix by its bidiagonal form.

Householder reflections turn R into an upper bidiagonal B = U' R V. The squares of its singular
values come from quotient-difference sweeps with shifts (dqds), which keep their relative
accuracy. For each of them a twisted factorisation of B'B gives the direction: it solves from both
ends towards the place where the equation is closest to singular.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
SHIFTS = (1 - 1e-8, 0.999, 0.9, 0.5, 0.1, 0.0)  # shares of the estimate, tried until no pivot is negative
CLOSE = 1e-3  # directions of values that differ relatively by less are made orthogonal explicitly


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and V, for a square ``r``."""
    a, v = r.astype(float).copy(), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray | None:
        u, size = x.copy(), np.linalg.norm(x)
        if size == 0:
            return None
        u[0] += np.copysign(size, u[0])
        return u / np.linalg.norm(u)

    for k in range(len(a)):
        if (u := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < len(a) and (u := reflector(a[k, k + 1:])) is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds sweep; None if ``shift`` exceeds the smallest eigenvalue."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q[k] = d + e[k]
        ratio = q[k + 1] / new_q[k] if new_q[k] > 0 else 0.0
        new_e[k] = e[k] * ratio
        d = (d * ratio if new_q[k] > 0 else q[k + 1]) - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The eigenvalues of B'B, falling."""
    q, e, total, found = diagonal**2, above**2, 0.0, []
    while len(q) > 1:
        if e[-1] <= (10 * EPS)**2 * (total + q[-1]) or e[-1] <= np.finfo(float).tiny:
            found.append(total + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        # The smaller eigenvalue of the last two rows of the product bounds the smallest of all.
        x, y, off = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
        half = np.hypot((x - y) / 2, np.sqrt(off))
        bound = max(0.0, (x * y - off) / ((x + y) / 2 + half))
        for share in SHIFTS:
            if (swept := _sweep(q, e, share * bound)) is not None:
                (q, e), total = swept, total + share * bound
                break
    found.extend(total + q)
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of B'B for its eigenvalue ``value``."""
    n, tiny = len(diagonal), EPS * EPS * (np.abs(diagonal).max() ** 2 + np.finfo(float).tiny)
    q = np.maximum(diagonal**2, tiny)
    low = above / np.where(diagonal**2 < tiny, np.sqrt(tiny), diagonal)[:-1]
    down, up = np.zeros(n - 1), np.zeros(n - 1)  # multipliers from the top and from the bottom
    s, p = np.full(n, -value), np.full(n, q[-1] - value)
    for i in range(n - 1):
        pivot = s[i] + q[i]
        down[i] = q[i] * low[i] / (pivot if abs(pivot) > tiny else tiny)
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = q[i] * low[i] ** 2 + p[i + 1]
        ratio = q[i] / (pivot if abs(pivot) > tiny else tiny)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    z = np.zeros(n)
    twist = int(np.argmin(np.abs(s + p + value)))
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of R'R that are not zero but for rounding, falling, and their
    unit eigenvectors as columns."""
    size = np.abs(r).max(initial=0)
    if size == 0:
        return np.zeros(0), np.zeros((len(r), 0))
    diagonal, above, v = bidiagonalise(r / size)
    values = squared_values(diagonal, above)
    values = values[:count][values[:count] > (len(r) * EPS) ** 2 * values[0]]
    b = np.diag(diagonal) + np.diag(above, 1)
    found: list[np.ndarray] = []
    start = np.random.default_rng(5)
    for value in values:
        near = [z for z, other in zip(found, values) if other - value <= CLOSE * value]
        z = _twisted(diagonal, above, value) if len(r) > 1 else np.ones(1)
        for _ in range(4):
            rest = z - sum((z @ other) * other for other in near)
            if np.linalg.norm(rest) > 0.5 and np.linalg.norm(b.T @ (b @ rest) - value * rest) <= 1e-12 * values[0]:
                z = rest
                break
            # Two directions came out alike: iterate from a random one outside the span of the others.
            draw = start.normal(size=len(r)) if np.linalg.norm(rest) <= 0.5 else rest
            draw -= sum((draw @ other) * other for other in near)
            moved = b.T @ b - (value * (1 + 4 * EPS)) * np.eye(len(r)) + EPS * values[0] * np.eye(len(r))
            z = np.linalg.solve(moved, draw)
            z /= np.linalg.norm(z)
        found.append(z / np.linalg.norm(z))
    return values * size**2, v @ np.array(found).T

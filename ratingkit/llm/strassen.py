"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

#: No side of a matrix is halved below this.
LEAF = 32


def _padded(m: np.ndarray) -> np.ndarray:
    """The matrix with a row or column of zeros wherever a side is odd."""
    return np.pad(m, [(0, n % 2) for n in m.shape]) if m.shape[0] % 2 or m.shape[1] % 2 else m


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Through floating point, which is much faster, where every sum stays below 2**53 and so exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0 ** 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices, with seven half-size products in place of eight.

    Sums may pass 2**63 on the way: they wrap around, and the result is right
    whenever it fits an int64 itself.
    """
    if min(*a.shape, b.shape[1]) < 2 * LEAF:
        return _leaf_product(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a, b = _padded(a), _padded(b)
    (i, k), j = (n // 2 for n in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j], out[:i, j:] = m1 + m4 - m5 + m7, m3 + m5
    out[i:, :j], out[i:, j:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]

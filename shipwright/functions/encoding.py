"""Categorical encodings as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_encode(c, positive: str) -> Column:
    """1 where the value equals ``positive`` exactly, 0 for any other value, NULL for NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return (col == F.lit(positive)).cast("int")


def ordinal_encode(c, levels: list) -> Column:
    """1-based rank of the value in the declared ``levels``; NULL for values outside them."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col)
    return F.nullif(pos, F.lit(0)).cast("int")


def poly_contrasts(rank: Column, k: int) -> list[Column]:
    """Orthonormal polynomial contrasts of an ordered factor with ``k`` levels.

    Returns k - 1 columns (linear, quadratic, ...) evaluated at ``rank`` (1..k);
    NULL where the rank is NULL. For k = 3 these are (-1, 0, 1)/sqrt(2) and
    (1, -2, 1)/sqrt(6).
    """
    table = contrast_table(k)
    cols = []
    for degree in range(k - 1):
        expr = F.lit(None).cast("double")
        for level in range(k, 0, -1):
            expr = F.when(rank == F.lit(level), F.lit(table[level - 1][degree])).otherwise(expr)
        cols.append(expr)
    return cols


def contrast_table(k: int) -> list[list[float]]:
    """k x (k-1) matrix of orthonormal polynomial scores, by Gram-Schmidt on 1, x, x^2, ..."""
    xs = [float(i + 1) for i in range(k)]
    basis = [[1.0] * k]
    for degree in range(1, k):
        v = [x ** degree for x in xs]
        for b in basis:
            dot = sum(a * c for a, c in zip(v, b)) / sum(c * c for c in b)
            v = [a - dot * c for a, c in zip(v, b)]
        basis.append(v)
    out = []
    for b in basis[1:]:
        norm = math.sqrt(sum(a * a for a in b))
        out.append([a / norm for a in b])
    return [[out[d][i] for d in range(k - 1)] for i in range(k)]

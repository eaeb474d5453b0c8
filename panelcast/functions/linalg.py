"""Least squares from Gram sums.

A regression per key is fitted from the sums ``X'X`` and ``X'y`` of its rows: these
are partial aggregates, so only k(k+1)/2 + k doubles per key cross the shuffle and a
hot key costs no more than any other. The small k x k systems are then solved in one
vectorised pandas UDF.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's functions to Python workers by value, so workers need not
# have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Eigenvalues of the scaled Gram matrix below this share of the largest count as zero.
RANK_TOL = 1e-11


def gram_aggs(xs: Sequence[Column], y: Column) -> list[Column]:
    """Aggregates ``gram`` (k*k, row major) and ``rhs`` (k) and ``n`` over non-null rows."""
    k = len(xs)
    prods = []
    for i in range(k):
        for j in range(k):
            a, b = (i, j) if i <= j else (j, i)
            prods.append((a, b))
    uniq = sorted(set(prods))
    sums = {ij: F.sum(xs[ij[0]] * xs[ij[1]]) for ij in uniq}
    return [
        F.array(*[sums[ij] for ij in prods]).alias("gram"),
        F.array(*[F.sum(x * y) for x in xs]).alias("rhs"),
        F.count(F.lit(1)).alias("n"),
    ]


def solve_min_norm(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimum-norm least-squares coefficients from X'X and X'y.

    Columns are scaled to unit root-sum-of-squares before the eigen solve, which keeps
    the rank decision and the solution accurate for regressors of very different size.
    When the design is rank deficient the particular solution is projected off the
    null space of X in the original coordinates, which gives the same minimum-norm
    answer as a direct pseudo-inverse of X.
    """
    k = rhs.shape[0]
    g = gram.reshape(k, k)
    d = np.sqrt(np.clip(np.diag(g), 0.0, None))
    d[d == 0] = 1.0
    gs = g / np.outer(d, d)
    rs = rhs / d
    lam, v = np.linalg.eigh(gs)
    tol = max(lam.max(), 0.0) * RANK_TOL
    keep = lam > tol
    if not keep.any():
        return np.zeros(k)
    vk = v[:, keep]
    bs = vk @ ((vk.T @ rs) / lam[keep])
    b = bs / d
    if not keep.all():
        null = v[:, ~keep] / d[:, None]
        q, _ = np.linalg.qr(null)
        b = b - q @ (q.T @ b)
    return b


@pandas_udf(T.ArrayType(T.DoubleType()))
def solve_gram(gram: pd.Series, rhs: pd.Series) -> pd.Series:
    """Vectorised least-squares solve per row of (gram, rhs); null in, null out."""
    out = []
    for g, r in zip(gram, rhs):
        if g is None or r is None:
            out.append(None)
            continue
        g = np.asarray(g, dtype="float64")
        r = np.asarray(r, dtype="float64")
        if not (np.all(np.isfinite(g)) and np.all(np.isfinite(r))):
            out.append(None)
            continue
        out.append(solve_min_norm(g, r).tolist())
    return pd.Series(out, index=gram.index, dtype=object)


def coef_variances(gram: np.ndarray, sigma2: float) -> np.ndarray | None:
    """Diagonal of sigma2 * (X'X)^-1, or None when the design is rank deficient.

    The inverse comes from the column-scaled Gram matrix (the same scaling and rank
    rule as the solve), so a regressor measured in large units does not pass for a
    rank loss. A coefficient that the data do not identify has no standard error.
    """
    k = int(round(np.sqrt(gram.size)))
    g = gram.reshape(k, k)
    d = np.sqrt(np.clip(np.diag(g), 0.0, None))
    if np.any(d == 0):
        return None
    lam, v = np.linalg.eigh(g / np.outer(d, d))
    if lam.min() <= max(lam.max(), 0.0) * RANK_TOL:
        return None
    inv_scaled = (v / lam) @ v.T
    return sigma2 * np.diag(inv_scaled) / (d * d)


@pandas_udf(T.ArrayType(T.DoubleType()))
def coef_std_errors(gram: pd.Series, rss: pd.Series, n: pd.Series) -> pd.Series:
    """Classical standard errors per row: sqrt(diag(rss / (n - k) * (X'X)^-1)).

    Null when the design is rank deficient, when n <= k or when an input is missing.
    """
    out = []
    for g, r, m in zip(gram, rss, n):
        if g is None or r is None or m is None or r != r:
            out.append(None)
            continue
        g = np.asarray(g, dtype="float64")
        k = int(round(np.sqrt(g.size)))
        dof = int(m) - k
        if dof <= 0 or not np.all(np.isfinite(g)):
            out.append(None)
            continue
        var = coef_variances(g, max(float(r), 0.0) / dof)
        out.append(None if var is None else np.sqrt(np.clip(var, 0.0, None)).tolist())
    return pd.Series(out, index=gram.index, dtype=object)


def dot(coef: Column, xs: Sequence[Column]) -> Column:
    """Sum of coef[i] * x_i (null if any x_i is null)."""
    terms = [F.element_at(coef, i + 1) * x for i, x in enumerate(xs)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


@pandas_udf(T.DoubleType())
def t_stat_gram(gram: pd.Series, rhs: pd.Series, yy: pd.Series, n: pd.Series, index: pd.Series) -> pd.Series:
    """t statistic of coefficient ``index`` (0-based) from Gram sums, y'y and n.

    rss = y'y - b'X'y for the least-squares b; the standard error uses
    rss / (n - rank) and the pseudo-inverse of X'X. Null when undefined.
    """
    out = []
    for g, r, s, m, i in zip(gram, rhs, yy, n, index):
        if g is None or r is None or s is None:
            out.append(None)
            continue
        r = np.asarray(r, dtype="float64")
        k = r.shape[0]
        gm = np.asarray(g, dtype="float64").reshape(k, k)
        b = solve_min_norm(gm.ravel(), r)
        rank = int(np.linalg.matrix_rank(gm))
        dof = int(m) - rank
        rss = float(s) - float(b @ r)
        if dof <= 0 or rss <= 0:
            out.append(None)
            continue
        inv = np.linalg.pinv(gm)
        var = rss / dof * inv[int(i), int(i)]
        out.append(float(b[int(i)] / np.sqrt(var)) if var > 0 else None)
    return pd.Series(out, index=gram.index, dtype="float64")

"""LASSO with a data-driven penalty, fitted for each entity on its own.

Spark groups the standardised series by entity; a group holds at most the catalog's series
times the quarters of the calendar, whatever the size of the panel.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pandas as pd

MIN_ROWS = 10
FITS = 15
LEAST_COEF = 1e-6


def solve_lasso(gram: np.ndarray, moment: np.ndarray, penalty: np.ndarray, coef: np.ndarray, sweeps: int = 20_000) -> np.ndarray:
    """The coefficients b that minimise b'Gb - 2c'b + sum(penalty * |b|), from the starting point ``coef``.

    Coordinate descent finds which coefficients are not zero and their signs; for known signs
    the solution is that of a linear system, taken as soon as it meets all optimality conditions.
    """
    coef, half, scale = coef.copy(), penalty / 2, np.diag(gram)
    slack = 1e-9 * max(1.0, float(np.abs(moment).max(initial=0)))
    usable = np.flatnonzero(scale > slack * 1e-3)
    coef[scale <= slack * 1e-3] = 0
    tried = None
    for _ in range(sweeps):
        change = 0.0
        for j in usable:
            pull = moment[j] - gram[j] @ coef + scale[j] * coef[j]
            new = math.copysign(max(abs(pull) - half[j], 0.0), pull) / scale[j]
            change = max(change, abs(new - coef[j]))
            coef[j] = new
        signs = np.sign(coef)
        if tried is None or (signs != tried).any():
            tried, active = signs, np.flatnonzero(signs)
            exact = np.zeros_like(coef)
            exact[active] = np.linalg.lstsq(gram[np.ix_(active, active)], moment[active] - half[active] * signs[active], rcond=None)[0]
            left = np.abs(moment - gram @ exact)
            if (np.sign(exact) == signs).all() and (left <= half + slack).all():
                return exact
        if change < 1e-13:
            break
    return coef


def plug_in_coefficients(x: np.ndarray, y: np.ndarray, fits: int = FITS) -> np.ndarray:
    """LASSO coefficients of ``y`` on the columns of ``x`` with penalties taken from the data.

    Both are centred first. Each column's penalty follows the size of its products with the
    residuals of the fit before (with ``y`` itself in the first fit).
    """
    x, y = x - x.mean(0), y - y.mean()
    n, p = x.shape
    level = math.sqrt(n) * NormalDist().inv_cdf(1 - 0.05 / (p * math.log(n)))
    gram, moment, coef, rest = x.T @ x, x.T @ y, np.zeros(p), y
    for _ in range(fits):
        coef = solve_lasso(gram, moment, level * np.sqrt((x**2 * rest[:, None] ** 2).mean(0)), coef)
        rest = y - x @ coef
    return coef


def _table(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=["entity_id", "series_id", "lag", "coef", "rank"], dtype=object)


def select_regressors(target: str, series_lags: int = 4, target_lags: int = 4, fits: int = FITS) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A group function from one entity's rows to its non-zero coefficients, the largest first.

    Rows hold ``series_id``, ``period`` (whole number of the quarter) and ``value``; ``target`` is the series
    to explain, by the others at lags from 0 and by itself at lags from 1. Only periods with every
    regressor count; with fewer than ``MIN_ROWS`` of them there is no fit.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        wide = rows.pivot(index="period", columns="series_id", values="value")
        if target not in wide:
            return _table([])
        wide = wide.reindex(range(wide.index.min(), wide.index.max() + 1))
        names = [(s, lag) for s in wide.columns if s != target for lag in range(series_lags + 1)] + [(target, lag) for lag in range(1, target_lags + 1)]
        x = np.column_stack([wide[s].shift(lag).to_numpy(float) for s, lag in names])
        y = wide[target].to_numpy(float)
        full = np.isfinite(x).all(1) & np.isfinite(y)
        if full.sum() < MIN_ROWS:
            return _table([])
        coef = plug_in_coefficients(x[full], y[full], fits)
        found = sorted((j for j in range(len(names)) if abs(coef[j]) > LEAST_COEF), key=lambda j: (-abs(coef[j]), names[j]))
        return _table([(rows["entity_id"].iloc[0], *names[j], coef[j], rank) for rank, j in enumerate(found, 1)])

    return run

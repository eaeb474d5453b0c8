"""Indicator selection by entity against plain coordinate descent over data prepared in SQL."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from panelcast.operators.lasso import plug_in_coefficients, solve_lasso
from panelcast.plans.frequency_sql import LOG_GROWTH_SQL, NEWEST_K_EXCLUDED_SQL, QUARTERLY_AGGREGATE_SQL
from panelcast.plans.select import indicator_selection_by_entity
from tests.conftest import data_dir
from tests.oracle import duck


def descend(x, y, penalty, sweeps=4000):
    """Coordinate descent on the residuals, without any shortcut."""
    b, e = np.zeros(x.shape[1]), y.copy()
    scale = (x**2).sum(0)
    for _ in range(sweeps):
        most = 0.0
        for j in np.flatnonzero(scale > 1e-12):
            pull = x[:, j] @ e + scale[j] * b[j]
            new = np.sign(pull) * max(abs(pull) - penalty[j] / 2, 0) / scale[j]
            if new != b[j]:
                e -= x[:, j] * (new - b[j])
                most, b[j] = max(most, abs(new - b[j])), new
        if most < 1e-11:
            break
    return b


def expected(root):
    con = duck(root)
    growth = con.execute(LOG_GROWTH_SQL).df()
    known = con.execute(NEWEST_K_EXCLUDED_SQL).df().groupby("entity_id").quarter.max()
    values = con.execute(QUARTERLY_AGGREGATE_SQL).df()
    orders = con.execute("SELECT upper(trim(series_id)) AS s, diff_order FROM series_catalog").df().set_index("s").diff_order
    out = {}
    for entity, last in known.items():
        own = values[values.entity_id == entity].pivot(index="quarter", columns="series_id", values="value").asfreq("QS")
        for s in own:
            for _ in range(int(orders[s])):
                own[s] = own[s].diff()
        own["SPREAD"] = own.pop("CRPA") - own.pop("CRPB")
        own = own[own.index <= last]
        own = (own - own.mean()) / own.std()
        y = growth[growth.entity_id == entity].set_index("quarter").growth.asfreq("QS")
        y = y[y.index <= last]
        columns = {(s, k): own[s].shift(k) for s in own if own[s].notna().any() for k in range(5)} | {("OUTQ", k): y.shift(k) for k in range(1, 5)}
        index = own.index.union(y.index)
        x = np.column_stack([c.reindex(index) for c in columns.values()])
        y = y.reindex(index).to_numpy()
        full = np.isfinite(x).all(1) & np.isfinite(y)
        n, p = full.sum(), x.shape[1]
        if n < 10:
            continue
        x, y = x[full] - x[full].mean(0), y[full] - y[full].mean()
        u, level = y, math.sqrt(n) * NormalDist().inv_cdf(1 - 0.05 / (p * math.log(n)))
        for _ in range(15):
            b = descend(x, y, level * np.sqrt((x**2 * u[:, None] ** 2).mean(0)))
            u = y - x @ b
        out |= {(entity, *name): c for name, c in zip(columns, b) if abs(c) > 1e-6}
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_selection_equals_plain_descent(spark, dataset):
    root = data_dir(dataset)
    rows = indicator_selection_by_entity(spark, root).collect()
    want = expected(root)
    got = {(r.entity_id, r.series_id, r.lag): r.coef for r in rows}
    assert want and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-5 * max(1, abs(want[k])) for k in want)
    for entity in {r.entity_id for r in rows}:
        own = sorted((r for r in rows if r.entity_id == entity), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert [abs(r.coef) for r in own] == sorted((abs(r.coef) for r in own), reverse=True)


def test_planted_regressors_come_first():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((80, 120))
    coef = plug_in_coefficients(x, 3 * x[:, 4] - 2 * x[:, 50] + 0.3 * rng.standard_normal(80))
    assert set(np.argsort(-np.abs(coef))[:2]) == {4, 50} and (np.delete(np.abs(coef), [4, 50]) < 0.2).all()


def test_constant_and_repeated_columns():
    rng = np.random.default_rng(6)
    x = rng.standard_normal((40, 3))
    x = np.column_stack([x, x[:, 0], np.zeros(40)])
    y = x[:, 0] + 0.1 * rng.standard_normal(40)
    coef = solve_lasso(x.T @ x, x.T @ y, np.ones(5), np.zeros(5))
    assert coef[4] == 0 and abs(coef[0] + coef[3] - 1) < 0.1

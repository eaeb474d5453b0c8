"""Model jobs against brute-force numpy fits on the same inputs."""

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import models
from panelcast.plans.frequency_sql import QUARTERLY
from panelcast.plans.sql_common import GROWTH, MONTHLY, with_
from tests.conftest import data_dir
from tests.oracle import duck

DATASETS = ["sf0.01", "odd"]


def growth_frame(root):
    g = duck(root).execute(with_(GROWTH, "SELECT entity_id, quarter, growth FROM gr")).fetchdf()
    g["quarter"] = pd.to_datetime(g["quarter"])
    return g


def monthly_frame(root):
    sql = with_(
        MONTHLY,
        "SELECT entity_id, series_id, month, value, ar_lag FROM mon WHERE (frequency IS NULL OR frequency = 'M') AND NOT is_target",
    )
    m = duck(root).execute(sql).fetchdf()
    m["month"] = pd.to_datetime(m["month"])
    return m


def lstsq(x, y):
    return np.linalg.lstsq(x, y, rcond=None)[0]


def ar_fit(x, p):
    n = len(x)
    design = np.column_stack([np.ones(n - p)] + [x[p - k: n - k] for k in range(1, p + 1)])
    y = x[p:]
    b = lstsq(design, y)
    rss = float(((y - design @ b) ** 2).sum())
    return b, n - p, rss


def best_lag(x):
    best = None
    for p in range(1, 5):
        _, n, rss = ar_fit(x, p)
        aic = n * np.log(rss / n) + 2 * (p + 1)
        if best is None or aic < best[1] - 1e-9:
            best = (p, aic)
    return best


@pytest.mark.parametrize("dataset", DATASETS)
def test_ar_direct_forecast(spark, dataset):
    root = data_dir(dataset)
    got = models.ar_direct_forecast(spark, root).toPandas()
    g = growth_frame(root)
    n_checked = 0
    for e, grp in g.groupby("entity_id"):
        q = pd.date_range(grp["quarter"].min(), grp["quarter"].max(), freq="QS")
        s = grp.set_index("quarter")["growth"].reindex(q).to_numpy(dtype=float)
        x2 = np.r_[np.nan, np.nan, s[:-2]]
        x3 = np.r_[np.nan, np.nan, np.nan, s[:-3]]
        fit = np.arange(len(s)) < len(s) - 2
        ok = fit & ~np.isnan(s) & ~np.isnan(x2) & ~np.isnan(x3)
        b = lstsq(np.column_stack([np.ones(ok.sum()), x2[ok], x3[ok]]), s[ok]) if ok.sum() >= 3 else None
        for label, i in (("h1", len(s) - 2), ("h2", len(s) - 1)):
            row = got[(got.entity_id == e) & (got.label == label)]
            assert len(row) == 1
            want = None if b is None or np.isnan(x2[i]) or np.isnan(x3[i]) else b[0] + b[1] * x2[i] + b[2] * x3[i]
            val = row["forecast"].iloc[0]
            if want is None:
                assert pd.isna(val)
            else:
                assert val == pytest.approx(want, rel=1e-6, abs=1e-8)
                n_checked += 1
    assert n_checked > 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_ar_lag_select(spark, dataset):
    root = data_dir(dataset)
    got = models.ar_lag_select(spark, root).toPandas().set_index(["entity_id", "series_id"])
    m = monthly_frame(root)
    m = m[m["ar_lag"].isna()]
    expected = {}
    for key, grp in m.groupby(["entity_id", "series_id"]):
        x = grp.sort_values("month")["value"].to_numpy(dtype=float)
        if len(x) >= 10:
            expected[key] = best_lag(x)
    assert set(got.index) == set(expected)
    for key, (p, aic) in expected.items():
        assert got.loc[key, "chosen_lag"] == p
        assert got.loc[key, "aic"] == pytest.approx(aic, rel=1e-6)


@pytest.mark.parametrize("dataset", DATASETS)
def test_ar_fill_ragged_edge(spark, dataset):
    root = data_dir(dataset)
    got = models.ar_fill_ragged_edge(spark, root).toPandas()
    got["month"] = pd.to_datetime(got["month"])
    got = got.set_index(["entity_id", "series_id", "month"])
    m = monthly_frame(root)
    ends = {}
    for e, grp in m.groupby("entity_id"):
        mx = grp["month"].max()
        ends[e] = mx + pd.DateOffset(months=int((3 - mx.month % 3) % 3 + 3))
    expected = {}
    for (e, sid), grp in m.groupby(["entity_id", "series_id"]):
        grp = grp.sort_values("month")
        x = grp["value"].to_numpy(dtype=float)
        if len(x) < 10:
            continue
        p = int(grp["ar_lag"].iloc[0]) if not pd.isna(grp["ar_lag"].iloc[0]) else best_lag(x)[0]
        b, _, _ = ar_fit(x, p)
        hist = list(x)
        month = grp["month"].iloc[-1]
        while month < ends[e]:
            month = month + pd.DateOffset(months=1)
            v = b[0] + sum(b[k] * hist[-k] for k in range(1, p + 1))
            hist.append(v)
            expected[(e, sid, month)] = (v, p)
    assert set(got.index) == set(expected)
    for key, (v, p) in expected.items():
        assert got.loc[key, "ar_lag"] == p
        assert got.loc[key, "filled"] == pytest.approx(v, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("dataset", DATASETS)
def test_ols_quarterly(spark, dataset):
    root = data_dir(dataset)
    codes = list(models.OLS_INDICATORS)
    got = models.ols_quarterly(spark, root).toPandas().set_index(["entity_id", "regressor"])
    q = duck(root).execute(with_(QUARTERLY, "SELECT entity_id, series_id, quarter, value FROM qv")).fetchdf()
    q = q[q.series_id.isin(codes)].pivot_table(index=["entity_id", "quarter"], columns="series_id", values="value", aggfunc="first")
    g = growth_frame(root)
    g["quarter"] = g["quarter"].dt.date
    q = q.reset_index()
    q["quarter"] = pd.to_datetime(q["quarter"]).dt.date
    j = q.merge(g, on=["entity_id", "quarter"]).dropna(subset=codes + ["growth"])
    seen = 0
    for e, grp in j.groupby("entity_id"):
        if len(grp) < 5:
            continue
        x = np.column_stack([np.ones(len(grp))] + [grp[c].to_numpy(dtype=float) for c in codes])
        b = lstsq(x, grp["growth"].to_numpy(dtype=float))
        for name, coef in zip(["const", *codes], b):
            assert got.loc[(e, name), "n"] == len(grp)
            assert got.loc[(e, name), "coef"] == pytest.approx(coef, rel=1e-5, abs=1e-7)
        seen += 1
    assert seen == got.index.get_level_values(0).nunique()


def test_rolling_origin_ar_sees_only_what_was_released(spark):
    root = data_dir("sf0.001")
    got = models.rolling_origin_ar(spark, root).toPandas()
    got["origin"] = pd.to_datetime(got["origin"])
    got = got.set_index(["entity_id", "origin", "label"])
    obs = duck(root).execute(
        """SELECT entity_id, CAST(date AS TIMESTAMP) AS date, value, CAST(released_at AS TIMESTAMP) AS released_at FROM observations
        WHERE upper(trim(series_id)) = 'OUTQ' AND value IS NOT NULL AND NOT isnan(value) AND value <> -999999
        AND date BETWEEN DATE '1994-01-01' AND DATE '2024-12-31'"""
    ).fetchdf()
    checked = revised = 0
    for (e, origin), _ in list(got.groupby(level=[0, 1]))[::5]:
        end = origin + pd.DateOffset(months=1)
        rows = obs[(obs.entity_id == e) & (obs.date < end) & (obs.date >= origin - pd.DateOffset(months=209))]
        known = rows[rows.released_at < end].sort_values(["released_at", "value"]).groupby("date").last().sort_index()
        newest = rows.sort_values(["released_at", "value"]).groupby("date").last().sort_index()
        revised += not known["value"].equals(newest["value"])
        level = known.groupby(known.index.to_period("Q").to_timestamp())["value"].last()
        growth = 400 * np.log(level.where(level > 0)).diff()
        s = growth.reindex(pd.date_range(level.index[0], origin + pd.DateOffset(months=1), freq="QS")).to_numpy(dtype=float)
        x2, x3 = np.r_[np.nan, np.nan, s[:-2]], np.r_[np.nan, np.nan, np.nan, s[:-3]]
        ok = (np.arange(len(s)) < len(s) - 2) & ~np.isnan(s) & ~np.isnan(x2) & ~np.isnan(x3)
        b = lstsq(np.column_stack([np.ones(ok.sum()), x2[ok], x3[ok]]), s[ok])
        for label, i in (("h1", len(s) - 2), ("h2", len(s) - 1)):
            row, want = got.loc[(e, origin, label)], b[0] + b[1] * x2[i] + b[2] * x3[i]
            assert row["n_fit"] == ok.sum()
            if np.isnan(want):
                assert pd.isna(row["forecast"])
            else:
                assert row["forecast"] == pytest.approx(want, rel=1e-6, abs=1e-8)
                checked += 1
    assert checked > 10 and revised > 0


def ols_with_errors(x, y):
    b = lstsq(x, y)
    n, k = x.shape
    rss = float(((y - x @ b) ** 2).sum())
    se = np.sqrt(np.diag(rss / (n - k) * np.linalg.inv(x.T @ x)))
    return b, se, rss


def test_fit_ols_inference_small_rows(spark):
    from pyspark.sql import functions as F

    from panelcast.operators.linear import fit_ols_inference

    rng = np.random.default_rng(11)
    rows = []
    # key 1: ordinary design; key 2: a regressor that is twice another (rank deficient);
    # key 3: fewer rows than min_rows; nulls in a regressor and in the target are skipped.
    for i in range(25):
        a, c = float(rng.standard_normal()), float(rng.standard_normal())
        rows.append((1, a, c, 1.0 + 2.0 * a - c + 0.1 * float(rng.standard_normal())))
        rows.append((2, a, 2.0 * a, 3.0 * a + 0.1 * float(rng.standard_normal())))
    rows += [(3, 1.0, 2.0, 3.0), (1, None, 1.0, 2.0), (1, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "k long, a double, c double, y double")
    got = {
        r["k"]: r
        for r in fit_ols_inference(df, ["k"], [F.lit(1.0), F.col("a"), F.col("c")], F.col("y"), min_rows=5).collect()
    }
    assert set(got) == {1, 2}
    k1 = np.array([(1.0, a, c, y) for kk, a, c, y in rows if kk == 1 and a is not None and y is not None])
    b, se, rss = ols_with_errors(k1[:, :3], k1[:, 3])
    np.testing.assert_allclose(got[1]["coef"], b, rtol=1e-8, atol=1e-10)
    np.testing.assert_allclose(got[1]["std_err"], se, rtol=1e-6)
    assert got[1]["n"] == 25 and got[1]["dof"] == 22
    assert got[1]["rss"] == pytest.approx(rss, rel=1e-9)
    assert got[2]["std_err"] is None
    k2 = np.array([(1.0, a, c, y) for kk, a, c, y in rows if kk == 2])
    np.testing.assert_allclose(got[2]["coef"], lstsq(k2[:, :3], k2[:, 3]), rtol=1e-6, atol=1e-9)

"""Variable selection: the plug-in LASSO recovers a planted sparse signal."""

import datetime as dt

import numpy as np

from panelcast.plans import select
from panelcast.plans.select import plug_in_lasso
from panelcast.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_ordinary_inputs import small_feed


def test_plug_in_lasso_recovers_planted_signal(spark):
    rng = np.random.default_rng(7)
    n, k = 600, 12
    x = rng.standard_normal((n, k))
    y = 1.5 * x[:, 2] - 1.0 * x[:, 7] + 0.5 * rng.standard_normal(n)
    codes = [f"X{j}" for j in range(k)]
    rows = [(float(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(["y double"] + [f"{c} double" for c in codes]))
    got = plug_in_lasso(df, codes)
    assert [c for c, _ in got] == ["X2", "X7"]
    signs = dict(got)
    assert signs["X2"] > 0 > signs["X7"]


def test_plug_in_lasso_empty(spark):
    df = spark.createDataFrame([], "y double, X0 double")
    assert plug_in_lasso(df, ["X0"]) == []


def test_lasso_select_ranks_catalog_series(spark):
    root = data_dir("sf0.01")
    got = select.lasso_select(spark, root).collect()
    codes = {r["series_id"].strip().upper() for r in spark.read.parquet(f"{root}/series_catalog.parquet").collect()}
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert all(r["series_id"] in codes and r["coef"] != 0 for r in got)
    assert [abs(r["coef"]) for r in got] == sorted((abs(r["coef"]) for r in got), reverse=True)


def test_unit_root_test_tells_a_random_walk_from_noise(spark, tmp_path):
    """The observations are made up: one monthly series wanders, the other scatters around a mean."""
    catalog = read_table(spark, data_dir("sf0.001"), "series_catalog")
    codes = [r.series_id for r in catalog.where("frequency = 'M' and not is_target").orderBy("series_id").limit(2).collect()]
    noise = np.random.default_rng(3).standard_normal(400)
    rows = [
        (1, code, dt.date(1994 + i // 12, i % 12 + 1, 1), float(100 + x), dt.datetime(2025, 1, 1), "feed_a", None)
        for code, values in zip(codes, (np.cumsum(noise), noise))
        for i, x in enumerate(values[:370])
    ]
    found = {r.series_id: r.n_diffs for r in select.adf_diff_order(spark, small_feed(spark, tmp_path, rows)).collect()}
    assert found == {codes[0]: 1, codes[1]: 0}

"""The Gram solve equals numpy least squares, including rank-deficient designs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.linalg import dot, gram_aggs, solve_gram, solve_min_norm


def _lstsq(x, y):
    return np.linalg.lstsq(x, y, rcond=None)[0]


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_full_rank_matches_lstsq(seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([np.ones(40), 2000 + 50 * rng.standard_normal(40), 1e5 + 300 * rng.standard_normal(40)])
    y = x @ np.array([1.0, 0.02, -0.001]) + rng.standard_normal(40)
    b = solve_min_norm((x.T @ x).ravel(), x.T @ y)
    np.testing.assert_allclose(b, _lstsq(x, y), rtol=1e-6, atol=1e-9)


def test_rank_deficient_gives_minimum_norm():
    rng = np.random.default_rng(5)
    a = rng.standard_normal(30)
    x = np.column_stack([np.ones(30), a, 3 * a, np.zeros(30)])
    y = 2 + a + rng.standard_normal(30) * 0.1
    b = solve_min_norm((x.T @ x).ravel(), x.T @ y)
    np.testing.assert_allclose(b, _lstsq(x, y), rtol=1e-7, atol=1e-9)


def test_grouped_solve_in_spark(spark):
    rng = np.random.default_rng(3)
    rows = []
    truth = {1: (0.5, 2.0), 2: (-1.0, 0.25)}
    for g, (b0, b1) in truth.items():
        for _ in range(25):
            x = float(rng.uniform(-5, 5))
            rows.append((g, x, b0 + b1 * x))
    df = spark.createDataFrame(rows, "g int, x double, y double")
    xs = [F.lit(1.0), F.col("x")]
    fit = df.groupBy("g").agg(*gram_aggs(xs, F.col("y"))).withColumn("coef", solve_gram("gram", "rhs"))
    got = {r["g"]: r["coef"] for r in fit.collect()}
    for g, b in truth.items():
        np.testing.assert_allclose(got[g], b, rtol=1e-9, atol=1e-9)
    pred = df.join(fit.select("g", "coef"), "g").select((dot(F.col("coef"), xs) - F.col("y")).alias("r"))
    assert max(abs(r["r"]) for r in pred.collect()) < 1e-9

"""Backward elimination: the informative features stay, and kept nodes give the trees that a fresh start gives."""

import numpy as np

from panelcast.operators.elimination import eliminate
from panelcast.session import checkpoint_root


def test_informative_features_stay_and_rounds_equal_a_fresh_start(spark):
    checkpoint_root(spark)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 6))
    y = 3 * x[:, 1] - 2 * x[:, 4] + 0.1 * rng.normal(size=600)
    kind = "id long, features array<double>, label double, day int"
    rows = spark.createDataFrame([(i, x[i].tolist(), float(y[i]), i // 10) for i in range(600)], kind)
    rounds = eliminate(rows, [(20, 39), (40, 59)], 2, 5, 3)
    assert [len(kept) for _, kept in rounds] == [6, 5, 4, 3, 2]
    assert rounds[-1][1] == [1, 4]
    assert rounds[-1][0] < 0.5 * y.var()
    left = rounds[2][1]
    again = spark.createDataFrame([(i, x[i, left].tolist(), float(y[i]), i // 10) for i in range(600)], kind)
    fresh = eliminate(again, [(20, 39), (40, 59)], 4, 5, 3)
    assert abs(fresh[0][0] - rounds[2][0]) < 1e-9

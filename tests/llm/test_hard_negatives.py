"""Hard negatives against a search that scores every pair."""

import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm.hard_negatives import mine_negatives, quantised


def restated(rows, is_anchor):
    """The same result from all pairs."""
    out = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector)]
        scored.sort()
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and 30 * -s <= 100 * -n <= 90 * -s][:10]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def made_up_vectors(kind: str):
    """Random directions, tight clusters, or many equal rows; lengths and sizes differ."""
    rng = random.Random(kind)
    centres = [[rng.gauss(0, 100) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(1500):
        centre = rng.choice(centres) if kind != "random" else [0] * 8
        spread = {"random": 100, "clusters": 8, "equal": 0 if i % 3 else 30}[kind]
        size = rng.choice([0.2, 1, 3])
        rows.append((i, rng.randrange(4), [int(size * (c + rng.gauss(0, spread))) for c in centre][: 7 if i % 50 == 3 else 8]))
    return rows


@pytest.mark.parametrize("kind", ["random", "clusters", "equal"])
def test_equals_a_search_over_all_pairs(spark, kind):
    rows = made_up_vectors(kind)
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<long>, score string")
    found = mine_negatives(table, F.col("id") % 20 == 0, share_rows=700, group_anchors=40)
    assert sorted(map(tuple, found.collect())) == restated(rows, lambda i: i % 20 == 0)


def test_odd_rows(spark):
    big = 3_000_000_000
    rows = [(0, 1, [3, 4]), (0, 1, [3, 4]), (0, None, [9, 9]), (1, 1, [2, 2]), (2, 2, [1, 1]), (3, 2, None), (4, 2, []), (None, 2, [1, 1]), (20, 3, [1, 1]), (40, 5, [big, 0]), (41, 5, [big // 3, 0]), (42, 6, [big // 5, 0])]
    found = mine_negatives(spark.createDataFrame(rows, "id long, label int, vector array<long>"), F.col("id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 14, 7), (0, 1, 2, 20, 14, 7), (40, 41, 1, 42, big * (big // 3), big * (big // 5))]


def test_empty_table(spark):
    assert mine_negatives(spark.createDataFrame([], "id long, label int, vector array<long>"), F.col("id") % 20 == 0).count() == 0


def test_components_that_are_no_numbers_leave_no_vector(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(quantised(F.col("v"), 256).alias("v")).collect()
    assert [r.v for r in found] == [[128, -1], None, None, None, None]

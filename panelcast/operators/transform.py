"""Window transforms on regular grids: gap filling, lags, differences, fills, scaling.

Every transform partitions by the series key and orders by the period, so a single
exchange and sort serve all expressions computed in one ``select``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_grid_gaps(
    df: DataFrame, keys: Sequence[str], period: str, step_months: int, values: Sequence[str]
) -> DataFrame:
    """Insert the missing periods between the first and last period of each key.

    Each present row is followed by the empty periods up to the next present one
    (found with ``lead``), so the grid is built with one window and an ``explode``,
    without a join back. Inserted rows carry null ``values`` and ``present`` false.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    d = df.withColumn("_next", F.lead(F.col(period)).over(w))
    stop = F.coalesce(F.add_months(F.col("_next"), -step_months), F.col(period))
    step = F.expr(f"INTERVAL {step_months} MONTH")
    g = d.withColumn("_grid", F.explode(F.sequence(F.col(period), stop, step)))
    present = F.col("_grid") == F.col(period)
    out = g.select(
        *keys,
        F.col("_grid").alias(period),
        *[F.when(present, F.col(v)).alias(v) for v in values],
        present.alias("present"),
    )
    return out


def extend_to(df: DataFrame, keys: Sequence[str], period: str, last: Column) -> DataFrame:
    """Add an otherwise empty row at period ``last`` to every key that ends before it.

    ``last`` is an expression of the keys and of the key's latest period.
    """
    ends = df.groupBy(*keys).agg(F.max(period).alias(period))
    added = ends.select(*keys, F.col(period).alias("_end"), last.alias(period)).filter(F.col(period) > F.col("_end")).drop("_end")
    return df.unionByName(added, allowMissingColumns=True)


def lags(df: DataFrame, keys: Sequence[str], order: str, col: str, ks: Sequence[int], name: str = "{col}_lag{k}",
         step: int = 1) -> DataFrame:
    """Add ``lag(col, k*step)`` for each k, named by ``name``, by row position."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.select("*", *[F.lag(F.col(col), k * step).over(w).alias(name.format(col=col, k=k)) for k in ks])


def difference(x: Column, lag1: Column, lag2: Column, order: Column) -> Column:
    """d-th difference for d in 0, 1, 2 from the value and its two lags (null if any is null)."""
    return (
        F.when(order == 0, x)
        .when(order == 1, x - lag1)
        .when(order == 2, x - 2 * lag1 + lag2)
    )


def forward_fill(col: str, keys: Sequence[str], order: str) -> Column:
    """Last non-null value of ``col`` up to the current row."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(F.col(col), ignorenulls=True).over(w)


def linear_interpolate(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str) -> DataFrame:
    """Linear interpolation by row position; trailing nulls take the last value, leading stay null."""
    w = Window.partitionBy(*keys).orderBy(order)
    pos = F.row_number().over(w)
    d = df.withColumn("_pos", pos)
    known = F.when(F.col(col).isNotNull(), F.struct(F.col("_pos").alias("i"), F.col(col).alias("v")))
    d = d.withColumn("_known", known)
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    d = d.withColumn("_a", F.last("_known", ignorenulls=True).over(before)).withColumn(
        "_b", F.first("_known", ignorenulls=True).over(after)
    )
    a, b = F.col("_a"), F.col("_b")
    value = (
        F.when(F.col(col).isNotNull(), F.col(col))
        .when(a.isNull(), F.lit(None))
        .when(b.isNull(), a["v"])
        .otherwise(a["v"] + (b["v"] - a["v"]) * (F.col("_pos") - a["i"]) / (b["i"] - a["i"]))
    )
    return d.withColumn(out, value.cast("double")).drop("_pos", "_known", "_a", "_b")


def zscore(df: DataFrame, keys: Sequence[str], col: str, out: str = "z") -> DataFrame:
    """(x - mean)/sd with the sample sd over the key's non-null values; null if < 2 values or sd = 0."""
    w = Window.partitionBy(*keys)
    n = F.count(F.col(col)).over(w)
    mu = F.avg(F.col(col)).over(w)
    sd = F.stddev_samp(F.col(col)).over(w)
    z = F.when(F.col(col).isNotNull() & (n >= 2) & (sd > 0), (F.col(col) - mu) / sd)
    return df.withColumn(out, z)

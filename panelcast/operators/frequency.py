"""Frequency conversion: monthly indicators to quarterly by per-series rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import quarter_start
from panelcast.operators.transform import fill_grid_gaps


def quarterly_aggregate(monthly: DataFrame, rules: DataFrame | None = None, spine: bool = True) -> DataFrame:
    """Quarterly value of each (entity_id, series_id) by its rule: 'sum' or 'mean'.

    ``monthly`` holds entity_id, series_id, month, value and (unless ``rules`` is
    given) rule. A quarter with no monthly value sums to 0.0 and has a null mean.
    With ``spine`` every quarter between the key's first and last quarter with a
    value is present. Sum, avg and count are partial aggregates: the shuffle moves
    three numbers per key and quarter.
    """
    m = monthly if rules is None else monthly.join(rules, "series_id")
    q = m.groupBy("entity_id", "series_id", "rule", quarter_start(F.col("month")).alias("quarter")).agg(
        F.sum("value").alias("s"), F.avg("value").alias("a"), F.count("value").alias("n_months")
    )
    if spine:
        q = fill_grid_gaps(q, ["entity_id", "series_id", "rule"], "quarter", 3, ["s", "a", "n_months"])
    value = F.when(F.col("rule") == "sum", F.coalesce(F.col("s"), F.lit(0.0))).otherwise(F.col("a"))
    return q.select(
        "entity_id",
        "series_id",
        "quarter",
        "rule",
        value.alias("value"),
        F.coalesce(F.col("n_months"), F.lit(0)).cast("long").alias("n_months"),
    )

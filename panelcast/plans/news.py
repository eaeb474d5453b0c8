"""What changed between two states of the data, and what that did to the nowcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import month_sequence
from panelcast.functions.time import utc_instant
from panelcast.operators.bridge import bridge_design, bridge_forecast, regressor_names, training_rows
from panelcast.operators.clean import valid_observations
from panelcast.operators.linear import fit_ols
from panelcast.operators.origins import entity_of, origin_of, quarter_after_origin
from panelcast.plans.calendar import recession_months
from panelcast.plans.common import Panel
from panelcast.plans.nowcast import bridge_inputs_at_origins
from panelcast.session import run_folder


def driver_of(regressor: str) -> str | None:
    """The series behind a regressor of the bridge equation; none for the recession dummy, which no data moves."""
    if regressor == "dummy":
        return None
    name = regressor.removesuffix("_lag1")
    return {"growth": "OUTQ", "spread": "SPREAD"}.get(name, name)


def nowcast_news(spark: SparkSession, root: str, quarter: str = "2024-10-01") -> DataFrame:
    """Explain each monthly revision of the bridge nowcast of ``quarter`` by the data released since the month before.

    At the three month ends of the quarter, the bridge equation is fitted on the data known then. A driver's
    ``impact`` is the earlier fit's coefficients times the change of its regressors. ``REFIT`` is the rest of the
    revision: the effect of new coefficients. An entity's impacts in a month add up to ``nowcast - previous``.
    """
    p = Panel(spark, root)
    q = F.lit(quarter).cast("date")
    folder = run_folder(spark, "nowcast_news")
    origins = spark.range(1).select(F.explode(month_sequence(q, F.add_months(q, 2))).alias("origin"))
    monthly, growth = bridge_inputs_at_origins(p, origins, folder)
    end = F.add_months(quarter_after_origin(F.col("entity_id")), 2)
    bridge_design(monthly, growth, recession_months(p.events), past_origin=True, end_month=end).write.parquet(f"{folder}/design")
    design = spark.read.parquet(f"{folder}/design")

    names = regressor_names()
    fit = fit_ols(training_rows(design), ["entity_id"], [F.col(n) for n in names], F.col("growth"), min_rows=8).select("entity_id", "coef")
    forecasts = bridge_forecast(design).select("entity_id", "quarter", "forecast")
    before = forecasts.select("entity_id", F.add_months("quarter", 3).alias("quarter"), F.col("forecast").alias("lag_forecast"))
    # While growth of the quarter before is not out, its own forecast stands in for it.
    x = F.array(F.coalesce("growth_lag1", "lag_forecast"), *names[1:])
    state = design.filter(F.col("quarter") == q).join(forecasts, ["entity_id", "quarter"]).join(before, ["entity_id", "quarter"], "left").join(fit, "entity_id")
    state = state.filter(F.col("forecast").isNotNull()).select(
        entity_of(F.col("entity_id")).alias("entity_id"), origin_of(F.col("entity_id")).alias("origin_month"), "forecast", "coef", x.alias("x")
    )
    w = Window.partitionBy("entity_id").orderBy("origin_month")
    pairs = state.select("*", *(F.lag(c).over(w).alias(f"old_{c}") for c in ("origin_month", "forecast", "coef", "x")))
    pairs = pairs.filter(F.col("old_origin_month") == F.add_months("origin_month", -1))

    drivers = list(dict.fromkeys(d for d in map(driver_of, names) if d))
    change = lambda i: F.col("old_coef")[i] * (F.col("x")[i] - F.col("old_x")[i])
    impact = {d: sum((change(i) for i, n in enumerate(names) if driver_of(n) == d), F.lit(0.0)) for d in drivers}
    found = pairs.select("entity_id", "origin_month", F.col("old_forecast").alias("previous"), F.col("forecast").alias("nowcast"), *(c.alias(d) for d, c in impact.items()))
    rest = F.col("nowcast") - F.col("previous") - sum((F.col(d) for d in drivers), F.lit(0.0))
    rows = F.array(*(F.struct(F.lit(d).alias("driver"), c.alias("impact")) for d, c in [*((d, F.col(d)) for d in drivers), ("REFIT", rest)]))
    return found.select("entity_id", "origin_month", "previous", "nowcast", F.explode(rows).alias("r")).select(
        "entity_id", "origin_month", "r.driver", "previous", "nowcast", "r.impact"
    )


def delivery_changes(spark: SparkSession, root: str, old: str = "2023-12-31 23:59:59", new: str = "2024-12-31 23:59:59") -> DataFrame:
    """Values that were added, lost or changed between the data as delivered up to two instants (UTC).

    A later delivery without a usable value withdraws the one before. Both states come from one aggregate
    over the feed, so neither is built or joined.
    """
    p = Panel(spark, root)
    rows = valid_observations(p.observations, p.catalog, keep_missing=True)
    latest = F.struct("released_at", F.col("value").isNotNull().alias("real"), "value")
    state = lambda instant: F.max(F.when(F.col("released_at") <= utc_instant(instant), latest))["value"]
    both = rows.groupBy("entity_id", "series_id", "date").agg(state(old).alias("old_value"), state(new).alias("new_value"))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "lost").otherwise("changed")
    return both.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select("entity_id", "series_id", "date", change.alias("change"), "old_value", "new_value")

"""Model jobs: per-entity regressions, AR order choice, ragged-edge filling, AR benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import WINDOW_MONTHS
from panelcast.functions.calendar import (
    month_in_quarter,
    month_sequence,
    months_to_complete,
)
from panelcast.functions.linalg import dot
from panelcast.operators.bridge import (
    SPREAD_CODES,
    bridge_design,
    bridge_forecast,
    differenced,
    regressor_names,
    training_rows,
)
from panelcast.operators.clean import current_values, monthly_values, select_series, valid_observations
from panelcast.operators.frequency import quarterly_aggregate
from panelcast.operators.linear import ar_aic, ar_design, ar_edge_fill, fit_ols, fit_ols_inference
from panelcast.operators.origins import entity_of, observations_as_known, origin_of, quarter_after_origin
from panelcast.operators.targets import actuals, target_growth
from panelcast.operators.transform import extend_to, fill_grid_gaps
from panelcast.plans.calendar import recession_months
from panelcast.plans.common import Panel
from panelcast.plans.vintage import archive_origins

# Indicators of the per-entity quarterly regression, in regressor order.
OLS_INDICATORS = ("INPR", "JOBS", "UNRT", "CAPU")


def indicator_monthly(p: Panel, extra: tuple[str, ...] = ("rule", "ar_lag")) -> DataFrame:
    """Monthly values of the monthly non-target indicators, with catalog columns ``extra``."""
    cat = select_series(p.catalog, frequencies=("M",), target=False)
    return monthly_values(current_values(valid_observations(p.observations, cat), extra=extra), extra=extra)


def quarterly_wide(quarterly: DataFrame, codes) -> DataFrame:
    """One row per entity and quarter, one column per code (a bounded, known set)."""
    return quarterly.filter(F.col("series_id").isin(list(codes))).groupBy("entity_id", "quarter").agg(
        *[F.max(F.when(F.col("series_id") == c, F.col("value"))).alias(c) for c in codes]
    )


def ols_quarterly(spark: SparkSession, root: str, codes=OLS_INDICATORS, min_rows: int = 5) -> DataFrame:
    """Per-entity least squares of target growth on a constant and quarterly indicator aggregates."""
    p = Panel(spark, root)
    cat = select_series(p.catalog, frequencies=("M",), codes=tuple(codes))
    m = monthly_values(current_values(valid_observations(p.observations, cat), extra=("rule",)), extra=("rule",))
    wide = quarterly_wide(quarterly_aggregate(m), codes)
    g = target_growth(p.observations, p.catalog).select("entity_id", "quarter", "growth")
    rows = wide.join(g, ["entity_id", "quarter"])
    xs = [F.lit(1.0)] + [F.col(c) for c in codes]
    fit = fit_ols(rows, ["entity_id"], xs, F.col("growth"), min_rows=min_rows)
    names = F.array(*[F.lit(n) for n in ("const", *codes)])
    z = fit.select("entity_id", "n", F.arrays_zip(names.alias("regressor"), F.col("coef").alias("coef")).alias("z"))
    e = z.select("entity_id", "n", F.explode("z").alias("z"))
    return e.select("entity_id", F.col("z.regressor").alias("regressor"), F.col("z.coef").alias("coef"), "n")


def ar_lag_select(spark: SparkSession, root: str) -> DataFrame:
    """Akaike choice of the AR order (1..4) for monthly indicators without a catalog lag."""
    p = Panel(spark, root)
    m = indicator_monthly(p).filter(F.col("ar_lag").isNull())
    d = ar_design(m.select("entity_id", "series_id", "month", "value"), ["entity_id", "series_id"], "month")
    return ar_aic(d, ["entity_id", "series_id"])


def ar_fill_ragged_edge(spark: SparkSession, root: str) -> DataFrame:
    """Trailing months of every monthly indicator filled by iterated AR forecasts."""
    return ar_edge_fill(indicator_monthly(Panel(spark, root)))


def ar_direct(growth: DataFrame, min_rows: int = 3) -> DataFrame:
    """Direct AR benchmark per entity on a quarter spine: growth on (1, lag2, lag3).

    Fitted on all but the last two spine quarters, it forecasts those two (h1 the
    earlier, h2 the later), with the number of quarters fitted (``n_fit``, null without a
    fit). ``growth`` holds entity_id, quarter, growth.
    """
    s = fill_grid_gaps(growth.select("entity_id", "quarter", "growth"), ["entity_id"], "quarter", 3, ["growth"])
    w = Window.partitionBy("entity_id").orderBy("quarter")
    s = s.select(
        "entity_id", "quarter", "growth",
        F.lag("growth", 2).over(w).alias("x2"), F.lag("growth", 3).over(w).alias("x3"),
        F.row_number().over(w.orderBy(F.col("quarter").desc())).alias("back"),
    )
    xs = [F.lit(1.0), F.col("x2"), F.col("x3")]
    fit = fit_ols(s.filter(F.col("back") > 2), ["entity_id"], xs, F.col("growth"), min_rows=min_rows)
    last = s.filter(F.col("back") <= 2).join(fit.select("entity_id", "coef", F.col("n").alias("n_fit")), "entity_id", "left")
    return last.select(
        "entity_id",
        F.when(F.col("back") == 2, "h1").otherwise("h2").alias("label"),
        "quarter",
        dot(F.col("coef"), xs).alias("forecast"),
        "n_fit",
    )


def ar_direct_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Direct AR benchmark (constant, growth lags 2 and 3) forecasting each entity's last two quarters."""
    p = Panel(spark, root)
    return ar_direct(target_growth(p.observations, p.catalog)).drop("n_fit")


def bridge_inputs(p: Panel) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Monthly indicators (with rule, lag and difference order), target growth, recession months."""
    monthly = indicator_monthly(p, extra=("rule", "ar_lag", "diff_order"))
    growth = target_growth(p.observations, p.catalog)
    return monthly, growth, recession_months(p.events)


def adl_bridge_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Bridge regression forecasts of each entity's open quarters (up to four, recursively)."""
    monthly, growth, rec = bridge_inputs(Panel(spark, root))
    return bridge_forecast(bridge_design(monthly, growth, rec))


def bridge_coefficients(spark: SparkSession, root: str, min_rows: int = 8) -> DataFrame:
    """Per entity and regressor: the bridge equation's coefficient with its standard error.

    The fit is the one behind ``adl_bridge_forecast`` (same design, same training
    quarters, no intercept), so an analyst can see what drives each nowcast. Standard
    errors are classical (residual variance rss / (n - k) times the diagonal of
    (X'X)^-1) and null when the design is rank deficient; ``r2`` is uncentered, as
    for a regression without intercept. One Gram aggregate per entity and one
    residual pass: nothing but k(k+1)/2 + k sums per entity crosses the shuffle.
    """
    monthly, growth, rec = bridge_inputs(Panel(spark, root))
    names = regressor_names()
    fit = fit_ols_inference(
        training_rows(bridge_design(monthly, growth, rec)), ["entity_id"], [F.col(n) for n in names], F.col("growth"),
        min_rows=min_rows,
    )
    e = fit.select("*", F.posexplode("coef").alias("i", "b"))
    se = F.element_at(F.col("std_err"), F.col("i") + 1)
    dof = F.col("dof")
    return e.select(
        "entity_id",
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1).alias("regressor"),
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("b").alias("coef"),
        se.alias("std_err"),
        F.when(se > 0, F.col("b") / se).alias("t_stat"),
        F.col("n").alias("n_fit"),
        dof.cast("long").alias("dof"),
        F.when(dof > 0, F.sqrt(F.col("rss") / dof)).alias("sigma"),
        F.when(F.col("yy") > 0, F.lit(1.0) - F.col("rss") / F.col("yy")).alias("r2"),
    )


def bridge_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly wide table as the bridge model reads it.

    Per entity and month (from its first month to the edge end month, so trailing
    empty months exist): target level and growth on the first month of the quarter,
    growth lags 1..4 quarters (3-month shifts), every monthly indicator differenced by
    its catalog order with its one-month lag, the credit spread with lags 1..4, and
    the recession dummy.
    """
    p = Panel(spark, root)
    monthly = indicator_monthly(p, extra=("rule", "ar_lag", "diff_order"))
    names = [r["series_id"] for r in select_series(p.catalog, frequencies=("M",), target=False).orderBy("series_id").collect()]
    d = differenced(monthly.select("entity_id", "series_id", "month", "value", "rule", "diff_order"))
    wide = d.groupBy("entity_id", "month").pivot("series_id", names).agg(F.first("value"))
    raw = monthly.filter(F.col("series_id").isin(list(SPREAD_CODES))).groupBy("entity_id", "month").agg(
        (F.max(F.when(F.col("series_id") == SPREAD_CODES[0], F.col("value")))
         - F.max(F.when(F.col("series_id") == SPREAD_CODES[1], F.col("value")))).alias("spread")
    )
    b = monthly.groupBy("entity_id").agg(F.min("month").alias("m0"), F.max("month").alias("mx"))
    spine = b.select(
        "entity_id", F.explode(month_sequence(F.col("m0"), F.add_months(F.col("mx"), months_to_complete(F.col("mx"))))).alias("month")
    )
    g = target_growth(p.observations, p.catalog).select("entity_id", F.col("quarter").alias("month"), "level", "growth")
    rec = recession_months(p.events).withColumn("dummy", F.lit(1.0))
    j = (
        spine.join(wide, ["entity_id", "month"], "left")
        .join(raw, ["entity_id", "month"], "left")
        .join(g, ["entity_id", "month"], "left")
        .join(F.broadcast(rec), "month", "left")
    )
    w = Window.partitionBy("entity_id").orderBy("month")
    return j.select(
        "entity_id", "month", "level", "growth",
        *[F.lag("growth", 3 * k).over(w).alias(f"growth_lag{k}") for k in range(1, 5)],
        *[F.col(n) for n in names],
        *[F.lag(n, 1).over(w).alias(f"{n}_lag1") for n in names],
        "spread",
        *[F.lag("spread", k).over(w).alias(f"spread_lag{k}") for k in range(1, 5)],
        F.coalesce(F.col("dummy"), F.lit(0.0)).alias("dummy"),
    )


def ar_at_origins(growth: DataFrame) -> DataFrame:
    """Direct AR benchmark on growth keyed by (entity, origin): h1 for the origin's quarter, h2 for the next."""
    key = F.col("entity_id")
    rows = extend_to(growth.select("entity_id", "quarter", "growth"), ["entity_id"], "quarter", quarter_after_origin(key))
    return ar_direct(rows).filter(F.col("n_fit").isNotNull()).select(
        entity_of(key).alias("entity_id"), origin_of(key).alias("origin"), "label", F.col("quarter").alias("target_quarter"), "forecast", "n_fit"
    )


def rolling_origin_ar(spark: SparkSession, root: str, window_months: int = WINDOW_MONTHS) -> DataFrame:
    """Direct AR benchmark refitted at every quarter-end origin on the data known then.

    At origin o (third month of quarter Q) the fit sees the target values released by the
    end of o and dated within the window, in the revision that was current then, and takes
    the quarters before Q. Forecasts: h1 for Q, h2 for Q + 1. ``actual`` is today's value.
    Only rows of the target series are copied to the origins that can see them.
    """
    p = Panel(spark, root)
    origins = archive_origins(p).filter(month_in_quarter(F.col("origin")) == 3)
    target = valid_observations(p.observations, select_series(p.catalog, target=True))
    rows = target.select("entity_id", "series_id", "date", "value", "released_at", "source")
    out = ar_at_origins(target_growth(observations_as_known(rows, origins, window_months), p.catalog))
    return out.join(actuals(p.observations, p.catalog), ["entity_id", "target_quarter"], "left").select(
        "entity_id", "origin", "label", "target_quarter", "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("error"), "n_fit"
    )

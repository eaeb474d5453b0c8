"""Linear models as grouped jobs: per-key least squares, AR order choice and AR edge filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import months_between_starts, months_to_complete
from panelcast.functions.linalg import coef_std_errors, dot, gram_aggs, solve_gram

MAX_AR_LAG = 4


def fit_ols(rows: DataFrame, keys: Sequence[str], xs: Sequence[Column], y: Column, min_rows: int = 1) -> DataFrame:
    """Per-key least squares of ``y`` on ``xs`` (no intercept unless one of ``xs`` is a constant).

    Rows with any null regressor or target are left out. Returns keys, coef
    (array<double>) and n; keys with fewer than ``min_rows`` rows get no fit.
    """
    ok = y.isNotNull()
    for x in xs:
        ok = ok & x.isNotNull()
    g = rows.filter(ok).groupBy(*keys).agg(*gram_aggs(list(xs), y)).filter(F.col("n") >= min_rows)
    return g.select(*keys, solve_gram("gram", "rhs").alias("coef"), "n")


def fit_ols_inference(
    rows: DataFrame, keys: Sequence[str], xs: Sequence[Column], y: Column, min_rows: int = 1
) -> DataFrame:
    """Per-key least squares with classical standard errors.

    Same fit as ``fit_ols`` (rows with a null regressor or target left out, no
    intercept unless one of ``xs`` is a constant). The residual sum of squares comes
    from a second pass over the rows with the fitted coefficients, which stays exact
    where ``y'y - b'X'y`` would cancel. Returns keys, coef and std_err (arrays in the
    order of ``xs``; std_err null when the design is rank deficient or n <= k), n,
    dof = n - k, rss and yy (sum of squared targets).
    """
    k = len(xs)
    names = [f"_x{i}" for i in range(k)]
    ok = y.isNotNull()
    for x in xs:
        ok = ok & x.isNotNull()
    clean = rows.filter(ok).select(*keys, *[x.alias(c) for x, c in zip(xs, names)], y.alias("_y"))
    xc = [F.col(c) for c in names]
    g = (
        clean.groupBy(*keys)
        .agg(*gram_aggs(xc, F.col("_y")), F.sum(F.col("_y") * F.col("_y")).alias("yy"))
        .filter(F.col("n") >= min_rows)
    )
    fit = g.select(*keys, solve_gram("gram", "rhs").alias("coef"), "gram", "n", "yy")
    resid = F.col("_y") - dot(F.col("coef"), xc)
    rss = clean.join(fit.select(*keys, "coef"), list(keys)).groupBy(*keys).agg(F.sum(resid * resid).alias("rss"))
    both = fit.join(rss, list(keys))
    return both.select(
        *keys,
        "coef",
        coef_std_errors("gram", "rss", "n").alias("std_err"),
        "n",
        (F.col("n") - F.lit(k)).alias("dof"),
        "rss",
        "yy",
    )


def ar_design(values: DataFrame, keys: Sequence[str], order: str, max_lag: int = MAX_AR_LAG) -> DataFrame:
    """Add position ``pos`` and lags ``l1..l{max_lag}`` by position (gaps in the data close up)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return values.select(
        "*",
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n_values"),
        *[F.lag("value", k).over(w).alias(f"l{k}") for k in range(1, max_lag + 1)],
    )


def ar_regressors(p: Column, max_lag: int = MAX_AR_LAG) -> list[Column]:
    """Constant and lags 1..p; lags above p are zero columns, which the minimum-norm solve ignores."""
    return [F.lit(1.0)] + [F.when(F.lit(k) <= p, F.col(f"l{k}")).otherwise(F.lit(0.0)) for k in range(1, max_lag + 1)]


def fit_ar(design: DataFrame, keys: Sequence[str], p: str = "p") -> DataFrame:
    """AR(p) with constant per key and order column ``p``, on the rows that have p lags."""
    usable = design.filter(F.col("pos") > F.col(p))
    xs = ar_regressors(F.col(p))
    return fit_ols(usable, [*keys, p], xs, F.col("value"))


def ar_aic(design: DataFrame, keys: Sequence[str], min_values: int = 10, max_lag: int = MAX_AR_LAG) -> DataFrame:
    """Akaike choice of the AR order 1..max_lag per key: n*ln(rss/n) + 2(p+1), ties to the smaller p.

    All candidate orders are fitted in one grouped job (the order is a key); the
    residual sum of squares comes from a second pass over the rows with the fitted
    coefficients, which is exact where the Gram identity would cancel.
    """
    d = design.filter(F.col("n_values") >= min_values)
    cand = d.withColumn("p", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
    coef = fit_ar(cand, keys, "p")
    usable = cand.filter(F.col("pos") > F.col("p")).join(coef.select(*keys, "p", "coef"), [*keys, "p"])
    resid = F.col("value") - dot(F.col("coef"), ar_regressors(F.col("p")))
    rss = usable.groupBy(*keys, "p").agg(F.sum(resid * resid).alias("rss"), F.count(F.lit(1)).alias("n"))
    aic = F.when(F.col("rss") > 0, F.col("n") * F.log(F.col("rss") / F.col("n"))).otherwise(F.lit(float("-inf"))) + 2 * (
        F.col("p") + 1
    )
    scored = rss.withColumn("aic", aic)
    best = scored.groupBy(*keys).agg(F.min(F.struct("aic", "p")).alias("b"))
    return best.select(*keys, F.col("b.p").cast("int").alias("chosen_lag"), F.col("b.aic").alias("aic"))


def iterate_ar(coef: Column, recent: Column, steps: Column) -> Column:
    """Iterated one-step AR forecasts: ``steps`` values, each fed back as the newest lag.

    ``coef`` = [b0, b1..b4] (zeros above the order), ``recent`` = newest-first last 4
    values. Runs as a native higher-order ``aggregate`` inside the task.
    """
    init = F.struct(recent.alias("r"), F.array().cast("array<double>").alias("out"))

    def step(acc, _i):
        r = acc["r"]
        v = F.element_at(coef, 1)
        for k in range(1, MAX_AR_LAG + 1):
            v = v + F.element_at(coef, k + 1) * F.element_at(r, k)
        return F.struct(
            F.concat(F.array(v), F.slice(r, 1, MAX_AR_LAG - 1)).alias("r"), F.concat(acc["out"], F.array(v)).alias("out")
        )

    return F.aggregate(F.sequence(F.lit(1), steps), init, step, lambda acc: acc["out"])


def ar_edge_fill(monthly: DataFrame, min_values: int = 10, end_month: Column | None = None) -> DataFrame:
    """Fill each indicator's trailing months by iterated AR forecasts up to its entity's end month.

    ``monthly`` holds entity_id, series_id, month, value, ar_lag. The order is the
    catalog lag, or the Akaike choice when the catalog has none. The end month is the
    entity's latest monthly month completed to its quarter plus one quarter, or
    ``end_month``, an expression of the entity.
    Returns entity_id, series_id, month, filled, ar_lag.
    """
    keys = ["entity_id", "series_id"]
    base = monthly.select("entity_id", "series_id", "month", "value", "ar_lag")
    d = ar_design(base, keys, "month").filter(F.col("n_values") >= min_values)
    chosen = ar_aic(d.filter(F.col("ar_lag").isNull()), keys, min_values).select(*keys, F.col("chosen_lag").alias("aic_lag"))
    d = d.join(chosen, keys, "left").withColumn("p", F.coalesce(F.col("ar_lag"), F.col("aic_lag")).cast("int"))
    coef = fit_ar(d, keys, "p")
    last = F.add_months(F.col("mx"), months_to_complete(F.col("mx"))) if end_month is None else end_month
    ends = base.groupBy("entity_id").agg(F.max("month").alias("mx")).select("entity_id", last.alias("end_month"))
    last = d.filter(F.col("pos") == F.col("n_values")).select(
        *keys, "p", F.col("month").alias("last_month"),
        F.array(F.col("value"), *[F.coalesce(F.col(f"l{k}"), F.lit(0.0)) for k in range(1, MAX_AR_LAG)]).alias("recent"),
    )
    j = last.join(coef.select(*keys, "p", "coef"), [*keys, "p"]).join(ends, "entity_id")
    j = j.withColumn("h", months_between_starts(F.col("end_month"), F.col("last_month"))).filter(F.col("h") > 0)
    j = j.withColumn("path", iterate_ar(F.col("coef"), F.col("recent"), F.col("h")))
    e = j.select(*keys, "p", "last_month", F.posexplode("path").alias("i", "filled"))
    return e.select(
        *keys, F.add_months(F.col("last_month"), F.col("i") + 1).alias("month"), "filled", F.col("p").alias("ar_lag")
    )

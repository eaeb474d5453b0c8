"""Variable selection jobs: LASSO with a data-driven penalty, differencing order by ADF test."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.linalg import gram_aggs, t_stat_gram
from panelcast.operators.bridge import differenced
from panelcast.operators.clean import select_series
from panelcast.operators.frequency import quarterly_aggregate
from panelcast.operators.lasso import select_regressors
from panelcast.operators.targets import target_growth
from panelcast.operators.transform import difference, zscore
from panelcast.plans.common import Panel
from panelcast.plans.forest import indicator_codes
from panelcast.plans.models import indicator_monthly

# Constants of the plug-in LASSO penalty (Belloni, Chen, Chernozhukov, Hansen):
# lambda = 2 c sqrt(n) Phi^-1(1 - gamma / (2 p)), gamma = 0.1 / ln(n).
PENALTY_C = 1.1
PENALTY_GAMMA = 0.1


def lasso_select(spark: SparkSession, root: str, exclude_newest: int = 21, iterations: int = 2) -> DataFrame:
    """Indicators selected for target growth by LASSO with a plug-in penalty, ranked by |coef|.

    Quarterly aggregates of the differenced indicators and the target growth are
    standardised per entity, the newest ``exclude_newest`` quarters of each entity are
    left out, and one pooled L1 regression is fitted with Spark ML. Penalty loadings
    psi_j = sqrt(mean(x_j^2 e^2)) start from the demeaned target and are updated
    from the residuals; each update is one Spark aggregate.
    """
    p = Panel(spark, root)
    codes = indicator_codes(p)
    m = indicator_monthly(p, extra=("rule", "ar_lag", "diff_order"))
    q = quarterly_aggregate(differenced(m.select("entity_id", "series_id", "month", "value", "rule", "diff_order")))
    q = zscore(q, ["entity_id", "series_id"], "value")
    wide = q.groupBy("entity_id", "quarter").agg(*[F.max(F.when(F.col("series_id") == c, F.col("z"))).alias(c) for c in codes])
    g = zscore(target_growth(p.observations, p.catalog).withColumn("sid", F.lit("t")), ["entity_id"], "growth", "y")
    d = wide.join(g.select("entity_id", "quarter", "y"), ["entity_id", "quarter"]).filter(F.col("y").isNotNull())
    d = d.withColumn("_r", F.row_number().over(Window.partitionBy("entity_id").orderBy(F.col("quarter").desc())))
    d = d.filter(F.col("_r") > exclude_newest).na.drop(subset=codes)
    rows = plug_in_lasso(d.select("y", *codes), codes, iterations)
    return spark.createDataFrame(
        [(c, b, i + 1) for i, (c, b) in enumerate(rows)], "series_id string, coef double, rank int"
    )


def plug_in_lasso(d: DataFrame, codes: list[str], iterations: int = 2) -> list[tuple[str, float]]:
    """Non-zero LASSO coefficients of ``y`` on ``codes`` with the plug-in penalty, largest |coef| first.

    lambda = 2 c sqrt(n) Phi^-1(1 - gamma / (2 p)); penalty loadings
    psi_j = sqrt(mean(x_j^2 e^2)) start from the demeaned target and are updated from
    the residuals. Every step is a Spark aggregate or a Spark ML fit over ``d``;
    only the k coefficients and loadings reach the driver.
    """
    d = d.persist()
    n = d.count()
    if n == 0:
        d.unpersist()
        return []
    k = len(codes)
    lam = 2 * PENALTY_C * math.sqrt(n) * NormalDist().inv_cdf(1 - PENALTY_GAMMA / math.log(max(n, 3)) / (2 * k))
    # Start from the demeaned target; the mean is one scalar aggregate.
    y_mean = d.agg(F.avg("y")).first()[0]
    e = d.withColumn("e", F.col("y") - F.lit(y_mean))
    coef = [0.0] * k
    for _ in range(max(iterations, 1)):
        psi_row = e.agg(*[F.sqrt(F.avg(F.col(c) ** 2 * F.col("e") ** 2)).alias(c) for c in codes]).first()
        psi = [max(psi_row[c] or 0.0, 1e-12) for c in codes]
        scaled = e.select("y", *[(F.col(c) / F.lit(s)).alias(c) for c, s in zip(codes, psi)])
        vec = VectorAssembler(inputCols=codes, outputCol="features").transform(scaled)
        model = LinearRegression(
            featuresCol="features", labelCol="y", elasticNetParam=1.0, regParam=lam / (2 * n),
            standardization=False, fitIntercept=True, maxIter=500, tol=1e-9,
        ).fit(vec)
        coef = [b / s for b, s in zip(model.coefficients.toArray(), psi)]
        fitted = F.lit(model.intercept)
        for c, b in zip(codes, coef):
            fitted = fitted + F.lit(float(b)) * F.col(c)
        e = d.withColumn("e", F.col("y") - fitted)
    d.unpersist()
    rows = [(c, float(b)) for c, b in zip(codes, coef) if abs(b) > 0]
    rows.sort(key=lambda r: -abs(r[1]))
    return rows


def indicator_selection_by_entity(spark: SparkSession, root: str, exclude_newest: int = 21, high: str = "CRPA", low: str = "CRPB") -> DataFrame:
    """Indicators and lags that drive each entity's target growth, ranked by |coef|.

    Quarterly aggregates are differenced by their catalog order, and the two corporate yields
    become their ``SPREAD``. Each series is standardised over the entity's quarters up to the
    last one left when the newest ``exclude_newest`` target quarters are set aside, and enters at
    lags 0 to 4 beside lags 1 to 4 of growth. Entities with fewer than ten complete quarters
    have no rows.
    """
    p = Panel(spark, root)
    target = select_series(p.catalog, target=True).select("series_id").first()
    growth = target_growth(p.observations, p.catalog)
    newest = Window.partitionBy("entity_id").orderBy(F.col("quarter").desc())
    growth = growth.withColumn("newest", F.row_number().over(newest)).filter(F.col("newest") > exclude_newest)
    last = growth.groupBy("entity_id").agg(F.max("quarter").alias("last"))

    m = indicator_monthly(p, extra=("rule", "diff_order"))
    orders = select_series(p.catalog, frequencies=("M",), target=False).select("series_id", F.coalesce("diff_order", F.lit(0)).alias("diff_order"))
    q = quarterly_aggregate(m).join(orders, "series_id")
    by_quarter = Window.partitionBy("entity_id", "series_id").orderBy("quarter")
    d = difference(F.col("value"), F.lag("value", 1).over(by_quarter), F.lag("value", 2).over(by_quarter), F.col("diff_order"))
    q = q.select("entity_id", "series_id", "quarter", d.alias("value"))
    is_yield = F.col("series_id").isin(high, low)
    signed = F.when(F.col("series_id") == low, -F.col("value")).otherwise(F.col("value"))
    spread = q.filter(is_yield & F.col("value").isNotNull()).groupBy("entity_id", "quarter").agg(F.sum(signed).alias("value"), F.count("*").alias("n"))
    spread = spread.filter(F.col("n") == 2).select("entity_id", F.lit("SPREAD").alias("series_id"), "quarter", "value")
    q = q.filter(~is_yield).unionByName(spread).join(last, "entity_id").filter(F.col("quarter") <= F.col("last"))

    period = (F.year("quarter") * 4 + F.quarter("quarter")).alias("period")
    x = zscore(q, ["entity_id", "series_id"], "value").filter(F.col("z").isNotNull()).select("entity_id", "series_id", period, F.col("z").alias("value"))
    code = target["series_id"] if target else ""
    y = growth.filter(F.col("growth").isNotNull()).select("entity_id", F.lit(code).alias("series_id"), period, F.col("growth").alias("value"))
    return x.unionByName(y).groupBy("entity_id").applyInPandas(select_regressors(code), "entity_id long, series_id string, lag int, coef double, rank int")


def adf_critical_5pct(n: F.Column) -> F.Column:
    """MacKinnon's 5% critical value of the ADF test with a constant for sample size n."""
    return F.lit(-2.8621) - F.lit(2.738) / n - F.lit(8.36) / (n * n)


def adf_diff_order(spark: SparkSession, root: str, max_d: int = 2) -> DataFrame:
    """Least number of differences (0..2) after which each monthly indicator rejects a unit root.

    For every candidate d (a key of the same job) the ADF regression with a
    constant and k = floor((n-1)^(1/3)) lagged differences is
    fitted from Gram sums; the t statistic of the lagged level is compared with the
    5% critical value. Values are taken in order with gaps closed.
    """
    p = Panel(spark, root)
    m = indicator_monthly(p, extra=("rule", "ar_lag", "diff_order")).select("entity_id", "series_id", "month", "value", "diff_order")
    # The longest series sets how many lags are computed; the calendar bounds its length.
    longest = m.groupBy("entity_id", "series_id").count().agg(F.max("count")).first()[0] or 1
    max_lags = math.ceil((longest - 1) ** (1 / 3))
    keys = ["entity_id", "series_id", "d"]
    e = m.withColumn("d", F.explode(F.sequence(F.lit(0), F.lit(max_d))))
    w = Window.partitionBy(*keys).orderBy("month")
    x = e.withColumn("l1", F.lag("value", 1).over(w)).withColumn("l2", F.lag("value", 2).over(w))
    x = x.withColumn(
        "y", F.when(F.col("d") == 0, F.col("value")).when(F.col("d") == 1, F.col("value") - F.col("l1"))
        .otherwise(F.col("value") - 2 * F.col("l1") + F.col("l2"))
    ).filter(F.col("y").isNotNull())
    x = x.withColumn("n_all", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    x = x.withColumn("k", F.floor(F.pow(F.col("n_all") - 1, 1.0 / 3.0)).cast("int"))
    x = x.withColumn("ylag", F.lag("y", 1).over(w)).withColumn("dy", F.col("y") - F.col("ylag"))
    for j in range(1, max_lags + 1):
        x = x.withColumn(f"dy{j}", F.lag("dy", j).over(w))
    ok = F.col("dy").isNotNull() & F.col("ylag").isNotNull()
    for j in range(1, max_lags + 1):
        ok = ok & (F.col(f"dy{j}").isNotNull() | (F.lit(j) > F.col("k")))
    xs = [F.lit(1.0), F.col("ylag")] + [
        F.when(F.lit(j) <= F.col("k"), F.col(f"dy{j}")).otherwise(F.lit(0.0)) for j in range(1, max_lags + 1)
    ]
    rows = x.filter(ok & (F.col("n_all") >= 10))
    g = rows.groupBy(*keys, "k", "diff_order").agg(*gram_aggs(xs, F.col("dy")), F.sum(F.col("dy") * F.col("dy")).alias("yy"))
    g = g.withColumn("stat", t_stat_gram("gram", "rhs", "yy", "n", F.lit(1)))
    g = g.withColumn("reject", F.col("stat") < adf_critical_5pct(F.col("n").cast("double")))
    best = g.groupBy("entity_id", "series_id", "diff_order").agg(
        F.min(F.when(F.col("reject"), F.col("d"))).alias("first_reject"),
        F.max(F.struct("d", "stat", "n")).alias("last"),
        F.collect_list(F.struct("d", "stat")).alias("tests"),
    )
    chosen = F.coalesce(F.col("first_reject"), F.lit(max_d)).cast("int")
    out = best.withColumn("n_diffs", chosen)
    pick = F.filter("tests", lambda t: t["d"] == F.col("n_diffs"))
    return out.select(
        "entity_id", "series_id", "n_diffs", F.element_at(pick, 1)["stat"].alias("adf_stat"),
        F.col("first_reject").isNotNull().alias("rejected"), F.col("diff_order").cast("int").alias("catalog_diff_order"),
    )

"""Scoring of stored forecasts: current runs, errors, accuracy metrics, intervals, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import BENCHMARK_LABELS, BRIDGE_LABELS, GROWTH_SCALE, Z_975
from panelcast.functions.calendar import month_in_quarter, quarter_start
from panelcast.functions.stats import cornish_fisher_adj, error_moment_aggs
from panelcast.operators.forecasts import (
    current_forecasts,
    forecast_errors,
    keep_outside_shock,
    latest_forecasts,
    with_samples,
)
from panelcast.operators.rank import global_dense_rank
from panelcast.operators.targets import actuals, target_levels
from panelcast.plans.common import Panel
from panelcast.session import checkpoint_root, run_folder
from panelcast.sources.csv import write_csv

# Model and label combinations of the wide metric row, in output order.
WIDE_COMBINATIONS = (
    [("AR", lab) for lab in BENCHMARK_LABELS]
    + [("RF", lab) for lab in BENCHMARK_LABELS]
    + [("ADL_bridge", lab) for lab in BRIDGE_LABELS]
    + [("RF_bridge", lab) for lab in BRIDGE_LABELS]
)


def errors_of(p: Panel) -> DataFrame:
    """Per-row errors of the current forecasts against actual target growth."""
    return forecast_errors(current_forecasts(p.archive), actuals(p.observations, p.catalog))


def latest_forecasts_job(spark: SparkSession, root: str) -> DataFrame:
    """One current forecast per entity, model, label and origin, with its run count."""
    f = latest_forecasts(Panel(spark, root).archive)
    return f.select(
        "entity_id", "model", "label", "origin_month", "target_quarter", "forecast", "run_at", "n_runs"
    )


def forecast_errors_job(spark: SparkSession, root: str) -> DataFrame:
    """Current forecast minus actual annualised target growth, per stored forecast."""
    return errors_of(Panel(spark, root))


def shock_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Current forecasts outside the shock window (unknown dates kept)."""
    f = current_forecasts(Panel(spark, root).archive)
    return f.filter(keep_outside_shock(F.col("target_quarter"))).select(
        "entity_id", "model", "label", "origin_month", "target_quarter", "forecast"
    )


def pooled_metrics(errors: DataFrame, keys=("model", "label")) -> DataFrame:
    """n, rmsfe, mae, skewness, kurtosis per keys and sample, pooled over entities."""
    return with_samples(errors).groupBy(*keys, "sample").agg(*error_moment_aggs("error"))


def rmsfe_mae(spark: SparkSession, root: str) -> DataFrame:
    """RMSFE and MAE per model and label, full sample and ex-shock, pooled over entities."""
    m = pooled_metrics(errors_of(Panel(spark, root)))
    return m.select("model", "label", "sample", "n", "rmsfe", "mae")


def error_moments(spark: SparkSession, root: str) -> DataFrame:
    """Skewness and excess kurtosis of errors per model, label and sample."""
    m = pooled_metrics(errors_of(Panel(spark, root)))
    return m.select("model", "label", "sample", "n", "skewness", "kurtosis")


def backtest_scoring(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score stored forecasts per entity, model, label and sample; write metrics and row errors.

    The per-row error table is written first and the metric table is computed from
    it, so the lineage is cut at the written table and the metrics never recompute
    the joins.
    """
    p = Panel(spark, root)
    out = out_dir or run_folder(spark, "backtest_scoring")
    errors_of(p).write.mode("overwrite").parquet(f"{out}/row_errors")
    e = spark.read.parquet(f"{out}/row_errors")
    m = with_samples(e).groupBy("entity_id", "model", "label", "sample").agg(*error_moment_aggs("error"))
    m = m.select("entity_id", "model", "label", "sample", "n", "rmsfe", "mae", "skewness", "kurtosis")
    m.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def export_metric_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the accuracy metric files as CSV with a header and return the metric table.

    Pooled over entities per model and label, for the full sample and without the
    shock window: ``rmsfe_<sample>`` (n, rmsfe), ``mae_<sample>`` (n, mae) and
    ``distribution_<sample>`` (skewness, excess kurtosis), one folder each under
    ``out_dir`` (a new run folder under the checkpoint root by default). The metric
    table (models x labels x samples rows) is written once as Parquet and every CSV
    is cut from it, so the errors are computed once.
    """
    out = out_dir or run_folder(spark, "export_metric_csv")
    pooled_metrics(errors_of(Panel(spark, root))).write.mode("overwrite").parquet(f"{out}/metrics")
    m = spark.read.parquet(f"{out}/metrics")
    files = {
        "rmsfe": ["n", "rmsfe"],
        "mae": ["n", "mae"],
        "distribution": ["skewness", "kurtosis"],
    }
    for sample in ("all", "ex_shock"):
        part = m.filter(F.col("sample") == sample).orderBy("model", "label")
        for name, cols in files.items():
            write_csv(part.select("model", "label", *cols), f"{out}/{name}_{sample}", single_file=True)
    return m.select("model", "label", "sample", "n", "rmsfe", "mae", "skewness", "kurtosis")


def combined_forecast(spark: SparkSession, root: str, models=("ADL_bridge", "RF_bridge")) -> DataFrame:
    """Equal-weight mean of the two bridge models per entity, revision label and origin."""
    f = current_forecasts(Panel(spark, root).archive)
    f = f.filter(F.col("model").isin(list(models)) & F.col("label").isin(list(BRIDGE_LABELS)))
    g = f.groupBy("entity_id", "label", "origin_month").agg(
        F.avg("forecast").alias("combined"), F.max("target_quarter").alias("target_quarter")
    )
    return g.select(
        "entity_id", F.lit("combined_bridge").alias("model"), "label", "origin_month", "target_quarter", "combined"
    )


def directional_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of forecasts with the right sign of growth, overall and on downturn quarters."""
    e = errors_of(Panel(spark, root))
    hit = (F.signum("forecast") == F.signum("actual")).cast("double")
    down = F.col("actual") < 0
    return e.groupBy("model", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(hit).alias("direction"),
        F.count(F.when(down, 1)).alias("n_down"),
        F.avg(F.when(down, hit)).alias("downturn"),
    )


def error_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Histogram of errors with ``bins`` equal-width bins per model and label.

    The bin edges come from a per-group min/max aggregate joined back on the group
    key (a few rows per model and label), then one more partial aggregate counts.
    """
    e = errors_of(Panel(spark, root)).select("model", "label", "error")
    r = e.groupBy("model", "label").agg(F.min("error").alias("lo"), F.max("error").alias("hi"))
    j = e.join(r, ["model", "label"])
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("error") - F.col("lo")) / width) + 1, F.lit(bins))
    ).cast("int")
    c = j.withColumn("bin", b).groupBy("model", "label", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    lo = F.col("lo") + (F.col("bin") - 1) * width
    return c.select("model", "label", "bin", lo.alias("bin_lo"), (lo + width).alias("bin_hi"), "count")


def approx_error_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate error quantiles per model and label (rank error at most n/``accuracy``)."""
    e = errors_of(Panel(spark, root))
    qs = [0.05, 0.25, 0.5, 0.75, 0.95]
    g = e.groupBy("model", "label").agg(
        F.percentile_approx("error", qs, accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    z = g.select("model", "label", "n", F.posexplode("v").alias("i", "value"))
    qarr = F.array(*[F.lit(q) for q in qs])
    return z.select("model", "label", F.element_at(qarr, F.col("i") + 1).alias("q"), "value", "n")


def bounds_table(errors: DataFrame) -> DataFrame:
    """Cornish-Fisher bounds per model, label and sample from pooled error moments."""
    m = pooled_metrics(errors)
    adj = cornish_fisher_adj(F.col("skewness"), F.col("kurtosis"), Z_975)
    ub = F.col("rmsfe") * adj
    return m.select(
        "model", "label", "sample", "rmsfe", "skewness", "kurtosis", adj.alias("adj"), ub.alias("ub"), (-ub).alias("lb")
    )


def cornish_fisher_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Skew- and kurtosis-adjusted 95% error bounds per model, label and sample."""
    return bounds_table(errors_of(Panel(spark, root)))


def forecast_with_bounds(spark: SparkSession, root: str, sample: str = "ex_shock") -> DataFrame:
    """Current forecasts for quarters without an actual, with the adjusted interval of their model."""
    p = Panel(spark, root)
    cur = current_forecasts(p.archive)
    act = actuals(p.observations, p.catalog)
    b = bounds_table(forecast_errors(cur, act)).filter(F.col("sample") == sample).select("model", "label", "ub")
    open_ = cur.filter(F.col("forecast").isNotNull()).join(act, ["entity_id", "target_quarter"], "left_anti")
    j = open_.join(b, ["model", "label"], "left")
    return j.select(
        "entity_id", "model", "label", "origin_month", "target_quarter", "forecast",
        (F.col("forecast") - F.col("ub")).alias("lower"), (F.col("forecast") + F.col("ub")).alias("upper"),
    )


def metrics_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row of RMSFE per entity and sample, a column per model and label."""
    e = with_samples(errors_of(Panel(spark, root)))
    keys = [f"{m}_{lab}" for m, lab in WIDE_COMBINATIONS]
    e = e.withColumn("ml", F.concat_ws("_", "model", "label"))
    g = e.groupBy("entity_id", "sample").pivot("ml", keys).agg(F.sqrt(F.avg(F.col("error") * F.col("error"))))
    return g.select("entity_id", "sample", *[F.col(k).alias(f"rmsfe_{k.lower()}") for k in keys])


def eval_subset(spark: SparkSession, root: str) -> DataFrame:
    """Actual growth and the four final forecasts per quarter, complete rows only, all and ex-shock."""
    p = Panel(spark, root)
    cur = current_forecasts(p.archive)
    picks = {"ar_h1": ("AR", "h1"), "rf_h1": ("RF", "h1"), "adl_m3": ("ADL_bridge", "m3"), "rfb_m3": ("RF_bridge", "m3")}
    cond = F.lit(False)
    for m, lab in picks.values():
        cond = cond | ((F.col("model") == m) & (F.col("label") == lab))
    f = cur.filter(cond)
    last = f.groupBy("entity_id", "target_quarter", "model", "label").agg(
        F.max(F.struct("origin_month", "forecast")).alias("k")
    )
    wide = last.groupBy("entity_id", "target_quarter").agg(
        *[
            F.max(F.when((F.col("model") == m) & (F.col("label") == lab), F.col("k.forecast"))).alias(name)
            for name, (m, lab) in picks.items()
        ]
    )
    j = wide.join(actuals(p.observations, p.catalog), ["entity_id", "target_quarter"])
    cols = ["actual", *picks.keys()]
    j = j.na.drop(subset=cols)
    s = with_samples(j)
    return s.select("entity_id", "sample", "target_quarter", *cols)


def revision_labels(spark: SparkSession, root: str) -> DataFrame:
    """Check each archived forecast's label against the rule from origin position and step."""
    a = Panel(spark, root).archive.dropDuplicates(["forecast_id"])
    pos = month_in_quarter(F.col("origin_month"))
    q = quarter_start(F.col("origin_month"))
    step = F.when(F.col("target_quarter") == q, 1).when(F.col("target_quarter") == F.add_months(q, 3), 2)
    a = a.withColumn("pos", pos).withColumn("step", step.cast("int"))
    expected = F.when(
        F.col("model").isin("ADL_bridge", "RF_bridge") & F.col("step").isNotNull(),
        F.concat(F.lit("m"), (F.col("pos") + 3 * (F.col("step") - 1)).cast("string")),
    ).when(
        F.col("model").isin("AR", "RF") & (F.col("pos") == 3) & F.col("step").isNotNull(),
        F.concat(F.lit("h"), F.col("step").cast("string")),
    )
    a = a.withColumn("expected", expected)
    return a.select(
        "forecast_id", "pos", "step", "expected",
        F.coalesce(F.col("label") == F.col("expected"), F.lit(False)).alias("ok"),
    )


def revisions_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, target quarter and model: the sorted revisions (label, forecast) and the actual.

    Each list holds at most one entry per label, so it is bounded by the label set.
    """
    p = Panel(spark, root)
    cur = current_forecasts(p.archive)
    per_label = cur.groupBy("entity_id", "target_quarter", "model", "label").agg(
        F.max(F.struct("origin_month", "forecast")).alias("k")
    )
    rows = per_label.groupBy("entity_id", "target_quarter", "model").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("k.forecast").isNotNull(),
                    F.struct(F.col("label").alias("label"), F.col("k.forecast").alias("forecast")),
                )
            )
        ).alias("revisions")
    )
    j = rows.join(actuals(p.observations, p.catalog), ["entity_id", "target_quarter"], "left")
    return j.select("entity_id", "target_quarter", "model", "actual", "revisions")


def forecast_lookup(spark: SparkSession, root: str, target_quarter: str = "2024-10-01") -> DataFrame:
    """Forecast for every archived (entity, model, label) and one target quarter, rounded to 3 places."""
    cur = current_forecasts(Panel(spark, root).archive)
    tq = F.lit(target_quarter).cast("date")
    req = cur.select("entity_id", "model", "label").distinct()
    hit = cur.filter(F.col("target_quarter") == tq).groupBy("entity_id", "model", "label").agg(
        F.max(F.struct("origin_month", "forecast")).alias("k")
    )
    j = req.join(hit, ["entity_id", "model", "label"], "left")
    return j.select("entity_id", "model", "label", tq.alias("target_quarter"), F.bround(F.col("k.forecast"), 3).alias("value"))


def nowcast_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Current-quarter nowcast of each model at each entity's latest origin (h1 or m{position})."""
    cur = current_forecasts(Panel(spark, root).archive)
    latest = cur.groupBy("entity_id").agg(F.max("origin_month").alias("origin"))
    models = F.array(*[F.lit(m) for m in ("AR", "RF", "ADL_bridge", "RF_bridge")])
    req = latest.select(
        "entity_id", "origin", quarter_start(F.col("origin")).alias("quarter"),
        month_in_quarter(F.col("origin")).alias("pos"), F.explode(models).alias("model"),
    )
    req = req.withColumn(
        "label",
        F.when(F.col("model").isin("AR", "RF"), F.lit("h1")).otherwise(F.concat(F.lit("m"), F.col("pos").cast("string"))),
    )
    c = cur.select("entity_id", "model", "label", "origin_month", "target_quarter", "forecast")
    j = req.join(c, ["entity_id", "model", "label"], "left").filter(
        F.col("origin_month").isNull()
        | (
            (F.col("target_quarter") == F.col("quarter"))
            & (F.col("origin_month") <= F.col("origin"))
            & (F.col("origin_month") >= F.col("quarter"))
        )
    )
    best = j.groupBy("entity_id", "model", "quarter", "label").agg(
        F.max(F.when(F.col("origin_month").isNotNull(), F.struct("origin_month", "forecast"))).alias("k")
    )
    full = req.select("entity_id", "model", "quarter", "label").join(best, ["entity_id", "model", "quarter", "label"], "left")
    return full.select("entity_id", "model", "quarter", "label", F.bround(F.col("k.forecast"), 3).alias("forecast"))


def bridge_gain_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Entities ranked by how much the bridge model's last revision beats the AR benchmark ex-shock."""
    p = Panel(spark, root)
    e = errors_of(p).filter(keep_outside_shock(F.col("target_quarter")))
    sq = F.col("error") * F.col("error")
    g = e.groupBy("entity_id").agg(
        F.sqrt(F.avg(F.when((F.col("model") == "AR") & (F.col("label") == "h1"), sq))).alias("rmsfe_ar"),
        F.sqrt(F.avg(F.when((F.col("model") == "ADL_bridge") & (F.col("label") == "m3"), sq))).alias("rmsfe_bridge"),
    )
    g = g.filter(F.col("rmsfe_ar").isNotNull() & F.col("rmsfe_bridge").isNotNull() & (F.col("rmsfe_ar") != 0))
    g = g.withColumn("gain", 1 - F.col("rmsfe_bridge") / F.col("rmsfe_ar"))
    names = p.entities.select("entity_id", F.trim(F.col("name")).alias("name"))
    # One row per entity, ranked without gathering all entities into one task. Ranks are joined back
    # on the gain, so it is computed once: sums merged in another order would differ in the last bit.
    checkpoint_root(spark)
    gains = g.join(names, "entity_id", "left").checkpoint()
    j = global_dense_rank(gains, "gain", "rank", descending=True)
    return j.select("entity_id", "name", "rmsfe_ar", "rmsfe_bridge", "gain", "rank")


def level_rebuild(spark: SparkSession, root: str, model: str = "ADL_bridge") -> DataFrame:
    """Target levels rebuilt from the last known level by chaining forecast growth rates."""
    p = Panel(spark, root)
    lv = target_levels(p.observations, p.catalog)
    last = lv.groupBy("entity_id").agg(F.max(F.struct("quarter", "level")).alias("k")).select(
        "entity_id", F.col("k.quarter").alias("q0"), F.col("k.level").alias("L")
    )
    cur = current_forecasts(p.archive).filter(F.col("model") == model)
    lo = cur.groupBy("entity_id").agg(F.max("origin_month").alias("origin"))
    path = cur.join(lo, "entity_id").filter(
        (F.col("origin_month") == F.col("origin")) & F.col("forecast").isNotNull()
    )
    path = path.join(last, "entity_id").filter(F.col("target_quarter") > F.col("q0"))
    w = Window.partitionBy("entity_id").orderBy("target_quarter", "label").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("forecast").over(w)
    return path.select(
        "entity_id", "target_quarter", F.col("forecast").alias("growth"),
        (F.col("L") * F.exp(cum / GROWTH_SCALE)).alias("level"),
    )

"""Monthly panels, quarterly conversion and per-series transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import month_sequence, quarter_start
from panelcast.operators import transform as tf
from panelcast.operators.clean import (
    current_values,
    monthly_values,
    select_series,
    valid_observations,
)
from panelcast.operators.frequency import quarterly_aggregate
from panelcast.operators.targets import target_growth, target_levels
from panelcast.plans.common import Panel
from panelcast.session import run_folder


def monthly_series_values(p: Panel, target: bool | None = None, codes=None, frequencies=("M",)) -> DataFrame:
    """Monthly values of the chosen catalog series (valid, latest release, first date of month)."""
    cat = select_series(p.catalog, frequencies=frequencies, target=target, codes=codes)
    return monthly_values(current_values(valid_observations(p.observations, cat), extra=("rule",)), extra=("rule",))


def first_obs_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Daily and weekly series reduced to monthly: the first observation in each month."""
    p = Panel(spark, root)
    cat = select_series(p.catalog, frequencies=("D", "W"), include_null_frequency=False)
    m = monthly_values(current_values(valid_observations(p.observations, cat)))
    return m.select("entity_id", "series_id", "month", "first_date", "value", "n_obs")


def monthly_panel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Long monthly panel (entity_id, name, month, value), written partitioned by month.

    Every series reduces to the value of its earliest current date in each month;
    quarterly series stay on the month of their own date. The table is range
    partitioned on (month, entity_id) before the write, so each task writes few month
    folders and a large month still spreads over several tasks.
    """
    p = Panel(spark, root)
    cat = p.catalog
    m = monthly_values(current_values(valid_observations(p.observations, cat), extra=("name",)), extra=("name",))
    panel = m.select("entity_id", "name", "month", "value")
    out = out_dir or run_folder(spark, "monthly_panel")
    panel.repartitionByRange("month", "entity_id").write.mode("overwrite").partitionBy("month").parquet(out)
    back = spark.read.parquet(out)
    return back.select("entity_id", "name", F.col("month").cast("date").alias("month"), "value")


def wide_monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Wide monthly table: one row per entity and month, a column per monthly indicator.

    The target level sits on the first month of its quarter only. Pivot values come
    from the catalog (a small fixed dimension), so the pivot needs no extra pass over
    the data and the column set is stable.
    """
    p = Panel(spark, root)
    cat = p.catalog
    names = [r["name"] for r in select_series(cat, frequencies=("M",), target=False).select("name").orderBy("name").collect()]
    target_name = [r["name"] for r in select_series(cat, target=True).select("name").collect()]
    ind = monthly_values(
        current_values(valid_observations(p.observations, select_series(cat, frequencies=("M",), target=False)), extra=("name",)),
        extra=("name",),
    ).select("entity_id", "month", "name", "value")
    tgt = target_growth(p.observations, cat).select(
        "entity_id", F.col("quarter").alias("month"), F.lit(target_name[0] if target_name else "target").alias("name"),
        F.col("level").alias("value"),
    )
    both = ind.unionByName(tgt)
    ents = p.entities.select("entity_id", "code")
    wide = both.groupBy("entity_id", "month").pivot("name", names + target_name).agg(F.first("value"))
    return wide.join(ents, "entity_id").select("entity_id", "code", "month", *names, *target_name)


def spread_series(spark: SparkSession, root: str, high: str = "CRPA", low: str = "CRPB") -> DataFrame:
    """Credit spread per entity and month: high-yield minus low-yield corporate yield."""
    p = Panel(spark, root)
    m = monthly_series_values(p, codes=(high, low), frequencies=None)
    w = m.groupBy("entity_id", "month").agg(
        F.max(F.when(F.col("series_id") == high, F.col("value"))).alias("hi"),
        F.max(F.when(F.col("series_id") == low, F.col("value"))).alias("lo"),
    )
    return w.filter(F.col("hi").isNotNull() & F.col("lo").isNotNull()).select(
        "entity_id", "month", (F.col("hi") - F.col("lo")).alias("spread")
    )


def quarterly_aggregate_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly indicators to quarterly by each series' sum/mean rule, on a gap-free quarter spine."""
    p = Panel(spark, root)
    return quarterly_aggregate(monthly_series_values(p))


def last_target(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly target level: the value of the latest date in the quarter that has one.

    Missing values (null, NaN, sentinel) stay as rows so that a date whose latest
    release is missing counts as missing; the spine runs over every quarter with a row.
    """
    p = Panel(spark, root)
    tgt = select_series(p.catalog, target=True)
    cur = current_values(valid_observations(p.observations, tgt, keep_missing=True))
    q = cur.withColumn("quarter", quarter_start(F.col("date")))
    g = q.groupBy("entity_id", "quarter").agg(
        F.max(F.when(F.col("value").isNotNull(), F.struct("date", "value"))).alias("last")
    )
    g = g.select("entity_id", "quarter", F.col("last.value").alias("level"))
    return tf.fill_grid_gaps(g, ["entity_id"], "quarter", 3, ["level"]).drop("present")


def log_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Annualised quarterly log growth of the target level, bridging quarters without a level."""
    p = Panel(spark, root)
    return target_growth(p.observations, p.catalog).select("entity_id", "quarter", "level", "growth")


def newest_k_excluded(spark: SparkSession, root: str, k: int = 21) -> DataFrame:
    """Target levels without each entity's newest ``k`` quarters."""
    p = Panel(spark, root)
    lv = target_levels(p.observations, p.catalog)
    w = Window.partitionBy("entity_id").orderBy(F.col("quarter").desc())
    return lv.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") > k).select("entity_id", "quarter", "level")


def lag_features(spark: SparkSession, root: str, max_lag: int = 4) -> DataFrame:
    """Lags 1..max_lag of each quarterly indicator aggregate by position on its quarter spine."""
    p = Panel(spark, root)
    q = quarterly_aggregate(monthly_series_values(p))
    out = tf.lags(q, ["entity_id", "series_id"], "quarter", "value", range(1, max_lag + 1), name="lag{k}")
    return out.select("entity_id", "series_id", "quarter", "value", *[f"lag{k}" for k in range(1, max_lag + 1)])


def difference_series(spark: SparkSession, root: str) -> DataFrame:
    """Difference each monthly indicator by its catalog order on its gap-free monthly grid."""
    p = Panel(spark, root)
    cat = select_series(p.catalog, frequencies=("M",))
    m = monthly_values(current_values(valid_observations(p.observations, cat), extra=("diff_order",)), extra=("diff_order",))
    g = tf.fill_grid_gaps(m, ["entity_id", "series_id", "diff_order"], "month", 1, ["value"])
    w = Window.partitionBy("entity_id", "series_id", "diff_order").orderBy("month")
    d = tf.difference(
        F.col("value"), F.lag("value", 1).over(w), F.lag("value", 2).over(w), F.col("diff_order")
    )
    return g.select("entity_id", "series_id", "month", "value", F.col("diff_order").cast("int"), d.alias("diffed"))


def quarterly_lag_monthly(spark: SparkSession, root: str, max_lag: int = 4) -> DataFrame:
    """Target growth and its lags of 1..4 quarters on a monthly grid (a lag is 3 months)."""
    p = Panel(spark, root)
    g = target_growth(p.observations, p.catalog)
    b = g.groupBy("entity_id").agg(F.min("quarter").alias("q0"), F.max("quarter").alias("q1"))
    grid = b.select("entity_id", F.explode(month_sequence(F.col("q0"), F.add_months(F.col("q1"), 2))).alias("month"))
    j = grid.join(g.select("entity_id", F.col("quarter").alias("month"), "growth"), ["entity_id", "month"], "left")
    out = tf.lags(j, ["entity_id"], "month", "growth", range(1, max_lag + 1), name="growth_lag{k}", step=3)
    return out.select("entity_id", "month", "growth", *[f"growth_lag{k}" for k in range(1, max_lag + 1)])


def forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Carry the last known monthly value forward for series flagged for forward filling.

    The grid of an entity runs from its first to its last month with a valid value
    of any series; every flagged catalog series gets a row per grid month.
    """
    p = Panel(spark, root)
    cat = p.catalog
    allm = monthly_values(current_values(valid_observations(p.observations, cat)))
    b = allm.groupBy("entity_id").agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    grid = b.select("entity_id", F.explode(month_sequence(F.col("m0"), F.col("m1"))).alias("month"))
    # The flagged codes come from the catalog, a small fixed dimension read once.
    codes = sorted(r["series_id"] for r in select_series(cat, ffill_only=True).select("series_id").collect())
    cells = grid.withColumn("series_id", F.explode(F.array(*[F.lit(c) for c in codes]).cast("array<string>")))
    vals = allm.filter(F.col("series_id").isin(codes)).select("entity_id", "series_id", "month", "value")
    j = cells.join(vals, ["entity_id", "series_id", "month"], "left")
    return j.select(
        "entity_id", "series_id", "month", "value",
        tf.forward_fill("value", ["entity_id", "series_id"], "month").alias("filled"),
    )


def linear_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Target growth with interior gaps filled linearly by position (for charts)."""
    p = Panel(spark, root)
    g = target_growth(p.observations, p.catalog).select("entity_id", "quarter", "growth")
    s = tf.fill_grid_gaps(g, ["entity_id"], "quarter", 3, ["growth"]).drop("present")
    return tf.linear_interpolate(s, ["entity_id"], "quarter", "growth", "interpolated")


def zscore_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly indicator aggregates standardised per entity and series (sample sd)."""
    p = Panel(spark, root)
    q = quarterly_aggregate(monthly_series_values(p))
    return tf.zscore(q, ["entity_id", "series_id"], "value").select("entity_id", "series_id", "quarter", "value", "z")


def timeframe_filter(spark: SparkSession, root: str) -> DataFrame:
    """Target growth history cut to display windows 6M, YTD, 1Y, 5Y and Max from the latest quarter."""
    p = Panel(spark, root)
    g = target_growth(p.observations, p.catalog).filter(F.col("growth").isNotNull())
    mx = F.max("quarter").over(Window.partitionBy("entity_id"))
    g = g.withColumn("mx", mx)
    frames = F.array(
        F.struct(F.lit("6M").alias("t"), F.add_months(F.col("mx"), -6).alias("start")),
        F.struct(F.lit("YTD").alias("t"), F.trunc(F.col("mx"), "year").alias("start")),
        F.struct(F.lit("1Y").alias("t"), F.add_months(F.col("mx"), -12).alias("start")),
        F.struct(F.lit("5Y").alias("t"), F.add_months(F.col("mx"), -60).alias("start")),
        F.struct(F.lit("Max").alias("t"), F.lit(None).cast("date").alias("start")),
    )
    e = g.withColumn("f", F.explode(frames))
    keep = F.col("f.start").isNull() | (F.col("quarter") >= F.col("f.start"))
    return e.filter(keep).select(F.col("f.t").alias("timeframe"), "entity_id", "quarter", "growth")


def time_series_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Quarters assigned to ``k`` expanding-window folds: each fold trains only on earlier quarters.

    The distinct quarters form a calendar-sized table (bounded by the data span), so
    the global ordering window runs on a few hundred rows.
    """
    p = Panel(spark, root)
    g = target_growth(p.observations, p.catalog).filter(F.col("growth").isNotNull())
    qs = g.select("quarter").distinct()
    w = Window.orderBy("quarter")
    qs = qs.withColumn("pos", F.row_number().over(w) - 1).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()))
    size = F.floor(F.col("n") / (k + 1))
    folds = qs.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    start = F.col("n") - (F.lit(k) - F.col("fold") + 1) * size
    stop = F.col("n") - (F.lit(k) - F.col("fold")) * size - 1
    role = F.when(F.col("pos") < start, "train").when(F.col("pos") <= stop, "test")
    out = folds.withColumn("role", role).filter(F.col("role").isNotNull() & (size > 0))
    return out.select(F.col("fold").cast("int"), "quarter", "role")

"""Ingest of the raw observation feed: validation, quarantine, current values, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import SENTINEL
from panelcast.functions.calendar import month_start, quarter_start
from panelcast.functions.time import utc_date, utc_instant, utc_midnight_seconds
from panelcast.operators.clean import (
    current_values,
    in_span,
    is_monthly,
    normalize_code,
    select_series,
    valid_observations,
)
from panelcast.plans.common import Panel
from panelcast.session import run_folder


def classify_observations(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every raw row with its validation ``outcome`` (first failing test wins).

    Outcomes: unknown_series, missing_value, nan_value, sentinel,
    date_out_of_range, ok. The code is matched after trimming and upper casing.
    """
    codes = catalog.select(F.col("series_id").alias("code"), F.lit(True).alias("known"))
    obs = observations.withColumn("code", normalize_code(F.col("series_id")))
    j = obs.join(codes, "code", "left")
    v = F.col("value")
    outcome = (
        F.when(F.col("known").isNull(), "unknown_series")
        .when(v.isNull(), "missing_value")
        .when(F.isnan(v), "nan_value")
        .when(v == F.lit(SENTINEL), "sentinel")
        .when(~in_span(F.col("date")) | F.col("date").isNull(), "date_out_of_range")
        .otherwise("ok")
    )
    return j.withColumn("outcome", outcome).drop("known")


def ingest_observations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, quarantine bad rows, write the current value of every key.

    Writes under ``out_dir`` (a new run folder under the checkpoint root by default):
    ``quarantine/`` (bad rows with their reason, partitioned by reason),
    ``current/`` (one row per entity, series, date) and ``counts/`` (JSON: rows read,
    quarantined, written). Returns the written current-value table.
    """
    p = Panel(spark, root)
    out = out_dir or run_folder(spark, "ingest_observations")
    raw = p.observations
    classified = classify_observations(raw, p.catalog)
    bad = classified.filter(F.col("outcome") != "ok").withColumnRenamed("outcome", "reason").drop("code")
    bad.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/quarantine")

    cur = current_values(valid_observations(raw, p.catalog)).select(
        "entity_id", "series_id", "date", "value", "released_at", "first_released_at", "n_releases", "source"
    )
    cur.write.mode("overwrite").parquet(f"{out}/current")

    written = spark.read.parquet(f"{out}/current")
    counts = {
        "rows_read": raw.count(),
        # With no bad rows there is no file to take a schema from.
        "rows_quarantined": spark.read.schema(bad.schema).parquet(f"{out}/quarantine").count(),
        "rows_written": written.count(),
    }
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(f"{out}/counts")
    return written


def series_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per delivered series code and validation outcome; extra exact copies are 'repeat'.

    Exact copies are grouped on all columns (partial aggregation collapses them
    before the shuffle); one copy keeps its outcome and the rest count as repeats.
    """
    p = Panel(spark, root)
    cols = p.observations.columns
    groups = p.observations.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    classified = classify_observations(groups, p.catalog)
    tagged = classified.select(
        "series_id",
        F.explode(
            F.when(
                F.col("copies") > 1,
                F.array(
                    F.struct(F.col("outcome").alias("o"), F.lit(1).cast("long").alias("c")),
                    F.struct(F.lit("repeat").alias("o"), (F.col("copies") - 1).alias("c")),
                ),
            ).otherwise(F.array(F.struct(F.col("outcome").alias("o"), F.lit(1).cast("long").alias("c"))))
        ).alias("x"),
    )
    return tagged.groupBy("series_id", F.col("x.o").alias("outcome")).agg(F.sum("x.c").alias("n"))


def as_of_snapshot(spark: SparkSession, root: str, asof: str = "2020-06-30 23:59:59") -> DataFrame:
    """The observation data as known at instant ``asof`` (UTC).

    Only rows released at or before ``asof`` count; of those the latest release per
    key wins (ties to the larger value). The release filter runs before the
    aggregate, so revisions made later are never seen.
    """
    p = Panel(spark, root)
    obs = p.observations.filter(F.col("released_at") <= utc_instant(asof))
    cur = current_values(valid_observations(obs, p.catalog))
    return cur.select("entity_id", "series_id", "date", "value", "released_at")


def revision_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per series: keys, revised keys and the mean and max absolute first-to-current change."""
    p = Panel(spark, root)
    v = valid_observations(p.observations, p.catalog)
    per_key = v.groupBy("entity_id", "series_id", "date").agg(
        F.min(F.struct(F.col("released_at"), (-F.col("value")).alias("neg"), F.col("value"))).alias("first"),
        F.max(F.struct("released_at", "value")).alias("cur"),
        F.min("released_at").alias("t0"),
        F.max("released_at").alias("t1"),
    )
    rev = per_key.select(
        "series_id",
        (F.col("t1") > F.col("t0")).alias("revised"),
        F.abs(F.col("cur.value") - F.col("first.value")).alias("change"),
    )
    return rev.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("revised"), 1)).alias("n_revised"),
        F.avg(F.when(F.col("revised"), F.col("change"))).alias("mean_abs_revision"),
        F.max(F.when(F.col("revised"), F.col("change"))).alias("max_abs_revision"),
    )


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows released after their catalog lag allows, per series and release month.

    A value for a period is due on the first day of the month that lies
    ``release_lag + 1`` months after the month following the period's last month.
    """
    p = Panel(spark, root)
    cat = p.catalog.filter(is_monthly(F.col("frequency")) | (F.col("frequency") == "Q"))
    v = valid_observations(p.observations, cat)
    last_month = F.when(
        F.col("frequency") == "Q", F.add_months(quarter_start(F.col("date")), 2)
    ).otherwise(month_start(F.col("date")))
    due = F.add_months(last_month, F.col("release_lag") + 2)
    t = v.withColumn("due_s", utc_midnight_seconds(due)).withColumn("rel_s", F.unix_seconds("released_at"))
    late = t.filter(F.col("rel_s") >= F.col("due_s"))
    return late.groupBy(
        "series_id", month_start(utc_date(F.col("released_at"))).alias("release_month")
    ).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(F.floor((F.col("rel_s") - F.col("due_s")) / 86400)).cast("int").alias("max_days_late"),
    )


def approx_series_coverage(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct reporting entities (HyperLogLog, ``rsd``) per series and year."""
    p = Panel(spark, root)
    v = valid_observations(p.observations, p.catalog)
    return v.groupBy("series_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("entity_id", rsd).alias("n_entities"),
    )


def entity_panel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: tracked span, series present, latest target quarter, complete-month share.

    A month is complete when every monthly catalog series has a valid value dated in
    it. The number of monthly catalog series is counted once on the catalog (a small
    fixed dimension) and enters the plan as a literal.
    """
    p = Panel(spark, root)
    cat = p.catalog
    v = valid_observations(p.observations, cat).select(
        "entity_id", "series_id", "date", "frequency", "is_target"
    )
    span = v.groupBy("entity_id").agg(
        month_start(F.min("date")).alias("first_month"),
        month_start(F.max("date")).alias("last_month"),
        F.max(F.when(F.col("is_target"), F.col("date"))).alias("last_target_date"),
    )
    n_series = (
        v.select("entity_id", "series_id").distinct().groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_series"))
    )
    monthly = v.filter(is_monthly(F.col("frequency")))
    per_month = (
        monthly.select("entity_id", "series_id", month_start(F.col("date")).alias("month"))
        .distinct()
        .groupBy("entity_id", "month")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    need = select_series(cat, frequencies=("M",)).count()
    complete = per_month.groupBy("entity_id").agg(
        F.count(F.when(F.col("k") >= F.lit(need), 1)).alias("complete_months")
    )
    ent = p.entities.select("entity_id", F.trim(F.col("name")).alias("name"))
    out = ent.join(span, "entity_id", "left").join(n_series, "entity_id", "left").join(complete, "entity_id", "left")
    n_months = F.months_between(F.col("last_month"), F.col("first_month")) + 1
    return out.select(
        "entity_id",
        "name",
        "first_month",
        "last_month",
        F.coalesce(F.col("n_series"), F.lit(0)).cast("long").alias("n_series"),
        quarter_start(F.col("last_target_date")).alias("last_target_quarter"),
        F.when(F.col("first_month").isNotNull(), F.coalesce(F.col("complete_months"), F.lit(0)) / n_months).alias(
            "complete_share"
        ),
    )

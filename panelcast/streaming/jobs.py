"""Streaming jobs: current values, restated quarterly aggregates and release counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import quarter_start
from panelcast.functions.time import utc_date
from panelcast.operators.clean import is_monthly, monthly_values, normalize_code
from panelcast.operators.frequency import quarterly_aggregate
from panelcast.plans.ingest import classify_observations
from panelcast.session import run_folder
from panelcast.streaming.feed import (
    KEY,
    compact,
    current_values_handler,
    feed_path,
    merged_current,
    read_feed_stream,
    run_stream,
    stream_catalog,
    write_batch_partition,
)


def stream_current_values(
    spark: SparkSession, root: str, work_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None, max_batches: int | None = None,
) -> DataFrame:
    """Consume the feed as a stream and keep an upserted table of current values.

    ``work_dir`` holds the checkpoint, the change log, the quarantine and the
    compacted table; passing the same folder again resumes where the last run
    stopped. ``source`` defaults to the observation table under ``root``.
    """
    out = work_dir or run_folder(spark, "stream_current_values")
    cat = stream_catalog(spark, root)
    stream = read_feed_stream(spark, source or feed_path(root), files_per_batch)
    run_stream(spark, stream, current_values_handler(cat, out), f"{out}/checkpoint", max_batches)
    if max_batches is not None:
        return merged_current(spark.read.parquet(f"{out}/log"))
    return compact(spark, out).select(*KEY, "value", "released_at")


def stream_quarterly_panel(
    spark: SparkSession, root: str, work_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None, max_batches: int | None = None,
) -> DataFrame:
    """Keep quarterly aggregates of the monthly indicators current as releases stream in.

    Each batch updates the current-value log (partitioned by batch and quarter), then
    recomputes only the quarters its rows touch from the merged current values, and
    logs those restated quarters under its batch id. The log is read only for the
    touched quarters (a calendar-bounded list, so partition pruning skips the rest)
    and then semi-joined on entity, series and quarter. The panel is, per quarter,
    the restatement of the latest batch.
    """
    out = work_dir or run_folder(spark, "stream_quarterly_panel")
    catalog = stream_catalog(spark, root)
    cat = catalog.filter(is_monthly(F.col("frequency")))
    rules = cat.select("series_id", "rule")
    base_handler = current_values_handler(catalog, out, by_quarter=True, logged=cat)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        base_handler(batch, batch_id)
        c = classify_observations(batch, cat).filter(F.col("outcome") == "ok")
        touched = c.select("entity_id", F.col("code").alias("series_id"), quarter_start(F.col("date")).alias("quarter")).distinct()
        quarters = [r["quarter"] for r in touched.select("quarter").distinct().collect()]
        if not quarters:  # a batch without monthly rows restates nothing, and there may be no log yet
            batch.unpersist()
            return
        log = batch.sparkSession.read.parquet(f"{out}/log")
        log = log.filter(F.col("quarter").cast("date").isin(quarters)).drop("quarter")
        cur = merged_current(log)
        cur = cur.withColumn("quarter", quarter_start(F.col("date"))).join(touched, ["entity_id", "series_id", "quarter"], "left_semi")
        m = monthly_values(cur.drop("quarter"))
        q = quarterly_aggregate(m.select("entity_id", "series_id", "month", "value"), rules=rules, spine=False)
        write_batch_partition(q.select("entity_id", "series_id", "quarter", "value", "n_months"), f"{out}/quarters", batch_id)
        batch.unpersist()

    stream = read_feed_stream(spark, source or feed_path(root), files_per_batch)
    run_stream(spark, stream, handle, f"{out}/checkpoint", max_batches)
    log = spark.read.parquet(f"{out}/quarters")
    latest = log.groupBy("entity_id", "series_id", "quarter").agg(
        F.max(F.struct("batch_id", "value", "n_months")).alias("k")
    )
    return latest.select(
        "entity_id", "series_id", "quarter", F.col("k.value").alias("value"), F.col("k.n_months").cast("long").alias("n_months")
    )


def stream_release_counts(
    spark: SparkSession, root: str, work_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None, max_batches: int | None = None,
) -> DataFrame:
    """Streaming count of releases per series code and UTC release day (every row counts).

    Each batch logs partial counts per (series, day, entity) under its batch id; the
    final counts sum the log, so distinct entities stay exact across batches.
    """
    out = work_dir or run_folder(spark, "stream_release_counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(
            normalize_code(F.col("series_id")).alias("series_id"),
            utc_date(F.col("released_at")).alias("release_day"),
            "entity_id",
        ).agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("max_period"))
        write_batch_partition(part, f"{out}/counts", batch_id)

    stream = read_feed_stream(spark, source or feed_path(root), files_per_batch)
    run_stream(spark, stream, handle, f"{out}/checkpoint", max_batches)
    log = spark.read.parquet(f"{out}/counts")
    per_entity = log.groupBy("series_id", "release_day", "entity_id").agg(
        F.sum("n").alias("n"), F.max("max_period").alias("max_period")
    )
    return per_entity.groupBy("series_id", "release_day").agg(
        F.sum("n").alias("n_rows"), F.count("entity_id").alias("n_entities"), F.max("max_period").alias("max_period")
    )

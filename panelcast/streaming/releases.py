"""Streams that watch the releases themselves: bursts of releases, and releases that are overdue.

Both keep small logs under ``work_dir``, one partition for each batch. A batch that is replayed after a
restart replaces its own partition, and the results do not depend on the order of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import SPAN_END, SPAN_START
from panelcast.functions.calendar import month_start, quarter_start
from panelcast.functions.time import utc_date, utc_midnight_seconds
from panelcast.operators.clean import is_monthly, select_series, valid_observations
from panelcast.session import run_folder
from panelcast.streaming.feed import feed_path, read_feed_stream, run_stream, stream_catalog, write_batch_partition

RELEASES = "entity_id long, released_at timestamp, series_id string, date date, batch_id int"
FIRSTS = "entity_id long, series_id string, period date, released_at timestamp, batch_id int"
CLOCK = "latest timestamp, batch_id int"
ALERTS = "entity_id long, series_id string, period date, due timestamp, batch_id int"


def bursts(releases: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Group the rows of each entity into bursts whose release times lie less than ``gap_hours`` apart.

    Returns the burst of every row as ``burst_start`` beside its columns. Only the distinct release
    times of an entity are sorted, not its rows.
    """
    gap = F.lit(round(gap_hours * 3_600_000_000))
    by_time = Window.partitionBy("entity_id").orderBy("released_at")
    times = releases.select("entity_id", "released_at").distinct()
    before = F.lag("released_at").over(by_time)
    opens = before.isNull() | (F.unix_micros("released_at") - F.unix_micros(before) >= gap)
    times = times.withColumn("opened", F.when(opens, F.col("released_at")))
    times = times.withColumn("burst_start", F.last("opened", ignorenulls=True).over(by_time)).drop("opened")
    return releases.join(times, ["entity_id", "released_at"])


def release_bursts(
    spark: SparkSession, root: str, gap_hours: float = 24.0, work_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None, max_batches: int | None = None,
) -> DataFrame:
    """Bursts of releases of each entity, so that its nowcast runs once per burst and not per release.

    A row that arrives late extends its burst or joins two into one; none is dropped. Invalid rows
    neither start nor extend a burst, and repeated rows change nothing.
    """
    out = work_dir or run_folder(spark, "release_bursts")
    catalog = stream_catalog(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = valid_observations(batch, catalog)
        write_batch_partition(valid.select("entity_id", "released_at", "series_id", "date").distinct(), f"{out}/releases", batch_id)

    run_stream(spark, read_feed_stream(spark, source or feed_path(root), files_per_batch), handle, f"{out}/checkpoint", max_batches)
    rows = bursts(spark.read.schema(RELEASES).parquet(f"{out}/releases").drop("batch_id"), gap_hours)
    targets = select_series(catalog, target=True).select("series_id", F.lit(True).alias("target"))
    # A series counts once for each burst it is in, so its dates are counted first.
    series = rows.groupBy("entity_id", "burst_start", "series_id").agg(F.max("released_at").alias("burst_end"), F.count_distinct("date").alias("n"))
    return (
        series.join(targets, "series_id", "left")
        .groupBy("entity_id", "burst_start")
        .agg(
            F.max("burst_end").alias("burst_end"), F.count("*").alias("n_series"), F.sum("n").alias("n_values"),
            F.coalesce(F.max("target"), F.lit(False)).alias("has_target"),
        )
    )


def due_instant(period: F.Column, frequency: F.Column, release_lag: F.Column) -> F.Column:
    """When the value of a period must be out: a month after its usual release, at 00:00 UTC."""
    last_month = F.when(frequency == "Q", F.add_months(period, 2)).otherwise(period)
    return F.timestamp_seconds(utc_midnight_seconds(F.add_months(last_month, release_lag + 2)))


def overdue_periods(firsts: DataFrame, catalog: DataFrame, latest: F.Column) -> DataFrame:
    """Periods without a value by their due date, among those due at or before ``latest``.

    ``firsts`` holds the earliest release of each entity, series and period. A period is watched
    once an earlier one of its series was released before its due date.
    """
    keys = ["entity_id", "series_id"]
    quarterly = F.col("frequency") == "Q"
    known = firsts.join(catalog.select("series_id", "frequency", "release_lag"), "series_id")
    step = F.when(quarterly, 3).otherwise(1)
    # The first period that is due after this release: a due date always opens a month.
    after = F.add_months(month_start(utc_date(F.col("released_at"))), -(F.col("release_lag") + F.when(quarterly, 3).otherwise(1)))
    after = F.when(quarterly, quarter_start(F.add_months(after, 2))).otherwise(after)
    start = F.greatest(F.add_months("period", step), after, F.lit(SPAN_START).cast("date"))
    watched = known.groupBy(*keys, "frequency", "release_lag").agg(F.min(start).alias("start"))
    end = F.lit(SPAN_END).cast("date")
    months = F.when(F.col("start") <= end, F.sequence("start", end, F.expr("INTERVAL 1 MONTH")))
    watched = watched.select(*keys, "frequency", "release_lag", F.explode(months).alias("period"))
    watched = watched.filter(~F.coalesce(quarterly, F.lit(False)) | (F.col("period") == quarter_start(F.col("period"))))
    watched = watched.withColumn("due", due_instant(F.col("period"), F.col("frequency"), F.col("release_lag"))).filter(F.col("due") <= latest)
    late = F.col("released_at").isNull() | (F.col("released_at") >= F.col("due"))
    return watched.join(firsts, [*keys, "period"], "left").filter(late).select(*keys, "period", "due", "released_at")


def overdue_releases(
    spark: SparkSession, root: str, work_dir: str | None = None, source: str | None = None,
    files_per_batch: int | None = None, max_batches: int | None = None,
) -> DataFrame:
    """One alert for each period of a series that has no value by its due date.

    The latest release seen is the clock. An alert enters ``{work_dir}/alerts`` in the batch that moves the
    clock past the due date, and never again, also after a restart. The result adds when the value
    came at last, and leaves out alerts whose value was on time but reached the stream late.
    """
    out = work_dir or run_folder(spark, "overdue_releases")
    catalog = stream_catalog(spark, root).filter(is_monthly(F.col("frequency")) | (F.col("frequency") == "Q"))
    keys = ["entity_id", "series_id", "period"]

    def firsts() -> DataFrame:
        return spark.read.schema(FIRSTS).parquet(f"{out}/firsts").groupBy(*keys).agg(F.min("released_at").alias("released_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        period = F.when(F.col("frequency") == "Q", quarter_start(F.col("date"))).otherwise(month_start(F.col("date")))
        valid = valid_observations(batch, catalog).groupBy("entity_id", "series_id", period.alias("period"))
        write_batch_partition(valid.agg(F.min("released_at").alias("released_at")), f"{out}/firsts", batch_id)
        write_batch_partition(batch.agg(F.max("released_at").alias("latest")), f"{out}/clock", batch_id)
        batch.unpersist()
        latest = spark.read.schema(CLOCK).parquet(f"{out}/clock").agg(F.max("latest")).first()[0]
        alerts = overdue_periods(firsts(), catalog, F.lit(latest)).drop("released_at")
        if batch_id:
            raised = spark.read.schema(ALERTS).parquet(f"{out}/alerts").filter(F.col("batch_id") < batch_id)
            # Written to the same folder, so the rows are settled before the write begins.
            alerts = alerts.join(raised.select(*keys), keys, "left_anti").checkpoint()
        write_batch_partition(alerts, f"{out}/alerts", batch_id)

    run_stream(spark, read_feed_stream(spark, source or feed_path(root), files_per_batch), handle, f"{out}/checkpoint", max_batches)
    found = spark.read.schema(ALERTS).parquet(f"{out}/alerts").drop("batch_id").join(firsts(), keys, "left")
    days = F.floor((F.unix_seconds("released_at") - F.unix_seconds("due")) / 86400).cast("int")
    return found.filter(F.col("released_at").isNull() | (F.col("released_at") >= F.col("due"))).select(*keys, "due", "released_at", days.alias("days_late"))

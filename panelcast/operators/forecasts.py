"""Stored forecasts: current runs, errors against the actual target growth, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import SHOCK_EXTRA_DATES, SHOCK_YEARS

FORECAST_KEY = ("entity_id", "model", "label", "origin_month")


def latest_forecasts(archive: DataFrame) -> DataFrame:
    """One current forecast per (entity_id, model, label, origin_month).

    The latest ``run_at`` wins; ties go to the smaller forecast_id, then the smaller
    forecast. ``n_runs`` counts distinct forecast ids (exact copies count once).
    Aggregated with ``max(struct)`` so copies and re-runs collapse map-side.
    """
    pick = F.max(
        F.struct(
            F.col("run_at"),
            (-F.col("forecast_id")).alias("neg_id"),
            (-F.col("forecast")).alias("neg_forecast"),
            F.col("forecast"),
            F.col("target_quarter"),
            F.col("forecast_id"),
        )
    )
    g = archive.groupBy(*FORECAST_KEY).agg(
        pick.alias("k"), F.countDistinct("forecast_id").alias("n_runs")
    )
    return g.select(
        *FORECAST_KEY,
        F.col("k.target_quarter").alias("target_quarter"),
        F.col("k.forecast").alias("forecast"),
        F.col("k.run_at").alias("run_at"),
        F.col("k.forecast_id").alias("forecast_id"),
        "n_runs",
    )


def current_forecasts(archive: DataFrame) -> DataFrame:
    """Current forecasts without the run count (one cheap aggregate)."""
    pick = F.max(
        F.struct(
            F.col("run_at"),
            (-F.col("forecast_id")).alias("neg_id"),
            (-F.col("forecast")).alias("neg_forecast"),
            F.col("forecast"),
            F.col("target_quarter"),
        )
    )
    g = archive.groupBy(*FORECAST_KEY).agg(pick.alias("k"))
    return g.select(
        *FORECAST_KEY,
        F.col("k.target_quarter").alias("target_quarter"),
        F.col("k.forecast").alias("forecast"),
    )


def shock_mask(d: Column, years=SHOCK_YEARS, dates=SHOCK_EXTRA_DATES) -> Column:
    """True when quarter ``d`` lies in the shock window."""
    return F.year(d).isin(list(years)) | d.isin([F.lit(x).cast("date") for x in dates])


def keep_outside_shock(d: Column) -> Column:
    """Keep rows outside the shock window; rows with an unknown date are kept."""
    return d.isNull() | ~shock_mask(d)


def forecast_errors(current: DataFrame, actual: DataFrame) -> DataFrame:
    """Per-row errors: forecast minus actual growth of the target quarter.

    Rows without a forecast or without an actual are dropped.
    """
    f = current.filter(F.col("forecast").isNotNull())
    e = f.join(actual, ["entity_id", "target_quarter"])
    return e.select(
        *FORECAST_KEY,
        "target_quarter",
        "forecast",
        "actual",
        (F.col("forecast") - F.col("actual")).alias("error"),
    )


def with_samples(errors: DataFrame, date_col: str = "target_quarter") -> DataFrame:
    """Tag rows with sample 'all', and again with 'ex_shock' when outside the shock window.

    One pass with ``explode`` instead of a union of two scans.
    """
    samples = F.when(
        keep_outside_shock(F.col(date_col)), F.array(F.lit("all"), F.lit("ex_shock"))
    ).otherwise(F.array(F.lit("all")))
    return errors.withColumn("sample", F.explode(samples))

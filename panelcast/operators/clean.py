"""Validation and current values of the raw observation feed.

The feed holds one row per delivery: revisions deliver the same key again later,
exact repeats occur, codes arrive in lower case or padded, values may be missing,
NaN or a sentinel, and some dates fall far outside the data span. Every operator
downstream starts from the *current value* of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import SENTINEL, SPAN_END, SPAN_START
from panelcast.functions.calendar import month_start, quarter_start

# Validation outcomes, in the order they are tested (first match wins).
OUTCOMES = ("unknown_series", "missing_value", "nan_value", "sentinel", "date_out_of_range", "ok")


def normalize_code(c: Column) -> Column:
    """Series code as the catalog spells it: trimmed, upper case."""
    return F.upper(F.trim(c))


def value_present(v: Column) -> Column:
    """True when a value is usable: not null, not NaN, not the sentinel."""
    return v.isNotNull() & ~F.isnan(v) & (v != F.lit(SENTINEL))


def in_span(d: Column, start: str = SPAN_START, end: str = SPAN_END) -> Column:
    """True when a date lies inside the data span."""
    return d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog with normalised code, frequency and aggregation rule.

    ``rule`` is ``lower(trim(agg_rule))`` with ``mean`` for a null rule; a null
    frequency is kept as null (treated as monthly by the monthly operators).
    """
    return catalog.select(
        normalize_code(F.col("series_id")).alias("series_id"),
        "name",
        F.upper(F.trim(F.col("frequency"))).alias("frequency"),
        F.coalesce(F.lower(F.trim(F.col("agg_rule"))), F.lit("mean")).alias("rule"),
        "diff_order",
        "ar_lag",
        "release_lag",
        F.coalesce(F.col("ffill"), F.lit(False)).alias("ffill"),
        F.coalesce(F.col("is_target"), F.lit(False)).alias("is_target"),
    )


def is_monthly(freq: Column) -> Column:
    """Monthly series: frequency M, or null (taken as observed monthly)."""
    return freq.isNull() | (freq == F.lit("M"))


def select_series(
    catalog: DataFrame,
    frequencies: tuple[str, ...] | None = None,
    include_null_frequency: bool = True,
    target: bool | None = None,
    codes: tuple[str, ...] | None = None,
    ffill_only: bool = False,
) -> DataFrame:
    """Subset of the prepared catalog.

    ``frequencies`` keeps those codes (null frequency counts as monthly when
    ``include_null_frequency``); ``target`` True/False keeps only/no target series.
    """
    cond = F.lit(True)
    if frequencies is not None:
        f = F.col("frequency").isin(list(frequencies))
        if include_null_frequency:
            f = f | F.col("frequency").isNull()
        cond = cond & f
    if target is True:
        cond = cond & F.col("is_target")
    elif target is False:
        cond = cond & ~F.col("is_target")
    if codes is not None:
        cond = cond & F.col("series_id").isin(list(codes))
    if ffill_only:
        cond = cond & F.col("ffill")
    return catalog.filter(cond)


def valid_observations(observations: DataFrame, catalog: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Observation rows whose code is in ``catalog`` (prepared, possibly subset).

    Returns entity_id, series_id (normalised), date, value, released_at, source plus
    the catalog columns. Rows with a missing value are dropped unless
    ``keep_missing``, in which case their value becomes null. The catalog is a
    small fixed dimension; the planner broadcasts it by its size.
    """
    obs = observations.select(
        "entity_id",
        normalize_code(F.col("series_id")).alias("series_id"),
        "date",
        "value",
        "released_at",
        "source",
    ).filter(in_span(F.col("date")) & F.col("entity_id").isNotNull())
    if keep_missing:
        obs = obs.withColumn("value", F.when(value_present(F.col("value")), F.col("value")))
    else:
        obs = obs.filter(value_present(F.col("value")))
    return obs.join(catalog, "series_id")


def current_values(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (entity_id, series_id, date): the latest release, ties to the larger value.

    ``max(struct(released_at, value, ...))`` orders by release time then value and is
    partial-aggregatable, so repeated and revised rows collapse map-side before the
    shuffle, whatever share of the feed one key holds. ``n_releases`` counts the
    rows of the key and ``first_released_at`` is the earliest release.
    """
    keys = ["entity_id", "series_id", "date"]
    cur = F.max(F.struct("released_at", "value", "source"))
    grouped = valid.groupBy(*keys, *extra).agg(
        cur.alias("cur"),
        F.count(F.lit(1)).alias("n_releases"),
        F.min("released_at").alias("first_released_at"),
    )
    return grouped.select(
        *keys,
        *extra,
        F.col("cur.value").alias("value"),
        F.col("cur.released_at").alias("released_at"),
        F.col("cur.source").alias("source"),
        "first_released_at",
        "n_releases",
    )


def monthly_values(current: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One value per (entity_id, series_id, month): that of the earliest date in the month.

    Daily and weekly series reduce to their first observation of the month; monthly
    series delivered both on the first and the last day keep the first. Input dates
    are unique per key (current values), so ``n_obs`` counts distinct dates.
    """
    m = current.withColumn("month", month_start(F.col("date")))
    g = m.groupBy("entity_id", "series_id", "month", *extra).agg(
        F.min(F.struct("date", "value")).alias("first"),
        F.count(F.lit(1)).alias("n_obs"),
    )
    return g.select(
        "entity_id",
        "series_id",
        "month",
        *extra,
        F.col("first.date").alias("first_date"),
        F.col("first.value").alias("value"),
        "n_obs",
    )


def quarterly_levels(current: DataFrame) -> DataFrame:
    """Quarterly level of a series: value of the latest date in each quarter.

    Input rows carry entity_id, date, value (non-null); output entity_id, quarter, level.
    """
    q = current.withColumn("quarter", quarter_start(F.col("date")))
    g = q.groupBy("entity_id", "quarter").agg(F.max(F.struct("date", "value")).alias("last"))
    return g.select("entity_id", "quarter", F.col("last.value").alias("level"))

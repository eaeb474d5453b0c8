"""Calendar spines and edges: quarter grids, months to append, labels, dummies, release edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import (
    month_in_quarter,
    month_sequence,
    month_start,
    months_to_complete,
    quarter_sequence,
    quarter_start,
    year_quarter,
)
from panelcast.operators.clean import (
    current_values,
    monthly_values,
    select_series,
    valid_observations,
)
from panelcast.operators.targets import target_levels
from panelcast.plans.common import Panel
from panelcast.session import run_folder


def complete_quarter_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every quarter between an entity's first and last valid observation, flagged if it has data."""
    p = Panel(spark, root)
    v = valid_observations(p.observations, p.catalog).select(
        "entity_id", quarter_start(F.col("date")).alias("quarter")
    )
    counts = v.groupBy("entity_id", "quarter").agg(F.count(F.lit(1)).alias("n_rows"))
    bounds = counts.groupBy("entity_id").agg(F.min("quarter").alias("q0"), F.max("quarter").alias("q1"))
    spine = bounds.select("entity_id", F.explode(quarter_sequence(F.col("q0"), F.col("q1"))).alias("quarter"))
    out = spine.join(counts, ["entity_id", "quarter"], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return out.select(
        "entity_id", "quarter", year_quarter(F.col("quarter")).alias("year_quarter"), n.alias("n_rows"),
        (n > 0).alias("has_data"),
    )


def latest_monthly_month(p: Panel) -> DataFrame:
    """entity_id, max_month: month of the latest valid row of a monthly series."""
    cat = select_series(p.catalog, frequencies=("M",))
    v = valid_observations(p.observations, cat)
    return v.groupBy("entity_id").agg(month_start(F.max("date")).alias("max_month"))


def months_to_append(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, the empty months to append: finish the latest quarter plus one more."""
    m = latest_monthly_month(Panel(spark, root))
    k = months_to_complete(F.col("max_month"))
    return m.select(
        "entity_id",
        "max_month",
        k.alias("months_to_add"),
        F.sequence(
            F.add_months(F.col("max_month"), 1), F.add_months(F.col("max_month"), k), F.expr("INTERVAL 1 MONTH")
        ).alias("new_months"),
    )


def as_of_spine(spark: SparkSession, root: str, asof: str = "2024-11-15") -> DataFrame:
    """Monthly spine per entity, extended to the last month of the quarter of ``asof`` + 3 months."""
    p = Panel(spark, root)
    cat = select_series(p.catalog, frequencies=("M",))
    v = valid_observations(p.observations, cat)
    b = v.groupBy("entity_id").agg(
        month_start(F.min("date")).alias("first"), month_start(F.max("date")).alias("last")
    )
    horizon = F.add_months(quarter_start(F.add_months(F.lit(asof).cast("date"), 3)), 2)
    s = b.select(
        "entity_id", "last", F.explode(month_sequence(F.col("first"), F.greatest(F.col("last"), horizon))).alias("month")
    )
    return s.select("entity_id", "month", (F.col("month") > F.col("last")).alias("appended"))


def quarter_labels(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of every distinct origin month of the forecast archive."""
    o = Panel(spark, root).archive.select("origin_month").distinct()
    q = quarter_start(F.col("origin_month"))
    pos = month_in_quarter(F.col("origin_month"))
    return o.select(
        "origin_month",
        q.alias("quarter"),
        pos.alias("pos"),
        F.concat(F.lit("m"), pos.cast("string")).alias("pos_label"),
        year_quarter(F.col("origin_month")).alias("year_quarter"),
        F.add_months(q, 2).alias("quarter_last_month"),
        F.add_months(q, 3).alias("next_quarter"),
        (F.quarter(F.col("origin_month")) % 4 + 1).cast("int").alias("next_quarter_number"),
    )


def recession_months(events: DataFrame) -> DataFrame:
    """Distinct months covered by recession events (the calendar is a small fixed table)."""
    r = events.filter(F.lower(F.trim(F.col("kind"))) == "recession")
    return r.select(
        F.explode(month_sequence(month_start(F.col("start_month")), month_start(F.col("end_month")))).alias("month")
    ).distinct()


def event_dummy(spark: SparkSession, root: str) -> DataFrame:
    """Monthly recession dummy per entity over its valid span: 1.0 in recession months, else 0.0."""
    p = Panel(spark, root)
    v = valid_observations(p.observations, p.catalog)
    b = v.groupBy("entity_id").agg(month_start(F.min("date")).alias("first"), month_start(F.max("date")).alias("last"))
    s = b.select("entity_id", F.explode(month_sequence(F.col("first"), F.col("last"))).alias("month"))
    rec = recession_months(p.events).withColumn("hit", F.lit(1.0))
    out = s.join(F.broadcast(rec), "month", "left")
    return out.select("entity_id", "month", F.coalesce(F.col("hit"), F.lit(0.0)).alias("dummy"))


def edge_monthly_values(p: Panel, target: bool | None = False) -> DataFrame:
    """Monthly values of monthly series (non-target by default)."""
    cat = select_series(p.catalog, frequencies=("M",), target=target)
    return monthly_values(current_values(valid_observations(p.observations, cat)))


def entity_end_month(monthly: DataFrame) -> DataFrame:
    """entity_id, end_month: latest monthly month plus the months-to-complete rule."""
    e = monthly.groupBy("entity_id").agg(F.max("month").alias("max_month"))
    return e.select("entity_id", F.add_months(F.col("max_month"), months_to_complete(F.col("max_month"))).alias("end_month"))


def release_map(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per entity and indicator, the months to estimate after the last value up to the entity end.

    Also writes the map as JSON lines under ``out_dir`` (a new run folder by default): one
    object per entity, ``{"entity_id": .., "months": {code: [months]}}``.
    """
    p = Panel(spark, root)
    m = edge_monthly_values(p)
    last = m.groupBy("entity_id", "series_id").agg(F.max("month").alias("last_month"))
    j = last.join(entity_end_month(m), "entity_id")
    out = j.select(
        "entity_id",
        "series_id",
        month_sequence(F.add_months(F.col("last_month"), 1), F.col("end_month")).alias("months"),
    ).filter(F.size("months") > 0)
    write_release_map_json(out, out_dir or run_folder(spark, "release_map"))
    return out


def write_release_map_json(release: DataFrame, out_dir: str) -> None:
    """Write one JSON object per entity mapping series code to its list of months."""
    per_entity = release.groupBy("entity_id").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("series_id", F.transform("months", lambda d: F.date_format(d, "yyyy-MM-dd")))))
        ).alias("months")
    )
    per_entity.write.mode("overwrite").json(out_dir)


def release_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and monthly indicator: last released month and the months still to estimate."""
    p = Panel(spark, root)
    cat = select_series(p.catalog, frequencies=("M",))
    m = monthly_values(current_values(valid_observations(p.observations, cat)))
    last = m.groupBy("entity_id", "series_id").agg(F.max("month").alias("last_month"))
    ends = m.groupBy("entity_id").agg(F.max("month").alias("mx")).select(
        "entity_id", F.add_months(quarter_start(F.col("mx")), 5).alias("end_month")
    )
    names = cat.select("series_id", "name")
    j = last.join(ends, "entity_id").join(names, "series_id")
    open_ = F.col("last_month") < F.col("end_month")
    return j.select(
        "entity_id",
        "series_id",
        "name",
        "last_month",
        F.when(open_, F.add_months(F.col("last_month"), 1)).alias("first_missing"),
        F.when(open_, F.col("end_month")).alias("last_missing"),
        F.when(open_, F.months_between(F.col("end_month"), F.col("last_month"))).otherwise(0).cast("int").alias("n_missing"),
    ).orderBy("entity_id", "name")


def recent_missing_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Quarters to forecast: the target is missing and the quarter is among the latest four."""
    p = Panel(spark, root)
    v = valid_observations(p.observations, select_series(p.catalog, frequencies=("M",)))
    b = v.groupBy("entity_id").agg(month_start(F.min("date")).alias("first"), month_start(F.max("date")).alias("mx"))
    b = b.select(
        "entity_id",
        quarter_start(F.col("first")).alias("q0"),
        quarter_start(F.add_months(F.col("mx"), months_to_complete(F.col("mx")))).alias("q1"),
    )
    s = b.select("entity_id", F.col("q1"), F.explode(quarter_sequence(F.col("q0"), F.col("q1"))).alias("quarter"))
    s = s.filter(F.col("quarter") > F.add_months(F.col("q1"), -12))
    lv = target_levels(p.observations, p.catalog)
    out = s.join(lv, ["entity_id", "quarter"], "left_anti")
    return out.select("entity_id", "quarter")


def trim_to_complete_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Monthly values of all series up to two months after each entity's last target month."""
    p = Panel(spark, root)
    m = monthly_values(
        current_values(valid_observations(p.observations, p.catalog), extra=("is_target",)), extra=("is_target",)
    )
    t = m.filter(F.col("is_target")).groupBy("entity_id").agg(F.max("month").alias("t"))
    out = m.join(t, "entity_id").filter(F.col("month") <= F.add_months(F.col("t"), 2))
    return out.select("entity_id", "series_id", "month", "value")

"""The quarterly target: current levels, annualised log growth and actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import GROWTH_SCALE
from panelcast.operators.clean import (
    current_values,
    prepare_catalog,
    quarterly_levels,
    select_series,
    valid_observations,
)
from panelcast.sources.tables import read_table


def target_current(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current values of the target series (valid rows, latest release per date)."""
    target = select_series(catalog, target=True)
    return current_values(valid_observations(observations, target))


def log_growth(levels: DataFrame, level: str = "level", order: str = "quarter") -> DataFrame:
    """Annualised log growth ``400*(ln x_t - ln x_prev)`` over the rows that have a level.

    The previous row is the previous quarter with a level, so gaps are bridged. Null
    for the first row and when either level is not positive.
    """
    w = Window.partitionBy("entity_id").orderBy(order)
    prev = F.lag(F.col(level), 1).over(w)
    g = F.when(
        (F.col(level) > 0) & (prev > 0), F.lit(GROWTH_SCALE) * (F.log(F.col(level)) - F.log(prev))
    )
    return levels.withColumn("growth", g)


def target_levels(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quarterly target level per entity: value of the latest valid date in the quarter."""
    return quarterly_levels(target_current(observations, catalog))


def target_growth(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """entity_id, quarter, level, growth for every quarter with a target level."""
    return log_growth(target_levels(observations, catalog))


def load_target_growth(spark: SparkSession, root: str) -> DataFrame:
    """Target growth read from the tables under ``root``."""
    obs = read_table(spark, root, "observations")
    cat = prepare_catalog(read_table(spark, root, "series_catalog"))
    return target_growth(obs, cat)


def actuals(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """entity_id, target_quarter, actual: non-null target growth per quarter."""
    g = target_growth(observations, catalog)
    return g.filter(F.col("growth").isNotNull()).select(
        "entity_id", F.col("quarter").alias("target_quarter"), F.col("growth").alias("actual")
    )

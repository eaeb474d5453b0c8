"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (never inference) keeps types stable across files
and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("released_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("agg_rule", T.StringType()),
        T.StructField("diff_order", T.IntegerType()),
        T.StructField("ar_lag", T.IntegerType()),
        T.StructField("release_lag", T.IntegerType()),
        T.StructField("ffill", T.BooleanType()),
        T.StructField("is_target", T.BooleanType()),
        T.StructField("unit", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

ENTITIES_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("first_month", T.DateType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

FORECAST_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("origin_month", T.DateType()),
        T.StructField("target_quarter", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("run_at", T.TimestampType()),
    ]
)

EVENT_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("start_month", T.DateType()),
        T.StructField("end_month", T.DateType()),
        T.StructField("label", T.StringType()),
    ]
)

MODEL_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("model_a", T.StringType()),
        T.StructField("label_a", T.StringType()),
        T.StructField("model_b", T.StringType()),
        T.StructField("label_b", T.StringType()),
        T.StructField("criterion", T.StringType()),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "series_catalog": CATALOG_SCHEMA,
    "entities": ENTITIES_SCHEMA,
    "forecast_archive": FORECAST_ARCHIVE_SCHEMA,
    "event_calendar": EVENT_CALENDAR_SCHEMA,
    "model_pairs": MODEL_PAIRS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))

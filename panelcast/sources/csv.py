"""Wide monthly CSV files: read them as observation rows, write result tables as CSV.

Many teams keep a small panel as one wide CSV per entity: a ``date`` column and one
column per series, missing cells written as ``NA``. ``read_wide_csv`` turns such files
into the long observation layout of the feed (entity_id, series_id, date, value,
released_at, source, note), so every job runs on them unchanged. Result tables go
out as CSV with a header through ``write_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.time import utc_instant
from panelcast.operators.clean import normalize_code

# Cell texts that mean "no value" in the files.
MISSING_TEXTS = ("NA", "")


def read_wide_csv(
    spark: SparkSession,
    path: str,
    catalog: DataFrame,
    released_at: str,
    entity_id: int | None = None,
    date_col: str = "date",
    source: str = "csv",
) -> DataFrame:
    """Long observation rows from wide CSV files (one column per series).

    ``path`` may name one file, a folder or a glob. A column is matched to a catalog
    series by its code or its analytic name (case and blanks do not matter); other
    columns are dropped. Cells are read as text and converted with ``try_cast``, so a
    cell that is not a number becomes a missing value instead of failing the read;
    the feed's validation then treats it like any other missing value. Files carry no
    release times, so every row gets ``released_at`` (UTC). The entity comes from an
    ``entity_id`` column when the files have one, else from ``entity_id``.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("nullValue", "NA").csv(path)
    series_cols = [c for c in raw.columns if c not in (date_col, "entity_id")]
    if "entity_id" in raw.columns:
        ent = F.expr("try_cast(entity_id AS BIGINT)")
    elif entity_id is not None:
        ent = F.lit(entity_id).cast("long")
    else:
        raise ValueError("the files have no entity_id column; pass entity_id")
    long = raw.select(
        ent.alias("entity_id"),
        F.expr(f"try_cast(`{date_col}` AS DATE)").alias("date"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("cell")) for c in series_cols])
        ).alias("kv"),
    )
    cat = catalog.select(
        normalize_code(F.col("series_id")).alias("series_id"),
        normalize_code(F.col("name")).alias("name_key"),
    )
    # A header matching one series' code and another's name means the code.
    by_code = cat.select("series_id", F.col("series_id").alias("key"), F.lit(0).alias("rank"))
    by_name = cat.select("series_id", F.col("name_key").alias("key"), F.lit(1).alias("rank"))
    keys = (
        by_code.unionByName(by_name)
        .groupBy("key")
        .agg(F.min(F.struct("rank", "series_id")).alias("m"))
        .select("key", F.col("m.series_id").alias("series_id"))
    )
    cell = F.trim(F.col("kv.cell"))
    rows = long.select(
        "entity_id",
        "date",
        normalize_code(F.col("kv.column")).alias("key"),
        F.when(~cell.isin(*MISSING_TEXTS), F.expr("try_cast(trim(kv.cell) AS DOUBLE)")).alias("value"),
    )
    # The catalog is a small fixed dimension; the planner broadcasts it by size.
    j = rows.join(keys, "key")
    return j.select(
        "entity_id",
        "series_id",
        "date",
        "value",
        utc_instant(released_at).alias("released_at"),
        F.lit(source).alias("source"),
        F.lit(None).cast("string").alias("note"),
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header; ``single_file`` only for small result tables."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)

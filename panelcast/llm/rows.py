"""Carrying whole table rows through a function on texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carried(table: DataFrame, text_column: str) -> DataFrame:
    """``row`` with all columns in one struct, and ``text``: no column name can clash with a result's."""
    return table.select(F.struct(*(F.col(f"`{c}`") for c in table.columns)).alias("row"), F.col(f"`{text_column}`").alias("text"))


def restored(found: DataFrame, columns: list[str], text_column: str, length_column: str = "n_chars") -> DataFrame:
    """The table's columns again, with the text as it is now and its length, where the table has one, to match."""
    now = {text_column: F.col("text"), length_column: F.length("text").cast("long")}
    return found.select(*((now[c] if c in now else F.col(f"row.`{c}`")).alias(c) for c in columns))

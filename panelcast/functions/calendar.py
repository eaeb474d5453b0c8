"""Calendar expressions on DATE columns.

All results stay DATE (``date_trunc`` returns a timestamp, so it is wrapped).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column) -> Column:
    """First day of the month of ``c``."""
    return F.trunc(c, "MM")


def quarter_start(c: Column) -> Column:
    """First day of the quarter of ``c``."""
    return F.trunc(c, "quarter")


def month_in_quarter(c: Column) -> Column:
    """Position 1, 2 or 3 of the month of ``c`` within its quarter."""
    return ((F.month(c) - 1) % 3 + 1).cast("int")


def year_quarter(c: Column) -> Column:
    """Label such as ``2019Q4``."""
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def months_to_complete(c: Column) -> Column:
    """Months to append after month ``c`` to finish its quarter and one more: 3, 4 or 5."""
    return (F.pmod(F.lit(3) - F.month(c) % 3, F.lit(3)) + 3).cast("int")


def month_index(c: Column) -> Column:
    """Months since 1970-01 as an integer, for range windows over months."""
    return ((F.year(c) - 1970) * 12 + F.month(c) - 1).cast("int")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months from month start ``earlier`` to month start ``later``."""
    return (month_index(later) - month_index(earlier)).cast("int")


def month_sequence(start: Column, stop: Column) -> Column:
    """Array of month starts from ``start`` to ``stop`` inclusive (empty if stop < start)."""
    return F.when(
        stop >= start, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def quarter_sequence(start: Column, stop: Column) -> Column:
    """Array of quarter starts from ``start`` to ``stop`` inclusive."""
    return F.when(
        stop >= start, F.sequence(start, stop, F.expr("INTERVAL 3 MONTH"))
    ).otherwise(F.array().cast("array<date>"))

"""Readers and writers for the panel's tables."""

from panelcast.sources.csv import read_wide_csv, write_csv
from panelcast.sources.tables import (
    CATALOG_SCHEMA,
    ENTITIES_SCHEMA,
    EVENT_CALENDAR_SCHEMA,
    FORECAST_ARCHIVE_SCHEMA,
    MODEL_PAIRS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    read_table,
    table_path,
)

__all__ = [
    "CATALOG_SCHEMA",
    "ENTITIES_SCHEMA",
    "EVENT_CALENDAR_SCHEMA",
    "FORECAST_ARCHIVE_SCHEMA",
    "MODEL_PAIRS_SCHEMA",
    "OBSERVATIONS_SCHEMA",
    "read_table",
    "read_wide_csv",
    "table_path",
    "write_csv",
]

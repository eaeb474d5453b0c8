"""Loading helpers shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.clean import prepare_catalog
from panelcast.sources.tables import read_table


@dataclass
class Panel:
    """The input tables of one data folder, read lazily with declared schemas."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @property
    def catalog(self) -> DataFrame:
        return prepare_catalog(self.table("series_catalog"))

    @property
    def archive(self) -> DataFrame:
        return self.table("forecast_archive")

    @property
    def entities(self) -> DataFrame:
        return self.table("entities")

    @property
    def events(self) -> DataFrame:
        return self.table("event_calendar")

    @property
    def pairs(self) -> DataFrame:
        return self.table("model_pairs")


@dataclass
class AsKnownPanel(Panel):
    """A panel whose observation rows are given (for example the data as known at origins).

    The other tables are read from ``root`` as usual; every job that takes a panel
    then runs on ``rows`` instead of the whole feed.
    """

    rows: DataFrame | None = None

    @property
    def observations(self) -> DataFrame:
        return self.rows if self.rows is not None else self.table("observations")

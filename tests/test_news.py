"""News behind nowcast revisions, and how vintages carry on with later deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelcast.plans import news
from panelcast.plans.common import Panel
from tests.conftest import data_dir

SERIES = ["OUTQ", "BLDS", "TRBL", "INPR", "HSTR", "CAPU", "DORD", "UNRT", "SPREAD", "REFIT"]


class Late(Panel):
    """The panel without any release of INPR in December 2018 and with other values from January 2019 on."""

    @property
    def observations(self):
        code, month = F.upper(F.trim("series_id")), F.trunc("released_at", "MM")
        rows = super().observations.filter((code != "INPR") | (month != F.lit("2018-12-01").cast("date")))
        return rows.withColumn("value", F.when(month >= F.lit("2019-01-01").cast("date"), -F.col("value")).otherwise(F.col("value")))


def test_impacts_add_up_and_come_from_released_series(spark, monkeypatch):
    root = data_dir("sf0.001")
    plain = news.nowcast_news(spark, root, quarter="2018-10-01").toPandas()
    monkeypatch.setattr(news, "Panel", Late)
    late = news.nowcast_news(spark, root, quarter="2018-10-01").toPandas()
    for found in (plain, late):
        assert len(found)
        for _, rows in found.groupby(["entity_id", "origin_month"]):
            assert sorted(rows["driver"]) == sorted(SERIES)
            assert rows["impact"].sum() == pytest.approx((rows["nowcast"] - rows["previous"]).iloc[0], abs=1e-9)
    december = dt.date(2018, 12, 1)
    inpr = lambda t: t[(t["driver"] == "INPR") & (t["origin_month"] == december)]["impact"].abs()
    assert (inpr(late) < 1e-9).all()
    november = lambda t: t[t["origin_month"] != december].sort_values(["entity_id", "driver"])["impact"].tolist()
    assert november(late) == pytest.approx(november(plain), abs=1e-9)

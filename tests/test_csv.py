"""Wide CSV source and CSV sink: exact round trips and odd cells."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.operators.clean import current_values, monthly_values, select_series, valid_observations
from panelcast.plans import scoring
from panelcast.plans.common import Panel
from panelcast.sources.csv import read_wide_csv, write_csv
from tests.conftest import data_dir


def monthly_long(obs, catalog):
    cat = select_series(catalog, frequencies=("M",), target=False)
    m = monthly_values(current_values(valid_observations(obs, cat), extra=("name",)), extra=("name",))
    return m.select("entity_id", "series_id", "name", "month", "value")


def test_wide_csv_round_trip(spark):
    p = Panel(spark, data_dir("sf0.001"))
    long = monthly_long(p.observations, p.catalog)
    names = sorted(r["name"] for r in select_series(p.catalog, frequencies=("M",), target=False).collect())
    wide = long.groupBy("entity_id", F.col("month").alias("date")).pivot("name", names).agg(F.first("value"))
    out = tempfile.mkdtemp(prefix="panelcast-csv-")
    write_csv(wide, f"{out}/wide")
    back = read_wide_csv(spark, f"{out}/wide", p.catalog, released_at="2025-01-20 00:00:00")
    got = monthly_long(back, p.catalog).select("entity_id", "series_id", "month", "value")
    want = long.select("entity_id", "series_id", "month", "value")
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_wide_csv_odd_cells(spark):
    p = Panel(spark, data_dir("sf0.001"))
    cat = p.catalog.select("series_id", "name").collect()
    code, name = cat[0]["series_id"], cat[1]["name"]
    path = os.path.join(tempfile.mkdtemp(prefix="panelcast-csv-"), "one.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["date", f" {code.lower()} ", name.upper(), "NOT_A_SERIES"])
        w.writerow(["2020-01-01", "1.5", "NA", "9"])
        w.writerow(["2020-02-01", "", "abc", "9"])
        w.writerow(["not a date", "2", "3", "9"])
        w.writerow(["2020-03-01", " 4e2 ", "-1", "9"])
    rows = read_wide_csv(spark, path, p.catalog, released_at="2025-01-20 00:00:00", entity_id=7).collect()
    got = {(r["series_id"], str(r["date"])): r["value"] for r in rows}
    second = cat[1]["series_id"]
    assert got == {
        (code, "2020-01-01"): 1.5,
        (second, "2020-01-01"): None,
        (code, "2020-02-01"): None,
        (second, "2020-02-01"): None,
        (code, "None"): 2.0,
        (second, "None"): 3.0,
        (code, "2020-03-01"): 400.0,
        (second, "2020-03-01"): -1.0,
    }
    assert {r["entity_id"] for r in rows} == {7}
    assert {str(r["released_at"]) for r in rows} == {"2025-01-20 00:00:00"}


def test_wide_csv_needs_an_entity(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="panelcast-csv-"), "one.csv")
    with open(path, "w") as fh:
        fh.write("date,x\n2020-01-01,1\n")
    p = Panel(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError):
        read_wide_csv(spark, path, p.catalog, released_at="2025-01-20 00:00:00")


def test_metric_csv_files_match_metrics(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="panelcast-metrics-")
    table = scoring.export_metric_csv(spark, root, out).collect()
    want = {(r["model"], r["label"], r["sample"]): r for r in scoring.rmsfe_mae(spark, root).collect()}
    assert len(table) == len(want) > 0
    for sample in ("all", "ex_shock"):
        files = glob.glob(f"{out}/rmsfe_{sample}/*.csv")
        assert len(files) == 1
        with open(files[0]) as fh:
            rows = list(csv.DictReader(fh))
        assert len(rows) == sum(1 for k in want if k[2] == sample)
        for r in rows:
            w = want[(r["model"], r["label"], sample)]
            assert int(r["n"]) == w["n"]
            assert float(r["rmsfe"]) == pytest.approx(w["rmsfe"], rel=1e-12)

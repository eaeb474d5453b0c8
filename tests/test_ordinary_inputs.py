"""Jobs on ordinary inputs that lack something: no bad rows, no monthly rows, part files."""

import datetime as dt
import json
import os

from panelcast.plans.calendar import release_map
from panelcast.plans.ingest import ingest_observations
from panelcast.sources.tables import OBSERVATIONS_SCHEMA, read_table
from panelcast.streaming.feed import is_folder, read_feed_stream
from panelcast.streaming.jobs import stream_quarterly_panel
from tests.conftest import data_dir


def small_feed(spark, folder, rows):
    """A data folder with the given observations beside the real small tables."""
    root = data_dir("sf0.001")
    for name in os.listdir(root):
        if name != "observations.parquet":
            os.symlink(f"{root}/{name}", f"{folder}/{name}")
    spark.createDataFrame(rows, OBSERVATIONS_SCHEMA).write.parquet(f"{folder}/observations.parquet")
    return str(folder)


def observation(spark, frequency, day):
    catalog = read_table(spark, data_dir("sf0.001"), "series_catalog")
    code = catalog.where(catalog.frequency == frequency).orderBy("series_id").first().series_id
    return (1, code, day, 1.5, dt.datetime(2024, 2, 1), "feed_a", None)


def test_feed_without_bad_rows_is_ingested(spark, tmp_path):
    root = small_feed(spark, tmp_path, [observation(spark, "M", dt.date(2024, 1, 1))])
    out = f"{tmp_path}/out"
    assert ingest_observations(spark, root, out).count() == 1
    assert spark.read.json(f"{out}/counts").first().rows_quarantined == 0


def test_table_of_part_files_streams_from_a_path_with_a_scheme(spark, tmp_path):
    root = small_feed(spark, tmp_path, [observation(spark, "M", dt.date(2024, 1, 1))])
    path = f"file:{root}/observations.parquet"
    assert is_folder(spark, path) and not is_folder(spark, f"{path}/none")
    query = read_feed_stream(spark, path).writeStream.format("memory").queryName("part_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("part_files").count() == 1


def test_first_batch_may_lack_monthly_rows(spark, tmp_path):
    root = small_feed(spark, tmp_path, [observation(spark, "D", dt.date(2024, 1, 2))])
    spark.createDataFrame([observation(spark, "M", dt.date(2024, 1, 1))], OBSERVATIONS_SCHEMA).write.mode("append").parquet(f"{root}/observations.parquet")
    assert stream_quarterly_panel(spark, root, files_per_batch=1).count() == 1


def test_release_map_is_written_as_one_object_for_each_entity(spark, tmp_path):
    found = release_map(spark, data_dir("sf0.001"), f"{tmp_path}/map")
    written = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/map").collect()]
    assert {x["entity_id"] for x in written} == {r.entity_id for r in found.select("entity_id").distinct().collect()}
    assert sum(len(x["months"]) for x in written) == found.count()

"""Session helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.llm.text_model import train_text_model
from panelcast.session import brief_shuffles, checkpoint_root


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_") and name.endswith(".data")}


def test_shuffle_files_go_when_a_step_ends(spark):
    checkpoint_root(spark)
    before = shuffle_files(spark)
    with brief_shuffles(spark):
        counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().checkpoint()
        assert not shuffle_files(spark) - before
    assert counts.count() == 7


def test_training_a_text_model_keeps_no_large_shuffle(spark):
    table = spark.createDataFrame([(i, f"a b c {i % 5}") for i in range(50)], "doc_id long, text string")
    before = shuffle_files(spark)
    train_text_model(table)
    assert len(shuffle_files(spark) - before) <= 4

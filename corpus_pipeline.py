"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder with
the corpus tables. ``run`` writes what a stage returns to the shared folder of the session and
reads it back for the next one, so a lost executor costs no more than its own stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.contamination import find_passages, without_passages
from panelcast.llm.line_dedup import dedup_lines
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.packing import pack
from panelcast.llm.quality import judge_lines
from panelcast.llm.queries import read
from panelcast.llm.rows import restored
from panelcast.session import run_folder

HAS_WORD = r"[^\x20\x09-\x0D]"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and the documents that fail or lose too much."""
    return restored(judge_lines(docs).where("kept"), docs.columns, "text")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all equal or nearly equal lines; documents left without a word go."""
    left = dedup_lines(docs).select("doc_id", "text").where(F.col("text").rlike(HAS_WORD))
    others = docs.drop("text")
    found = others.join(left, "doc_id")
    return found.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents left without a word go."""
    clean = without_passages(find_passages(docs, read(spark, sf_dir, "benchmark")))
    return restored(clean.where(F.col("text").rlike(HAS_WORD)), docs.columns, "text")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a sequence of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

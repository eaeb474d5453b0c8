"""Ready-made jobs over the tables of a text corpus.

Each takes the session and the folder that holds ``documents``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_pairs import decode_ids, encode_texts
from panelcast.llm.contamination import find_passages, words_covered
from panelcast.llm.hard_negatives import mine_negatives, quantised
from panelcast.llm.language import identify_language, train_languages
from panelcast.llm.licenses import find_licenses, train_licenses
from panelcast.llm.line_dedup import dedup_lines
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.packing import pack
from panelcast.llm.phrases import mine_phrases
from panelcast.llm.quality import judge_lines
from panelcast.llm.substrings import remove_repeats
from panelcast.llm.text_model import score_texts, train_text_model
from panelcast.llm.url_filter import filter_urls

# Host, path and verdict of the rules that come before the vocabulary.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part of the corpus that a document falls into, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of the corpus."""
    documents = read(spark, folder, "documents")
    model = train_languages(documents.where(fold(3) != 1))
    found = identify_language(documents, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by 80 percent or more."""
    found = near_duplicates(read(spark, folder, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return judge_lines(read(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_chars", "n_punctuation", "n_navigation", "n_noise", "n_shouting", "n_boilerplate",
    )


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return filter_urls(read(spark, folder, "pages"), URL_RULES)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item."""
    found = find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "row.doc_id",
        "n_words",
        words_covered("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 4096 tokens."""
    return pack(read(spark, folder, "documents"), tokenizer_file())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ids = encode_texts(read(spark, folder, "documents").select("doc_id", "text"), tokenizer_file())
    ids = ids.select("row.doc_id", "n_tokens", "ids")
    return decode_ids(ids, tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of the corpus."""
    documents = read(spark, folder, "documents")
    model = train_text_model(documents.where(fold(10) != 0))
    return score_texts(documents, model).select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line equals or nearly equals."""
    return dedup_lines(read(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families found in every document, with the main one among those that templates confirm."""
    documents = read(spark, folder, "documents")
    found = find_licenses(documents, train_licenses(documents))
    confirmed = F.filter("licenses", lambda x: x["confirmed"])
    best = F.array_max(F.transform(confirmed, lambda x: F.struct(x["agreement"], x["probability"], x["family"].alias("family"))))
    return found.select("doc_id", "n_pieces", best["family"].alias("license"), "licenses")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh one's label is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), moved.alias("label"), quantised(F.col("embedding"), 256).alias("vector"))
    return mine_negatives(vectors, F.col("id") % 100 == 0)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return mine_phrases(read(spark, folder, "documents"))

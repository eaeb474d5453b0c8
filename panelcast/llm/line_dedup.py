"""Removal of lines that an earlier line equals or nearly equals, in DataFrame functions only.

Two lines within ``edits`` edits share one of ``edits`` + 1 segments, at a place that the
edits can have moved by a few letters only. Each line is entered under its own segments
and looked up under those of the lines, as long or a little shorter, that it could match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
MIN_LENGTH = 20


def _segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """Each line's place with the hashes of its own segments and of those to look up.

    A hash covers the segment, its number and the length of the line it is cut for. The cuts are rows of
    a constant array and not columns: code for all of them at once would grow too long to be compiled.
    """
    cuts = [
        F.struct(F.lit(i).alias("i"), F.lit(shorter).alias("shorter"), F.lit(shift).alias("shift"))
        for shorter in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1)
    ]
    # Four bytes a letter, so that a segment is found without counting letters.
    wide = lines.select("id", "at", F.length("line").alias("n"), F.encode("line", "UTF-32").alias("wide"))
    cut = wide.select("*", F.inline(F.array(*cuts))).withColumn("n", F.col("n") - F.col("shorter"))
    start, end = F.expr(f"n * i div {edits + 1}").cast("int"), F.expr(f"n * (i + 1) div {edits + 1}").cast("int")
    segment = F.substring("wide", (start + F.col("shift")) * 4 + 1, (end - start) * 4)
    return cut.select("id", "at", F.xxhash64("i", "n", segment).alias("key"))


def _lines_at(texts: DataFrame, places: DataFrame) -> DataFrame:
    """One row for each entry of ``places`` (text id and ``entries``, structs with a line number ``at``), with its ``line``."""
    key, text = texts.columns
    # A generator of one row keeps the optimizer from splitting the text again for every line.
    split_once = F.explode(F.array(F.split(f"`{text}`", "\n"))).alias("lines")
    found = texts.join(places, key).select(F.col(f"`{key}`").alias("id"), "entries", split_once)
    each = F.transform("entries", lambda e: F.struct(e.alias("entry"), F.get("lines", e["at"]).alias("line")))
    return found.select("id", F.explode(each).alias("l")).select("id", "l.entry.*", "l.line")


def _is_blank(line: Column | str) -> Column:
    return F.ltrim(line, F.lit(" \t\n\v\f\r")) == ""


def first_lines(texts: DataFrame) -> DataFrame:
    """For each text of a table of ids and texts, its lines that no earlier line equals (``entries``, with number ``at``)."""
    key, text = texts.columns
    lines = texts.select(F.col(f"`{key}`").alias("id"), F.posexplode(F.split(f"`{text}`", "\n")).alias("at", "line"))
    hashes = F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")
    distinct = lines.where(~_is_blank("line")).groupBy(*hashes).agg(F.min(F.struct("id", "at")).alias("first"))
    return distinct.groupBy(F.col("first.id").alias(key)).agg(F.collect_list(F.struct("first.at")).alias("entries"))


def near_lines(texts: DataFrame, firsts: DataFrame, edits: int, min_length: int) -> DataFrame:
    """For each text, the numbers of those first lines that an earlier one nearly equals (``near``)."""
    key = texts.columns[0]
    entries = _segment_keys(_lines_at(texts, firsts).where(F.length("line") >= min_length), edits)
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # Each shared key is there once, so its hash table is small and spares sorting the entries.
    found = entries.join(shared.hint("shuffle_hash"), "key").groupBy(F.col("id").alias(key)).agg(F.collect_set(F.struct("at", "key")).alias("entries"))
    candidates = _lines_at(texts, found).select("key", F.struct("id", "at").alias("place"), "line")
    # One earlier match is enough, so a family of near copies is not paired out.
    near = candidates.alias("y").join(
        candidates.alias("x"),
        F.expr("x.key = y.key and x.place < y.place") & (F.levenshtein(F.col("x.line"), F.col("y.line"), edits) >= 0),
        "left_semi",
    )
    return near.groupBy(F.col("place.id").alias(key)).agg(F.collect_set("place.at").alias("near"))


def dedup_lines(documents: DataFrame, edits: int = EDITS, min_length: int = MIN_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep only the first of all lines that are equal or within ``edits`` edits of each other.

    Lines are ordered by document id and place. A line goes if an earlier one equals it, or, from
    ``min_length`` letters on, differs in at most ``edits`` letters added, left out or changed;
    lines are judged on the input, whether or not the earlier one stays. Blank lines stay.

    Returns the id, ``n_lines``, ``n_removed``, ``n_near`` (removed lines that no earlier line
    equals, but one nearly does) and the text left. A null text stays null and has no lines.
    Ids must be unique; rows without an id are left out.
    """
    # The columns keep their names: renamed ones would keep Spark from shuffling the texts only once.
    texts = documents.select(f"`{id_column}`", f"`{text_column}`").where(f"`{id_column}` is not null")
    firsts = first_lines(texts)
    near = near_lines(texts, firsts, edits, min_length)
    none = F.array().cast("array<int>")
    judged = texts.join(firsts, id_column, "left").join(near, id_column, "left").select(
        F.col(f"`{id_column}`").alias("id"),
        F.coalesce("entries.at", none).alias("firsts"),
        F.coalesce("near", none).alias("near"),
        F.explode(F.array(F.split(f"`{text_column}`", "\n"))).alias("lines"),
    )
    blank = F.array_compact(F.transform("lines", lambda line, at: F.when(_is_blank(line), at)))
    stay = judged.withColumn("stay", F.array_sort(F.concat(blank, F.array_except("firsts", "near"))))
    n_lines = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))
    return stay.select(
        F.col("id").alias(id_column),
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines") - F.size("stay")).cast("long").alias("n_removed"),
        F.size("near").cast("long").alias("n_near"),
        F.array_join(F.transform("stay", lambda at: F.get("lines", at)), "\n").alias(text_column),
    )

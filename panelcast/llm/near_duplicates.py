"""Near-duplicate documents by SetSketch registers.

Each document becomes the set of its distinct word shingles. A sketch of 512 registers
holds, for each register, the exponentially spaced level of the smallest of the set's
random values. Sketches of a union are the register-wise maxima, and two sketches agree in
a register about as often as the sets overlap. Bands of registers put similar documents
together; within a family of documents joined by bands, a likelihood estimate from the
registers sorts out most pairs and the rest are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.graph import connected_components
from panelcast.llm.words import LOWER, Words, mix, signed, slices, utf8, window_hashes, window_starts
from panelcast.session import checkpoint_root

REGISTERS = 512
BAND = 8
BASE = 1.02
LEVELS = 1 << 11
# Shingles compared at a time on either side within a large family.
BLOCK_SHINGLES = 1_000_000
# A pair is left out when its estimate lies this many standard errors below the threshold.
DEVIATIONS = 5.0


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts and the number of each one's text, by text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with
    fewer than ``size`` words has its whole sequence as one shingle; without words, none.
    """
    data, texts = utf8(column)
    words = Words(LOWER[data], texts)
    hashes, text = words.hashes(), words.text_of()
    at = window_starts(words, size)
    found, owner = [window_hashes(hashes, size)[at]], [text[at]]
    for n in range(1, size):
        first = words.first[:-1][words.counts == n]
        if len(first):
            found.append(mix(window_hashes(hashes, n)[first] + np.uint64(n)))
            owner.append(text[first])
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(mix(found + mix(owner.astype(np.uint64))))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def sketches(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Registers of ``n`` sets, one row each; all zero for an empty set.

    Every shingle offers its values in ascending order, each to another register, and drops
    out as soon as its next value can no longer become a minimum.
    """
    low = np.full(n * REGISTERS, np.inf, np.float32)
    where = mix(shingles + np.uint64(1))
    at, step = where & np.uint64(REGISTERS - 1), (where >> np.uint64(20)) | np.uint64(1)
    value, row, seed = np.zeros(len(shingles), np.float32), owner * REGISTERS, shingles
    for turn in range(REGISTERS):
        draw = mix(seed + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) >> np.uint64(40)
        value = value - np.log((draw.astype(np.float32) + np.float32(0.5)) / np.float32(1 << 24)) / np.float32(REGISTERS - turn)
        np.minimum.at(low, row + (at & np.uint64(REGISTERS - 1)).astype(np.int64), value)
        at = at + step
        live = value < low.reshape(n, REGISTERS).max(1)[row // REGISTERS]
        if not live.all():
            value, row, seed, at, step = value[live], row[live], seed[live], at[live], step[live]
        if not len(value):
            break
    with np.errstate(divide="ignore"):
        level = np.floor(1 - np.log(low.reshape(n, REGISTERS)) / np.log(BASE) + LEVELS // 4)
    return np.clip(level, 0, LEVELS).astype(np.int16)


def similarity(higher: np.ndarray, lower: np.ndarray, n_a: int, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity, given in how many registers set a is higher or lower than set b.

    The likelihood is that of the three outcomes in a register for sets of known sizes; its
    slope falls with the similarity, so bisection finds the best value.
    """
    u = n_a / (n_a + n_b)
    v, equal = 1 - u, REGISTERS - higher - lower
    scale = (BASE - 1) / BASE
    least, most = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(12):
        j = (least + most) / 2
        x, y = np.maximum(u - v * j, 1e-9), np.maximum(v - u * j, 1e-9)
        p, q = -np.log1p(-x * scale) / np.log(BASE), -np.log1p(-y * scale) / np.log(BASE)
        dp, dq = v * scale / (1 - x * scale) / np.log(BASE), u * scale / (1 - y * scale) / np.log(BASE)
        rising = equal * (dp + dq) / np.maximum(1 - p - q, 1e-9) > higher * dp / p + lower * dq / q
        least, most = np.where(rising, j, least), np.where(rising, most, j)
    return (least + most) / 2


def _describe(size: int, id_type: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, owner = shingle_sets(batch.column("text"), size)
            n = batch.num_rows
            counts = np.bincount(owner, minlength=n)
            first = np.concatenate([[0], np.cumsum(counts)])
            sums = [np.concatenate([[0], np.cumsum(mix(shingles + np.uint64(k)), dtype=np.uint64)]).astype(np.uint64) for k in (3, 5)]
            bands = sketches(shingles, owner, n).reshape(n, -1, BAND).astype(np.uint64)
            keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
            for k in range(BAND):
                keys = mix(keys + bands[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts.astype(np.int64)),
                    *(signed(s[first[1:]] - s[first[:-1]]) for s in sums),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * keys.shape[1]), signed(keys.ravel())),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _links(size: int, threshold: int):
    """Links that tie together the documents of one pair of blocks."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("id").to_pylist()
        side = table.column("block").to_numpy()
        column = table.column("text").chunk(0) if table.num_rows else pa.array([], pa.string())
        shingles, owner = shingle_sets(column, size)
        n = len(ids)
        counts = np.bincount(owner, minlength=n)
        first = np.concatenate([[0], np.cumsum(counts)])
        registers = sketches(shingles, owner, n)
        _, code = np.unique(shingles, return_inverse=True)
        mark = np.zeros(len(shingles) + 1, np.int32)
        group, out = np.arange(n), []
        margin = threshold / 100 - DEVIATIONS * (threshold / 100 * (1 - threshold / 100) / REGISTERS) ** 0.5
        one_block = bool((side == side[0]).all())
        for i in range(n - 1):
            others = np.arange(i + 1, n)
            keep = group[others] != group[i]
            if not one_block:
                keep &= side[others] != side[i]
            small, large = np.minimum(counts[others], counts[i]), np.maximum(counts[others], counts[i])
            others = others[keep & (100 * small >= threshold * large)]
            if not len(others):
                continue
            theirs = registers[others]
            estimate = similarity((registers[i] > theirs).sum(1), (registers[i] < theirs).sum(1), counts[i], counts[others])
            others = others[estimate >= margin]
            if not len(others):
                continue
            mark[code[first[i] : first[i + 1]]] = 1
            lengths = counts[others]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(first[others] - (ends - lengths), lengths)
            common = np.add.reduceat(mark[code[places]], ends - lengths)
            mark[code[first[i] : first[i + 1]]] = 0
            for j in others[100 * common >= threshold * (counts[i] + lengths - common)].tolist():
                if group[j] != group[i]:
                    out.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        kind = table.schema.field("id").type
        return pa.table({"a": pa.array([a for a, _ in out], kind), "b": pa.array([b for _, b in out], kind)})

    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, threshold: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` percent or more.

    Returns one row for each document: its id, ``n_shingles`` and ``component_id``, the
    smallest id that it is linked with, directly or through others, itself included. Other
    columns of ``documents`` play no part. Documents without words (null or empty text)
    are linked with nothing. Ids must be unique and not null; a null id is left out.

    Equal sets are joined first by their fingerprints, so exact copies cost one row each. A
    similar pair at the threshold shares a band with a probability above 0.99999. The
    documents that bands tie together, directly or in chains, form a family; families are
    compared block by block, so no task holds more than two blocks, and a block pair
    returns only as many links as tie its documents together.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_describe(shingle_words, None), f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()

    same = found.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first_id"))
    sets = found.drop("bands").join(same, ["set_a", "set_b", "n_shingles"], "left").select("id", "n_shingles", F.coalesce("first_id", "id").alias("first_id")).checkpoint()

    # Copies of a set have equal bands, so the smallest id of a bucket is always a first one.
    firsts = found.where("n_shingles > 0").join(sets.where("id = first_id").select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    shared = firsts.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("band", "least")
    families = connected_components(firsts.join(shared, "band").where("id <> least").select("id", "least").distinct())

    members = families.join(sets.select("id", "n_shingles"), "id").checkpoint()
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    placed = members.join(blocks, "component").select("id", "component", "n_blocks", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int").alias("block"))
    pairs = placed.join(texts, "id").select(
        "id", "text", "component", "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    links = pairs.select("id", "text", "block", "component", "low", "high").groupBy("component", "low", "high").applyInArrow(_links(shingle_words, threshold), f"a {kind}, b {kind}")

    groups = connected_components(links).select(F.col("id").alias("first_id"), "component")
    return sets.join(groups, "first_id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )

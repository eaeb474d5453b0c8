"""Removal of passages that an earlier document already holds: seed, then extend.

Seeds are winnowed anchors: of all short word runs inside a passage of the least length, the
one with the smallest hash. Equal passages choose equal anchors, so documents are first
joined on anchors alone, which leaves out most of the corpus. Around anchors that other
documents share, matches are extended both ways as far as passages of the least length
keep recurring; overlapping ones merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import Words, covered, cut, mix, signed, slices, utf8, window_hashes, window_starts

LENGTH = 13
ANCHOR = 5


def _anchors(hashes: np.ndarray, windows: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """The anchor of each window: the least hash of the word runs in it."""
    least = window_hashes(hashes, anchor)
    for shift in _doubling(length - anchor + 1):
        least[:-shift] = np.minimum(least[:-shift], least[shift:])
    return least[windows]


def _doubling(span: int) -> list[int]:
    """Shifts after which a running minimum covers ``span`` places."""
    shifts, reach = [], 1
    while reach < span:
        shifts.append(min(reach, span - reach))
        reach += shifts[-1]
    return shifts


def _distinct(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value once for each text."""
    _, first = np.unique(mix(values + mix(text.astype(np.uint64))), return_index=True)
    return values[first], text[first]


def _seeds(length: int, anchor: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = Words(*utf8(batch.column(1)))
            windows = window_starts(words, length)
            hashes, text = _distinct(_anchors(words.hashes(), windows, length, anchor), words.text_of()[windows])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), signed(hashes)], names=[batch.schema.names[0], "seed"])

    return run


def _listed(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in a list column and the text that each belongs to."""
    column = batch.column(name)
    sizes = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), np.repeat(np.arange(batch.num_rows), sizes)


def _among(values: np.ndarray, text: np.ndarray, batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Which values are listed for their own text."""
    listed, owner = _listed(batch, name)
    return np.isin(mix(values + mix(text.astype(np.uint64))), mix(listed + mix(owner.astype(np.uint64))))


def _extend(length: int, anchor: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = Words(*utf8(batch.column(1)))
            text, hashes, windows = words.text_of(), words.hashes(), window_starts(words, length)
            windows = windows[_among(_anchors(hashes, windows, length, anchor), text[windows], batch, "seeds")]
            found, owner = _distinct(window_hashes(hashes, length)[windows], text[windows])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), signed(found)], names=[batch.schema.names[0], "passage"])

    return run


def _remove(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, texts = utf8(batch.column(1))
            words = Words(data, texts)
            text, windows = words.text_of(), window_starts(words, length)
            copy = batch.column("copy").to_numpy(zero_copy_only=False).astype(bool)
            hit = copy[text[windows]]
            if len(batch.column("passages").flatten()):
                hit |= _among(window_hashes(words.hashes(), length)[windows], text[windows], batch, "passages")
            gone = covered(windows[hit], windows[hit] + length, len(words))
            edge = np.concatenate([[False], gone])[:-1]
            filled = words.first[:-1][words.counts > 0]
            edge[filled] = False
            begin = np.flatnonzero(gone & ~edge)
            edge = np.concatenate([gone, [False]])[1:]
            edge[filled[1:] - 1] = False
            end = np.flatnonzero(gone & ~edge) + 1
            owner = text[begin]
            spans = pa.StructArray.from_arrays([pa.array(begin - words.first[owner]), pa.array(end - words.first[owner])], names=["first_word", "end_word"])

            kept = np.flatnonzero(~gone)
            keep = covered(words.starts[kept], words.ends[kept], len(data))
            # Every kept word but the first of its text takes the blank before it along.
            follows = kept[1:][text[kept[1:]] == text[kept[:-1]]]
            blank = words.starts[follows] - 1
            keep[blank] = True
            data = data.copy()
            data[blank] = 0x20
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    cut(data, texts, keep, batch.column(1)),
                    pa.array(words.counts),
                    pa.array(np.bincount(text[gone], minlength=batch.num_rows)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)), spans),
                ],
                names=[*batch.schema.names[:2], "n_words", "n_removed", "spans"],
            )

    return run


def remove_repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of ``length`` words found in a document with a smaller id.

    Words are runs of anything but ASCII white space. Passages are judged on the input, so a
    removal never hides another. Returns one row for each document: the id, the text left
    (words joined by one blank; null stays null), ``n_words``, ``n_removed`` and ``spans``, the
    maximal repeats as ranges of words. Texts shorter than ``length`` words are unchanged but
    for their white space. Ids must be unique; rows without an id are left out.

    A text equal to an earlier one needs no search and takes no part in it. Everything
    else is grouped by hash with partial sums, so a passage that many documents share costs
    each task one row.
    """
    # The columns keep their names until the end: renamed ones would keep Spark from shuffling the texts only once.
    key = f"`{id_column}`"
    texts = documents.select(key, f"`{text_column}`").where(f"{key} is not null")
    named = f"{key} {texts.schema[0].dataType.simpleString()}"
    digests = texts.select(key, F.unhex(F.sha2(F.col(f"`{text_column}`"), 256)).alias("digest")).where("digest is not null")
    classes = digests.groupBy("digest").agg(F.min(key).alias("first"), F.count("*").alias("size")).where("size > 1")
    copies = digests.join(classes, "digest").where(f"{key} <> first").select(key, F.lit(True).alias("copy"))

    seeds = texts.join(copies, id_column, "left_anti").mapInArrow(_seeds(length, anchor), f"{named}, seed long")
    shared = seeds.groupBy("seed").count().where("count > 1").select("seed")
    seeded = seeds.join(shared, "seed").groupBy(key).agg(F.collect_list("seed").alias("seeds"))

    passages = texts.join(seeded, id_column).mapInArrow(_extend(length, anchor), f"{named}, passage long")
    earliest = passages.groupBy("passage").agg(F.min(key).alias("first"), F.count("*").alias("n")).where("n > 1").select("passage", "first")
    later = passages.join(earliest, "passage").where(f"{key} > first").groupBy(key).agg(F.collect_list("passage").alias("passages"))

    judged = texts.join(later.join(copies, id_column, "full"), id_column, "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    return judged.mapInArrow(
        _remove(length), f"{named}, `{text_column}` string, n_words long, n_removed long, spans array<struct<first_word:bigint,end_word:bigint>>"
    )

"""Benchmark passages in training documents, found with an index of each training shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.fm_index import FMIndex
from panelcast.llm.rows import carried
from panelcast.llm.words import ALPHANUMERIC, LOWER, Words, covered, cut, slices, utf8

WINDOW = 10
SHARD_BYTES = 1 << 21
# Benchmark texts searched for in one pass over the documents, in bytes.
BLOCK_BYTES = 64 << 20


class Phrases:
    """Windows of a block of benchmark items, written in the numbers of a common vocabulary."""

    def __init__(self, items: pa.Table, window: int):
        column = items.column("text").combine_chunks()
        data, texts = utf8(column)
        words = Words(LOWER[data], texts, ALPHANUMERIC)
        self.vocabulary, code = np.unique(words.hashes(), return_inverse=True)
        self.items = items.column("item").combine_chunks()
        self.shortest = window
        self.sets: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        counts = words.counts
        for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
            whole = np.flatnonzero((counts == length) | ((counts > window) & (length == window)))
            n = counts[whole] - length + 1
            start = np.repeat(words.first[:-1][whole] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            phrases, place = np.unique(code[start[:, None] + np.arange(length)] + 1, axis=0, return_inverse=True)
            order = np.argsort(place, kind="stable")
            first = np.searchsorted(place[order], np.arange(len(phrases) + 1))
            self.sets.append((phrases, first, np.repeat(whole, n)[order]))
            self.shortest = min(self.shortest, length)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word ranges of all occurrences, and which text holds which item.

        Only runs of benchmark words that are long enough for a phrase are indexed; no phrase
        can lie anywhere else.
        """
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        left = np.concatenate([[False], known])
        right = np.concatenate([known, [False]])
        first = np.unique(words.first[:-1][words.counts > 0])
        before, after = left[:-1].copy(), right[1:].copy()
        before[first], after[first[1:] - 1] = False, False
        begin, end = np.flatnonzero(known & ~before), np.flatnonzero(known & ~after) + 1
        long = end - begin >= self.shortest
        begin, end = begin[long], end[long]
        none = np.zeros(0, np.int64)
        if not len(begin):
            return none, none, none, none
        size = end - begin + 1
        stops = np.cumsum(size)
        place = np.arange(stops[-1]) + np.repeat(begin - (stops - size), size)
        sequence = np.append(at, 0)[place] + 1
        sequence[stops - 1] = 0
        index, text_of = FMIndex(sequence), words.text_of()
        starts, ends, texts, items = [none], [none], [none], [none]
        for phrases, first, owners in self.sets:
            phrase, position = index.search(phrases)
            start = place[position]
            starts.append(start)
            ends.append(start + phrases.shape[1])
            n = first[phrase + 1] - first[phrase]
            texts.append(np.repeat(text_of[start], n))
            items.append(owners[np.repeat(first[phrase] - (np.cumsum(n) - n), n) + np.arange(n.sum())])
        return tuple(map(np.concatenate, (starts, ends, texts, items)))


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), values)


def _search(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in slices(batches, "text", SHARD_BYTES):
            data, texts = utf8(batch.column("text"))
            words = Words(LOWER[data], texts, ALPHANUMERIC)
            starts, ends, text, item = phrases.find(words)
            hit = covered(starts, ends, len(words))
            edge = np.concatenate([[False], hit, [False]])
            edge_before = np.concatenate([[False], hit])[:-1]
            first = np.unique(words.first[:-1][words.counts > 0])
            edge_before[first] = False
            begin = np.flatnonzero(hit & ~edge_before)
            after = edge[2:].copy()
            after[first[1:] - 1] = False
            end = np.flatnonzero(hit & ~after) + 1
            owner = words.text_of()[begin]
            pairs = np.unique(np.stack([text, item]), axis=1)
            spans = pa.StructArray.from_arrays(
                [pa.array(x) for x in (begin - words.first[owner], end - words.first[owner], words.starts[begin] - texts[owner], words.ends[end - 1] - texts[owner])],
                names=["first_word", "end_word", "first_byte", "end_byte"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in batch.schema.names if c not in ("n_words",)),
                    pa.array(words.counts),
                    _lists(spans, owner, batch.num_rows),
                    _lists(phrases.items.take(pa.array(pairs[1])), pairs[0], batch.num_rows),
                ],
                names=[*(c for c in batch.schema.names if c not in ("n_words",)), "n_words", "new_spans", "new_items"],
            )

    return run


SPAN = "struct<first_word:bigint,end_word:bigint,first_byte:bigint,end_byte:bigint>"


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every ``window``-word passage of a benchmark in whole documents.

    Words are runs of letters, digits and everything beyond ASCII, with A-Z lower-cased. An
    item with fewer words counts as one passage; one without words (null or empty text) has
    none, and an item without an id is left out.

    Each task indexes its documents shard by shard and searches the index for all passages.
    The benchmark is searched for in blocks of about ``block_bytes``, so no broadcast outgrows
    that, in one pass over the documents each.

    Returns ``row`` (all columns of the document), ``text``, ``n_words``, ``spans`` (passages
    found, as ranges of words and of UTF-8 bytes) and ``items`` (ids of the items found).
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("item is not null and text is not null")
    kind = items.schema["item"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = carried(documents, text_column).withColumns({"spans": F.expr(f"cast(array() as array<{SPAN}>)"), "items": F.expr(f"cast(array() as array<{kind}>)")})
    base = found.schema
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) if blocks > 1 else items
        phrases = Phrases(part.toArrow(), window)
        schema = type(base)(list(base.fields)).add("n_words", "long")
        for name, field in (("new_spans", "spans"), ("new_items", "items")):
            schema.add(name, base[field].dataType)
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(phrases)), schema)
        found = found.select("row", "text", F.concat("spans", "new_spans").alias("spans"), F.array_union("items", "new_items").alias("items"), "n_words")
    return found


def words_covered(spans: Column | str) -> Column:
    """How many words lie in any of the spans."""
    begin = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans),
        begin,
        lambda s, x: F.struct(
            F.greatest(s["reach"], x["end_word"]).alias("reach"),
            (s["n"] + F.greatest(F.lit(0), x["end_word"] - F.greatest(s["reach"], x["first_word"]))).alias("n"),
        ),
        lambda s: s["n"],
    )


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, texts = utf8(batch.column("text"))
        spans = batch.column("spans")
        flat = spans.flatten()
        owner = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(spans).to_numpy(zero_copy_only=False).astype(np.int64))
        start, end = (flat.field(k).to_numpy() + texts[owner] for k in ("first_byte", "end_byte"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), cut(data, texts, ~covered(start, end, len(data)), batch.column("text"))], names=["row", "text"]
        )


def without_passages(found: DataFrame) -> DataFrame:
    """``row`` and ``text`` of the result of ``find_passages``, with the passages cut out of the text."""
    rows = found.select("row", "text", "spans")
    schema = type(rows.schema)([rows.schema["row"], rows.schema["text"]])
    return rows.mapInArrow(_cut, schema)

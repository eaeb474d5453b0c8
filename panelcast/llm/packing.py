"""Packing tokenised documents into sequences of fixed length.

Only lengths matter for packing, and there are no more lengths than tokens in a sequence. So
the plan is made on the number of pieces of each length, which stays small however many
documents there are, and Spark then gives every piece its place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.byte_pairs import load
from panelcast.llm.words import Words, slices, utf8
from panelcast.session import checkpoint_root

CAPACITY = 4096


def _tokenize(tokenizer_file: str, end_id: int, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(tokenizer_file)
        for batch in slices(batches, "text"):
            words = Words(*utf8(batch.column("text")))
            ids, ends = pairs.encode(words)
            bounds = ends[words.first]
            rows = []
            for row in range(batch.num_rows):
                own = np.append(ids[bounds[row] : bounds[row + 1]], end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
            row, piece, start, length, crc = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    return run


class Plan:
    """Groups of equal sequences: how many there are, the room left, and the lengths packed into each."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {k: n for k, n in counts.items() if n}
        self.groups: list[tuple[int, tuple[int, ...]]] = []
        self._reduce()
        self._best_fit()

    def _take(self, lengths: tuple[int, ...]) -> None:
        """Fix as many sequences with these lengths as there are pieces for."""
        need = {k: lengths.count(k) for k in lengths}
        n = min(self.left[k] // m for k, m in need.items())
        self.groups.append((n, lengths))
        for k, m in need.items():
            self.left[k] -= n * m
            if not self.left[k]:
                del self.left[k]

    def _reduce(self) -> None:
        """Fix sets that dominate every other set holding the same piece.

        From the longest piece to the shortest: the piece alone, if nothing fits beside it; with the
        largest partner, if that fills the sequence or if no two pieces fit beside it. Some best packing
        holds these sets, so fixing them loses nothing. A piece without such a set stays for the best fit.
        """
        lengths = sorted(self.left)
        for length in reversed(lengths.copy()):
            room = self.capacity - length
            while length in self.left:
                alone = self.left[length] == 1
                fits = bisect_right(lengths, room)
                fits -= alone and fits > 0 and lengths[fits - 1] == length
                partner = lengths[fits - 1] if fits else 0
                if not partner:
                    self._take((length,))
                else:
                    smallest = [k for k in lengths[:3] for _ in range(min(2, self.left[k] - (k == length)))][:2]
                    if partner != room and len(smallest) == 2 and sum(smallest) <= room:
                        break
                    self._take((length, partner))
                for k in {length, partner} - self.left.keys() - {0}:
                    del lengths[bisect_right(lengths, k) - 1]

    def _best_fit(self) -> None:
        """Place the rest from long to short, each piece where the least room is left."""
        open_by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
        for length in sorted(self.left, reverse=True):
            n = self.left[length]
            while n:
                room = min((r for r in open_by_room if r >= length), default=0)
                if not room:
                    each = min(n, self.capacity // length)
                    opened = n // each
                    open_by_room.setdefault(self.capacity - each * length, []).append((opened, (length,) * each))
                    n -= opened * each
                    continue
                groups = open_by_room[room]
                count, lengths = groups.pop()
                each = min(n, room // length)
                used = min(count, n // each)
                if used < count:
                    groups.append((count - used, lengths))
                if not groups:
                    del open_by_room[room]
                open_by_room.setdefault(room - each * length, []).append((used, lengths + (length,) * each))
                n -= used * each
        self.left = {}
        self.groups += [g for groups in open_by_room.values() for g in groups]

    def places(self) -> np.ndarray:
        """Rows of length, first rank, sequences, first sequence and offset, sorted by length and rank.

        The pieces of a length are ranked from 0; those from a row's first rank on take the same
        offset in one sequence after another.
        """
        rows, rank, sequence = [], {}, 0
        for count, lengths in self.groups:
            offset = 0
            for length in lengths:
                rows.append((length, rank.get(length, 0), count, sequence, offset))
                rank[length] = rank.get(length, 0) + count
                offset += length
            sequence += count
        return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = shared.value.T
        key = length * (1 << 44) + first
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(key, batch.column("length").to_numpy() * (1 << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    return run


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text", shares: int = 64) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as possible.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Documents longer than a sequence are cut into full pieces and a rest. Returns one row for
    each piece: the id, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset``. The pieces of a sequence follow each other from offset 0 without gaps.

    Pieces of one length are ranked in ``shares`` parts, so a very common length is not
    ranked in one task.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(_tokenize(tokenizer_file, end_id, capacity), f"id {kind}, piece int, start long, length long, ids_crc32 long")
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), F.lit(shares))).checkpoint()
    counts = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).drop("n")
    plan = Plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    within = Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32")
    ranked = (
        pieces.withColumn("at", F.row_number().over(within) - 1)
        .join(before, ["length", "share"])
        .select("id", "piece", "start", "length", "ids_crc32", (F.col("at") + F.col("before")).alias("rank"))
    )
    placed = ranked.mapInArrow(
        _place(spark.sparkContext.broadcast(plan.places())),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
    return placed.withColumnRenamed("id", id_column)

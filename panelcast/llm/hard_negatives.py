"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Every anchor is held against all rows, in groups of bounded size: rows and anchors are dealt by a
hash of their ids, and one task takes one group of anchors and one share of the rows. Within a
share, rows lie in buckets by length, longest first. The worst score that can still enter an
anchor's lists bounds the angle of the rows that matter, and with it the range of each single
coordinate. Ranges of the anchor's largest coordinates, looked up in sorted coordinate lists, are
intersected; only what is left is multiplied out.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import checkpoint_root

BUCKET_ROWS = 4096
FIRST_ROWS = 128
FOCUS = 3
ANY = np.iinfo(np.int64).min


def quantised(vector: Column, scale: float) -> Column:
    """Whole-number components floor(scale * x); null if a component is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def exact_kind(longest: float) -> type:
    """The fastest number type that holds every partial sum of a product of this size exactly."""
    return np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64


class Bucket:
    """Rows of similar length with a sorted list for each coordinate that is asked for."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors, self.lengths = vectors, lengths
        self.longest = lengths.max()
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @cached_property
    def unit(self) -> np.ndarray:
        return self.vectors / np.maximum(self.lengths, 1e-300)[:, None]

    @cached_property
    def span(self) -> tuple[np.ndarray, np.ndarray]:
        return self.unit.min(axis=0), self.unit.max(axis=0)

    def places(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """The coordinate's values in order, and each row's place among them."""
        if coordinate not in self.lists:
            order = np.argsort(self.unit[:, coordinate])
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            self.lists[coordinate] = self.unit[order, coordinate], place
        return self.lists[coordinate]

    def candidates(self, unit: np.ndarray, focus: np.ndarray, cosine: np.ndarray) -> np.ndarray | None:
        """Which rows each anchor can reach at the given cosine; None if the ranges exclude nothing."""
        found = None
        open_angle = np.arccos(np.clip(cosine, -1, 1))
        for coordinates in focus.T:
            angle = np.arccos(np.clip(unit[np.arange(len(unit)), coordinates], -1, 1))
            low = np.cos(np.minimum(np.pi, angle + open_angle)) - 1e-9
            high = np.cos(np.maximum(0, angle - open_angle)) + 1e-9
            for i in np.flatnonzero((low > self.span[0][coordinates]) | (high < self.span[1][coordinates])):
                values, place = self.places(int(coordinates[i]))
                if found is None:
                    found = np.ones((len(unit), len(self.vectors)), bool)
                found[i] &= (place >= np.searchsorted(values, low[i])) & (place < np.searchsorted(values, high[i], "right"))
        return found


def buckets(vectors: np.ndarray) -> list[tuple[np.ndarray, Bucket]]:
    """Row numbers and rows from long to short. The first buckets are small, so bounds exist before most rows come."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order, made, first, size = np.argsort(-lengths, kind="stable"), [], 0, FIRST_ROWS
    while first < len(order):
        rows = order[first : first + size]
        made.append((rows, Bucket(vectors[rows], lengths[rows])))
        first, size = first + size, min(2 * size, BUCKET_ROWS)
    return made


class Best:
    """For each anchor and window of scores, the first ``k`` rows by score, then by smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.windows = low.shape[1]
        self.slot, self.score, self.row = np.zeros((3, 0), np.int64)

    @property
    def least(self) -> np.ndarray:
        """The smallest score that can still enter one of an anchor's windows."""
        return self.low.min(axis=1)

    def add(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        slots, scores, rows = [self.slot], [self.score], [self.row]
        for w in range(self.windows):
            fits = (score >= self.low[anchor, w]) & (score <= self.high[anchor, w])
            slots.append(anchor[fits] * self.windows + w)
            scores.append(score[fits])
            rows.append(row[fits])
        slot, score, row = np.concatenate(slots), np.concatenate(scores), np.concatenate(rows)
        order = np.lexsort((row, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = rank < self.k
        self.slot, self.score, self.row = slot[keep], score[order][keep], row[order][keep]
        full = rank[keep] == self.k - 1
        self.low.reshape(-1)[self.slot[full]] = self.score[full]


def matrix(column: pa.ChunkedArray, rows: np.ndarray) -> np.ndarray:
    """The vectors of some rows, all of one size."""
    chosen = column.take(pa.array(rows)).combine_chunks()
    return chosen.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def search(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best rows of a share for each window of a group of anchors. Only vectors of equal size are compared."""
    sizes, row_sizes = (t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False) for t in (anchors, rows))
    anchor_id, anchor_label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    out = [np.zeros((4, 0), np.int64)]
    for size in np.intersect1d(sizes, row_sizes):
        own, theirs = np.flatnonzero(sizes == size), np.flatnonzero(row_sizes == size)
        left, right = matrix(anchors["vector"], own), matrix(rows["vector"], theirs)
        low, high = matrix(anchors["low"], own), matrix(anchors["high"], own)
        lengths = np.sqrt((left.astype(np.float64) ** 2).sum(axis=1))
        unit = left / np.maximum(lengths, 1e-300)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        best = Best(low, high, k)
        for part, bucket in buckets(right):
            part = theirs[part]
            reach, least = lengths * bucket.longest, best.least
            live = np.flatnonzero(least <= reach * (1 + 1e-9))
            if not len(live):
                continue
            cosine = np.where(reach[live] > 0, least[live] / np.maximum(reach[live], 1e-300), -1) - 1e-9
            near = bucket.candidates(unit[live], focus[live], cosine)
            columns = np.arange(len(part)) if near is None else np.flatnonzero(near.any(axis=0))
            kind = exact_kind(reach[live].max())
            scores = (left[live].astype(kind) @ bucket.vectors[columns].astype(kind).T)
            # Up to here a bound can be the smallest long, which only a float compares with safely.
            fits = scores >= least[live, None].astype(kind)
            fits &= (anchor_label[own][live, None] == labels[part][columns]) == same_label
            fits &= anchor_id[own][live, None] != ids[part][columns]
            if near is not None:
                fits &= near[:, columns]
            i, j = np.nonzero(fits)
            best.add(live[i], scores[i, j].astype(np.int64), ids[part[columns[j]]])
        out.append(np.stack([anchor_id[own][best.slot // best.windows], best.slot % best.windows, best.row, best.score]))
    return pa.table(list(map(pa.array, np.concatenate(out, axis=1))), names=["anchor_id", "place", "row_id", "score"])


def best_rows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, shares: int, groups: int) -> DataFrame:
    """``anchor_id``, ``place`` of the window, ``row_id``, ``score`` and ``rank`` (from 1) over all rows."""
    # Renamed to themselves, because both sides may come from one table.
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
    left = anchors.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    right = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int"))
    found = left.groupBy("share", "part").cogroup(right.groupBy("share", "part")).applyInArrow(
        lambda a, b: search(a, b, k, same_label), "anchor_id long, place long, row_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    share_rows: int = 65_536,
    group_anchors: int = 4_096,
) -> DataFrame:
    """The best negatives of every anchor below each of its positives.

    ``vectors`` has ``id`` and ``label`` (whole numbers) and ``vector`` (an array of whole numbers, see
    ``quantised``). The score of two rows is their inner product; ties go to the smaller id. An anchor's
    positives are its best other rows of the same label. Its negatives are the best rows of other labels
    that score between ``low_percent`` and ``high_percent`` percent of the positive's score. Fewer rows are
    returned where there are fewer.

    Rows with a null in ``id``, ``label`` or ``vector`` and empty vectors take no part. Of rows with the
    same id the one with the largest label, then vector, counts. Vectors of different sizes have no score.
    Other columns are ignored. Scores must fit a long.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. A task holds at most about ``share_rows`` rows and ``group_anchors`` anchors.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), is_anchor.alias("is_anchor")).where(usable)
    rows = rows.groupBy("id").agg(F.max(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    total, chosen = vectors.where(usable).agg(F.count("*"), F.count_if(is_anchor)).first()
    shares = max(-(-total // share_rows), min(32, -(-total // 2048)), 1)
    groups = max(1, -(-chosen // group_anchors))

    everything = anchors.withColumn("low", F.array(F.lit(ANY))).withColumn("high", F.array(F.lit(-ANY - 1)))
    first = best_rows(everything, rows, positives, True, shares, groups)
    first = first.select("anchor_id", F.col("rank").alias("place"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # Whole-number bounds: low * p <= 100 * n <= high * p. Missing positives get a window that nothing fits.
    scores = first.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
    places = F.array(*(F.lit(i) for i in range(1, positives + 1)))
    share_of = lambda i, percent: F.col("scores")[i].cast("decimal(20,0)") * percent / 100
    low = F.transform(places, lambda i: F.coalesce(F.ceil(share_of(i, low_percent)).cast("long"), F.lit(-ANY - 1)))
    high = F.transform(places, lambda i: F.coalesce(F.floor(share_of(i, high_percent)).cast("long"), F.lit(ANY)))
    windows = anchors.join(scores, "id").select("id", "label", "vector", low.alias("low"), high.alias("high"))
    second = best_rows(windows, rows, negatives, False, shares, groups).withColumn("place", (F.col("place") + 1).cast("int"))
    return second.join(first, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

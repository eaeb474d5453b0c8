"""Backward elimination of forest features, from histograms added up over shares of the rows.

A tree that tries all features at every cut changes only below cuts of the feature that was dropped. So every
node's best cut by each feature is kept, and only nodes not yet seen are counted in the rows.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.group_forest import BINS, _to_codes, group_edges
from panelcast.session import brief_shuffles

# Ship this module's functions to Python workers by value, so workers need not
# have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARE_ROWS = 100_000
# Nodes counted in one pass over the rows, which bounds what is shuffled.
PASS_NODES = 1500
# Features likely to be dropped next, for which nodes are counted in the same pass.
AHEAD = 20
LEAST_GAIN = 1e-12
# Chances of at most 0, 1, 2.. copies of a row in a tree's sample.
COPIES = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))

# A node is the path to it: a feature, its bin and the side taken, for each cut.
Path = tuple[tuple[int, int, int], ...]


def sample_weights(ids: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in a tree's sample, from its id alone."""
    x = ids.view(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(COPIES, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, "right").astype(np.float64)


def pack_rows(rows: DataFrame) -> DataFrame:
    """Rows (``id``, ``features``, ``label``, ``day``) with binned features, each share of them as one packed row."""
    spark = rows.sparkSession
    r = rows.select(F.lit(0).cast("long").alias("group"), "id", "features", "label", "day").checkpoint()
    shares = max(spark.sparkContext.defaultParallelism, -(-r.count() // SHARE_ROWS))
    coded = r.mapInArrow(_to_codes(spark.sparkContext.broadcast(group_edges(r))), "group long, id long, codes binary, label double, day int")

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("label", "ascending")])
        parts = [b"".join(table["codes"].to_pylist()), *(table[c].to_numpy().tobytes() for c in ("id", "label", "day"))]
        return pa.table({"share": table["share"][:1], **{c: [part] for c, part in zip(("codes", "id", "label", "day"), parts, strict=True)}})

    coded = coded.withColumn("share", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(shares)).cast("int")).drop("group")
    return coded.groupBy("share").applyInArrow(pack, "share int, codes binary, id binary, label binary, day binary").repartition(shares).checkpoint()


def unpack(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for r in batch.to_pylist():
        ids, y, day = (np.frombuffer(r[c], kind) for c, kind in (("id", np.int64), ("label", np.float64), ("day", np.int32)))
        yield r["share"], np.frombuffer(r["codes"], np.uint8).reshape(len(y), -1), ids, y, day


def count_nodes(packed: DataFrame, wanted: dict[int, list[Path]], first_test: list[int], trees: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each wanted node of each tree its best cut by every feature: lines of gain, bin, left size, left sum, size and sum."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, codes, ids, y, day in (x for batch in batches for x in unpack(batch)):
            features, by_feature = codes.shape[1], np.ascontiguousarray(codes.T)
            offset = np.arange(features) * BINS
            for tree, paths in wanted.items():
                weight = sample_weights(ids, tree) * (day < first_test[tree // trees])
                sample, found = np.flatnonzero(weight), []
                for path in paths:
                    rows = sample
                    for feature, bin_, side in path:
                        rows = rows[(by_feature[feature][rows] > bin_) == side]
                    total = np.zeros((2, features * BINS))
                    for part in (rows[i : i + 2000] for i in range(0, len(rows), 2000)):
                        cell = (codes[part] + offset).ravel()
                        w = weight[part]
                        total[0] += np.bincount(cell, np.repeat(w, features), features * BINS)
                        total[1] += np.bincount(cell, np.repeat(w * y[part], features), features * BINS)
                    found.append(total.tobytes())
                n = len(paths)
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree] * n, pa.int32()), "node": pa.array(range(n), pa.int32()), "share": pa.array([share] * n, pa.int32()), "counts": found})

    def cut(table: pa.Table) -> pa.Table:
        table, sums = table.sort_by([("node", "ascending"), ("share", "ascending")]), {}
        for node, counts in zip(table["node"].to_pylist(), table["counts"], strict=True):
            sums[node] = sums.get(node, 0.0) + np.frombuffer(counts.as_buffer())
        cuts = [best_by_feature(*total.reshape(2, -1, BINS)).tobytes() for total in sums.values()]
        return pa.table({"tree": pa.array([table["tree"][0].as_py()] * len(sums), pa.int32()), "node": pa.array(list(sums), pa.int32()), "cuts": cuts})

    counted = packed.mapInArrow(count, "tree int, node int, share int, counts binary")
    for r in counted.groupBy("tree").applyInArrow(cut, "tree int, node int, cuts binary").collect():
        yield r["tree"], r["node"], np.frombuffer(r["cuts"]).reshape(6, -1)


def best_by_feature(n: np.ndarray, s: np.ndarray) -> np.ndarray:
    n, s = n.cumsum(axis=1), s.cumsum(axis=1)
    left_n, left, all_n, all_s = n[:, :-1], s[:, :-1], n[:, -1:], s[:, -1:]
    right_n = all_n - left_n
    gain = left**2 / np.maximum(left_n, 1) + (all_s - left) ** 2 / np.maximum(right_n, 1) - all_s**2 / np.maximum(all_n, 1)
    gain[(left_n < 1) | (right_n < 1)] = -np.inf
    at, best = np.arange(len(n)), gain.argmax(axis=1)
    return np.stack([gain[at, best], best, left_n[at, best], left[at, best], all_n[:, 0], all_s[:, 0]])


def grow_from(nodes: dict[Path, np.ndarray], alive: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, list[Path]]:
    """The tree of the features ``alive``: lines of feature (-1 at a leaf), bin and value, then gains by feature and nodes not yet counted."""
    tree, gains, missing = np.full((3, 2 ** (depth + 1) - 1), -1.0), np.zeros(len(alive)), []
    todo: list[tuple[int, Path, float, float]] = [(0, (), np.inf, 0.0)]
    while todo:
        at, path, n, s = todo.pop()
        tree[2, at] = s / max(n, 1)
        if len(path) == depth or n < 2:
            continue
        if (cuts := nodes.get(path)) is None:
            missing.append(path)
            continue
        if not path:
            tree[2, at] = cuts[5, 0] / max(cuts[4, 0], 1)
        feature = int(np.where(alive, cuts[0], -np.inf).argmax())
        gain, bin_, left_n, left, all_n, all_s = cuts[:, feature]
        if gain > LEAST_GAIN * max(1.0, all_s**2 / max(all_n, 1)):
            tree[:2, at], gains[feature] = (feature, bin_), gains[feature] + gain
            todo.append((2 * at + 1, (*path, (feature, int(bin_), 0)), left_n, left))
            todo.append((2 * at + 2, (*path, (feature, int(bin_), 1)), all_n - left_n, all_s - left))
    return tree, gains, missing


def eliminate(rows: DataFrame, folds: list[tuple[int, int]], min_features: int, trees: int, depth: int) -> list[tuple[float, list[int]]]:
    """Drop the least important feature, round by round, down to ``min_features``; returns each round's error and features.

    A fold is the first and last day of its test rows; its ``trees`` learn from all earlier rows. Importance is the
    share of a tree's gains, summed over all trees of all folds. The error is the mean over folds of the squared error.
    """
    with brief_shuffles(rows.sparkSession):
        packed = pack_rows(rows)
        size = len(rows.select("features").first()[0])
        nodes: list[dict[Path, np.ndarray]] = [{} for _ in range(trees * len(folds))]
        alive, kept, versions = np.ones(size, bool), [], [[] for _ in nodes]
        grown = [grow_from(known, alive, depth) for known in nodes]
        while True:
            importance = sum(gains / max(gains.sum(), LEAST_GAIN) for _, gains, _ in grown)
            # Of equally unimportant features, the last one goes first.
            order = sorted(np.flatnonzero(alive), key=lambda j: (importance[j], -j))
            if any(missing for _, _, missing in grown):
                _count_missing(packed, nodes, grown, alive, order[: min(AHEAD, len(order) - min_features)], [first for first, _ in folds], trees, depth)
                grown = [grow_from(known, alive, depth) if tree[2] else tree for known, tree in zip(nodes, grown, strict=True)]
                continue
            for tree, (now, _, _) in zip(versions, grown, strict=True):
                if not tree or not np.array_equal(tree[-1][1], now):
                    tree.append((len(kept), now))
            kept.append([int(j) for j in np.flatnonzero(alive)])
            if len(order) <= min_features:
                return list(zip(_errors(packed, versions, folds, trees, depth, len(kept)), kept, strict=True))
            alive[order[0]] = False
            grown = _without(order[0], grown, nodes, alive, depth)


def _without(feature, grown, nodes, alive, depth):
    """The trees after ``feature`` was dropped; those that do not use it stay."""
    return [grow_from(known, alive, depth) if tree[1][feature] > 0 else tree for known, tree in zip(nodes, grown, strict=True)]


def _count_missing(packed, nodes, grown, alive, next_dropped, first_test, trees, depth) -> None:
    wanted, alive = defaultdict(dict), alive.copy()
    for feature in (None, *next_dropped):
        if feature is not None:
            alive[feature] = False
            grown = _without(feature, grown, nodes, alive, depth)
        for tree, (_, _, missing) in enumerate(grown):
            wanted[tree].update(dict.fromkeys(missing))
    pairs = [(tree, path) for tree, paths in wanted.items() for path in paths]
    for i in range(0, len(pairs), PASS_NODES):
        asked: dict[int, list[Path]] = defaultdict(list)
        for tree, path in pairs[i : i + PASS_NODES]:
            asked[tree].append(path)
        for tree, node, cuts in count_nodes(packed, dict(asked), first_test, trees):
            nodes[tree][asked[tree][node]] = cuts


def _errors(packed, versions, folds, trees, depth, rounds) -> list[float]:
    """Mean over the folds of each round's squared test error, all rounds in one pass over the rows."""
    shared = packed.sparkSession.sparkContext.broadcast(versions)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, _, y, day in (x for batch in batches for x in unpack(batch)):
            for fold, (first, last) in enumerate(folds):
                test = np.flatnonzero((day >= first) & (day <= last))
                for rows in (test[i : i + 10_000] for i in range(0, len(test), 10_000)):
                    total = np.zeros((rounds, len(rows)))
                    for tree in shared.value[fold * trees : (fold + 1) * trees]:
                        for (start, (feature, bin_, value)), stop in zip(tree, [*(v[0] for v in tree[1:]), rounds], strict=True):
                            at = np.zeros(len(rows), np.int64)
                            for _ in range(depth):
                                by = feature[at].astype(np.int64)
                                at = np.where(by >= 0, 2 * at + 1 + (codes[rows, np.maximum(by, 0)] > bin_[at]), at)
                            total[start:stop] += value[at]
                    errors = ((total / trees - y[rows]) ** 2).sum(axis=1)
                    yield pa.RecordBatch.from_pydict({"fold": pa.array([fold] * rounds, pa.int32()), "round": pa.array(range(rounds), pa.int32()), "error": errors, "n": pa.array([len(rows)] * rounds, pa.int64())})

    found = packed.mapInArrow(score, "fold int, round int, error double, n long").groupBy("fold", "round").agg((F.sum("error") / F.sum("n")).alias("mse"))
    scores = {r["round"]: r["score"] for r in found.groupBy("round").agg(F.avg("mse").alias("score")).collect()}
    return [scores.get(i, float("inf")) for i in range(rounds)]

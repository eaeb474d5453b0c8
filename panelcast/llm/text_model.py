"""Likelihood of texts under a probabilistic suffix tree, beside a plain word-frequency baseline.

The tree predicts the next word from the words before it. It holds every word, and every
word sequence seen twice whose first words, as a context, predict better than the context one
word shorter. It grows with the training texts, so it stays in a table that texts are joined
with. A second, small tree over bytes spells the words that no training text has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tallies import PACKS, Tally, add_up, merge, pack, unpack
from panelcast.llm.words import LOWER, Words, slices, utf8
from panelcast.session import brief_shuffles, checkpoint_root

DEPTH = 5
# Contexts of bytes are considered from this probability on, so no depth has more than its inverse.
LEAST_CONTEXT = 1e-5
# A context stays if its distribution gains this many nats in all over the shorter one's.
GAIN = 10.0
# Words whose frequencies travel to every task; those of all others are joined.
COMMON_WORDS = 100_000
# The same for sequences of words.
COMMON_SEQUENCES = 500_000
# Words that a context of the word tree has at most.
CONTEXT_WORDS = 2
# A sequence of words belongs to the tree from this count on, whatever the size of the corpus.
LEAST_COUNT = 2
# Taken off the count of each sequence, for words not yet seen after its context.
DISCOUNT = 0.75
# 64-bit cells of the table that tells most sequences outside the tree without a join.
CELLS = 1 << 21
# Parts in which the table is filled.
BLOCKS = 64
TEXT_START, TEXT_END = np.uint64(0x9AE16A3B2F90404F), np.uint64(0xC949C7DEC8A7F1B3)
END = 0x0A
LANE = 512
# Groups in which counts are added up, at least.
SHARES = 256
# Keys that a task looks up at once in the tree.
ASKED = 1_000_000


def token_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text as its words with one blank between them and an end mark, after ``DEPTH`` end marks.

    Returns the bytes of all texts and where each text's first byte lies (one more entry
    for the end).
    """
    n = len(words.texts) - 1
    starts, sizes = words.starts, words.ends - words.starts + 1
    last = words.first[1:] - 1
    empty = np.flatnonzero(words.counts == 0)
    starts, sizes = np.insert(starts, words.first[empty], 0), np.insert(sizes, words.first[empty], 1)
    last = last + np.searchsorted(empty, np.arange(n), "right")
    lead = np.zeros(len(starts), np.int64)
    lead[np.concatenate([[0], last[:-1] + 1])[:n]] = DEPTH
    ends = np.cumsum(sizes + lead)
    data = np.append(words.data, 0)
    out = np.full(ends[-1] if n else 0, END, np.uint8)
    flat = np.arange(sizes.sum())
    within = flat - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[within + np.repeat(ends - sizes, sizes)] = data[np.minimum(within + np.repeat(starts, sizes), len(data) - 1)]
    out[ends - 1] = 0x20
    out[ends[last] - 1] = END
    return out, np.concatenate([[0], ends[last]]) + DEPTH


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and of byte runs of ``DEPTH`` + 1 (kind 1)."""
    # Runs with the same two bytes before the last one meet, and so do all that follow a longer context.
    found, runs = Tally(0, SHARES), Tally(1, SHARES, lambda keys: keys >> np.uint64(8) & np.uint64(0xFFFF))
    for batch in slices(batches, "text"):
        data, texts = utf8(batch.column("text"))
        words = Words(LOWER[data], texts)
        yield from found.add(words.hashes())
        stream, first = token_stream(words)
        wide, run = stream.astype(np.uint64), np.zeros(len(stream) - DEPTH, np.uint64)
        for back in range(DEPTH + 1):
            run |= wide[DEPTH - back : len(stream) - back] << np.uint64(8 * back)
        lead = np.zeros(len(stream), bool)
        lead[(first[1:-1, None] - 1 - np.arange(DEPTH)).ravel()] = True
        yield from runs.add(run[~lead[DEPTH:]])
    yield from found.flush()
    yield from runs.flush()


def _words_and_contexts(kind: int, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Words have depth -1. Bytes after a context of ``depth`` bytes come with the context's ``total``.

    Contexts of less than two bytes are spread over the shares, so their total is not known here.
    """
    if not kind:
        return {"depth": np.full(counts.shape[1], -1, np.int32), "key": counts[0], "n": counts[1], "total": counts[1]}
    parts = []
    for depth in range(DEPTH + 1):
        own = merge([np.stack([counts[0] & np.uint64((1 << 8 * (depth + 1)) - 1), counts[1]])])
        first = np.flatnonzero(np.concatenate([[True], own[0][1:] >> np.uint64(8) != own[0][:-1] >> np.uint64(8)]))
        total = np.repeat(np.add.reduceat(own[1], first), np.diff(np.append(first, own.shape[1])))
        # What is too rare within the share is so in all texts.
        kept = total >= (LEAST_CONTEXT * counts[1].sum() if depth > 1 else 0)
        parts.append((np.full(kept.sum(), depth, np.int32), *own[:, kept], total[kept]))
    return dict(zip(("depth", "key", "n", "total"), map(np.concatenate, zip(*parts, strict=True)), strict=True))


def _turn(size: int) -> int:
    return 7 * size + 3


def sequences(words: Words, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all sequences of 1, 2, ... ``longest`` words within a text, and each one's first place.

    Places count the words of all texts with a start and an end mark around each text.
    A key is made of those of the two sequences that lack the last and the first word.
    """
    n = len(words.texts) - 1
    keys = np.insert(np.insert(words.hashes(), words.first[1:], TEXT_END), words.first[:-1] + np.arange(n), TEXT_START)
    left = np.repeat(np.cumsum(words.counts + 2), words.counts + 2) - np.arange(len(keys))
    yield keys, np.arange(len(keys))
    for size in range(2, longest + 1):
        turn = np.uint64(_turn(size))
        keys = (keys[:-1] << turn | keys[:-1] >> (np.uint64(64) - turn)) ^ keys[1:]
        place = np.flatnonzero(left[: len(keys)] >= size)
        yield keys, place


def _may_hold(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not among those the cells were made from."""
    return (cells[(keys >> np.uint64(6)) & np.uint64(CELLS - 1)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def _cells(keys: DataFrame) -> np.ndarray:
    """One bit for each key, at the place that its lowest bits name."""
    size = CELLS * 64 // BLOCKS

    def fill(table: pa.Table) -> pa.Table:
        place = table.column("key").to_numpy() & (CELLS * 64 - 1)
        bits = np.zeros(size, bool)
        bits[place % size] = True
        return pa.table({"block": pa.array([place[0] // size], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    block = F.shiftrightunsigned("key", size.bit_length() - 1).bitwiseAND(BLOCKS - 1).alias("block")
    found = keys.select(block, "key").groupBy("block").applyInArrow(fill, "block int, bits binary").toArrow()
    out = np.zeros((BLOCKS, size // 64), np.uint64)
    for block, bits in zip(found.column("block").to_pylist(), found.column("bits"), strict=True):
        out[block] = np.frombuffer(bits.as_py(), np.uint64)
    return out.ravel()


def _most_frequent(tree: DataFrame, most: int) -> DataFrame:
    """The entries with the highest counts, at most so many; equal counts stay together."""
    rows, least = 0, None
    for n, entries in sorted(tree.groupBy("n").count().collect(), reverse=True):
        if (rows := rows + entries) > most:
            break
        least = n
    return tree.where(F.lit(False) if least is None else F.col("n") >= least)


def _count_sequences(size: int, shares: int, shared):
    """Counts of all sequences of ``size`` words whose shorter parts may belong to the tree."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Tally(0, shares)
        for batch in slices(batches, "text"):
            data, texts = utf8(batch.column("text"))
            *_, (short, _), (keys, place) = sequences(Words(LOWER[data], texts), size)
            if shared:
                held = _may_hold(shared.value, short)
                place = place[held[place] & held[place + 1]]
            yield from found.add(keys[place], short[place + 1])
        yield from found.flush()

    return run


def _repeated(size: int):
    """The sequences that belong to the tree, with the two that lack the last and the first word."""

    def run(_: int, counts: np.ndarray) -> dict[str, np.ndarray]:
        key, shorter, n = counts[:, counts[2] >= LEAST_COUNT]
        context, turn = key ^ shorter, np.uint64(_turn(size))
        return {"key": key, "context": context >> turn | context << (np.uint64(64) - turn), "shorter": shorter, "n": n}

    return run


def _word_tree(texts: DataFrame, words: DataFrame, n_tokens: int, n_distinct: int, n_texts: int, context_words: int) -> DataFrame:
    """All sequences of the tree by ``key``, with their count and what each adds to a text's log10 probability.

    A sequence adds the gain of its last word over the prediction without its first word, and
    as a context of the next word the share left for words not seen after it.
    """
    spark = texts.sparkSession
    marks = spark.createDataFrame([(int(x.view(np.int64)), n_texts) for x in (TEXT_START, TEXT_END) if n_texts], "key long, n long")
    level = words.unionByName(marks).withColumn("chance", F.col("n") / F.lit(float(n_tokens + n_distinct)))
    start = int(TEXT_START.view(np.int64))
    parts, shared = [level.select("key", "n", F.when(F.col("key") == start, 0.0).otherwise(F.log10("chance")).alias("value"), F.lit(1).alias("size"))], None
    shares = SHARES + min(n_tokens // 500_000, 60_000)
    for size in range(2, context_words + 2):
        counts = add_up(texts.mapInArrow(_count_sequences(size, shares, shared), PACKS), _repeated(size), (3,), "key long, context long, shorter long, n long")
        counts = (
            counts.join(level.select(F.col("key").alias("shorter"), F.col("chance").alias("before")), "shorter")
            .join(level.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
            .select("key", "context", "n", "total", "before")
            .checkpoint()
        )
        own = (F.col("n") - DISCOUNT) / F.col("total")
        contexts = (
            counts.groupBy("context")
            .agg(F.max("total").alias("total"), F.sum("n").alias("seen"), F.count("*").alias("kinds"), F.sum(F.col("n") * F.log(own / F.col("before"))).alias("gain"))
            .withColumn("rest", (F.col("total") - F.col("seen") + DISCOUNT * F.col("kinds")) / F.col("total"))
            .where(F.col("gain") + (F.col("total") - F.col("seen")) * F.log("rest") >= GAIN)
            .select("context", "rest")
            .checkpoint()
        )
        level = counts.join(contexts, "context", "left").withColumn("chance", F.when(F.col("rest").isNull(), F.col("before")).otherwise(own + F.col("rest") * F.col("before")))
        value = F.when(F.col("rest").isNull(), 0.0).otherwise(F.log10(F.col("chance") / F.col("before") / F.col("rest")))
        level = level.select("key", "n", "chance", value.alias("value"))
        parts.append(level.where("value != 0").select("key", "n", "value", F.lit(size).alias("size")))
        parts.append(contexts.select(F.col("context").alias("key"), F.lit(0).cast("long").alias("n"), F.log10("rest").alias("value"), F.lit(size - 1).alias("size")))
        if size <= context_words:
            shared = spark.sparkContext.broadcast(_cells(counts.select("key")))
    tree = reduce(DataFrame.unionByName, parts).groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value"), F.max("size").alias("size"))
    return tree.where("size = 1 or value != 0").checkpoint()


class SuffixTree:
    """The tree over bytes as an automaton: for each state and next byte, the probability and the next state."""

    def __init__(self, depth: np.ndarray, key: np.ndarray, n: np.ndarray):
        """``key`` holds a context of ``depth`` bytes and the byte after it, which was seen ``n`` times."""
        seen = np.unique(key[depth == 0]).astype(np.int64)
        self.symbol = np.full(256, len(seen), np.int64)
        self.symbol[seen] = np.arange(len(seen))
        width = len(seen) + 1
        unseen = max(1, 256 - len(seen))
        contexts, rows, keeps = [], [], []
        for d in range(DEPTH + 1):
            own = depth == d
            names, place = np.unique(key[own] >> np.uint64(8), return_inverse=True)
            if not d:
                names, place = np.zeros(1, np.uint64), np.zeros(int(own.sum()), np.int64)
            counts = np.zeros((len(names), width), np.float32)
            counts[place, self.symbol[(key[own] & np.uint64(0xFF)).astype(np.int64)]] = n[own]
            total, kinds = counts.sum(1, keepdims=True), np.maximum(1, (counts > 0).sum(1, keepdims=True))
            if not d:
                chances, stays = (counts + np.float32(0.5)) / (total + np.float32(0.5 * width)), np.ones(1, bool)
            else:
                parent = rows[-1][np.searchsorted(contexts[-1], names & np.uint64((1 << 8 * (d - 1)) - 1))]
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(counts > 0, counts * np.log(counts / total / parent), 0).sum(1)
                stays = gain >= GAIN
                chances = np.where(stays[:, None], (counts + kinds * parent) / (total + kinds), parent)
            contexts.append(names)
            rows.append(chances.astype(np.float32))
            keeps.append(stays)
        # A state needs the contexts that lead to it, one byte fewer each.
        for d in range(DEPTH, 1, -1):
            keeps[d - 1][np.searchsorted(contexts[d - 1], np.unique(contexts[d][keeps[d]] >> np.uint64(8)))] = True
        states = [c[k] for c, k in zip(contexts, keeps, strict=True)]
        first = np.cumsum([0, *map(len, states)])
        chances = np.concatenate([r[k] for r, k in zip(rows, keeps, strict=True)])
        chances[:, -1] /= unseen
        self.cost = np.log10(chances).astype(np.float32).ravel()
        step = np.zeros((first[-1], width), np.int32)
        for d, names in enumerate(states):
            after = (names[:, None] << np.uint64(8)) | seen.astype(np.uint64)
            found = np.zeros(after.shape, np.int32)
            for length in range(1, min(d + 1, DEPTH) + 1):
                cut = after & np.uint64((1 << 8 * length) - 1)
                if len(states[length]):
                    at = np.minimum(np.searchsorted(states[length], cut), len(states[length]) - 1)
                    found = np.where(states[length][at] == cut, first[length] + at, found)
            step[first[d] : first[d + 1], :-1] = found
        self.step, self.width = (step * width).astype(np.int32).ravel(), width

    def costs(self, stream: np.ndarray) -> np.ndarray:
        """Log10 probability of every byte after the first ``DEPTH``.

        The stream is cut into lanes that advance together; each starts ``DEPTH`` bytes early,
        by when its state no longer depends on where it began.
        """
        n = len(stream) - DEPTH
        lanes = -(-n // LANE)
        symbols = np.zeros(lanes * LANE + DEPTH, np.int64)
        symbols[: len(stream)] = self.symbol[stream]
        out, state = np.empty((LANE, lanes), np.float32), np.zeros(lanes, np.int64)
        start = np.arange(lanes) * LANE
        for t in range(LANE + DEPTH):
            at = state + symbols[start + t]
            if t >= DEPTH:
                out[t - DEPTH] = self.cost[at]
            state = self.step[at]
        return out.T.ravel()[:n]

    def spell(self, words: Words, which: np.ndarray) -> np.ndarray:
        """Log10 probability of the bytes of the given words and a blank, each after blanks."""
        size = words.ends[which] - words.starts[which]
        ends = np.cumsum(size + DEPTH + 1)
        stream = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        stream[within + np.repeat(ends - 1 - size, size)] = words.data[within + np.repeat(words.starts[which], size)]
        if not len(which):
            return np.zeros(0)
        total = np.concatenate([[0], np.cumsum(self.costs(stream), dtype=np.float64)])
        return total[ends - DEPTH] - total[ends - 1 - size - DEPTH]


@dataclass
class TextModel:
    tree: SuffixTree
    sequences: DataFrame
    common: tuple[np.ndarray, np.ndarray, np.ndarray]
    cells: np.ndarray
    n_tokens: int
    n_distinct: int
    n_texts: int
    longest: int
    n_sequences: int


def train_text_model(documents: DataFrame, text_column: str = "text", common_words: int = COMMON_WORDS, context_words: int = CONTEXT_WORDS) -> TextModel:
    """Count words, word sequences and byte contexts of all given texts and build both trees.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; every text ends
    with one end token. A null text is an empty one. Everything is counted over all texts. The
    driver receives the frequent contexts of bytes (at most 1 / ``LEAST_CONTEXT`` for each depth),
    the ``common_words`` most frequent words and ``COMMON_SEQUENCES`` sequences; the tree over
    words, with contexts of up to ``context_words``, stays distributed.
    """
    checkpoint_root(documents.sparkSession)
    with brief_shuffles(documents.sparkSession):
        return _train(documents.select(F.col(text_column).alias("text")), common_words, context_words)


def _train(texts: DataFrame, common_words: int, context_words: int) -> TextModel:
    counts = add_up(texts.mapInArrow(_count, PACKS), _words_and_contexts, (2, 2), "depth int, key long, n long, total long").checkpoint()
    words = counts.where("depth = -1").select("key", "n")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_texts = texts.count()

    least = LEAST_CONTEXT * (counts.where("depth = 0").agg(F.sum("n")).first()[0] or 0)
    # All bytes seen after less than two others: at most 65,792 rows.
    context = Window.partitionBy("depth", F.shiftrightunsigned("key", 8))
    short = counts.where("depth in (0, 1)").groupBy("depth", "key").agg(F.sum("n").alias("n")).withColumn("total", F.sum("n").over(context))
    kept = short.unionByName(counts.where("depth > 1")).where(F.col("total") >= least).select("depth", "key", "n").toArrow()
    tree = SuffixTree(kept.column("depth").to_numpy(), kept.column("key").to_numpy().view(np.uint64), kept.column("n").to_numpy())
    n_tokens, n_distinct = totals[0] + n_texts, totals[1] + (n_texts > 0)
    found = _word_tree(texts, words, n_tokens, n_distinct, n_texts, context_words)
    top = [_most_frequent(found.where(kind), most).toArrow() for kind, most in (("size = 1", common_words), ("size > 1", COMMON_SEQUENCES))]
    keys, n, value = (np.concatenate([t.column(c).to_numpy() for t in top]) for c in ("key", "n", "value"))
    order = np.argsort(keys := keys.view(np.uint64))
    return TextModel(tree, found, (keys[order], n[order], value[order]), _cells(found.select("key")), n_tokens, n_distinct, n_texts, context_words + 1, found.count())


def _score(shared, shares: int):
    """Score texts as far as the shared part of the model goes; keys to look up in the rest are packed by share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, (common, frequency, value), cells, longest, novel, n_texts = shared.value
        ids, sums, asked = [], [], []

        def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(common, keys), max(0, len(common) - 1))
            return at, common[at] == keys if len(common) else np.zeros(len(keys), bool)

        def flush() -> Iterator[pa.RecordBatch]:
            columns = np.concatenate(asked, axis=1)
            columns = columns[:, np.argsort(columns[0])]
            share = (columns[0] & np.uint64(shares - 1)).astype(np.uint16)
            found, first = np.unique(share[order := np.argsort(share, kind="stable")], return_index=True)
            # One row with the sums of all texts, then one for each share with the texts that ask it.
            rows, texts = [pack(np.concatenate(sums, axis=1))], [np.arange(sum(map(len, ids)))]
            for own in np.split(columns[:, order], first[1:], axis=1) if len(found) else []:
                used, own[1] = np.unique(own[1], return_inverse=True)
                rows.append(pack(own))
                texts.append(used.astype(np.int64))
            owners = pa.concat_arrays(ids).take(pa.array(np.concatenate(texts)))
            ends = np.cumsum([0, *map(len, texts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(texts[0]) % shares, *found.tolist()], pa.int32()), pa.array([True] + [False] * len(found)), pa.array(rows, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), owners)],
                names=["share", "own", "pack", "ids"],
            )
            for kept in (ids, sums, asked):
                kept.clear()

        for batch in slices(batches, "text"):
            data, texts = utf8(batch.column("text"))
            words = Words(LOWER[data], texts)
            hashes, text = words.hashes(), words.text_of()
            at, known = look_up(hashes)
            rare = np.flatnonzero(~known)
            weight = np.full(len(words), np.log10(0.1))
            weight[known] = np.log10(frequency[at[known]] + 0.1)
            base = np.bincount(text, weight, batch.num_rows) + np.log10(n_texts + 0.1)
            n_known = np.bincount(text[known], minlength=batch.num_rows) + (n_texts > 0)
            _, first, place = np.unique(hashes[rare], return_index=True, return_inverse=True)
            spelled = novel + tree.spell(words, rare[first])[place]

            # Without training texts nothing but the bytes' own tree knows the end mark.
            score = np.full(batch.num_rows, 0.0 if n_texts else float(tree.cost[tree.symbol[END]]))
            score += np.bincount(text[rare], spelled, batch.num_rows)
            owner = np.repeat(np.arange(batch.num_rows), words.counts + 2)
            is_word = np.ones(len(owner), bool)
            is_word[words.first[:-1] + 2 * np.arange(batch.num_rows)] = False
            is_word[words.first[1:] + 2 * np.arange(batch.num_rows) + 1] = False
            before = np.uint64(sum(map(len, ids)))
            asked.append(np.stack([hashes[rare], text[rare].astype(np.uint64) + before, spelled.view(np.uint64)]))
            for size, (keys, start) in enumerate(sequences(words, longest), 1):
                keys, of = keys[start], owner[start]
                at, found = look_up(keys)
                score += np.bincount(of[found], value[at[found]], batch.num_rows)
                left = ~found & _may_hold(cells, keys) & (~is_word if size == 1 else True)
                asked.append(np.stack([keys[left], of[left].astype(np.uint64) + before, np.zeros(left.sum(), np.uint64)]))
            ids.append(batch.column("id"))
            sums.append(np.stack([(words.counts + 1).astype(np.uint64), n_known.astype(np.uint64), base.view(np.uint64), score.view(np.uint64)]))
            if sum(x.shape[1] for x in asked) > ASKED:
                yield from flush()
        if ids:
            yield from flush()

    return run


def _complete(asked: pa.Table, tree: pa.Table) -> pa.Table:
    """Add what one share of the tree knows to the sums of the texts that ask it."""
    keys = tree.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, n, value = keys[order], tree.column("n").to_numpy()[order], tree.column("value").to_numpy()[order]
    sums = []
    for own, data, texts in zip(*(asked.column(c) for c in ("own", "pack", "ids")), strict=True):
        if own.as_py():
            counts = unpack(data.as_py(), 4)
            sums.append((*counts[:2].astype(np.int64), *counts[2:].view(np.float64)))
            continue
        key, text, spelled = unpack(data.as_py(), 3)
        at = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
        found = np.flatnonzero(keys[at] == key) if len(keys) else np.zeros(0, np.int64)
        at, text, spelled = at[found], text[found].astype(np.int64), spelled.view(np.float64)[found]
        # Words come with the cost of spelling them, which a known word does not have.
        word = spelled != 0
        total = lambda of, x: np.bincount(of, x, len(texts.values))
        known = np.bincount(text[word], minlength=len(texts.values))
        sums.append((np.zeros_like(known), known, total(text[word], np.log10(n[at[word]] + 0.1) - np.log10(0.1)), total(text, value[at] - spelled)))
    sums.append((np.zeros(0, np.int64),) * 2 + (np.zeros(0),) * 2)
    owners = pc.list_flatten(asked.column("ids"))
    return pa.Table.from_arrays([owners, *(pa.array(np.concatenate(x)) for x in zip(*sums, strict=True))], names=["id", "n_tokens", "n_known", "base", "score"])


def score_texts(documents: DataFrame, model: TextModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with the tree and with the word frequencies.

    Returns the id, ``n_tokens`` (words and the end token), ``n_known`` (tokens that the
    training texts have), ``base_score`` (sum over tokens of log10 of the smoothed frequency
    (c + 0.1) / (N + 0.1 (V + 1))) and ``score`` (log10 probability of the words and the end
    under the tree; a word that it lacks is spelled). Null and empty texts have the end
    token alone. Ids must be unique.
    """
    novel = float(np.log10(max(1, model.n_distinct) / max(1, model.n_tokens + model.n_distinct)))
    shared = documents.sparkSession.sparkContext.broadcast((model.tree, model.common, model.cells, model.longest, novel, model.n_texts))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    shares = 1 << max(4, min(15, (model.n_sequences // 500_000).bit_length()))
    asked = texts.mapInArrow(_score(shared, shares), f"share int, own boolean, pack binary, ids array<{kind}>")
    tree = model.sequences.select(F.col("key").bitwiseAND(shares - 1).cast("int").alias("share"), "key", "n", "value")
    sums = asked.groupBy("share").cogroup(tree.groupBy("share")).applyInArrow(_complete, f"id {kind}, n_tokens long, n_known long, base double, score double")
    scale = float(np.log10(model.n_tokens + 0.1 * (model.n_distinct + 1)))
    return (
        sums.groupBy("id")
        .agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
        .select(F.col("id").alias(id_column), "n_tokens", "n_known", (F.col("base") - F.col("n_tokens") * scale).alias("base_score"), "score")
    )

"""Collocations: phrases whose words occur together far more often than their parts suggest.

Every shard of a few million words becomes a weighted acyclic automaton: states for its sorted
one-, two- and three-word sequences, which share their beginnings, with counts as weights. The
automata are cut by ranges of a hash of the first two words, so even a word that starts a third
of all phrases is dealt over all ranges. Each range then unites its parts and adds the weights,
and what is frequent is composed with itself to look up the counts of both parts of each phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import LOWER, Words, byte_table, mix, slices, utf8
from panelcast.session import checkpoint_root

BREAKS = byte_table((0x0A, 0x0D)) | np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
WORD_BYTES = ~(BREAKS | byte_table((0x20, 0x20), (0x09, 0x09)))
# Three word numbers of a shard fit one 64-bit key.
NUMBER_BITS = 21
SHARD_WORDS = (1 << NUMBER_BITS) - 2
SHARD_BYTES = 8 << 20
SHARES = 64


def ranges(first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
    """The range of hashes, out of ``n``, that a sequence's first two words fall into."""
    return ((mix(first * np.uint64(3) + second) >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and the sum of their weights, 1 each if not given."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, weights, len(keys)).astype(np.int64)


class Automaton:
    """Counts of one-, two- and three-word sequences; words are 64-bit hashes.

    ``words`` are all hashes in use, sorted; other arrays hold places in it. A sequence of two words is a
    state, sorted by its words; a sequence of three hangs on the state of its first two.
    """

    FIELDS = (
        ("words", "<u8"), ("first", "<u4"), ("first_count", "<u4"), ("left", "<u4"), ("right", "<u4"),
        ("pair_count", "<u4"), ("parent", "<u4"), ("third", "<u4"), ("triple_count", "<u4"),
    )

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def of(cls, numbers: np.ndarray, words: np.ndarray, follows: np.ndarray, n: int) -> Automaton:
        """Of the sequences that start at one of the first ``n`` words.

        ``numbers`` are places in ``words`` in text order, and ``follows`` tells which words continue the
        piece of the word before them.
        """
        first, first_count = counted(numbers[:n])
        wide = numbers.astype(np.int64)
        pair, triple = np.flatnonzero(follows[1:][:n]), np.flatnonzero((follows[1:-1] & follows[2:])[:n])
        pairs, pair_count = counted(wide[pair] << NUMBER_BITS | wide[pair + 1])
        triples, triple_count = counted(wide[triple] << 2 * NUMBER_BITS | wide[triple + 1] << NUMBER_BITS | wide[triple + 2])
        low = (1 << NUMBER_BITS) - 1
        return cls(
            words=words, first=first, first_count=first_count, left=pairs >> NUMBER_BITS, right=pairs & low, pair_count=pair_count,
            parent=np.searchsorted(pairs, triples >> NUMBER_BITS), third=triples & low, triple_count=triple_count,
        )

    def split(self, n: int) -> Iterator[tuple[int, np.ndarray, Automaton]]:
        """The automaton cut by ranges: the range, the places of its single words, and its part."""
        own = ranges(self.words[self.first], np.zeros(1, np.uint64), n)
        pair = ranges(self.words[self.left], self.words[self.right], n)
        triple = pair[self.parent]
        orders = [np.argsort(x, kind="stable") for x in (own, pair, triple)]
        bounds = [np.searchsorted(x[o], np.arange(n + 1)) for x, o in zip((own, pair, triple), orders, strict=True)]
        place = np.empty(len(pair), np.int64)
        for part in range(n):
            a, b, c = (o[x[part] : x[part + 1]] for o, x in zip(orders, bounds, strict=True))
            if not (len(a) or len(b)):
                continue
            place[b] = np.arange(len(b))
            used, at = np.unique(np.concatenate([self.first[a], self.left[b], self.right[b], self.third[c]]), return_inverse=True)
            first, left, right, third = np.split(at, np.cumsum([len(a), len(b), len(b)]))
            yield part, self.first[a], Automaton(
                words=self.words[used], first=first, first_count=self.first_count[a], left=left, right=right, pair_count=self.pair_count[b],
                parent=place[self.parent[c]], third=third, triple_count=self.triple_count[c],
            )

    def pack(self) -> bytes:
        arrays = [getattr(self, name).astype(kind) for name, kind in self.FIELDS]
        head = np.array([len(x) for x in arrays], "<u4")
        raw = b"".join(x.tobytes() for x in (head, *arrays))
        return len(raw).to_bytes(8, "little") + pa.Codec("zstd").compress(raw, asbytes=True)

    @classmethod
    def unpack(cls, data: bytes) -> Automaton:
        raw = pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
        sizes, at, arrays = np.frombuffer(raw, "<u4", len(cls.FIELDS)), 4 * len(cls.FIELDS), {}
        for (name, kind), size in zip(cls.FIELDS, sizes.tolist(), strict=True):
            arrays[name] = np.frombuffer(raw, kind, size, at)
            at += arrays[name].nbytes
        return cls(**arrays)

    @classmethod
    def union(cls, parts: list[Automaton]) -> Automaton:
        """One automaton with the sums of all weights."""
        words = np.unique(np.concatenate([p.words for p in parts]))
        place = [np.searchsorted(words, p.words) for p in parts]
        joined = lambda make: np.concatenate([make(p, at).astype(np.int64) for p, at in zip(parts, place, strict=True)])
        weights = lambda name: joined(lambda p, _: getattr(p, name))
        first, first_count = counted(joined(lambda p, at: at[p.first]), weights("first_count"))
        every_pair = [at[p.left].astype(np.int64) << 32 | at[p.right] for p, at in zip(parts, place, strict=True)]
        pairs, pair_count = counted(np.concatenate(every_pair), weights("pair_count"))
        parents = np.concatenate([np.searchsorted(pairs, own)[p.parent] for p, own in zip(parts, every_pair, strict=True)])
        triples, triple_count = counted(parents << 32 | joined(lambda p, at: at[p.third]), weights("triple_count"))
        low = (1 << 32) - 1
        return cls(
            words=words, first=first, first_count=first_count, left=pairs >> 32, right=pairs & low, pair_count=pair_count,
            parent=triples >> 32, third=triples & low, triple_count=triple_count,
        )


def shards(n: int, shard_words: int):
    """Automata of all texts, cut by ranges, with the spelling of their single words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            batch = batch.sort_by("lang")
            langs = batch.column("lang").to_pylist()
            bounds = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                data, texts = utf8(batch.column("text").slice(a, b - a))
                words = Words(LOWER[data], texts, WORD_BYTES)
                if not len(words):
                    continue
                rows = [(langs[a], *row) for row in _shard(words, n, shard_words)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names=["lang", "range", "automaton", "spelling"])

    return run


def _shard(words: Words, n: int, size: int) -> Iterator[tuple[int, bytes, bytes]]:
    breaks = np.concatenate([[0], np.cumsum(BREAKS[words.data], dtype=np.int32)])
    follows = np.zeros(len(words), bool)
    follows[1:] = breaks[words.starts[1:]] == breaks[words.ends[:-1]]
    follows[words.first[:-1][words.counts > 0]] = False
    hashes, raw = words.hashes(), words.data.tobytes()
    for start in range(0, len(words), size):
        own = slice(start, start + size + 2)
        known, at, numbers = np.unique(hashes[own], return_index=True, return_inverse=True)
        whole = Automaton.of(numbers, known, follows[own], size)
        for part, singles, automaton in whole.split(n):
            spans = at[singles] + start
            spelling = b" ".join([raw[a:b] for a, b in zip(words.starts[spans].tolist(), words.ends[spans].tolist(), strict=True)])
            yield part, automaton.pack(), spelling


def frequent(least: int):
    """Unite the automata of one range and list what is frequent, with one row for the number of all words."""

    def run(table: pa.Table) -> pa.Table:
        parts = [Automaton.unpack(x) for x in table["automaton"].to_pylist()]
        whole = Automaton.union(parts)
        wanted = whole.words[whole.first[whole.first_count >= least]]
        spelled: dict[int, str] = {}
        for part, spelling in zip(parts, table["spelling"].to_pylist(), strict=True):
            own = part.words[part.first]
            found = np.flatnonzero(np.isin(own, wanted))
            if len(found):
                names = spelling.split(b" ")
                spelled.update((int(own[i]), names[i].decode()) for i in found.tolist())
        one, two, three = (np.flatnonzero(x >= least) for x in (whole.first_count, whole.pair_count, whole.triple_count))
        parent = whole.parent[three]
        hashes = [
            np.concatenate([whole.words[whole.first[one]], whole.words[whole.left[two]], whole.words[whole.left[parent]]]),
            np.concatenate([whole.words[whole.right[two]], whole.words[whole.right[parent]]]),
            whole.words[whole.third[three]],
        ]
        size = np.repeat([0, 1, 2, 3], [1, len(one), len(two), len(three)])
        column = lambda x: pa.array(np.concatenate([np.zeros(len(size) - len(x), np.uint64), x]).view(np.int64))
        counts = np.concatenate([[whole.first_count.sum()], whole.first_count[one], whole.pair_count[two], whole.triple_count[three]])
        names = [None, *(spelled[h] for h in wanted.tolist()), *[None] * (len(two) + len(three))]
        lang = pa.array([table["lang"][0].as_py()] * len(size), pa.string())
        return pa.table(
            [lang, pa.array(size), *map(column, hashes), pa.array(counts.astype(np.int64)), pa.array(names, pa.string())],
            names=["lang", "size", "w1", "w2", "w3", "n", "word"],
        )

    return run


def mine_phrases(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    least: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    range_bytes: int = 8 << 20,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """The strongest phrases of two and three words in each language.

    A-Z count as a-z. Texts are split at ``.,;:!?`` and line ends into pieces, and those at spaces and tabs
    into words. ``a`` is how often a phrase occurs within pieces, ``n`` how many words the language has.
    Cutting a phrase in two gives the counts ``l`` and ``r`` of its parts and the score
    floor(1000000 * a * a / (l * r)); the cut with the lowest score counts, the earlier one on ties.

    Phrases occur ``least`` times or more. A phrase that lies in a longer one which occurs in at least
    ``covered_percent`` percent of its places is left out. The first ``top`` of each language are returned by
    score, then ``a``, then the phrase's bytes: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``,
    ``score``.

    A null text has no words, a null language is ``und``. Every row counts, repeated ones too. Words are told
    apart by 64-bit hashes. A task counts ``shard_words`` words at once and unites the counts of about
    ``range_bytes`` of text.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = texts.mapInArrow(shards(1 + size // range_bytes, min(shard_words, SHARD_WORDS)), "lang string, range long, automaton binary, spelling binary")
    counts = found.groupBy("lang", "range").applyInArrow(frequent(least), "lang string, size long, w1 long, w2 long, w3 long, n long, word string").checkpoint()
    return _ranked(counts, covered_percent, top)


def _score(l: Column, r: Column) -> Column:
    exact = lambda x: x.cast("decimal(19,0)")
    above, below = (exact(F.col("a")) * exact(F.col("a")) * 1_000_000).cast("decimal(38,0)"), (exact(l) * exact(r)).cast("decimal(38,0)")
    return F.call_function("div", above, below)


def _ranked(counts: DataFrame, covered_percent: int, top: int) -> DataFrame:
    word = lambda i: counts.where("size = 1").select("lang", F.col("w1").alias(f"w{i}"), F.col("n").alias(f"n{i}"), F.col("word").alias(f"word{i}"))
    pair = lambda i, j: counts.where("size = 2").select("lang", F.col("w1").alias(f"w{i}"), F.col("w2").alias(f"w{j}"), F.col("n").alias(f"n{i}{j}"))
    pairs = counts.where("size = 2").select("lang", "w1", "w2", F.col("n").alias("a"))
    triples = counts.where("size = 3").select("lang", "w1", "w2", "w3", F.col("n").alias("a"))

    inside = triples.select("lang", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "a")
    inside = inside.groupBy("lang", "p.w1", "p.w2").agg(F.max("a").alias("longer"))
    pairs = pairs.join(inside, ["lang", "w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    cut = lambda l, r, k: F.struct(_score(F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    two = pairs.join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]).select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", cut("n1", "n2", 1).alias("cut"))
    three = triples.join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]).join(word(3), ["lang", "w3"])
    three = three.join(pair(1, 2), ["lang", "w1", "w2"]).join(pair(2, 3), ["lang", "w2", "w3"])
    three = three.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.least(cut("n1", "n23", 1), cut("n12", "n3", 2)).alias("cut"))

    # The first of each share hold the first of all, so no task has to sort all phrases of a language.
    best = two.unionByName(three).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

"""Byte-pair encoding and decoding of whole text columns.

A merge can only join two neighbouring bytes if some entry of the vocabulary holds them side
by side. Every other pair of neighbours is a certain cut: the fragments on both sides encode
on their own, and their ids in a row are the ids of the text. Fragments are short and repeat
often, so the distinct ones of a slice of texts are merged all at once.

The tokenizer file must hold byte-level pairs whose words end in a suffix, and must drop
white space. Its own normaliser and its own character classes are used, so the ids are those
of the tokenizers library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.rows import carried
from panelcast.llm.words import LOWER, Words, slices, span_hashes, utf8

SPACE, LETTER, DIGIT, OTHER = range(4)
NEVER = np.int32(2**31 - 1)
KNOWN_WORDS = 500_000
# The endings after an apostrophe that form a word of their own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class BytePairs:
    """Vocabulary, merges and certain cuts of one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            content = json.load(f)
        model, suffix = content["model"], content["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or self.library.pre_tokenizer.pre_tokenize_str("a b") != [("a", (0, 1)), ("b", (2, 3))]:
            raise ValueError("the tokenizer must be a byte-level BPE with a word ending that drops white space")
        vocabulary, letters = model["vocab"], byte_letters()
        self.base = np.array([vocabulary[c] for c in letters] + [vocabulary[c + suffix] for c in letters], np.int32)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))).encode() or b"(?!)")
        self.names: list[bytes] = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for name, number in (vocabulary | special).items():
            self.names[number] = name.encode()

        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        left, right, made = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64).T
        order = np.argsort(key := left << 32 | right)
        self.keys, self.rank, self.made = key[order], order.astype(np.int32), made[order].astype(np.int32)
        #: whether some entry holds a byte followed by another one; from 256 on, by one that ends the word
        self.inside = np.zeros((256, 512), bool)
        value = {c: b for b, c in enumerate(letters)}
        for name in vocabulary:
            ends = name.endswith(suffix) and len(name) > len(suffix)
            data = [value[c] for c in (name[: -len(suffix)] if ends else name)]
            if len(data) > 1:
                self.inside[data[:-1], data[1:-1] + [data[-1] + 256 * ends]] = True
        #: place of each such pair among the merges
        ends = np.broadcast_to(self.base[:256, None], (256, 512)), np.broadcast_to(self.base, (256, 512))
        self.first_pairs = self._lookup(ends[0].ravel(), ends[1].ravel()).reshape(256, 512)
        self.classes = np.full(0x110000, 255, np.uint8)
        self._classify(np.arange(128))
        self._forget()

    def _classify(self, points: np.ndarray) -> None:
        """Find the class of characters by what the tokenizer's own splitter joins them with."""
        split = self.library.pre_tokenizer.pre_tokenize_str
        for point in points.tolist():
            c = chr(point)
            if not split(c):
                self.classes[point] = SPACE
            elif len(split("a" + c)) == 1:
                self.classes[point] = LETTER
            else:
                self.classes[point] = OTHER if len(split("!" + c)) == 1 else DIGIT

    def _normal(self, words: list[str]) -> tuple[str, np.ndarray]:
        """The words as the tokenizer normalises them, in a row, and where each starts."""
        mark = "\x01"
        normal = self.library.normalizer.normalize_str(mark.join(words)).split(mark)
        if len(normal) != len(words):
            normal = [self.library.normalizer.normalize_str(w) for w in words]
        return "".join(normal), np.concatenate([[0], np.cumsum(np.fromiter(map(len, normal), np.int64, len(normal)))])

    def _pieces(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Character ranges of what the tokenizer encodes on its own, and the word of each."""
        kind = self.classes[points]
        if (kind == 255).any():
            self._classify(np.unique(points[kind == 255]))
            kind = self.classes[points]
        start = np.ones(len(points), bool)
        start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        start[bounds[:-1][bounds[:-1] < len(points)]] = True
        # An apostrophe takes its ending along, and what follows the ending starts anew.
        padded = np.concatenate([points, np.zeros(3, points.dtype)])
        last = np.append(start, [True] * 3)
        marks = np.flatnonzero(start & (points == ord("'")) & last[1 : len(points) + 1])
        word_end = bounds[np.searchsorted(bounds, marks, "right")]
        for ending in ENDINGS:
            fits = marks + len(ending) < word_end
            for place, c in enumerate(ending, 1):
                fits &= padded[np.minimum(marks + place, len(padded) - 1)] == ord(c)
            at = marks[fits]
            start[at + 1] = False
            after = at + len(ending) + 1
            start[after[after < len(points)]] = True
        first = np.flatnonzero(start)
        end = np.append(first[1:], len(points))
        solid = kind[first] != SPACE if len(first) else np.zeros(0, bool)
        first, end = first[solid], end[solid]
        return first, end, np.searchsorted(bounds, first, "right") - 1

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair among the merges; the number of merges where there is none."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[np.minimum(at, len(self.keys) - 1)] == key, at, len(self.keys)).astype(np.int32)

    def _merge(self, value: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all fragments at once, the best pair of each per step. Returns the ids and how many each has.

        ``value`` holds bytes, plus 256 where they end a word, and ``firsts`` the places where fragments
        start. A merge makes only pairs that rank behind it, so all places of a fragment's best pair can be
        merged in one step.
        """
        n = len(firsts)
        ranks = np.append(self.rank, NEVER)
        owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(np.append(firsts, len(value))))
        pair = np.full(len(value), len(self.keys), np.int32)
        pair[:-1] = self.first_pairs[value[:-1] & 255, value[1:]]
        pair[firsts[1:] - 1] = len(self.keys)
        symbols = self.base[value]
        done_owner, done = [], []
        while len(symbols):
            rank = ranks[pair]
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(symbols)))
            live = np.repeat(best != NEVER, sizes)
            if not live.all():
                done_owner.append(owner[~live])
                done.append(symbols[~live])
                symbols, owner, pair, rank = symbols[live], owner[live], pair[live], rank[live]
                sizes, best = sizes[best != NEVER], best[best != NEVER]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            # In a run of one repeated symbol only every other place can merge.
            fresh = np.append(True, np.diff(at) != 1)
            at = at[(np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]) % 2 == 0]
            symbols[at] = self.made[pair[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = at - np.arange(len(at))
            symbols, owner, pair = symbols[keep], owner[keep], pair[keep]
            changed = np.concatenate([place, place[place > 0] - 1])
            pair[changed] = len(self.keys)
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            pair[changed] = self._lookup(symbols[changed], symbols[changed + 1])
        owner = np.concatenate([*done_owner, np.zeros(0, np.int64)])
        return np.concatenate([*done, np.zeros(0, np.int32)])[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=n)

    def _bytes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all pieces of some words in a row, plus 256 where a piece ends; each piece's end and word."""
        if (data[ranges(starts, ends - starts)] < 128).all():
            points, sizes = LOWER[data[ranges(starts, ends - starts)]], ends - starts
            first, end, word = self._pieces(points, np.concatenate([[0], np.cumsum(sizes)]))
            raw, begin = points, None
        else:
            text = data.tobytes()
            text, bounds = self._normal([text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
            first, end, word = self._pieces(np.frombuffer(text.encode("utf-32-le"), np.uint32), bounds)
            raw = np.frombuffer(text.encode(), np.uint8)
            # A character starts at every byte that doesn't continue one.
            begin = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
            first, end = begin[first], begin[end]
        value = raw[ranges(first, end - first)].astype(np.int16)
        last = np.cumsum(end - first) - 1
        value[last] += 256
        return value, last, word

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space, given as byte ranges: in a row, and how many each word has."""
        wide = np.concatenate([[0], np.cumsum(data > 127)])
        wide = wide[ends] > wide[starts]
        order = np.argsort(wide, kind="stable")
        value, last, word = [], [], []
        for part in (order[: len(order) - wide.sum()], order[len(order) - wide.sum() :]):
            own = self._bytes(data, starts[part], ends[part])
            last.append(own[1] + sum(map(len, value)))
            value.append(own[0])
            word.append(part[own[2]])
        value, last, word = np.concatenate(value), np.concatenate(last), np.concatenate(word)
        cut = np.ones(len(value) + 1, bool)
        cut[1:-1] = ~self.inside[value[:-1] & 255, value[1:]]
        cut[last + 1] = True
        firsts = np.flatnonzero(cut[:-1])
        after = np.append(firsts[1:], len(value))[: len(firsts)]
        # Equal fragments are merged once. Whether they end a word is part of what makes them equal.
        hashes = span_hashes(value.astype(np.uint8), firsts, after) + (value[after - 1] > 255)
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = after[one] - firsts[one]
        ids, counts = self._merge(value[ranges(firsts[one], sizes)], np.cumsum(sizes) - sizes)
        begin = np.cumsum(counts) - counts
        owner = word[np.searchsorted(last, firsts)]
        back = np.argsort(owner, kind="stable")
        which = which[back]
        return ids[ranges(begin[which], counts[which])], np.bincount(owner[back], counts[which], len(starts)).astype(np.int64)

    def _learn(self, words: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        """Add the ids of new words to the known ones."""
        starts, ends = words.starts[first], words.ends[first]
        ids, counts = self.encode_words(words.data, starts, ends)
        raw = words.data.tobytes()
        if self.special.search(raw):
            # Special tokens count as written, before anything else is done to a text.
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
                if self.special.search(raw, a, b):
                    parts[i] = np.array(self.library.encode(raw[a:b].decode(), add_special_tokens=False).ids, np.int32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        begin = len(self.ids) + np.cumsum(counts) - counts
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.ids = known[order], np.concatenate([self.ids, ids])
        self.begin, self.counts = np.concatenate([self.begin, begin])[order], np.concatenate([self.counts, counts])[order]

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids start (one more entry for the end).

        Words stay known from one call to the next until there are more than ``KNOWN_WORDS``.
        """
        hashes, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new |= at == len(self.known)
        if new.any():
            self._learn(words, hashes[new], first[new])
            at = np.searchsorted(self.known, hashes)
        counts = self.counts[at][word]
        return self.ids[ranges(self.begin[at][word], counts)], np.concatenate([[0], np.cumsum(counts)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The entries' names with a blank between them, as the library writes them for such a file."""
        names = self.names
        return b" ".join([names[i] for i in ids.tolist()])


@cache
def load(tokenizer_file: str) -> BytePairs:
    """The file's merges, read once in each Python worker."""
    return BytePairs(tokenizer_file)


def encode_texts(documents: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Token ids of every text.

    Returns ``row`` (all columns of the input), ``n_tokens`` and ``ids``, the ids as little-endian
    32-bit numbers in one binary value. A null or empty text has no ids. Repeated rows stay.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(tokenizer_file)
        for batch in slices(batches, "text"):
            words = Words(*utf8(batch.column("text")))
            ids, ends = pairs.encode(words)
            bounds = ends[words.first]
            offsets = (bounds * 4).astype(np.int64)
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(bounds)), packed.cast(pa.binary())], names=["row", "n_tokens", "ids"])

    table = carried(documents, text_column)
    return table.mapInArrow(run, f"row {table.schema['row'].dataType.simpleString()}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text that the library decodes from ``ids``, in ``decoded``; other columns stay. Null stays null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load(tokenizer_file)
        for batch in slices(batches, "ids"):
            texts = [None if x is None else pairs.decode(np.frombuffer(x, "<u4")) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(run, f"{columns}, decoded string")

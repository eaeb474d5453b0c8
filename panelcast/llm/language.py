"""Language identification: known words first, shorter and shorter letter n-grams for the rest."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import Words, mix, powers, slices, window_hashes

# Letters of an unseen word are tried in runs of this length first, then in shorter ones.
LONGEST = 4
# Documents of each language that the model learns from, and features kept for each.
TRAINING_DOCUMENTS = 4000
FEATURES = 40_000
# Cost of a feature that a language lacks, as a negative log10 frequency.
PENALTY = 7.0
TEXT_BYTES = 1 << 19


@cache
def _kinds() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a combining mark, else 0."""
    groups = {"L": 2, "M": 1}
    return np.array([groups.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


class Letters(Words):
    """Runs of letters and marks in lower-cased texts; ``data`` holds code points, 0 for all else."""

    def __init__(self, column: pa.Array):
        texts = [(x or "").lower() for x in column.to_pylist()]
        codes = np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _kinds()[codes]
        self.data = np.where(kinds > 0, codes, 0).astype(np.uint64)
        inside = np.concatenate([kinds > 0, [False]])
        change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = change[::2], change[1::2]
        self.texts = np.concatenate([[1], np.cumsum([len(x) + 1 for x in texts]) + 1]).astype(np.int64)
        self.first = np.searchsorted(self.starts, self.texts)
        letters = np.concatenate([[0], np.cumsum(kinds == 2)])
        self.has_letter = letters[self.texts[1:] - 1] > letters[self.texts[:-1]]

    def hashes(self, seed: int = 0) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, np.uint64)

        np.cumsum(mix(self.data + np.uint64(11)) * powers(len(self.data)), out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * powers(len(self.data) + 1, inverse=True)[self.starts] + np.uint64(seed))

    def grams(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams of the given words with a blank on either side, and how many each word has."""
        count = np.maximum(0, self.ends[words] - self.starts[words] + 3 - n)
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[words] - 1 - (ends - count), count)
        return mix(window_hashes(self.data, n)[at] + np.uint64(n)), count


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and n-grams (kind n) by language, summed over each slice."""
    for batch in slices(batches, "text", TEXT_BYTES):
        letters = Letters(batch.column("text"))
        names, language = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
        of_word = language[letters.text_of()]
        every = np.arange(len(letters))
        for kind in range(LONGEST + 1):
            if kind:
                hashes, count = letters.grams(every, kind)
                owner = np.repeat(of_word, count)
            else:
                hashes, owner = letters.hashes(), of_word
            for i, name in enumerate(names):
                found, n = np.unique(hashes[owner == i], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([name] * len(found), pa.string()), "kind": pa.array([kind] * len(found), pa.int32()), "hash": pa.array(found.view(np.int64)), "n": pa.array(n)}
                )


class LanguageModel:
    """Log frequencies of the known features of each kind, by hash and language."""

    def __init__(self, languages: list[str], kinds: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.languages, self.kinds = languages, kinds

    def costs(self, kind: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost of each feature in each language, and whether any language knows it."""
        known, costs = self.kinds[kind]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        return np.where(hit[:, None], costs[at], np.float32(PENALTY)), hit

    def word_costs(self, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
        """Costs of the distinct words of a slice, and the place of each word's row."""
        hashes, first, row = np.unique(letters.hashes(), return_index=True, return_inverse=True)
        out, hit = self.costs(0, hashes)
        left = np.flatnonzero(~hit)
        for n in range(LONGEST, 0, -1):
            grams, count = letters.grams(first[left], n)
            costs, known = self.costs(n, grams)
            ends = np.cumsum(count)
            sums = np.concatenate([np.zeros((1, costs.shape[1])), np.cumsum(costs, 0, np.float64)])
            seen = np.concatenate([[0], np.cumsum(known)])
            done = seen[ends] > seen[ends - count]
            out[left[done]] = (sums[ends] - sums[ends - count])[done] / count[done, None]
            left = left[~done]
            if not len(left):
                break
        return out, row


def train_languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", training_documents: int = TRAINING_DOCUMENTS, features: int = FEATURES) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled documents.

    The model is fitted on at most ``training_documents`` whole texts of each language, picked
    by a hash of the id, and keeps the ``features`` most frequent words and n-grams of each kind
    and language; both bounds hold whatever the size of the table. Rows with a null text or
    language teach nothing.
    """
    labelled = documents.select(
        F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"), F.xxhash64(id_column).alias("order")
    ).where("text is not null and lang is not null")
    place = Window.partitionBy("lang").orderBy("order")
    picked = labelled.select("lang", "order").withColumn("at", F.row_number().over(place)).where(F.col("at") <= training_documents)
    limits = picked.groupBy("lang").agg(F.max("order").alias("limit"))
    sample = labelled.join(F.broadcast(limits), "lang").where(F.col("order") <= F.col("limit")).select("text", "lang")
    counts = sample.mapInArrow(_features, "lang string, kind int, hash long, n long").groupBy("lang", "kind", "hash").agg(F.sum("n").alias("n"))
    total = Window.partitionBy("lang", "kind")
    kept = (
        counts.withColumn("total", F.sum("n").over(total))
        .withColumn("at", F.row_number().over(total.orderBy(F.desc("n"), "hash")))
        .where(F.col("at") <= features)
        .select("lang", "kind", "hash", (-F.log10(F.col("n") / F.col("total"))).cast("float").alias("cost"))
        .toArrow()
    )
    names = sorted(set(kept.column("lang").to_pylist()))
    language = np.searchsorted(np.array(names, object), kept.column("lang").to_numpy(zero_copy_only=False)) if names else np.zeros(0, int)
    kind, hashes, cost = kept.column("kind").to_numpy(), kept.column("hash").to_numpy().view(np.uint64), kept.column("cost").to_numpy()
    kinds = {}
    for k in range(LONGEST + 1):
        known, row = np.unique(hashes[kind == k], return_inverse=True)
        table = np.full((max(1, len(known)), len(names)), PENALTY, np.float32)
        table[row, language[kind == k]] = np.minimum(cost[kind == k], PENALTY)
        kinds[k] = (known if len(known) else np.zeros(1, np.uint64), table)
    return LanguageModel(names, kinds)


def identify_language(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    A known word costs its negative log frequency in each language. An unseen word costs the
    mean over its four-letter runs, or over shorter ones if no language knows any of them.
    The language with the lowest mean cost over all words wins, the first by name on a tie.

    Returns the id, ``lang_pred`` and ``score``, the share of the winner in the geometric-mean
    likelihoods of all languages (from 0 to 1). Texts that are null or have no letter get
    ``und`` and score 0, as does every text if the model has learned no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in slices(batches, "text", TEXT_BYTES):
            letters = Letters(batch.column("text"))
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if len(names) > 1 and len(letters):
                costs, row = model.word_costs(letters)
                # Sums run from one text with words to the next, so texts without a letter take part until here.
                some, worded = letters.has_letter, letters.counts > 0
                sums = np.add.reduceat(costs[row].astype(np.float64), letters.first[:-1][worded])
                means = sums[some[worded]] / letters.counts[some, None]
                best[some] = means.argmin(1)
                score[some] = 1 / (10 ** (means.min(1, keepdims=True) - means)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_column)

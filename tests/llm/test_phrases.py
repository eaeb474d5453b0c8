"""Collocations against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from panelcast.llm.phrases import SHARD_WORDS, mine_phrases

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def restated(rows, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, b in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * b >= 50 * f[q]}
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["the", "The", "of", "new", "york", "city", "été", "a", "b c", "über", "x" * 300, *(f"w{i}" for i in range(60))]
    text = lambda n: "".join(rng.choice(words[: rng.choice([5, 12, 70])]) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r"]) for _ in range(n))
    made = [(text(rng.randint(0, 120)), rng.choice(["aa", "aa", "aa", "bb", None])) for _ in range(400)]
    made += [("new york city", "aa")] * 200 + [(None, "aa"), ("", None), (" ,. \n", "cc"), (text(30_000), "bb")]
    return made


@pytest.mark.parametrize("shard_words", [SHARD_WORDS, 1000])
def test_equals_plain_counting(spark, rows, shard_words):
    # A small shard checks that phrases across the cuts of a long text are counted once.
    documents = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, word string")
    found = mine_phrases(documents, range_bytes=50_000, shard_words=shard_words).collect()
    assert sorted(map(tuple, found)) == restated(rows)


def test_only_the_first_phrases_of_each_language_stay(spark, rows):
    documents = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, mine_phrases(documents, top=7).collect())) == restated(rows, top=7)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0

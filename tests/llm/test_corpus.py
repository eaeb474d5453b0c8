"""Corpus operators against plain restatements on small made-up texts, odd rows included."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import product

import pytest

from panelcast.llm.contamination import find_passages, without_passages, words_covered
from panelcast.llm.language import identify_language, train_languages
from panelcast.llm.licenses import agreement, find_licenses, train_licenses
from panelcast.llm.line_dedup import dedup_lines
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.packing import Plan, pack
from panelcast.llm.quality import judge_lines
from panelcast.llm.substrings import remove_repeats
from panelcast.llm.text_model import score_texts, train_text_model
from panelcast.llm.url_filter import filter_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    """Random words with copies, edited copies, shared passages, repeats, and empty, blank and long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: "".join(w + rng.choice([" ", " ", " ", ".\n", "\t"]) for w in rng.choices(words, k=n))
    texts = {i: text(rng.randint(1, 120)) for i in range(10, 60)}
    shared = text(30)
    for i in range(60, 90):
        base = texts[rng.randint(10, 59)].split(" ")
        base[rng.randrange(len(base))] = "edited"
        texts[i] = " ".join(base) if i % 3 else texts[rng.randint(10, 59)] + shared
    texts |= {1: None, 2: "", 3: " \n\t ", 4: texts[20], 5: texts[20], 6: "one", 7: text(5000), 8: "Same same " * 40}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The extra columns have the names that the operators use for their own.
    rows = [(i, t, "row", [1]) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, spans array<int>").repartition(3).checkpoint()


def collected(table) -> dict:
    return {r.doc_id: r for r in table.collect()}


def test_repeats_of_earlier_documents_are_removed(documents, texts):
    seen: set = set()
    found = collected(remove_repeats(documents))
    assert found.keys() == texts.keys()
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen |= set(windows)
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].text or "") == (len(words), len(gone), left)
        assert sum(s.end_word - s.first_word for s in found[i].spans) == len(gone)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_the_components_of_the_similarity_graph(documents, texts, size):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = collected(near_duplicates(documents, size))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in texts}


def test_passages_of_a_benchmark_are_found_and_cut(spark, documents, texts):
    long = WORD.findall(texts[7])
    items = {1: " ".join(long[100:125]).replace("a", "A"), 2: "one", 3: None, 4: "...", 5: " ".join(long[110:121])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for block in (1 << 20, 100):
        found = find_passages(documents, benchmark, block_bytes=block)
        rows = found.select("row.doc_id", "n_words", words_covered("spans").alias("n_hit"), "items").collect()
        for row in rows:
            words, hit, names = split(texts[row.doc_id]), set(), set()
            for name, item in items.items():
                own = split(item)
                for k in range(max(1, len(own) - 9) if own else 0):
                    window = own[k : k + 10]
                    for at in range(len(words) - len(window) + 1):
                        if words[at : at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            names.add(name)
            assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), len(hit), names)
    left = {r.doc_id: r.text for r in without_passages(found).select("row.doc_id", "text").collect()}
    assert left[6] == "" and left[1] is None and left[2] == ""
    hit = {r.doc_id: r.n_hit for r in rows}
    assert hit[7] >= 25 and len(split(left[7])) == len(split(texts[7])) - hit[7]


def test_first_of_similar_lines_stays(spark):
    line = "a line of text that is long enough to be compared"
    rows = [(1, line + "\nshort\n\n" + line), (2, line.replace("text", "test")), (3, "x" + line[:-1]), (4, "short"), (5, line.replace("long enough", "too short")), (6, None), (7, "")]
    found = collected(dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1].text == line + "\nshort\n" and found[2].text == found[3].text == found[4].text == ""
    assert found[5].text == rows[4][1] and found[6].text is None and found[7].text == ""
    assert {i: r.n_removed for i, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0}
    assert {i: r.n_near for i, r in found.items() if r.n_near} == {2: 1, 3: 1}


def test_packing_keeps_every_token_and_fills_sequences(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), pack(documents, path, capacity=256).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    at: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == at[r.doc_id] and r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
        at[r.doc_id] += r.length
    assert at == {i: len(x) for i, x in ids.items()}
    used: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 256 and len(used) <= -(-sum(used.values()) // 256) + 2


def test_dominating_sets_are_fixed_first():
    plan = Plan({10: 1, 9: 2, 6: 3, 4: 3, 1: 1}, 10)
    assert sum(n for n, _ in plan.groups) == 6
    assert all(sum(lengths) <= 10 for _, lengths in plan.groups)


def test_quality_counts_and_verdicts(spark):
    prose = "\n".join(" ".join(f"word{i}of{k}" for k in range(8)) + "." for i in range(12))
    menu = "\n".join("Home | News | Sport | Weather | Travel" for _ in range(12))
    rows = [(1, prose), (2, menu), (3, prose + "\n" + "BUY NOW " * 9), (4, None), (5, ""), (6, "the " * 80)]
    found = {r.row.doc_id: r for r in judge_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in found.items() if r.kept} == {1, 3}
    assert found[3].text == prose + "\n" and found[1].text == prose and found[4].text is None
    assert (found[2].n_dup_lines, found[2].n_symbols, found[6].n_repeat_words) == (11, 48, 80)


def test_likelihoods_follow_their_formulas(documents, texts):
    from math import isclose, log10

    model = train_text_model(documents.where("doc_id % 2 = 0"))
    tokens = {i: [*WORD.findall((t or "").lower()), "\n"] for i, t in texts.items()}
    seen = Counter(w for i, own in tokens.items() if i % 2 == 0 for w in own)
    scale = log10(sum(seen.values()) + 0.1 * (len(seen) + 1))
    for i, r in collected(score_texts(documents, model)).items():
        assert (r.n_tokens, r.n_known) == (len(tokens[i]), sum(w in seen for w in tokens[i]))
        assert isclose(r.base_score, sum(log10(seen[w] + 0.1) - scale for w in tokens[i]), rel_tol=1e-9)
        assert r.score < 0
    chances = 10 ** model.tree.cost.reshape(-1, model.tree.width).astype(float)
    chances[:, -1] *= 256 - (model.tree.width - 1)
    assert abs(chances.sum(1) - 1).max() < 1e-5


def test_likelihoods_learn_word_sequences_however_large_the_corpus(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(300)]
    filler = [" ".join(rng.choices(words, k=200)) for _ in range(400)]
    phrase = " ".join(words[:12])
    mixed = " ".join(rng.sample(words[:12], 12))
    asked = spark.createDataFrame([(1, phrase), (2, mixed)], "doc_id long, text string")
    for size in (40, 400):
        table = spark.createDataFrame(list(enumerate([*filler[:size], *[phrase] * 5])), "doc_id long, text string")
        model = train_text_model(table, common_words=50)
        found = collected(score_texts(asked, model))
        assert found[1].base_score == pytest.approx(found[2].base_score)
        assert found[1].score > found[2].score + 5


def test_chances_of_all_texts_sum_to_one(spark):
    texts = ["a b c", "a b d", "a b c", "b a", "c a b c"] * 50
    model = train_text_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    every = [" ".join(x) for n in range(7) for x in product("abcd", repeat=n)]
    found = score_texts(spark.createDataFrame(list(enumerate(every)), "doc_id long, text string"), model)
    # What is missing are longer texts and those with other words.
    assert 0.95 < sum(10**r.score for r in found.collect()) <= 1


def test_languages_are_told_apart(spark):
    words = {"aa": "le la est une maison rouge", "bb": "der die ist ein haus rot"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[k].split(), k=12)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    model = train_languages(spark.createDataFrame([*rows, (99, None, "cc"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = [(1, "La maison!"), (2, "HAUS der"), (3, None), (4, "12 34"), (5, "maisonette"), (6, "")]
    found = collected(identify_language(spark.createDataFrame(asked, "doc_id long, text string"), model))
    assert {i: r.lang_pred for i, r in found.items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "aa", 6: "und"}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_licences_are_found_within_other_text(spark, documents):
    rows = [(1, "some words before\nReleased under the MIT License. and more after"), (2, "no notice here"), (3, None), (4, "Licensed under the Apache License, Version 2.0.")]
    found = collected(find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), train_licenses(documents)))
    named = {i: [(x.family, x.line) for x in r.licenses if x.confirmed] for i, r in found.items()}
    assert named == {1: [("MIT", 1)], 2: [], 3: [], 4: [("Apache-2.0", 0)]}


def test_other_licences_in_the_same_words_do_not_agree():
    text = "this program is free software you can redistribute it and or modify it under the terms of the "
    assert agreement((text + "artistic license 2 0").split(), "GPL")[0] < 0.8
    assert agreement((text + "gnu general public license as published by the free software foundation").split(), "GPL")[0] == 1


def test_wrapped_licences_are_found_and_others_not_taken_for_them(spark, documents):
    # File headers made up for the test, in the usual wordings.
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful.
 */"""
    bsd = """# Copyright (c) 2020, Somebody
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    artistic = "This program is free software; you can redistribute it and/or modify it under the terms of the Artistic License 2.0"
    lesser = gpl.replace("GNU General", "GNU Lesser General")
    rows = list(enumerate([gpl, bsd, artistic, lesser]))
    found = collected(find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), train_licenses(documents)))
    named = {i: [(x.family, x.line) for x in r.licenses if x.confirmed] for i, r in found.items()}
    assert named == {0: [("GPL", 1)], 1: [("BSD", 2)], 2: [], 3: [("LGPL", 1)]}


def test_url_rules_come_before_words(spark):
    urls = ["http://A.Casino.org/x", "http://casino.net/", "http://occasion.net/casinos1", "http://free.net/bonus", "http://free.net/a?x=bonus", None, "casino", "http://b.org"]
    rules = [("org", "/", "allow"), ("casino.org", "/x", "block")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert found == {
        0: ("a.casino.org", "/x", "casino.org/x", "block"), 1: ("casino.net", "/", None, "block"), 2: ("occasion.net", "/casinos1", None, "allow"),
        3: ("free.net", "/bonus", None, "block"), 4: ("free.net", "/a", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "block"), 7: ("b.org", "", None, "allow"),
    }


def test_strict_words_block_in_queries_too(spark):
    urls = ["http://a.net/?q=porn", "http://a.net/go?url=http%3A%2F%2Fcasino.net", "http://a.net/#xxx", "http://a.net/free?x=bonus&ads=win", "http://a.net/?q=occasion"]
    found = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r.page_id: r.verdict for r in found} == {0: "block", 1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert not near_duplicates(none).count() and not remove_repeats(none).count() and not dedup_lines(none).count()
    assert not score_texts(none, train_text_model(none)).count() and not identify_language(none, train_languages(none)).count()
    assert not pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count()
    assert not find_passages(none, none.withColumnRenamed("doc_id", "item_id")).count()

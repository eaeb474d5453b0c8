"""Byte-pair encoding and decoding against the tokenizers library, on made-up and odd texts."""

import os
import random

import numpy as np
import pytest

from panelcast.llm.byte_pairs import decode_ids, encode_texts
from panelcast.llm.packing import pack

LETTERS = "abcdefghijklmnopqrstuvwxyzABCEIΣσςİéñÑ'''12389 \t\n!?.& 　̧́한글하漢字½٣😀\x01\x00ﬁ\u0085"
PARTS = ["the", "ing", "'s", "'ll", "'re", "'", "s", "er", "lol", "haha", " ", ".", "<|endoftext|>", "<|startoftext|>", "<|END"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choices(LETTERS, k=rng.randint(0, 60))) for _ in range(3000)]
    made += ["".join(rng.choices(PARTS, k=20)) for _ in range(1000)]
    made += [None, "", " \n ", "a" * 5000, "ab" * 900, "".join(rng.choices("abcdefghijklmnop0123456789+/", k=100_000))]
    return made + made[:50]


def test_ids_and_text_are_those_of_the_library(spark, path, library, texts):
    # The extra column has the name of a result.
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(documents, path).select("row.doc_id", "n_tokens", "ids"), path).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table_gives_no_rows(spark, path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(documents, path), path).count() == 0
    assert pack(documents, path).count() == 0


def test_other_kinds_of_tokenizer_are_refused(spark):
    from panelcast.llm.byte_pairs import BytePairs

    with pytest.raises(ValueError):
        BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_counts_special_tokens_once(spark, path):
    documents = spark.createDataFrame([(1, "a<|startoftext|>b")], "doc_id long, text string")
    assert [r.length for r in pack(documents, path).collect()] == [4]

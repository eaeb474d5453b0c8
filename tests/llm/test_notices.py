"""Licence tags and less common licences are found; prose that mentions web words stays. All texts are made up."""

import pytest

from panelcast.llm.licenses import find_licenses, train_licenses
from panelcast.llm.quality import judge_lines

LICENCES = {
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "// SPDX-License-Identifier: MIT": "MIT",
    "# SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
    "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.": "CC0",
    "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY",
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
    "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": "LGPL",
    "The library opened at nine, and the children were free to use every room.": None,
}
PROSE = (
    "Bake the cookies for ten minutes, then let them cool on a rack before you serve them.",
    "She learned JavaScript at school and wrote a small game about a fox.",
    "They asked us to sign up before noon so that the bus could leave on time.",
    "Bake the cookies.",
)
NOTICES = (
    "Please enable JavaScript to view this page.",
    "Sign up for our newsletter today.",
    "Copyright 2024 Example. All rights reserved.",
)


@pytest.fixture(scope="module")
def background(spark):
    text = lambda i: " ".join(f"w{(i * 31 + k * k) % 977}" for k in range(80)) + "."
    return spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string")


def test_tags_and_less_common_licences(spark, background):
    rows = [(i, f"w1 w2 w3.\n\n{text}\n\nw4 w5.") for i, text in enumerate(LICENCES)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), train_licenses(background)).collect()
    named = {r.doc_id: [x.family for x in r.licenses if x.confirmed] for r in found}
    assert named == {i: [family] if family else [] for i, family in enumerate(LICENCES.values())}


def test_web_words_in_prose_are_no_boilerplate(spark):
    text = "\n".join(PROSE + NOTICES)
    row = judge_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text == "\n".join(PROSE) + "\n" and row.n_boilerplate == len(NOTICES)

"""Line-first quality rules: drop bad lines, then documents that lose too much text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.rows import carried
from panelcast.llm.words import BLANKS, LOWER, Words, byte_table, covered, cut, mix, repeated, slices, utf8, window_hashes, window_starts

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word windows
MAX_LOST = 30  # percent of word characters in removed lines

# A line is navigation when this many percent of its words are or end in a separator.
SEPARATED = 20
# A line is noise when this many percent of its word characters are symbols.
SYMBOLS = 10
# A line is shouted when this many percent of its letters are capitals, over so many letters.
CAPITALS, LETTERS = 70, 20
# A line of fewer words that ends without punctuation is a heading, a button or a menu entry.
SHORT = 5
# A line is boilerplate when such phrases fill this many percent of it, and one is a notice or two differ.
PHRASES = 30
NOTICES = (
    "all rights reserved", "click here", "cookie policy", "enable javascript", "lorem ipsum", "privacy policy",
    "terms of service", "terms of use",
)
# Phrases that ordinary prose has as well.
HINTS = ("cookies", "javascript", "log in", "newsletter", "sign up")

NOISE = np.zeros(256, bool)
NOISE[list(b"#*$%&|<>")] = True
SEPARATORS = np.zeros(256, bool)
SEPARATORS[list(b"|>")] = True
# The last byte of an ending: ASCII marks and closing quotes, or anything beyond ASCII, whose marks differ by script.
ENDINGS = byte_table((0x80, 0xFF))
ENDINGS[list(b".!?:;\"')]")] = True
NOT_BREAK = np.ones(256, bool)
NOT_BREAK[0x0A] = False
CONTINUED = byte_table((0x80, 0xBF))


def _judge(min_words: int, max_repeated: int, max_lost: int):
    phrases = re.compile(rb"\b(?:" + b"|".join(re.escape(p.encode()) for p in NOTICES + HINTS) + rb")\b")
    number = {p.encode(): i for i, p in enumerate(NOTICES + HINTS)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, texts = utf8(batch.column("text"))
            words, lines = Words(data, texts), Words(data, texts, NOT_BREAK)
            sums = {}

            def total(name: str, table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
                if name not in sums:
                    sums[name] = np.concatenate([[0], np.cumsum(table[data])])
                return sums[name][ends] - sums[name][starts]

            chars = BLANKS & ~CONTINUED
            line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
            filled = line_words > 0

            hashes = words.hashes()
            at, text = window_starts(words, 3), words.text_of()
            again = at[repeated(mix(window_hashes(hashes, 3)[at] + mix(text[at].astype(np.uint64))))]
            repeats = np.concatenate([[0], np.cumsum(covered(again, again + 3, len(words)))])[words.first]

            line_text = lines.text_of()[filled]
            line_key = mix(lines.hashes()[filled] + mix(line_text.astype(np.uint64)))
            order = np.argsort(line_key)
            same = line_key[order][1:] == line_key[order][:-1]
            copies = np.bincount(line_text[order[1:][same]], minlength=batch.num_rows)

            spans = lines.starts[filled], lines.ends[filled]
            n_words = np.maximum(1, line_words[filled])
            n_chars = np.maximum(1, total("chars", chars, *spans))
            upper, lower = total("upper", byte_table((0x41, 0x5A)), *spans), total("lower", byte_table((0x61, 0x7A)), *spans)
            last = words.ends[np.searchsorted(words.starts, spans[1]) - 1] - 1 if len(words) else spans[0]
            unended = ~ENDINGS[data[last]] if len(data) else last < 0
            found = [(m.start(), m.end() - m.start(), number[m.group()]) for m in phrases.finditer(LOWER[data].tobytes())]
            notice = np.zeros(len(n_words), bool)
            if found:
                place, size, phrase = np.array(found).T
                line = np.searchsorted(spans[0], place, "right") - 1
                signs = np.unique(np.stack([line, phrase]), axis=1)
                signs = np.bincount(signs[0], np.where(signs[1] < len(NOTICES), 2, 1), len(n_words))
                notice = (signs >= 2) & (100 * np.bincount(line, size, len(n_words)) >= PHRASES * (spans[1] - spans[0]))
            failed = {
                "punctuation": unended & (n_words < SHORT),
                "navigation": 100 * total("separators", SEPARATORS, *spans) >= SEPARATED * n_words,
                "noise": 100 * total("noise", NOISE, *spans) >= SYMBOLS * n_chars,
                "shouting": (upper + lower >= LETTERS) & (100 * upper >= CAPITALS * (upper + lower)),
                "boilerplate": notice,
            }
            bad = np.logical_or.reduce(list(failed.values()))
            lost = np.bincount(line_text[bad], n_chars[bad], batch.num_rows)
            kept_chars = total("chars", chars, texts[:-1], texts[1:])
            # A removed line takes its line break along.
            limit = np.repeat(texts[1:], lines.counts)[filled][bad]
            gone = covered(spans[0][bad], np.minimum(spans[1][bad] + 1, limit), len(data))

            counts, repeats = words.counts, np.diff(repeats)
            base_failed = (counts < min_words) | (100 * repeats > max_repeated * counts)
            columns = {
                "row": batch.column("row"),
                "text": cut(data, texts, ~gone, batch.column("text")),
                "n_words": counts,
                "word_chars": kept_chars,
                "n_symbols": total("noise", NOISE, texts[:-1], texts[1:]),
                "n_dup_lines": copies,
                "n_repeat_words": repeats,
                **{f"n_{name}": np.bincount(line_text[x], minlength=batch.num_rows) for name, x in failed.items()},
                "lost_chars": lost.astype(np.int64),
                "base_failed": base_failed,
                "kept": ~base_failed & (100 * lost <= max_lost * kept_chars),
            }
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v) for k, v in columns.items()})

    return run


def judge_lines(documents: DataFrame, text_column: str = "text", min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED, max_lost: int = MAX_LOST) -> DataFrame:
    """Judge every line of every text, remove the failing ones, and judge the document by what it lost.

    A line fails for a missing end mark (short lines), separators between its words, many
    symbols, capitals throughout, or boilerplate phrases that fill much of it. A document is kept if it has
    ``min_words`` words, no more than ``max_repeated`` percent of them lie in three-word
    windows found twice, and at most ``max_lost`` percent of its word characters are lost.

    Returns ``row`` (all columns of the document), ``text`` (without the failing lines, the
    others unchanged), the counts behind the verdict, failing lines by rule, and ``kept``.
    A null text stays null; null and empty texts have no words and are not kept.
    """
    rows = carried(documents, text_column)
    counts = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_punctuation n_navigation n_noise n_shouting n_boilerplate lost_chars".split()
    return rows.mapInArrow(_judge(min_words, max_repeated, max_lost), _schema(rows, counts))


def _schema(rows: DataFrame, counts: list[str]):
    schema = type(rows.schema)(list(rows.schema.fields))
    for name in counts:
        schema.add(name, "long")
    return schema.add("base_failed", "boolean").add("kept", "boolean")

"""URL filter: host rules first, then a weighted vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One hit is enough.
STRICT = (
    "casino", "casinos", "camgirl", "camgirls", "escort", "escorts", "hentai", "malware", "phishing", "porn",
    "porno", "pornhub", "viagra", "warez", "xxx",
)
# Harmless alone; several different ones are not.
SOFT = (
    "ad", "adult", "ads", "bet", "bets", "betting", "bonus", "cam", "cheap", "click", "clicks", "coupon", "coupons",
    "crack", "dating", "deal", "deals", "download", "farm", "free", "gambling", "hot", "jackpot", "keygen", "loan", "loans",
    "lottery", "nude", "offer", "offers", "pills", "poker", "popup", "promo", "serial", "sex", "sexy", "slots",
    "spam", "torrent", "track", "tracker", "tracking", "win", "winner", "x",
)
SOFT_HITS = 2


def _count(strict: Sequence[str], soft: Sequence[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = ahocorasick.Automaton()
        for kind, words in enumerate((soft, strict)):
            for word in words:
                terms.add_word(word, (kind, word))
        terms.make_automaton()
        for batch in batches:
            found = []
            for url in batch.column("url").to_pylist():
                address = re.split("[?#]", url or "", maxsplit=1)[0].lower()
                text = address + unquote((url or "").lower()[len(address) :])
                hits = (set(), set())
                for end, (kind, word) in terms.iter(text) if len(terms) else ():
                    start = end - len(word) + 1
                    if not kind and start >= len(address):
                        continue
                    if not (start and text[start - 1].isalnum()) and not text[end + 1 : end + 2].isalnum():
                        hits[kind].add(word)
                found.append(hits)
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch.column("row"),
                    "url": batch.column("url"),
                    "strict": pa.array([sorted(x[1]) for x in found], pa.list_(pa.string())),
                    "soft": pa.array([sorted(x[0]) for x in found], pa.list_(pa.string())),
                }
            )

    return run


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    id_column: str = "page_id",
    url_column: str = "url",
    strict: Sequence[str] = STRICT,
    soft: Sequence[str] = SOFT,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """Judge every url by host rules, and by its words where none applies.

    A rule is (host, path, verdict): it fits the host and its subdomains if the url's path
    starts with the rule's path; of several, the longest decides. Other urls are searched
    for all terms of both lists at once; soft terms count only before the query, where tracking
    parameters begin, strict ones also in the decoded query and fragment. A term counts only between characters that are
    neither letters nor digits. One strict term or ``soft_hits`` different soft terms block.

    Returns the id, ``host`` (A-Z lower-cased), ``path``, ``rule`` (the one that decided, or
    null), ``strict`` and ``soft`` (terms found) and ``verdict``, allow or block. A null url,
    or one without ``://``, has an empty host and path; a null url is allowed.
    """
    found = pages.select(F.col(id_column).alias("row"), F.col(url_column).alias("url"))
    kind = found.schema["row"].dataType.simpleString()
    found = found.mapInArrow(_count(tuple(strict), tuple(soft)), f"row {kind}, url string, strict array<string>, soft array<string>")
    after = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    host = F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = found.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.when(
        (F.size("strict") > 0) | (F.size("soft") >= soft_hits), "block"
    ).otherwise("allow")
    for name, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return found.select(F.col("row").alias(id_column), "host", "path", rule.alias("rule"), "strict", "soft", verdict.alias("verdict"))

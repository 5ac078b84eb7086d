"""Judging web pages by their address: host and path rules first, then a weighted vocabulary.

The vocabulary has strict terms, one of which rejects a page, and soft terms,
of which several different ones are needed.  An Aho-Corasick automaton finds
them all in one pass over the address; a hit counts only between characters
that are neither letters nor digits, so "sussex" doesn't contain "sex".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "milf", "bdsm", "escorts", "nsfw", "spam", "phishing")
SOFT_TERMS = ("adult", "sex", "sexy", "nude", "naked", "erotic", "dating", "hookup", "webcam", "x",
              "casino", "bet", "bets", "betting", "gambling", "poker", "slots", "jackpot", "win", "bonus", "free",
              "cheap", "pills", "pharmacy", "viagra", "cialis", "replica", "loans",
              "ads", "track", "tracker", "click", "popup", "warez", "torrent", "crack", "keygen")


def host_of(url: Column) -> Column:
    """What stands after the first "://" up to "/", "?", "#" or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands after the host up to "?", "#" or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (verdict, host, path start) that fits, as text and as its verdict; else null.

    A rule fits its host and all subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, of_host, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == of_host) | F.endswith(host, F.lit("." + of_host))) & F.startswith(path, F.lit(start))
        rule = F.when(fits, F.lit(of_host + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _automaton(terms: Iterable[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def terms_in(address: str, automaton: ahocorasick.Automaton) -> set[str]:
    """The different terms that stand in ``address`` as whole words."""
    address = address.lower()
    return {term for end, term in automaton.iter(address)
            if not address[end + 1:end + 2].isalnum() and not (end >= len(term) and address[end - len(term)].isalnum())}


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), url: str = "url",
                strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """Add host, path, rule, strict_hits, soft_hits and verdict ("allow" or "block") to ``pages``.

    Strict terms are sought in the whole address, soft ones in host and path only, as
    names and values of parameters are often short common words.
    The longest rule that fits decides; without one, a page is blocked for one
    strict term or ``soft_limit`` different soft ones.  Rows keep their other
    columns, apart from those six names, which are replaced.  A null address
    has no terms, so it is allowed; one without "://" has an empty host and path, but may hold strict terms.  Repeated rows
    are judged alike; an empty table gives an empty result.
    """
    limit, strict_set = soft_limit, frozenset(strict)
    soft_set = frozenset(soft) - strict_set

    @F.arrow_udf("struct<strict_hits:int,soft_hits:int>")
    def hits(addresses: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = _automaton(strict_set | soft_set)
        for whole, places in addresses:
            n_strict = [len(terms_in(x or "", automaton) & strict_set) for x in whole.to_pylist()]
            n_soft = [len(terms_in(x or "", automaton) & soft_set) for x in places.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(n_strict, pa.int32()), pa.array(n_soft, pa.int32())], ["strict_hits", "soft_hits"])

    address = F.col(url)
    host, path = host_of(address), path_of(address)
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = pages.withColumns({"host": host, "path": path, "__hits": hits(address, F.concat(host, path))})
    refused = (F.col("__hits.strict_hits") > 0) | (F.col("__hits.soft_hits") >= limit)
    return judged.withColumns({
        "rule": rule, "strict_hits": F.col("__hits.strict_hits"), "soft_hits": F.col("__hits.soft_hits"),
        "verdict": F.coalesce(verdict, F.when(refused, "block").otherwise("allow"))}).drop("__hits")

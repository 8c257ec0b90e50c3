"""Judging web pages by their address alone.

Host and path rules come first, the most specific one deciding. Every other address is
searched for the words of a weighted vocabulary in one pass: a strict word is enough to
block it, and so are several different soft ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from importlib import resources

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_terms(weight: str) -> tuple[str, ...]:
    """The strict or soft terms of all categories in ``url_terms.txt``; forms of one word are joined by a slash."""
    lines = resources.files("petstar.llm").joinpath("url_terms.txt").read_text(encoding="utf-8").splitlines()
    return tuple(word for line in lines if line.split()[1:2] == [weight] for word in line.split()[2:])


#: Words that hardly ever stand in the address of a page worth keeping.
STRICT_TERMS = known_terms("strict")
#: Words that are a hint; each may also stand in a good address.
SOFT_TERMS = known_terms("soft")
#: Different soft words that block an address; forms of one word count once.
SOFT_LIMIT = 2

#: Verdicts by host and path prefix; a rule holds for the host's subdomains too.
Rules = Mapping[str, str]


def vocabulary(strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> ahocorasick.Automaton:
    """An automaton that finds all terms in one pass over an address: each form with its term and whether that is strict.

    A term may be several forms of a word, joined by a slash, such as ``win/wins/winner``.
    """
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            for form in term.lower().split("/"):
                found.add_word(form, (form, term, is_strict))
    found.make_automaton()
    return found


def is_listed(address: str, terms: ahocorasick.Automaton, soft_limit: int = SOFT_LIMIT) -> bool:
    """Whether an address has a strict term, or ``soft_limit`` different soft ones, each as a word of its own.

    A word ends where no ASCII letter or digit follows.
    """
    address = address.lower()
    soft = set()
    for last, (form, term, strict) in terms.iter(address):
        before, after = address[last - len(form):last - len(form) + 1] if last >= len(form) else "", address[last + 1:last + 2]
        if not any(c.isascii() and c.isalnum() for c in (before, after)):
            if strict:
                return True
            soft.add(term)
            if len(soft) >= soft_limit:
                return True
    return False


def judge_urls(pages: DataFrame, rules: Rules, strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block) of each url.

    The host is what follows the first ``://`` up to a slash, question mark, hash or the end, with
    A-Z in lower case; the path goes on up to a question mark, hash or the end. ``rules`` maps a host
    and path prefix such as ``example.com/de/`` to a verdict; the longest that fits decides and is
    named in ``rule``. A null url, or one without ``://``, has an empty host and path, and only the
    vocabulary can block it. Rows stay as they are otherwise; columns named like the new ones are replaced.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(coalesce(cast(url as string), ''), "
                                                  "instr(coalesce(cast(url as string), ''), '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    judged = pages.drop("rule", "verdict").withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the longest is asked first
        name, _, start = rule.partition("/")
        under = (F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))
        fitting = F.when(under & F.startswith("path", F.lit(f"/{start}")), F.lit(rule)).otherwise(fitting)

    automaton: list[ahocorasick.Automaton] = []

    @F.pandas_udf("boolean")
    def listed(urls: pd.Series) -> pd.Series:
        if not automaton:
            automaton.append(vocabulary(strict, soft))
        return urls.map(lambda u: is_listed(u, automaton[0], soft_limit)).astype(bool)

    judged = judged.withColumn("rule", fitting)
    verdict = F.when(listed(url), "block").otherwise("allow")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return judged.withColumn("verdict", verdict)

"""Phrases and count automata against plain counting; every text is made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from petstar.llm import collocations, count_automaton


def brute(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.mark.parametrize("bits", [23, 6])
def test_phrases_equal_plain_counting(spark, bits):
    rng = random.Random(1)
    words = ["New", "york", "city", "of", "the", "é", "ÉTÉ", "a\tb", "end.", "x,y", "stop\n", " "]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(80)]
    rows += [("en", None), ("fr", ""), ("en", "new york city hall " * 30), ("de", "ha " * 50)] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = collocations.find_collocations(docs, least=12, top=40, filter_bits=bits, range_words=500).collect()
    assert {tuple(r) for r in got} == brute(rows, 12, 40)
    assert len(got) == len(set(got))


def test_hashed_counts_grow_with_the_text(spark):
    def bits(size):
        return collocations._bits_for(spark.range(1).selectExpr(f"repeat('ab ', {size // 3}) AS text").crossJoin(spark.range(640)))

    assert bits(3) == 23
    assert bits(4_000_000) == 25


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_products_beyond_64_bits(spark):
    big = 3 * 10**15
    row = spark.createDataFrame([(big, big + 7, big, big + 1)], "a long, n long, l long, r long")
    assert row.select(collocations._score().alias("s")).first().s == 1000 * big * (big + 7) // (big * (big + 1))


def test_automata_hold_unite_and_look_up_phrases():
    rng = random.Random(6)
    shards = [Counter(tuple(rng.choices([b"a", b"b", b"c\xc3\xa9", b"d"], k=rng.randint(1, 5))) for _ in range(300)) for _ in range(4)]
    automata = [count_automaton.build(sorted(s.items())) for s in shards]
    assert [dict(count_automaton.phrases(a)) for a in automata] == shards
    total = sum(shards, Counter())
    united = count_automaton.union(automata, 3)
    assert list(count_automaton.phrases(united)) == sorted((p, n) for p, n in total.items() if n >= 3)
    asked = sorted([*total, (b"e",), (b"a", b"e", b"a")])
    assert list(count_automaton.compose(asked, united)) == [total[p] if total[p] >= 3 else 0 for p in asked]
    # Equal ends are stored once.
    same = count_automaton.build([((w, b"x", b"y"), 2) for w in (b"a", b"b", b"c")])
    assert len(same) == 4

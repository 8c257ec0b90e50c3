"""Spelling variants against a comparison of all pairs; every word is made up for the test."""

import random
from collections import Counter

from petstar.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def brute(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 2 * counts[a] else None
    found = {}
    for a in counts:
        root = a
        while form[root]:
            root = form[root]
        found[a] = (form[a], root, counts[a], len(near[a]), counts.get(form[a]))
    return found


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    counts = Counter()
    for _ in range(60):
        word, n = "".join(rng.choices("abcéÿz", k=rng.randint(5, 9))), rng.randint(3, 4_000)
        while n >= 3:
            counts[word] = n
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "a", "é", word[k] + "b"]) + word[k + rng.choice([0, 1]):]
            n = n // rng.randint(1, 4)
    # Anagrams, a chain of forms, and ties between equally common forms.
    counts |= Counter({"abcde": 7, "edcba": 7, "aaaaaaaa": 900, "aaaaaaa": 300, "aaaaaa": 100, "aaaaa": 3, "zzzzza": 50, "zzzzzb": 50, "zzzzzc": 20})
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == brute(counts)
    assert len(got) == len(counts)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Garden GARDEN garden's", None, "", "Été-garden ÉTÉÉÉ étééé", "short gardenÿ gardenÿ gardenÿ", "1garden2" * 3]
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, word string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {"garden": 7, "gardenÿ": 3}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).collect() == []


def test_no_table_of_words_is_sent_whole_to_every_task(spark, capsys):
    counts = spark.createDataFrame([("garden", 5), ("gardem", 3)], "word string, n long")
    for found in (spelling.near_words(counts), spelling.group_variants(counts)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""Near copies by word pairs against a comparison of all documents; every text is made up for the test."""

import random

import numpy as np
import pytest

from petstar.llm import near_copies


def pairs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())


def brute(rows):
    sets, group = {}, {}
    for key, text in rows:
        sets[key], group[key] = pairs(text), key
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = {k: x if g == y else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


@pytest.fixture(scope="module")
def rows():
    rng, words = random.Random(8), [f"w{i}" for i in range(300)]
    texts = [None, "", " \n ", "one", "ONE", "one two", "Two one"]
    for size in (12, 40, 90):
        base = rng.choices(words, k=size)
        # Copies that drift away from each other, so that the last is linked with the first only through others.
        for _ in range(25):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(size)] = rng.choice(words)
    texts += [texts[20]] * 5 + [" ".join(rng.choices(words, k=3_000))]
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("task_ngrams", [2_000_000, 250])
def test_groups_equal_a_comparison_of_all_documents(spark, rows, task_ngrams):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, size string")
    got = near_copies.group_near_copies(docs, task_ngrams=task_ngrams).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(rows)
    assert len(got) == len(rows)


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "A B  C")], "doc_id long, text string")
    got = sorted(near_copies.group_near_copies(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 2, None, True)]
    assert near_copies.group_near_copies(docs.limit(0)).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    common, own = rng.integers(0, 2**52, 400, np.uint64), rng.integers(0, 2**52, 200, np.uint64)
    sets = [np.append(common, own[:100]), np.append(common, own[100:]), own[:1]]
    values = near_copies.signatures(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])), 1_009)
    assert abs((values[0] == values[1]).mean() - 400 / 600) < 0.05
    assert (values >> np.uint64(48))[2].tolist() != [0] * 1_009 and (values[2] < 1_009 << 48).all()

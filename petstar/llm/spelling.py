"""Grouping the spelling variants of a corpus: words that differ by one inserted, deleted or replaced letter.

A word's letters, counted, are a binary vector: one such edit changes at most two of its places.
Letters are dealt into three parts, so at least one part keeps all its letters, and the letters of
each part make a signature (partition and enumerate). Anagrams share all of these, so a signature also
carries what the edit left alone: cut in thirds, a word keeps two of them letter for letter. Words
with an equal signature are joined and compared; no near pair is missed, and few others are met.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.graph import stored
from petstar.llm.words import mix

#: Words are runs of letters, the accented ones of western Europe included.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Words of fewer letters or occurrences are left out.
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A variant's form must be so many times as common.
FORM_RATIO = 2
PARTS = 3
#: Letters from common to rare, so that each part gets common and rare ones.
_BY_USE = "etaoinsrhdlucmfywgpbvkxqjz"
_KEPT_WORDS = 1_000_000
_SEED = np.random.default_rng(7_305)
_LETTERS = _SEED.integers(1, 2**63, 0x10000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWER = np.uint64(0x9E3779B97F4A7C15)
_PART = np.arange(0x10000) % PARTS
_PART[[ord(c) for c in _BY_USE]] = np.arange(len(_BY_USE)) % PARTS


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n, its number of occurrences in all texts of ``docs``, A-Z in lower case.

    Null and empty texts have no words. A task counts before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            lower: Counter[str] = Counter()
            for word, n in found.items():
                if len(word) >= least_letters:
                    lower[word.translate(LOWER)] += n
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                found.update(RUN.findall(text.as_py() or ""))
                if len(found) > _KEPT_WORDS:
                    yield counted()
        yield counted()

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def signatures(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of words, the index of the word that each is of, and whether that is the shorter of a pair.

    Two words one edit apart have a signature in common that is a shorter one's of one of them
    (of both, if they are equally long).
    """
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-16-le", "surrogatepass"), np.uint16)
    length = np.array([len(w.encode("utf-16-le", "surrogatepass")) // 2 for w in words.to_pylist()], np.int64)
    first = np.append(0, np.cumsum(length))
    value, part = _LETTERS[letters], _PART[letters]
    power = np.multiply.accumulate(np.append(np.uint64(1), np.full(int(length.max(initial=0)) + 1, _POWER)))
    at = np.arange(len(letters)) - np.repeat(first[:-1], length)
    # Sums up to each letter, for hashes of the letters of a part, and of beginnings and ends letter for letter.
    sums = [np.append(np.uint64(0), np.cumsum(np.where(part == p, value, np.uint64(0)))) for p in range(PARTS)]
    from_start = np.append(np.uint64(0), np.cumsum(value * power[at]))
    from_end = np.append(np.uint64(0), np.cumsum(value * power[np.repeat(length, length) - 1 - at]))
    kept = [s[first[1:]] - s[first[:-1]] for s in sums]
    keys, shorter = [], []
    for less in (0, 1):
        size = length - less
        cuts = size // 3, 2 * size // 3
        for third in range(3):
            head = first[:-1] + (0, cuts[0], cuts[1])[third]
            tail = first[1:] - (size - (cuts[0], cuts[1], size)[third])
            rest = mix(from_start[head] - from_start[first[:-1]]) + _POWER * mix(from_end[first[1:]] - from_end[tail])
            for p in range(PARTS):
                keys.append(mix(mix(rest + kept[p]) + (size * 9 + third * 3 + p).astype(np.uint64)))
                shorter.append(np.full(len(length), less == 0))
    return np.concatenate(keys), np.tile(np.arange(len(length)), len(keys)), np.concatenate(shorter)


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs (word, near, near_n) of ``counts`` (word, n) that one edit turns into each other, both ways."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row, shorter = signatures(batch.column("word"))
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("word").take(row), batch.column("n").take(row),
                                              pa.array(shorter)], ["key", "word", "n", "shorter"])

    signed = counts.select("word", "n").mapInArrow(sign, "key long, word string, n long, shorter boolean")
    # A word has many signatures, so their table is far larger than the one of words that Spark judges its size by.
    left, right = signed.where("shorter").alias("a"), signed.hint("merge").alias("b")
    pairs = left.join(right, "key").where(
        F.expr("(NOT b.shorter OR a.word < b.word) AND levenshtein(a.word, b.word, 1) = 1")).select(
        F.struct("a.word", "a.n").alias("a"), F.struct("b.word", "b.n").alias("b")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    return both.select("p.a.word", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def group_variants(counts: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Each word of ``counts`` (word, n) with the form that it is probably a misspelling of.

    form is the most common near word (the first in code-point order, if several are), if that is at
    least ``ratio`` times as common; else null. root is what forms lead to from the word in the end, or the
    word itself. n_near is the number of near words, form_n the form's n. An empty table gives an empty one.
    ``counts`` must hold each word once, and ``ratio`` be 2 or more, so that forms never lead in a circle.
    Tables of words are joined by shuffles at any size: compressed files look small enough to send whole, but are not.
    """
    counts = stored(counts, "words")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = stored(counts.join(best.hint("merge"), "word", "left").withColumn("form", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.near"))).select(
        "word", "form", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("form").isNotNull(), -F.col("best.less")).alias("form_n")), "variants")
    # Each round doubles how far a root looks ahead.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved").hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Quality rules for documents: simple counts, and likeness to trusted text.

Likeness is the log-likelihood ratio of a document's hashed n-grams between two multinomials,
one of trusted documents and one of the whole corpus, divided by the number of n-grams.
Everything is computed by Spark's own functions within one row, but for the corpus counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words.
WHITE_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Runs of letters and digits, and runs of other signs.
_TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\x09-\x0D]+"

#: Hash buckets of the n-grams.
BUCKETS = 16_384
#: Documents under this ratio per n-gram are dropped.
LEAST_RATIO = -0.35


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _up(x: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", x, bits)


def _down(x: Column, bits: Column) -> Column:
    return F.call_function("shiftright", x, bits)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where the optimizer moves or merges columns."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Number of words in three-word windows that occur at least twice among ``words``."""
    def by_bits(words: Column, bits: Column) -> Column:
        # A window's hash, with its place in the low bits, so that sorting brings equal windows together.
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: _up(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("long")))

        def same(x: Column, y: Column) -> Column:
            return _down(x.bitwiseXOR(y), bits) == 0

        def places(found: Column) -> Column:
            repeated = F.filter(found, lambda x, i: same(x, F.get(found, i + 1)) | same(x, F.get(found, i - 1)))
            return F.transform(repeated, lambda x: (x - _up(_down(x, bits), bits)).cast("int"))

        def surely(at: Column) -> Column:
            # In long texts few bits of the hash are left beside the place, so whole hashes decide.
            return F.sort_array(F.transform(at, lambda i: F.struct(
                F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))))

        def equal(found: Column) -> Column:
            repeated = F.filter(found, lambda x, i: (x["hash"] == F.get(found, i + 1)["hash"]) | (x["hash"] == F.get(found, i - 1)["hash"]))
            return F.sort_array(F.transform(repeated, lambda x: x["at"]))

        def covered(at: Column) -> Column:
            new = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)))
            return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

        return _let(_let(_let(_let(F.sort_array(windows), places), surely), equal), covered)

    return _let(words, lambda w: _let(F.length(F.bin(F.size(w).cast("long"))).cast("int"), lambda bits: F.when(
        F.size(w) >= 3, by_bits(w, bits)).otherwise(F.lit(0).cast("long"))))


def count_text(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the base rules ask for.

    n_words; word_chars, the characters in words; n_symbols, the characters among ``#*$%&|<>``;
    n_dup_lines, lines with a word that equal an earlier one; n_repeat_words, words in three-word
    windows that the text holds at least twice. All are 0 for a null or empty text. Columns of
    ``docs`` with these names are replaced.
    """
    text = _text()
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    own = "_words" + "_" * max(map(len, docs.columns))
    return docs.withColumn(own, words).withColumns({
        "n_words": F.size(own).cast("long"),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(_SPACES[:-1]))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeat_words(F.col(own)),
    }).drop(own)


def fails_base_rules() -> Column:
    """Whether a counted document has fewer than 50 words, or repeats more than half of them."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _ngrams(buckets: int) -> Column:
    """Bucket of each token of the text and of each pair of neighbours."""
    def both(tokens: Column) -> Column:
        singles = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(buckets)).cast("int"))
        pairs = F.transform(tokens, lambda t, i: F.pmod(F.xxhash64(t, F.get(tokens, i + 1)), F.lit(buckets)).cast("int"))
        return F.concat(singles, F.slice(pairs, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))))

    return _let(F.regexp_extract_all(_text(), F.lit(_TOKENS), F.lit(0)), both)


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of each bucket's share in trusted documents to its share in all of ``docs``.

    ``trusted`` holds the doc_id of documents known to be good. Shares are smoothed by one count
    for each bucket. Without trusted documents all ratios are 0.
    """
    picked = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("_trusted", F.lit(1))
    # Shuffled at any size: the ids of trusted documents grow with the corpus, and would have to fit each task.
    known = docs.select("doc_id", "text").join(picked.hint("merge"), "doc_id", "left")
    counts = (known.select("_trusted", F.explode_outer(_ngrams(buckets)).alias("bucket"))
              .where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("_trusted").alias("target")).collect())
    corpus, target = sum(r.corpus for r in counts), sum(r.target for r in counts)
    ratios = [math.log((corpus + buckets) / (target + buckets)) if target else 0.0] * buckets
    for r in counts if target else []:
        ratios[r.bucket] += math.log((r.target + 1) / (r.corpus + 1))
    return ratios


def with_likeness(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with likeness, the mean ratio of each whole text's n-grams; 0 for a text without any."""
    # Parsed from text, the table is one constant of the plan instead of an expression for each bucket.
    table = F.split(F.lit(" ".join(map(repr, ratios))), " ").cast("array<double>")

    def mean(ngrams: Column) -> Column:
        return F.aggregate(ngrams, F.lit(0.0), lambda s, k: s + F.get(table, k)) / F.greatest(F.size(ngrams), F.lit(1))

    return docs.withColumn("likeness", _let(_ngrams(len(ratios)), mean))


def judge_quality(docs: DataFrame, ratios: list[float], least: float = LEAST_RATIO) -> DataFrame:
    """``docs`` (text and any others) with their counts, likeness, base_failed and kept."""
    found = with_likeness(count_text(docs), ratios)
    return found.withColumn("base_failed", fails_base_rules()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likeness") >= least))

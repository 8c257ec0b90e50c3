"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Moderators confirm what is toxic; nobody confirms that the rest is clean. The classifier is
therefore trained on positive and unlabelled documents: the risk on unlabelled text is
corrected by the share of toxic documents in it, and kept from falling below zero, which
would mean overfitting (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.batches import add_columns
from petstar.llm.words import PUNCTUATION, hash_words

#: Documents that the classifier is fitted on, at most. Scores cover every document.
MAX_TOXIC = 4_000
MAX_UNLABELLED = 12_000
#: A word must stand in so many confirmed toxic documents to count.
MIN_DOCUMENTS = 3
#: So many standard deviations must that number lie above what unlabelled text lets expect.
MIN_DEVIATIONS = 2.0
#: How strongly weights are drawn to zero.
DECAY = 2e-5
_FILTER_BITS = 20


@dataclass
class ToxicityModel:
    """Weights of words, by sorted word hash, for a logistic score."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.words >> np.uint64(64 - _FILTER_BITS)] = True

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score from 0 to 1 of each whole text; null counts as empty."""
        row, column = known_words(texts, self.words, self.maybe)
        total = np.bincount(row, self.weights[column], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def known_words(texts: pa.Array, vocabulary: np.ndarray, maybe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and vocabulary index of each known word, once for each text."""
    found = hash_words(texts, PUNCTUATION, lower=True)
    at = np.flatnonzero(maybe[found.hashes >> np.uint64(64 - _FILTER_BITS)]) if len(vocabulary) else np.empty(0, np.int64)
    if not len(at):
        return at, at
    column = np.minimum(np.searchsorted(vocabulary, found.hashes[at]), len(vocabulary) - 1)
    exact = vocabulary[column] == found.hashes[at]
    pairs = np.unique(found.text_of(at[exact]) * len(vocabulary) + column[exact])
    return pairs // len(vocabulary), pairs % len(vocabulary)


def fit_pu(row: np.ndarray, column: np.ndarray, toxic: np.ndarray, features: int, prior: float,
           steps: int = 400, rate: float = 0.1, decay: float = DECAY) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with the logistic loss.

    ``row`` and ``column`` are the present features; ``toxic`` tells the confirmed examples from the
    unlabelled ones; ``prior`` is the share of toxic documents in unlabelled text.
    """
    n = len(toxic)
    share = np.where(toxic, prior / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    weights, mean, spread = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[column], n) + weights[-1]
        high = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        as_clean = share * np.logaddexp(0, score)  # the loss if all of it were clean
        clean_risk = as_clean[~toxic].sum() - as_clean[toxic].sum()
        # Where the corrected risk is below zero, step back up instead of fitting noise.
        slope = np.where(toxic, -share * high, share * high)
        slope = slope + np.where(toxic, share * (high - 1), 0) if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(column, slope[row], features), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC,
          max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text), of which ``labels`` (doc_id, toxic) confirms some as toxic.

    Takes at most so many documents of either kind, those with the smallest hash of doc_id; repeated rows count once.
    The share of toxic documents is that among the labelled ones. Without a confirmed example
    every text gets the same low score.
    """
    labels = labels.where("doc_id is not null and toxic is not null")
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 0.001), 0.9)

    def some(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        return (ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
                .withColumn("confirmed", F.lit(toxic)))

    picked = some(labels.where("toxic = 1"), max_toxic, True).union(
        some(docs.where("doc_id is not null"), max_unlabelled, False))

    def hashed(batch: pa.RecordBatch) -> list[pa.Array]:
        found = hash_words(batch.column("text"), PUNCTUATION, lower=True)
        each = np.split(found.hashes, found.first[1:-1])
        return [pa.array([np.unique(h).tobytes() for h in each], pa.binary())]

    chosen = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(picked), "doc_id")
    rows = add_columns(chosen, "hashes binary", hashed).groupBy("doc_id", "confirmed").agg(F.min("hashes").alias("hashes")).toArrow()
    return fit_words([np.frombuffer(h, np.uint64) for h in rows.column("hashes").to_pylist()],
                     rows.column("confirmed").to_numpy().astype(bool), prior)


def fit_words(hashes: list[np.ndarray], toxic: np.ndarray, prior: float, deviations: float = MIN_DEVIATIONS,
              decay: float = DECAY) -> ToxicityModel:
    """Pick the telling words of documents, given by the hashes of their words, and fit their weights."""
    row = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    words, column = np.unique(np.concatenate([*hashes, np.empty(0, np.uint64)]), return_inverse=True)
    among_toxic = np.bincount(column[toxic[row]], minlength=len(words))
    among_all = np.bincount(column[~toxic[row]], minlength=len(words))
    # Words as common elsewhere say nothing, and in long texts they would add up. Rare words that a
    # few toxic documents share by chance would condemn clean ones.
    expected = (among_all + 1) / max((~toxic).sum(), 1) * toxic.sum()
    telling = (among_toxic >= MIN_DOCUMENTS) & (among_toxic > 2 * expected) & (
        among_toxic - expected > deviations * np.sqrt(expected + 1))
    index = np.cumsum(telling) - 1
    use = telling[column]
    weights, bias = fit_pu(row[use], index[column[use]], toxic, int(telling.sum()), prior, decay=decay)
    return ToxicityModel(words[telling], weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (text and any others) with the score of each whole text, from 0 to 1.

    A null or empty text has the score of a text without known words. A column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, "score double", lambda batch: [pa.array(shared.value.score(batch.column("text")))])

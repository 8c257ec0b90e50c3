"""Finding passages of evaluation benchmarks in training documents.

A benchmark item is known by its windows of consecutive words (letters and digits, without
case). Their hashes go to every executor as sorted arrays; each document is scanned
once, window by window, and every hit is compared word for word before it counts.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.llm.batches import add_columns
from petstar.llm.words import PUNCTUATION, Words, hash_words
from petstar.session import scratch_path

#: Words in a window; a shorter item is one window as a whole.
WINDOW = 13
#: Benchmark text that is sent to the executors at once. A larger benchmark takes several scans.
BROADCAST_BYTES = 16 << 20
_FILTER_BITS = 20


def _written(words: Words, at: int, n: int) -> bytes:
    """The words of a window, lower-cased and set apart by spaces."""
    raw = words.data
    return b" ".join(raw[words.start[i]:words.end[i]].tobytes() for i in range(at, at + n)).lower()


@dataclass
class Windows:
    """Windows of benchmark items: for each length their sorted hashes, and beside them the places of their first words.

    The words stay where they are in the items' texts, so that the whole takes a few times the memory of these.
    """

    words: Words
    ids: list[str]
    hashes: dict[int, np.ndarray]
    places: dict[int, np.ndarray]
    maybe: dict[int, np.ndarray]

    def items(self, n: int, found: int) -> dict[bytes, set[str]]:
        """Items by the text of their window, for the windows of ``n`` words with the hash ``found``."""
        low, high = np.searchsorted(self.hashes[n], np.uint64(found), "left"), np.searchsorted(self.hashes[n], np.uint64(found), "right")
        places = self.places[n][low:high]
        texts: dict[bytes, set[str]] = defaultdict(set)
        for place, item in zip(places.tolist(), self.words.text_of(places).tolist()):
            texts[_written(self.words, place, n)].add(self.ids[item])
        return texts


def item_windows(items: list[tuple[object, str | None]], window: int = WINDOW) -> Windows:
    """Windows of (item_id, text) pairs; an item without words has none."""
    words = hash_words(pa.array([text for _, text in items], pa.string()), PUNCTUATION, lower=True)
    known = Windows(replace(words, hashes=np.empty(0, np.uint64)), [str(i) for i, _ in items], {}, {}, {})
    for n in sorted({min(window, int(c)) for c in words.counts if c}):
        hashes, at = words.windows(n)
        if n < window:
            whole = words.counts[words.text_of(at)] == n
            hashes, at = hashes[whole], at[whole]
        order = np.argsort(hashes, kind="stable")
        known.hashes[n], known.places[n] = hashes[order], at[order]
        known.maybe[n] = np.zeros(1 << _FILTER_BITS, bool)
        known.maybe[n][hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return known


def _scan(known: Windows, text: pa.Array, spans: pa.Array | None, items: pa.Array | None) -> list[pa.Array]:
    """n_words, hit_spans and items of each text, with what earlier scans found."""
    words = hash_words(text, PUNCTUATION, lower=True)
    hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
    names: dict[int, set[str]] = defaultdict(set)
    if spans is not None:
        for i, (old, ids) in enumerate(zip(spans.to_pylist(), items.to_pylist())):
            if old:
                hits[i] = [(s["first"], s["end"]) for s in old]
                names[i] = set(ids)
    for n, hashes in known.hashes.items():
        found, at = words.windows(n)
        likely = known.maybe[n][found >> np.uint64(64 - _FILTER_BITS)]
        found, at = found[likely], at[likely]
        exact = hashes[np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)] == found
        found, at = found[exact], at[exact]
        texts = {h: known.items(n, h) for h in set(found.tolist())}
        for h, a, i in zip(found.tolist(), at.tolist(), words.text_of(at).tolist()):
            if ids := texts[h].get(_written(words, a, n)):
                a -= int(words.first[i])
                hits[i].append((a, a + n))
                names[i].update(ids)
    merged = [[] for _ in range(len(text))]
    for i, all_spans in hits.items():
        for first, end in sorted(all_spans):
            if merged[i] and first <= merged[i][-1]["end"]:
                merged[i][-1]["end"] = max(end, merged[i][-1]["end"])
            else:
                merged[i].append({"first": first, "end": end})
    return [pa.array(words.counts.astype(np.int64)),
            pa.array(merged, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
            pa.array([sorted(names[i]) if i in names else [] for i in range(len(text))], pa.list_(pa.string()))]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` (text and any others) with the benchmark passages of each whole text.

    Adds n_words; hit_spans, the runs of words that lie in a window of a benchmark item (first
    word, and the one after the last); items, the sorted item_ids as text. ``benchmark`` has
    item_id and text. A null or empty text has no words; equal items all count; with an empty
    benchmark nothing is hit. Columns of ``docs`` named like the new ones are replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // broadcast_bytes) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = docs.drop("hit_spans", "items")
    for k in range(blocks):
        if k:  # so that no executor holds two blocks at once
            found.write.parquet(path := scratch_path(docs.sparkSession, "passages"))
            found = docs.sparkSession.read.parquet(path)
        own = benchmark.where(block == k).select("item_id", "text").collect()
        known = docs.sparkSession.sparkContext.broadcast(item_windows([(r.item_id, r.text) for r in own], window))

        def scan(batch: pa.RecordBatch, known=known, later=k > 0) -> list[pa.Array]:
            old = [batch.column(c) if later else None for c in ("hit_spans", "items")]
            return _scan(known.value, batch.column("text"), *old)

        found = add_columns(found, "n_words long, hit_spans array<struct<first int, end int>>, items array<string>", scan)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.withColumn("n_hit", hit)


def is_contaminated(percent: int = 5) -> Column:
    """Whether benchmark passages make up at least ``percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))

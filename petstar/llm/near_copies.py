"""Near copies among documents by SuperMinHash signatures.

1. Each task reduces its documents to signatures of their word n-grams. An n-gram ranks the places of a
   signature by a permutation of its own, and each place keeps the least rank it gets, with a random fraction.
   Ranks are handed out one after another, so a document is done once every place has a lower one.
2. Equal sets are one document from here on. Documents with an equal band of their signatures are candidates.
3. Candidates that hang together are compared on their full sets, in tasks of a bounded number of n-grams,
   and linked documents are merged (union-find). Documents that are merged already are not compared.
   A group too large for one task is dealt out twice, which merges most of it; what is then still
   apart in a common band is compared by whoever is outside the band's largest cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.llm.graph import components, stored
from petstar.llm.ngram_join import document_sets
from petstar.llm.words import WHITE_SPACE, hash_words, mix, slices

#: Words in an n-gram, and the least Jaccard similarity in percent.
WORDS = 2
PERCENT = 80
#: Bands of a signature and places in each. Of two sets that are 80 % similar, 1 pair in 150,000 has no equal band.
BANDS = 30
ROWS = 5
#: N-grams that a task compares at once, about.
TASK_NGRAMS = 2_000_000
_SLICE_DOCS = 4_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FRACTION = np.uint64(48)


def _prime_from(n: int) -> int:
    return next(p for p in range(max(n, 2), 2 * n + 3) if all(p % d for d in range(2, int(p ** 0.5) + 1)))


def signatures(grams: np.ndarray, first: np.ndarray, places: int) -> np.ndarray:
    """A row of ``places`` (a prime) values for each set; set i has the hashes ``first[i]`` to ``first[i + 1]``.

    Two sets have an equal value at a place with the probability of their Jaccard similarity.
    """
    n = len(first) - 1
    least = np.full(n * places, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(first))
    seed = mix(grams * _GOLDEN + np.uint64(1))
    # Ranks go to places start, start + step, start + 2 * step ...: each place gets one, as their number is prime.
    place = (seed % np.uint64(places)).astype(np.int64)
    step = 1 + ((seed >> np.uint64(32)) % np.uint64(places - 1)).astype(np.int64)
    salts = np.arange(places, dtype=np.uint64) * _GOLDEN
    for rank in range(places):
        value = (np.uint64(rank) << _FRACTION) | (mix(seed + salts[rank]) >> (np.uint64(64) - _FRACTION))
        np.minimum.at(least, owner * places + place, value)
        highest = least.reshape(n, places).max(axis=1)
        open_ = (highest >> _FRACTION > rank)[owner]
        if not open_.any():
            break
        owner, seed, step = owner[open_], seed[open_], step[open_]
        place = (place[open_] + step) % places
    return least.reshape(n, places)


def _sketch(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """doc_id, size of its set, a hash of the whole set, and one hash for each band of its signature."""
    places = _prime_from(bands * rows)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p.slice(i, _SLICE_DOCS) for b in batches for p in slices(b) for i in range(0, p.num_rows, _SLICE_DOCS)):
            grams, first = document_sets(hash_words(part.column("text"), WHITE_SPACE, lower=True), n)
            total = np.append(np.uint64(0), np.cumsum(mix(grams)))
            values = signatures(grams, first, places)[:, :bands * rows].reshape(-1, bands, rows)
            band = np.tile(np.arange(bands, dtype=np.uint64), (len(values), 1))
            for r in range(rows):
                band = mix(band * _GOLDEN + values[:, :, r])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(first)), pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)),
                pa.FixedSizeListArray.from_arrays(pa.array(band.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64()))],
                ["doc_id", "size", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, size long, set_key long, bands array<long>")


def merge_similar(grams: np.ndarray, first: np.ndarray, cluster: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of different clusters, enough to connect all that similar sets connect.

    Sets are given as in ``signatures``; ``cluster`` numbers what is known to be connected.
    """
    n, size = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(n), size)
    order = np.argsort(grams, kind="stable")
    new = np.append(True, grams[order][1:] != grams[order][:-1])[:len(grams)]
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(grams)))
    holders, which = owner[order], np.empty(len(grams), np.int64)
    which[order] = np.cumsum(new) - 1
    cluster, links = np.unique(cluster, return_inverse=True)[1], []
    waiting = np.ones(n, bool)
    while True:
        # Whoever waits in the smallest cluster is next. Once all who wait are in one, every other set has been compared.
        left = np.flatnonzero(waiting)
        members = np.bincount(cluster[left], minlength=n)
        if np.count_nonzero(members) < 2:
            return links
        q = left[np.argmin(members[cluster[left]])]
        waiting[q] = False
        lists = which[first[q]:first[q + 1]]
        lists = lists[length[lists] > 1]
        each = length[lists]
        at = np.repeat(start[lists] - np.append(0, np.cumsum(each)[:-1]), each) + np.arange(each.sum()) if len(lists) else lists
        common = np.bincount(holders[at], minlength=n)
        similar = np.flatnonzero((100 * common >= percent * (size + size[q] - common)) & (cluster != cluster[q]) & (common > 0))
        for other in similar.tolist():
            if cluster[other] != cluster[q]:
                links.append((int(q), other))
                cluster[cluster == cluster[other]] = cluster[q]


def _compare(tasks: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) among the documents of each group of ``tasks`` (task, group, key, cluster); a task holds some groups."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("key", "ascending")])
        keys, cluster, group = (table.column(c).to_numpy() for c in ("key", "cluster", "group"))
        sets = []
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for part in (p.slice(i, _SLICE_DOCS) for p in slices(batch) for i in range(0, p.num_rows, _SLICE_DOCS)):
                grams, first = document_sets(hash_words(part.column("text"), WHITE_SPACE, lower=True), n)
                sets += np.split(grams, first[1:-1])
        edge = np.flatnonzero(np.append(np.append(True, group[1:] != group[:-1]), True))
        found = []
        for a, b in zip(edge[:-1], edge[1:]):
            # A document may be in a group twice, as one of those outside the largest cluster.
            rows = a + np.unique(keys[a:b], return_index=True)[1]
            first = np.append(0, np.cumsum([len(sets[r]) for r in rows]))
            found += [(keys[rows[x]], keys[rows[y]]) for x, y in merge_similar(np.concatenate([sets[r] for r in rows]), first, cluster[rows], percent)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    whole = tasks.join(texts, "key")
    return whole.groupBy("task").applyInArrow(run, "a long, b long")


def _number_of(cost: Column, most: int) -> Column:
    return F.ceil(cost / most).cast("int")


def _links(sets: DataFrame, texts: DataFrame, n: int, percent: int, most: int) -> DataFrame:
    """Links between similar ones of ``sets`` (key, size, bands) that connect all whom links connect."""
    bands = sets.select("key", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("key").alias("b"), F.max("key").alias("last")).where("b < last").drop("last")
    groups = components(bands.join(hubs, "band").select(F.col("key").alias("a"), "b"))
    grouped = stored(sets.join(groups.withColumnRenamed("node", "key"), "key"), "groups")
    cost = grouped.groupBy("component").agg(F.sum("size").alias("cost"))
    small, large = cost.where(F.col("cost") <= most), cost.where(F.col("cost") > most)
    parts = _number_of(F.lit((small.agg(F.sum("cost")).first()[0] or 0) + 1), most)
    dealt = grouped.join(small, "component").select(
        F.pmod(F.xxhash64("component"), parts).cast("string").alias("task"), F.col("component").alias("group"), "key", F.col("key").alias("cluster"))
    links = stored(_compare(dealt, texts, n, percent), "links")
    if large.isEmpty():
        return links
    members = stored(grouped.join(large, "component").select("key", "size", "bands", "component", "cost", F.col("key").alias("cluster")), "members")
    for deal in range(2):
        part = F.pmod(F.xxhash64("key", F.lit(deal)), _number_of(F.col("cost"), most))
        dealt = members.select(F.concat_ws("-", "component", part).alias("task"), F.lit(0).cast("long").alias("group"), "key", "cluster")
        links = stored(links.union(_compare(dealt, texts, n, percent)), "links")
        merged = components(links).select(F.col("node").alias("key"), F.col("component").alias("merged"))
        members = stored(members.join(merged, "key", "left").withColumn("cluster", F.coalesce("merged", "key")).drop("merged"), "members")
    # What is still apart within a band: those outside its largest cluster meet all others, in as many tasks as that takes.
    bands = members.select("key", "size", "cluster", F.explode("bands").alias("band"))
    clusters = bands.groupBy("band", "cluster").agg(F.sum("size").alias("part"))
    apart = clusters.groupBy("band").agg(F.sum("part").alias("cost"), F.max(F.struct("part", "cluster")).alias("main"), F.count("*").alias("n")).where("n > 1")
    bands = stored(bands.join(apart, "band").select(
        "band", "key", "cluster", (F.col("cluster") != F.col("main.cluster")).alias("outside"),
        _number_of(F.col("cost"), most).alias("blocks"), _number_of(F.col("cost") - F.col("main.part"), most).alias("parts")), "apart")
    block, part = F.pmod(F.xxhash64("key"), F.col("blocks")), F.pmod(F.xxhash64("key", F.lit(1)), F.col("parts"))
    every = [F.sequence(F.lit(0), F.col(c) - 1) for c in ("parts", "blocks")]
    met = bands.select("*", block.alias("i"), F.explode(every[0]).alias("j")).union(
        bands.where("outside").select("*", F.explode(every[1]).alias("i"), part.alias("j")))
    dealt = met.select(F.concat_ws("-", "band", "i", "j").alias("task"), F.lit(0).cast("long").alias("group"), "key", "cluster").distinct()
    return links.union(_compare(dealt, texts, n, percent))


def group_near_copies(docs: DataFrame, n: int = WORDS, percent: int = PERCENT, task_ngrams: int = TASK_NGRAMS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its set size, its group of near copies, and whether it stays.

    Two documents are linked if their sets of n-grams, without case, have a Jaccard similarity of ``percent`` or
    more. Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept, true for
    that document. A text with fewer than n words has its whole word sequence as one n-gram; a text without words,
    or null, has none and is linked with nothing. Rows of one doc_id are one document. A row without
    doc_id is not linked, has no component and is kept.
    """
    sketched = stored(_sketch(docs, n, BANDS, ROWS), "sketches")
    linked = sketched.where("doc_id is not null and size > 0")
    same = stored(linked.groupBy("size", "set_key").agg(F.min("doc_id").alias("key"), F.first("bands").alias("bands")), "sets")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("key"), F.col("text").cast("string"))
    groups = components(_links(same.select("key", "size", "bands"), texts, n, percent, task_ngrams).union(
        linked.join(same.drop("bands"), ["size", "set_key"]).where("doc_id <> key").select("doc_id", "key")))
    found = sketched.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))

"""Linking documents whose sets of word n-grams overlap almost fully, without comparing all pairs.

A link needs a least number T of common n-grams, which drives every step:

1. Inverted lists over all n-grams, in hash buckets, tell which n-grams several documents hold.
   A document with fewer than T of those has no partner and is done; most end here.
2. The rest fall into groups that share one of their rarest n-grams: whoever misses all of them
   misses T. Groups are found as connected components, without listing pairs.
3. Within a group each document is searched for by T-occurrence: its short inverted lists are
   merged, and only what they leave possible is looked up in the long ones by binary search.

Equal sets are one document throughout, with the number of its copies. Links are exact: sets are compared by 52-bit n-gram hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.graph import components, stored
from petstar.llm.words import WHITE_SPACE, Words, hash_words, mix, slices

#: Words in an n-gram, and the least Jaccard similarity in percent.
WORDS = 5
PERCENT = 80
#: Documents of a group that are searched together. A larger group is searched in blocks.
BLOCK = 4_000
_DOC_BITS = np.uint64(12)
_DOCS = 1 << 12
#: Weight of merging against probing when the inverted lists of a document are divided.
_PROBE_COST = 0.01
#: List items that are counted in the time of one binary search.
_PROBE_ITEMS = 16


def document_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """52-bit hashes of the distinct n-grams of each text, ascending, and where each text's begin.

    A text of fewer than n words has its whole word sequence as the only n-gram.
    """
    hashes, at = words.windows(n)
    text = words.text_of(at)
    for k in range(1, n):
        if (words.counts == k).any():
            short, first = words.windows(k)
            own = words.text_of(first)
            whole = words.counts[own] == k
            hashes, text = np.append(hashes, short[whole]), np.append(text, own[whole])
    keyed = np.unique(text.astype(np.uint64) << np.uint64(52) | hashes >> _DOC_BITS)
    return keyed & np.uint64((1 << 52) - 1), np.searchsorted(keyed >> np.uint64(52), np.arange(len(words.counts) + 1))


def _inverted(docs: DataFrame, n: int, buckets: int) -> DataFrame:
    """For each slice of documents, a row about them and a row of postings for each hash bucket.

    An n-gram that several documents of a slice hold is sent to its bucket once, so that no
    bucket gets more than one posting of it from each slice.
    """
    shift = np.uint64(52 + 12 - 32)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in (p.slice(i, _DOCS) for b in batches for p in slices(b) for i in range(0, p.num_rows, _DOCS)):
            sets, first = document_sets(hash_words(part.column("text"), WHITE_SPACE, lower=True), n)
            size = np.diff(first)
            doc = np.repeat(np.arange(len(size), dtype=np.uint64), size)
            total = np.append(np.uint64(0), np.cumsum(mix(sets)))
            about = pa.StructArray.from_arrays([part.column("doc_id"), pa.array(size), pa.array(
                (total[first[1:]] - total[first[:-1]]).view(np.int64))], ["doc_id", "size", "set_key"])
            postings = np.sort(sets << _DOC_BITS | doc)
            same = (postings[1:] ^ postings[:-1]) < _DOCS
            again, shared = np.append(False, same)[:len(postings)], np.append(same, False)[:len(postings)]
            local, sent = postings[again | shared], postings[~again]
            edge = np.searchsorted(sent >> shift, -(-(np.arange(buckets + 1, dtype=np.int64) << 32) // buckets).astype(np.uint64))
            full = np.flatnonzero(np.diff(edge))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(full, number % buckets)), pa.array([number] * (len(full) + 1)),
                pa.array([*(sent[edge[k]:edge[k + 1]].tobytes() for k in full), local.tobytes()], pa.binary()),
                pa.array([None] * len(full) + [about.to_pylist()], pa.list_(about.type))],
                ["bucket", "slice", "postings", "about"])
            number += 1

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(invert, "bucket long, slice long, postings binary, "
                                   "about array<struct<doc_id long, size long, set_key long>>")


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket, the postings whose n-gram other slices hold too, with the number of slices."""
    about = table.column("about").is_valid()
    kept = table.filter(about).select(["slice", "postings", "about"])
    kept = kept.append_column("spread", pa.nulls(kept.num_rows, pa.binary()))
    lists = table.filter(pc.invert(about))
    each = [np.frombuffer(x, np.uint64) for x in lists.column("postings").to_pylist()]
    if not each:
        return kept
    postings, owner = np.concatenate(each), np.repeat(np.arange(len(each)), [len(x) for x in each])
    order = np.argsort(postings, kind="stable")
    gram = postings[order] >> _DOC_BITS
    start = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    spread = np.empty(len(order), np.uint32)
    spread[order] = np.repeat(np.diff(np.append(start, len(gram))), np.diff(np.append(start, len(gram))))
    use = spread > 1
    edge = np.searchsorted(owner[use], np.arange(len(each) + 1))
    postings, spread = postings[use], spread[use]
    full = np.flatnonzero(np.diff(edge))
    found = pa.table({
        "slice": lists.column("slice").take(pa.array(full)),
        "postings": pa.array([postings[edge[k]:edge[k + 1]].tobytes() for k in full], pa.binary()),
        "about": pa.nulls(len(full), kept.schema.field("about").type),
        "spread": pa.array([spread[edge[k]:edge[k + 1]].tobytes() for k in full], pa.binary())})
    return pa.concat_tables([kept, found.cast(kept.schema)])


def _least_common(size: np.ndarray, percent: int) -> np.ndarray:
    """T: common n-grams that a document of this size has with any partner, at least."""
    return -(-size * percent // 100)


def _documents(table: pa.Table, percent: int) -> pa.Table:
    """The documents of one slice; those that may have partners with their shared n-grams, rarest first."""
    about = next(x for x in table.column("about").to_pylist() if x is not None)
    size = np.array([x["size"] for x in about], np.int64)
    rows = list(zip(table.column("postings").to_pylist(), table.column("spread").to_pylist()))
    local = np.concatenate([np.frombuffer(p, np.uint64) for p, s in rows if s is None])
    sent = np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(p, np.uint64) for p, s in rows if s is not None)])
    spread = np.concatenate([np.empty(0, np.uint32), *(np.frombuffer(s, np.uint32) for _, s in rows if s is not None)])
    order = np.argsort(sent)
    gram, spread = sent[order] >> _DOC_BITS, spread[order]
    postings = np.unique(np.append(local, sent))
    at = np.searchsorted(gram, postings >> _DOC_BITS)
    known = at < len(gram)
    known[known] = gram[at[known]] == postings[known] >> _DOC_BITS
    slices_of = np.ones(len(postings), np.uint32)
    slices_of[known] = spread[at[known]]
    doc = (postings & np.uint64(_DOCS - 1)).astype(np.int64)
    order = np.lexsort((postings, slices_of, doc))
    postings, doc = (postings >> _DOC_BITS).astype(np.int64)[order], doc[order]
    first = np.searchsorted(doc, np.arange(len(size) + 1))
    may = (np.diff(first) >= _least_common(size, percent)) & (size > 0)
    return pa.table({
        "doc_id": pa.array([x["doc_id"] for x in about], pa.int64()), "size": size,
        "set_key": pa.array([x["set_key"] for x in about], pa.int64()),
        "grams": pa.array([postings[first[i]:first[i + 1]] if may[i] else None for i in range(len(size))], pa.list_(pa.int64()))})


class _Forest:
    """Which documents are linked so far."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.members = [[i] for i in range(n)]

    def join(self, a: int, b: int) -> bool:
        a, b = int(self.label[a]), int(self.label[b])
        if a == b:
            return False
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        self.label[self.members[b]] = a
        self.members[a] += self.members[b]
        self.members[b] = []
        return True


def search(sizes: np.ndarray, grams: list[np.ndarray], queries: np.ndarray, indexed: np.ndarray,
           percent: int, copies: np.ndarray | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links between ``queries`` and ``indexed`` documents (both masks) that connect all whom links connect.

    With ``copies`` of each document, every pair is compared, and the copies that each query is linked
    with are counted; else documents known to be connected are passed over, and the counts are 0.
    """
    rows = np.flatnonzero(indexed)
    counts = np.array([len(grams[i]) for i in rows])
    order = np.argsort(found := np.concatenate([grams[i] for i in rows]), kind="stable")
    found, owner = found[order], np.repeat(rows, counts)[order]
    start = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    names, end = found[start], np.append(start[1:], len(found))
    forest, links, linked_copies = _Forest(len(sizes)), [], np.zeros(len(sizes), np.int64)

    def tally(lists: np.ndarray) -> np.ndarray:
        """How many of the inverted lists each document is in."""
        found = np.zeros(len(sizes), np.int64)
        for i in range(0, len(lists), 512):
            found += np.bincount(np.concatenate([owner[start[k]:end[k]] for k in lists[i:i + 512]]), minlength=len(sizes))
        return found

    for q in np.flatnonzero(queries).tolist():
        least = int(_least_common(sizes[q], percent))
        at = np.minimum(np.searchsorted(names, grams[q]), len(names) - 1)
        at = at[names[at] == grams[q]]
        if len(at) < least:
            continue
        at = at[np.argsort(end[at] - start[at], kind="stable")]
        longest = int(end[at[-1]] - start[at[-1]])
        n_long = min(least - 1, int(least / (_PROBE_COST * math.log2(longest + 1) + 1)))
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        common = tally(short)
        merged = np.flatnonzero(common >= max(1, least - n_long))
        open_ = (merged != q if copies is not None else forest.label[merged] != forest.label[q]) & (
            100 * np.minimum(sizes[merged], sizes[q]) >= percent * np.maximum(sizes[merged], sizes[q]))
        merged = merged[open_]
        common = common[merged]
        if len(merged) and len(long) and (end[long] - start[long]).sum() < _PROBE_ITEMS * len(merged) * len(long):
            common = common + tally(long)[merged]
        else:
            for k in long if len(merged) else ():
                members = owner[start[k]:end[k]]
                common = common + (members[np.minimum(np.searchsorted(members, merged), len(members) - 1)] == merged)
        linked = merged[100 * common >= percent * (sizes[merged] + sizes[q] - common)]
        if copies is not None:
            linked_copies[q] = copies[linked].sum()
        links += [(q, r) for r in linked[forest.label[linked] != forest.label[q]].tolist() if forest.join(q, r)]
    return links, linked_copies


def _search_tasks(tasks: DataFrame, percent: int, count: bool) -> DataFrame:
    """Links (a, b) found in each task of documents (task, key, size, copies, grams, query, indexed).

    With ``count``, a row with a = b has in n_links the number of copies that a is linked with in the task.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, sizes = table.column("key").to_numpy(), table.column("size").to_numpy()
        grams = [np.asarray(x.values) for x in table.column("grams")]
        query, indexed = (table.column(c).to_numpy().astype(bool) for c in ("query", "indexed"))
        links, number = search(sizes, grams, query, indexed, percent, table.column("copies").to_numpy() if count else None
                               ) if indexed.any() else ([], np.zeros(len(ids), np.int64))
        some = np.flatnonzero(number)
        return pa.table({"a": pa.array([*(ids[a] for a, _ in links), *ids[some]], pa.int64()),
                         "b": pa.array([*(ids[b] for _, b in links), *ids[some]], pa.int64()),
                         "n_links": pa.array([*(0 for _ in links), *number[some]], pa.int64())})

    return tasks.groupBy("task").applyInArrow(run, "a long, b long, n_links long")


def _links(sets: DataFrame, percent: int, block: int, count: bool) -> DataFrame:
    """Links between ``sets`` (key, size, copies, grams rarest first) that connect all whom links connect.

    With ``count``, also the numbers of all links, as ``_search_tasks`` gives them.
    """
    least = F.ceil(F.col("size") * percent / 100)
    rarest = sets.select("key", F.explode(F.slice("grams", F.lit(1), (F.size("grams") - least + 1).cast("int"))).alias("gram"))
    first = rarest.groupBy("gram").agg(F.min("key").alias("b"), F.max("key").alias("last")).where("b < last")
    groups = components(rarest.join(first.drop("last"), "gram").select(F.col("key").alias("a"), "b"))
    grouped = stored(sets.join(groups.withColumnRenamed("node", "key"), "key"), "groups")
    sizes = grouped.groupBy("component").count()
    yes = F.lit(True)
    small = grouped.join(sizes.where(F.col("count") <= block), "component").select(
        F.struct("component", F.lit(0), F.lit(0)).alias("task"), "key", "size", "copies", "grams", yes.alias("query"), yes.alias("indexed"))
    links = _search_tasks(small, percent, count)
    large = sizes.where(F.col("count") > block).select("component", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    if large.isEmpty():
        return links
    blocks = stored(grouped.join(large, "component").withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")), "blocks")

    def tasks(asked: DataFrame, searched: DataFrame) -> DataFrame:
        columns = [F.struct("component", "i", "j").alias("task"), "key", "size", "copies", "grams"]
        asked = asked.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("searched") - 1))).withColumn("i", F.col("block"))
        searched = searched.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("asked") - 1))).withColumn("j", F.col("block"))
        both = asked.select(*columns, yes.alias("query"), F.lit(False).alias("indexed")).union(
            searched.select(*columns, F.lit(False).alias("query"), yes.alias("indexed")))
        return both.groupBy("task", "key").agg(
            *(F.first(c).alias(c) for c in ("size", "copies", "grams")), F.max("query").alias("query"), F.max("indexed").alias("indexed"))

    if count:
        return links.union(_search_tasks(tasks(blocks.withColumn("searched", F.col("blocks")), blocks.withColumn(
            "asked", F.col("blocks"))), percent, count))
    # A very large group is searched for its first block, which joins nearly all of it. Only links with
    # documents outside the largest part so joined can still matter, so only those are searched for everywhere.
    first_links = stored(_search_tasks(tasks(blocks.withColumn("searched", F.lit(1)), blocks.where("block = 0").withColumn(
        "asked", F.col("blocks"))), percent, count), "links")
    joined = blocks.join(components(first_links).toDF("key", "part"), "key", "left").withColumn("part", F.coalesce("part", "key"))
    main = (joined.groupBy("component", "part").count().groupBy("component")
            .agg(F.max(F.struct("count", "part")).alias("most")).select("component", "most.part"))
    rest = joined.join(main, ["component", "part"], "left_anti")
    n_rest = rest.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("asked"))
    rest = rest.join(n_rest, "component").withColumn("block", F.pmod(F.xxhash64("key"), F.col("asked")).cast("int"))
    late = _search_tasks(tasks(rest.withColumn("searched", F.col("blocks")), blocks.join(n_rest, "component")), percent, count)
    return links.union(first_links).union(late)


def link_documents(docs: DataFrame, n: int = WORDS, percent: int = PERCENT, block: int = BLOCK,
                   buckets: int | None = None, count: bool = True) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) with its set size and the component of documents it is linked with.

    Two documents are linked when their sets of n-grams, without case, have a Jaccard similarity of at
    least ``percent``. Returns doc_id, n_shingles, component_id, the smallest doc_id reachable by
    links, and n_links, the number of other rows that the document is linked with. Without ``count``
    there is no n_links, and pairs that are connected already are not compared. A text without words has an empty set and is linked with nothing; a row without doc_id is
    not linked either. Repeated rows each give one. ``docs`` should be a stored table, since
    a task that is repeated must see the same rows. ``buckets`` defaults to four for each shuffle partition.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = _inverted(docs, n, buckets).groupBy("bucket").applyInArrow(
        _shared, "slice long, postings binary, about array<struct<doc_id long, size long, set_key long>>, spread binary")
    found = stored(parts.groupBy("slice").applyInArrow(
        lambda t: _documents(t, percent), "doc_id long, size long, set_key long, grams array<long>"), "sets")
    linked = found.where("doc_id is not null and size > 0")
    same = linked.groupBy("size", "set_key").agg(F.min("doc_id").alias("key"), F.count("*").alias("copies"))
    sets = linked.where("grams is not null").join(same, ["size", "set_key"]).where("doc_id = key")
    sets = stored(sets.select("key", "size", "copies", "grams").dropDuplicates(["key", "size"]), "candidates")
    links = _links(sets, percent, block, count)
    links = stored(links, "found") if count else links
    same = same.join(components(links).withColumnRenamed("node", "key"), "key", "left")
    if count:
        number = links.where("a = b").groupBy(F.col("a").alias("key")).agg(F.sum("n_links").alias("n_links"))
        same = same.join(number, "key", "left")
    else:
        same = same.withColumn("n_links", F.lit(0))
    same = same.select("size", "set_key", F.coalesce("component", "key").alias("component_id"),
                       (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = found.where("doc_id is null or size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"), F.lit(0).alias("n_links"))
    columns = ["doc_id", F.col("size").alias("n_shingles"), "component_id", *["n_links"] * count]
    return linked.join(same, ["size", "set_key"]).select(alone.columns).union(alone).select(columns)

"""Packing documents into training sequences of fixed capacity with little room left.

The plan is made over the histogram of piece lengths, not over documents: best fit places
all pieces of one length at once, so planning takes as long for a billion documents as for
a thousand. Each piece then takes the planned place that matches its rank within its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.batches import release_memory
from petstar.llm.tokens import word_encoder
from petstar.llm.words import slices

#: Pieces of one length that are ranked together in one task, on average at most.
CELL_ROWS = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text), closed by ``end_id`` and cut to ``capacity``.

    One row for each piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit). Only documents over the capacity are cut. A null
    or empty text is ``end_id`` alone; repeated rows each give their pieces; other columns are dropped.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in (p for b in batches for p in slices(b)):
            ids, bounds = encoder.encode(part.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            first = bounds + np.arange(len(bounds))
            total = np.diff(first)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(total[row] - start, capacity)
            edges = np.append(first[row] + start, first[-1]) * 4
            values = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                pa.array(length), values.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])
        release_memory()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit_plan(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first, each where least room stays.

    Returns (length, first rank, end rank, first sequence, pieces a sequence, offset): the ranks
    fill sequences one after another, so many pieces in each, from that offset on. Sequences
    with equal room are handled as one, so the plan's size depends on the capacity alone.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, number)
    rooms: list[int] = []
    opened = 0

    def put_back(left: int, first: int, number: int) -> None:
        if left and number:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append((first, number))

    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} does not fit a sequence of {capacity}")
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, number = room[left].pop()
                if not room[left]:
                    del room[left], rooms[at]
            else:
                left, first, number = capacity, opened, -(-(end - rank) // (capacity // length))
                opened += number
            each = left // length
            full = min(number, (end - rank) // each)
            some = (end - rank) - full * each if full < number else 0
            if full:
                plan.append((length, rank, rank + full * each, first, each, capacity - left))
                rank += full * each
                put_back(left - each * length, first, full)
            if some:
                plan.append((length, rank, rank + some, first + full, some, capacity - left))
                rank += some
                put_back(left - some * length, first + full, 1)
            used = full + bool(some)
            put_back(left, first + used, number - used)
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each of ``pieces`` (doc_id, piece, length, and any others) a sequence_id and an offset there.

    ``pieces`` is read several times and should be a stored table. Only its own columns of these two
    names are replaced. Equal rows get places of their own. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, capacity)
    # Pieces of one length may be a large part of all, so ranks are taken in cells and carried on across them.
    cells = 1 + sum(counts.values()) // CELL_ROWS
    keyed = pieces.withColumn("_cell", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(cells)))
    before = Window.partitionBy("length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = (keyed.groupBy("length", "_cell").agg(F.count("*").alias("_n"))
             .select("length", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")))
    within = Window.partitionBy("length", "_cell").orderBy("doc_id", "piece")
    ranked = (keyed.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["length", "_cell"])
              .withColumn("_rank", F.col("_rank") + F.col("_base")))
    places = spark.createDataFrame(plan, "_length long, _from long, _to long, _first long, _each long, _at long")
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    turn = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(places), fits)
            .select(*pieces.columns, (F.col("_first") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
                    (F.col("_at") + turn % F.col("_each") * F.col("length")).alias("offset")))

"""Spreading documents over shards through a fixed number of virtual slots.

A document's slot never changes. Which shard holds a slot is written in a small versioned map,
so rebalancing, or adding a shard, edits the map and moves whole slots, as few as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots. A slot is what moves, so it should be a small part of a shard.
SLOTS = 4096


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of each of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 1 for the record. A null text has size 1 and the
    checksum of an empty one. The slot hangs on doc_id and text, so rows without an id spread too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(slotted: DataFrame) -> DataFrame:
    """Bytes and rows of each slot that has any."""
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0 of a map: slots dealt to the shards in turn."""
    slot = F.col("id").cast("int")
    return spark.range(slots).select(F.lit(0).alias("version"), slot.alias("virtual_slot"),
                                     (slot % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map``, with near equal bytes on each of ``shards`` shards.

    Each shard keeps its largest slots up to an equal share of all bytes. What is over goes,
    largest slot first, to the shard that has least. The map has a row for each slot, so it
    is handled as a whole in one task whatever the number of documents.
    """
    known = slot_map.join(F.broadcast(sizes), "virtual_slot", "left").fillna(0, ["bytes"])
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    known = known.withColumn("stays", (F.sum("bytes").over(
        largest_first.rowsBetween(Window.unboundedPreceding, 0)) <= share) & (F.col("shard") < shards))
    entry = F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "shard", "stays")
    rows = known.groupBy().agg(F.max("version").alias("version"), F.array_sort(F.collect_list(entry)).alias("all"))

    kept = F.filter("all", lambda x: x["stays"])
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.aggregate(
        F.filter("kept", lambda x: x["shard"] == k), F.lit(0).cast("long"), lambda n, x: n - x["less"]))

    def place(state, slot):
        to = F.array_position(state["loads"], F.array_min(state["loads"])) - 1
        return F.struct(
            F.transform(state["loads"], lambda load, k: F.when(k == to, load - slot["less"]).otherwise(load)).alias("loads"),
            F.concat(state["shards"], F.array(to.cast("int"))).alias("shards"))

    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("shards"))
    rows = (rows.withColumn("kept", kept).withColumn("moved", F.filter("all", lambda x: ~x["stays"]))
            .withColumn("loads", loads)
            .withColumn("shards", F.aggregate("moved", start, place, lambda s: s["shards"])))
    moved = F.zip_with("moved", "shards", lambda x, k: F.struct(x["virtual_slot"], k.alias("shard")))
    stay = F.transform("kept", lambda x: F.struct(x["virtual_slot"], x["shard"]))
    return (rows.select((F.col("version") + 1).alias("version"), F.explode(F.concat(stay, moved)).alias("slot"))
            .select("version", "slot.virtual_slot", "slot.shard"))


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Add one version of a map to the table at ``folder``; earlier versions stay."""
    slot_map.coalesce(1).write.partitionBy("version").mode("append").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One version of the map at ``folder``, the newest unless stated."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select("version", "virtual_slot", "shard")


def assign(slotted: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``slotted`` documents with their shard and their place in it (slot, from 0 without gaps).

    Places follow the virtual slots, and doc_id within one, so no shard is ever sorted as a whole.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = slot_map.join(F.broadcast(sizes), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (slotted.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(bases), "virtual_slot")
            .withColumn("slot", F.col("base") + F.col("place")).drop("base", "place"))

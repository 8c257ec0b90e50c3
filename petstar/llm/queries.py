"""The corpus operators applied to whole tables of a data folder, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.llm import (chat, collocations, decontamination, licences, near_copies, ngram_join, packing, quality, sharding,
                         token_files, toxicity, url_filter)
from petstar.llm.graph import stored
from petstar.session import scratch_path
from petstar.sources.tables import read_table

SHARDS = 8
#: Tokens of a training sequence, and the ids that close a document there and in token files.
SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0
FILE_END_ID = 1
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7
#: Whole sites and site sections with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of near equal bytes, by a slot map rebalanced from the measured slot sizes."""
    slotted = stored(sharding.with_slots(_texts(spark, folder)), "slotted")
    sizes = stored(sharding.slot_sizes(slotted), "slot-sizes")
    maps = scratch_path(spark, "slot-map")
    sharding.save_map(sharding.first_map(spark, SHARDS), maps)
    sharding.save_map(sharding.rebalance(sharding.load_map(spark, maps), sizes, SHARDS), maps)
    placed = sharding.assign(slotted, sizes, sharding.load_map(spark, maps))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near copies it belongs to, and the number of its links there."""
    return ngram_join.link_documents(_texts(spark, folder))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address with the rule and verdict it gets."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in as few training sequences as possible."""
    pieces = packing.token_pieces(_texts(spark, folder), tokenizer_path(), SEQUENCE_TOKENS, SEQUENCE_END_ID)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw a label of the held-out third."""
    docs, labels = _texts(spark, folder), read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.where(~_held_out("doc_id")), labels.where(~_held_out("doc_id")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document, with trusted labels as the target."""
    docs = _texts(spark, folder)
    ratios = quality.likelihood_ratios(docs, read_table(spark, folder, "labels").where("quality = 1"))
    return quality.judge_quality(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in token files, as read back from them."""
    files = scratch_path(spark, "tokens")
    token_files.write_token_files(_texts(spark, folder), files, tokenizer_path(), FILE_END_ID)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_passages(_texts(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def find_document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """All licences that every document holds or names, the best match first and also on its own."""
    found = licences.find_licences(_texts(spark, folder))
    return found.select("doc_id", F.get("licences.name", F.lit(0)).alias("licence"),
                        F.get("licences.dice", F.lit(0)).alias("dice"), F.size("licences").alias("n_licences"), "licences")


def render_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations that no longer one contains, as training text."""
    return chat.render_conversations(read_table(spark, folder, "conversations"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies by word pairs, and whether it is the one that stays."""
    return near_copies.group_near_copies(_texts(spark, folder))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, folder, "documents").select("lang", "text"))

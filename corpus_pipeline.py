"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, stored as a table in between. All but the
last return documents with their columns unchanged, whatever these are called. An empty table gives an
empty one. Repeated rows are judged alike; only the search for near copies keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.llm import decontamination, ngram_join, packing, quality, toxicity
from petstar.llm.graph import stored
from petstar.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, TOXIC_FROM, tokenizer_path
from petstar.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """The text of ``docs``, once, and all other columns in ``_document``, away from the names of new ones."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c.lower() != "text"]).alias("_document"))


def _together(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows set apart by ``_apart`` with the columns of ``docs`` again."""
    return found.select("text", "_document.*").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language, by a model of the confirmed toxic ones.

    A null or empty text holds none and stays, also without a doc_id. A score of just TOXIC_FROM is toxic.
    """
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").select("doc_id", "toxic"))
    return _together(toxicity.score_toxicity(_apart(docs), model).where(F.col("score") < TOXIC_FROM), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with or without a doc_id. A null or empty text has too few words."""
    ratios = quality.likelihood_ratios(docs, read_table(spark, sf_dir, "labels").where("quality = 1"))
    own = docs.select(F.struct(*docs.columns).alias("_document"), "text")
    return quality.judge_quality(own, ratios).where("kept").select("_document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    Rows with the same doc_id are one document, of which one row stays. Documents without a doc_id are
    only compared with each other, and one of each text stays. Documents without words stay.
    """
    linked = ngram_join.link_documents(docs, count=False)
    kept = docs.join(linked.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_repeated")), "repeated")
    if repeated.isEmpty():
        return kept
    own = kept.select(F.struct(*docs.columns).alias("_document"), F.col("doc_id").alias("_id"), F.when(F.col("doc_id").isNull(), F.col("text")).alias("_text"))
    again = own["_id"].eqNullSafe(repeated["_repeated"])
    one = own.join(repeated, again, "left_semi").dropDuplicates(["_id", "_text"])
    return own.join(repeated, again, "left_anti").union(one).select("_document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not made of benchmark passages to a notable part, with or without a doc_id.

    A null or empty text holds none and stays; a benchmark item without text matches nothing.
    """
    own = docs.select(F.struct(*docs.columns).alias("_document"), "text")
    found = decontamination.find_passages(own, read_table(spark, sf_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select("_document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its sequence and place there.

    Every row takes its own place; a null or empty text only has the id that closes a document.
    """
    pieces = packing.token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS, SEQUENCE_END_ID)
    return packing.pack(stored(pieces, "pieces"), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

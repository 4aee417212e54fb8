"""Turns a corpus into packed training sequences: rate, drop near copies and repeated text, decontaminate, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.contamination import contamination
from mentionflow.llm.encoding import default_tokenizer
from mentionflow.llm.near_copies import near_copies
from mentionflow.llm.packing import training_sequences
from mentionflow.llm.quality import quality_scores
from mentionflow.llm.repeated_text import keep_first_copies
from mentionflow.llm.storage import stored
from mentionflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    good = quality_scores(docs, read_table(spark, base, "labels")).where("predicted = 1")
    return docs.join(good.select("doc_id"), "doc_id", "left_semi")


def each_id_once(docs: DataFrame) -> DataFrame:
    """Documents without repeated deliveries: of rows with the same id, the smallest stays. All other rows stay in place."""
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    repeated = stored(repeated, "repeated-ids")
    if repeated.isEmpty():
        return docs
    chosen = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return docs.join(repeated, "doc_id", "left_anti").unionByName(chosen)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near copies: texts that share 80 % of their runs of five words.

    A document that was delivered several times stays once.
    """
    docs = each_id_once(docs)
    firsts = near_copies(docs, width=5, percent=80).where("doc_id = component_id")
    return docs.join(firsts.select("doc_id"), "doc_id", "left_semi")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without stretches of text that stay elsewhere; those of which nothing remains go.

    `n_chars`, if there is such a column, is counted anew.
    """
    rest = keep_first_copies(docs)
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))
    return rest


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark passages."""
    clean = contamination(docs, read_table(spark, base, "benchmark")).where("not contaminated")
    return docs.join(clean.select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences: token ids of all documents, with their places in the sequences."""
    return training_sequences(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("repeated text", cut_repeated_text),
    ("contamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents, each to what the one before it wrote."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs

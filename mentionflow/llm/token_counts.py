"""Exact token statistics for every context limit from one histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.llm.encoding import default_tokenizer, document_tokens
from mentionflow.llm.storage import stored
from mentionflow.sources.tables import read_table

#: Lengths are summed within blocks of this many first, so that no task gets all of them.
BLOCK = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """(tokens, documents): how many documents have each length. Takes a column `tokens`."""
    return lengths.groupBy("tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What a context limit keeps, for each length in the histogram taken as the limit.

    One row per length `tokens`: `documents` of just that length; `documents_longer`, which the
    limit would cut; `quantile`, the share of documents that fit; `total_tokens` of all documents;
    `kept_tokens`, their total when each is cut to the limit. Limits between two lengths follow
    from the lower row: each further token is kept once for every longer document. Without
    documents the result is empty.
    """
    weight = F.col("tokens") * F.col("documents")
    cells = histogram.select("tokens", "documents", F.floor(F.col("tokens") / BLOCK).alias("block"))
    blocks = cells.groupBy("block").agg(F.sum("documents").alias("docs"), F.sum(weight).alias("total"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("docs_after"),
        F.sum("docs").over(every).alias("all_docs"),
        F.coalesce(F.sum("total").over(after), F.lit(0)).alias("tokens_after"),
        F.sum("total").over(every).alias("total_tokens"),
    )
    suffix = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(suffix), F.lit(0)) + F.col("docs_after")
    longer_tokens = F.coalesce(F.sum(weight).over(suffix), F.lit(0)) + F.col("tokens_after")
    return (
        cells.join(blocks, "block")
        .withColumns({"documents_longer": longer, "longer_tokens": longer_tokens})
        .select(
            "tokens",
            "documents",
            "documents_longer",
            (1 - F.col("documents_longer") / F.col("all_docs")).alias("quantile"),
            "total_tokens",
            (F.col("total_tokens") - F.col("longer_tokens") + F.col("tokens") * F.col("documents_longer")).alias("kept_tokens"),
        )
    )


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents for every context limit."""
    lengths = document_tokens(read_table(spark, base, "documents"), default_tokenizer())
    return context_totals(stored(length_histogram(lengths), "lengths"))

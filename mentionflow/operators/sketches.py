"""Heavy hitters in bounded memory.

Each task folds its share of the input into a Misra-Gries summary of at most
`capacity` counters; an entry's count is under its true count by at most the
task's mentions / (capacity + 1), so across all tasks the error is at most
M / (capacity + 1). Summaries are merged by summing. Every item whose true
count reaches a threshold is therefore a candidate once its summed estimate
reaches the threshold minus that bound, and candidates are at most
1 / (threshold share - error share) items, a bound known in advance. A second
pass counts the candidates exactly, with the candidate list broadcast.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "item string, est bigint, seen bigint"


def _summarise(capacity: int):
    def summarise(batches):
        counters: dict = {}
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            for item, c in pdf["item"].value_counts(dropna=False).items():
                counters[item] = counters.get(item, 0) + int(c)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        # The last row holds the number of rows, so that the frame has strings or nulls even without counters.
        yield pd.DataFrame(
            {"item": [*counters, None], "est": [*counters.values(), 0], "seen": [0] * len(counters) + [seen]}
        )

    return summarise


def heavy_hitters(items: DataFrame, col: str, share: float, error_share: float = 0.0005) -> DataFrame:
    """(item, n) for every item holding at least `share` of all rows, exact counts.

    Rows are never dropped or sampled: every row is folded into some task's
    summary and every candidate is recounted over the whole input.
    """
    capacity = int(1.0 / error_share)
    values = items.select(F.col(col).alias("item")).where(F.col("item").isNotNull())
    summaries = values.mapInPandas(_summarise(capacity), SUMMARY_SCHEMA).persist()
    total = summaries.select(F.sum("seen")).first()[0] or 0
    slack = total * error_share
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("est").alias("est"))
    candidates = merged.where(F.col("est") >= F.lit(share * total - slack)).select("item")
    exact = values.join(F.broadcast(candidates), "item", "left_semi").groupBy("item").agg(
        F.count(F.lit(1)).alias("n")
    )
    result = exact.where(F.col("n") >= F.lit(share * total))
    summaries.unpersist()
    return result

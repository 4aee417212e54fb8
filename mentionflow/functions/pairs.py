"""(topic, count) pairs and ordered lists of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair(topic, n) -> Column:
    """A `struct<topic, n>` packing a topic with its count."""
    return F.struct(_col(topic).alias("topic"), _col(n).alias("n"))


def _by_count_then_topic(x: Column, y: Column) -> Column:
    return (
        F.when(x["n"] > y["n"], -1)
        .when(x["n"] < y["n"], 1)
        .when(x["topic"] < y["topic"], -1)
        .when(x["topic"] > y["topic"], 1)
        .otherwise(0)
    )


def top_pairs(pairs, k: int) -> Column:
    """The first `k` pairs of an array by count descending, then topic ascending.

    Meant for arrays that are already small, such as a group's list built
    after a top-k cut; it never replaces a distributed top-k over the rows.
    """
    return F.slice(F.array_sort(_col(pairs), _by_count_then_topic), 1, k)

"""Counting and ranking topics within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(mentions: DataFrame, keys, n: str = "n") -> DataFrame:
    """Mentions per key; a partial aggregate runs before the shuffle, so hot keys
    collapse map-side."""
    return mentions.groupBy(*keys).agg(F.count(F.lit(1)).alias(n))


def top_k_per_group(
    counts: DataFrame, group_cols, k: int = 10, item: str = "topic", n: str = "n", pos: str = "pos"
) -> DataFrame:
    """The first `k` items of each group by count descending, then item ascending.

    `row_number() <= k` plans as a `WindowGroupLimit` on both sides of the
    shuffle, so each map task forwards at most `k` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(n).desc(), F.col(item).asc())
    return counts.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def top_k_with_ties(
    counts: DataFrame, group_cols, k: int = 10, item: str = "topic", n: str = "n", rank: str = "rank"
) -> DataFrame:
    """Items whose competition rank within the group is at most `k`; ties at
    the cut are all kept."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(n).desc())
    return counts.withColumn(rank, F.rank().over(w)).where(F.col(rank) <= k)


def competition_rank(counts: DataFrame, group_cols, n: str = "n", rank: str = "rank") -> DataFrame:
    """rank = 1 + number of items of the same group with a strictly larger count.

    Ranks are computed over the distinct counts of each group, which are few
    even when a group holds millions of items, and joined back on
    (group, count). No window ever holds a whole group's items.
    """
    levels = counts.groupBy(*group_cols, n).agg(F.count(F.lit(1)).alias("_items"))
    w = Window.partitionBy(*group_cols).orderBy(F.col(n).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = levels.select(
        *group_cols,
        n,
        (F.coalesce(F.sum("_items").over(w), F.lit(0)) + 1).cast("int").alias(rank),
    )
    return counts.join(ranked, [*group_cols, n])


def top_k(counts: DataFrame, k: int, order: list[Column], pos: str = "pos") -> DataFrame:
    """The first `k` rows of a total order with 1-based positions.

    Plans as a `TakeOrderedAndProject`: every task keeps its own `k` best,
    and only those reach the final merge.
    """
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(pos, F.row_number().over(Window.orderBy(*order)))


def global_positions(df: DataFrame, order: list[Column], pos: str = "pos", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, computed in parallel.

    Rows are range-partitioned on the order, each partition counts its rows,
    the (small) table of partition sizes is turned into offsets, and every row
    gets its partition's offset plus its rank inside the partition. No task
    ever holds more than its own range. The ranged rows are checkpointed, so
    the input is computed once and the sizes and ranks see the same split.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inner = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(inner))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(pos, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_offset", "_local")
    )

"""Order-dependent values within large groups, computed in blocks.

A plain window over a whole group puts the group into one task. Here the
ordering key is cut into fixed-width blocks: a small per-block table carries
each block's count or maximum, a window over that table turns it into
prefixes, and a window inside each block finishes the job. No task holds more
than one block of one group, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _block(order_col: str, block: int):
    return F.floor(F.col(order_col) / F.lit(block)).cast("bigint")


def positions_within(
    df: DataFrame,
    group_cols,
    order_col: str,
    pos: str = "pos",
    total: str | None = None,
    block: int = DEFAULT_BLOCK,
    first: tuple[str, str] | None = None,
) -> DataFrame:
    """0-based position of each row within its group by a unique numeric key.

    With `total`, also adds the group's row count. With `first` = (column,
    name), also adds, as `name`, the column's value on the group's first row;
    it is taken per block in the same aggregate as the block sizes.
    """
    g = list(group_cols)
    blocked = df.withColumn("_blk", _block(order_col, block))
    block_aggs = [F.count(F.lit(1)).alias("_bsize")]
    if first:
        block_aggs.append(F.min_by(first[0], order_col).alias("_bfirst"))
    sizes = blocked.groupBy(*g, "_blk").agg(*block_aggs)
    before = Window.partitionBy(*g).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = sizes.select(
        *g,
        "_blk",
        F.coalesce(F.sum("_bsize").over(before), F.lit(0)).alias("_boff"),
        *([F.sum("_bsize").over(whole).alias(total)] if total else []),
        *([F.min_by("_bfirst", "_blk").over(whole).alias(first[1])] if first else []),
    )
    inner = Window.partitionBy(*g, "_blk").orderBy(order_col)
    local = blocked.withColumn("_rn", F.row_number().over(inner))
    return (
        local.join(offsets, [*g, "_blk"])
        .withColumn(pos, F.col("_boff") + F.col("_rn") - 1)
        .drop("_blk", "_boff", "_rn")
    )


def running_max_before(
    df: DataFrame, group_cols, order_col: str, value_col: str, out: str, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Largest `value_col` among rows of the same group with a smaller `order_col`.

    Null for the first row of a group.
    """
    g = list(group_cols)
    blocked = df.withColumn("_blk", _block(order_col, block))
    maxima = blocked.groupBy(*g, "_blk").agg(F.max(value_col).alias("_bmax"))
    before = Window.partitionBy(*g).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select(*g, "_blk", F.max("_bmax").over(before).alias("_prev_blocks"))
    inner = Window.partitionBy(*g, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_prev_rows", F.max(value_col).over(inner))
    return (
        local.join(prefix, [*g, "_blk"])
        .withColumn(out, F.greatest("_prev_blocks", "_prev_rows"))
        .drop("_blk", "_prev_blocks", "_prev_rows")
    )

"""Graph algorithms over the co-mention graph, as iterated DataFrame joins.

Both algorithms keep one row per node and one per edge, join them once per
round, and cut the lineage with `checkpoint()` into the cluster's checkpoint
folder so a lost executor recomputes at most one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_pairs(topic_lists: DataFrame, topics: str = "topics", keep=()) -> DataFrame:
    """Every unordered pair (a, b), a < b, of a sorted distinct topic list.

    Pairs are generated inside each row, so a row of n topics yields
    n(n-1)/2 rows and nothing else is combined.
    """
    indexed = topic_lists.select(*keep, F.col(topics).alias("_t"), F.posexplode(topics).alias("_i", "name_a"))
    later = F.slice("_t", F.col("_i") + 2, F.size("_t") - F.col("_i") - 1)
    return indexed.select(*keep, "name_a", F.explode(later).alias("name_b"))


# Largest per-group topic lookup sent whole to every task (rows of group and topic).
BROADCAST_ROWS = 500_000


def top_pairs_per_group(
    topic_lists: DataFrame,
    group: str,
    k: int = 10,
    levels=(256, 4096),
    topics: str = "topics",
) -> DataFrame:
    """Exact top-`k` co-occurring pairs of each group, without all pairs.

    `topic_lists` holds (group, topics) rows with sorted distinct topics. A
    pair's count n(a, b), the rows holding both, is at most the smaller of
    df(a) and df(b), the rows of the group holding each topic. For a group
    and a level M, let T be the df of its (M+1)-th most frequent topic
    and H its topics with df > T (at most M). A pair with a topic outside H
    has n <= T. So when at least `k` pairs inside H have n > T, the group's
    top `k` lie inside H and are found by pairing only H's topics of every
    row. Groups that fail at every level are paired in full, which keeps the
    result exact. Rows of n topics thus yield pairs of at most M of them.

    Returns (group, name_a, name_b, n, pos), name_a < name_b, ordered by n
    descending, then name_a, name_b; pos = 1..k.
    """
    spark = topic_lists.sparkSession
    rows = topic_lists.select(group, topics).withColumn("_rid", F.monotonically_increasing_id())
    mentions = rows.select("_rid", group, F.explode(topics).alias("topic"))
    df = mentions.groupBy(group, "topic").agg(F.count(F.lit(1)).alias("_df"))
    by_df = Window.partitionBy(group).orderBy(F.col("_df").desc(), F.col("topic"))
    deepest = max(levels) + 1
    leading = df.withColumn("_r", F.row_number().over(by_df)).where(F.col("_r") <= deepest).checkpoint()

    def rank_pairs(pairs: DataFrame) -> DataFrame:
        counts = pairs.groupBy(group, "name_a", "name_b").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy(group).orderBy(F.col("n").desc(), "name_a", "name_b")
        return counts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)

    settled = []
    pending = leading.select(group).distinct()
    for m in sorted(levels):
        cut = leading.where(F.col("_r") == m + 1).select(group, F.col("_df").alias("_t"))
        heavy = (
            leading.where(F.col("_r") <= m)
            .join(pending, group, "left_semi")
            .join(cut, group, "left")
            .withColumn("_t", F.coalesce("_t", F.lit(0)))
            .where(F.col("_df") > F.col("_t"))
        )
        heavy = heavy.checkpoint()
        lookup = heavy.select(group, "topic")
        if heavy.count() <= BROADCAST_ROWS:
            lookup = F.broadcast(lookup)
        kept = mentions.join(lookup, [group, "topic"], "left_semi")
        lists = kept.groupBy("_rid", group).agg(F.array_sort(F.collect_list("topic")).alias("_h"))
        top = rank_pairs(record_pairs(lists, "_h", keep=[group])).checkpoint()
        above = (
            top.join(heavy.select(group, "_t").distinct(), group)
            .where(F.col("n") > F.col("_t"))
            .groupBy(group)
            .agg(F.count(F.lit(1)).alias("_above"))
        )
        # A group whose topics all fit under the level (T = 0) is paired in full already.
        passed = (
            heavy.select(group, "_t").distinct()
            .join(above, group, "left")
            .where((F.col("_t") == 0) | (F.coalesce("_above", F.lit(0)) >= k))
            .select(group)
        )
        settled.append(top.join(passed, group, "left_semi"))
        pending = pending.join(passed, group, "left_anti").checkpoint()
        if pending.isEmpty():
            break
    else:
        rest = topic_lists.join(pending, group, "left_semi")
        settled.append(rank_pairs(record_pairs(rest, topics, keep=[group])))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(group, "name_a", "name_b", "n", "pos")


def star_edges(topic_lists: DataFrame, topics: str = "topics") -> DataFrame:
    """Edges from each row's smallest topic to its other topics.

    A star spans the same connected component as all pairs of the row, with
    n - 1 edges instead of n(n-1)/2.
    """
    hub = F.col(topics)[0]
    return topic_lists.where(F.size(topics) > 1).select(
        hub.alias("src"), F.explode(F.slice(topics, 2, F.size(topics) - 1)).alias("dst")
    ).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) with label = the smallest node of its connected component.

    Every edge is kept as (node, smaller node). A round links each node's larger neighbours to its
    smallest one, then each node and its smaller neighbours to the smallest of these. Both steps
    keep components together and shorten paths, so that rounds grow with the logarithm of the
    longest path; they end when every node points at its component's minimum.
    """
    ends = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label"))
    links = ends.where("node <> label").distinct().checkpoint()
    state = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "label"))]
    before, now = None, links.agg(*state).first()
    while now != before:
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        lowest = both.groupBy("node").agg(F.min("label").alias("_low"))
        up = both.join(lowest, "node").where(F.col("label") > F.col("node"))
        wide = up.select(F.col("label").alias("node"), F.least("_low", "node").alias("label")).distinct().checkpoint()
        lowest = wide.groupBy("node").agg(F.min("label").alias("_low"))
        down = wide.join(lowest, "node").where(F.col("label") != F.col("_low"))
        links = down.select(F.col("label").alias("node"), F.col("_low").alias("label")).unionByName(
            lowest.withColumnRenamed("_low", "label")
        ).distinct().checkpoint()
        before, now = now, links.agg(*state).first()
    return nodes.select("node").distinct().join(links, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def comention_ranks(topic_lists: DataFrame, topics: str = "topics", damping: float = 0.85, tol: float = 1e-12,
                    max_rounds: int = 200, checkpoint_every: int = 5) -> DataFrame:
    """Stationary PageRank of all topics: (node, rank), ranks summing to 1.

    Two topics are linked by as many edges as rows hold both, and a topic without links spreads its rank evenly
    over all. Edges are never built. What a topic gets from a row is the sum over the row less its own share, so
    a round takes time linear in the mentions, and rows with the same topics count as one with a weight.

    As edges have no direction, ranks follow from a symmetric system of equations, which conjugate gradients
    solve in far fewer rounds than passing rank on would take. They end when ranks are wrong by at most `tol`
    in total.
    """
    rows = topic_lists.where(F.size(topics) > 1).groupBy(topics).agg(F.count(F.lit(1)).cast("double").alias("m"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    mentions = rows.select("row", "m", (F.size(topics) - 1).alias("others"), F.explode(topics).alias("node")).checkpoint()
    nodes = topic_lists.select(F.explode(topics).alias("node")).distinct().checkpoint()
    degrees = mentions.groupBy("node").agg(F.sum(F.col("m") * F.col("others")).alias("links"), F.sum("m").alias("rows"))
    start = F.lit(1.0)
    state = degrees.select("node", "links", "rows", F.lit(0.0).alias("x"), start.alias("rest"), (start / F.col("links")).alias("step")).checkpoint()
    linked, total, error = state.agg(F.count(F.lit(1)), F.sum("links"), F.sum(start / F.col("links"))).first()
    n = nodes.count()
    base = (1 - damping) / (n - damping * (n - linked)) if n else 0.0  # the rank of a topic without links
    cached: list[DataFrame] = []
    for k in range(max_rounds if linked else 0):
        # The rest of the equations, summed over all topics, bounds how wrong the ranks are.
        if base * math.sqrt(total * error) / (1 - damping) < tol:
            break
        sums = mentions.join(state.select("node", "step"), "node").groupBy("row", "m").agg(F.sum("step").alias("sum"), F.collect_list("node").alias("nodes"))
        shares = sums.select(F.explode("nodes").alias("node"), (F.col("sum") * F.col("m")).alias("share")).groupBy("node").agg(F.sum("share").alias("share"))
        moved = F.col("links") * F.col("step") - damping * (F.col("share") - F.col("rows") * F.col("step"))
        new = state.join(shares, "node").withColumn("moved", moved).drop("share")
        checkpointed = (k + 1) % checkpoint_every == 0
        new = new.checkpoint() if checkpointed else new.persist()
        along = new.agg(F.sum(F.col("step") * F.col("moved"))).first()[0]
        before, size = error, error / along
        rest = F.col("rest") - size * F.col("moved")
        error = new.agg(F.sum(rest * rest / F.col("links"))).first()[0]
        state = new.select("node", "links", "rows", (F.col("x") + size * F.col("step")).alias("x"), rest.alias("rest"),
                           (rest / F.col("links") + error / before * F.col("step")).alias("step"))
        if checkpointed:
            while cached:
                cached.pop().unpersist()
        else:
            cached.append(new)
    else:
        if linked:
            raise RuntimeError(f"ranks are still not exact to {tol} after {max_rounds} rounds; allow more rounds or a larger tolerance")
    ranks = state.select("node", (base * F.col("links") * F.col("x")).alias("rank"))
    return nodes.join(ranks, "node", "left").select("node", F.coalesce("rank", F.lit(base)).alias("rank"))

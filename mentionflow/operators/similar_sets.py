"""Exact search for similar sets within groups, such as the name lists of one day's articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sets of up to so many items are found by combinations of WIDTH items, larger ones by single items.
SMALL = 24
WIDTH = 3


def _prefix(percent: int, items: int) -> Column:
    """How many of the rarest items hold at least `items` common ones with any similar set."""
    needed = F.ceil(F.size("items") * percent / 100)
    return (F.size("items") - needed + items).cast("int")


def _keys(percent: int) -> Column:
    """Keys of which any two similar, different sets have one in common.

    Similar sets share most items, so they share WIDTH of the first few in a common order as well. With rare items
    first, few other sets have the same ones. A large set has too many combinations, but also rarer first items.
    """
    at = lambda k: F.get("items", k)
    to = _prefix(percent, WIDTH)
    steps = lambda low, high: F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
    triples = F.flatten(F.transform(steps(F.lit(0), to - 3), lambda i: F.flatten(F.transform(
        steps(i + 1, to - 2), lambda j: F.transform(steps(j + 1, to - 1), lambda k: F.xxhash64(at(i), at(j), at(k)))))))
    singles = F.transform(F.slice("items", F.lit(1), _prefix(percent, 1)), lambda item: F.xxhash64(item))
    none = F.array().cast("array<bigint>")
    return F.concat(F.when(F.size("items") <= SMALL, triples).otherwise(none), F.when(F.size("items") > SMALL * percent // 100 - 1, singles).otherwise(none))


def _one_apart(size: Column, percent: int) -> Column:
    """Whether of two similar, different sets with up to `size` items one is always the other with one more item."""
    return 100 * (size - 1) < percent * (size + 1)


def _short_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (group, src, dst) from each short set to those that have all its items but one."""
    size = F.size("items")
    short = sets.where(_one_apart(size, percent))
    less_one = F.transform("items", lambda item: F.xxhash64(F.array_remove("items", item)))
    parts = short.where(100 * (size - 1) >= percent * size).select("group", F.col("id").alias("src"), F.explode(less_one).alias("key"))
    return parts.join(short.select("group", F.col("id").alias("dst"), F.xxhash64("items").alias("key")), ["group", "key"]).drop("key")


def similar_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Links (group, src, dst) that connect similar sets, directly or through others.

    `sets` has group, id and items, a list of distinct values; sets of a group must differ. Two sets are similar
    if the items they share are at least `percent` (75 or more) of those in either. Short sets are looked up by all
    their items but one. Longer sets with a common key are compared with the first of them, and only those that
    aren't similar to it with all others. So many versions of one list cost no more than their number.
    """
    if percent < 75:
        raise ValueError("sets of three items could be similar below 75 percent, which combinations of three would miss")
    hashed = F.array_sort(F.transform("items", lambda item: F.xxhash64(item)))
    sets = sets.select("group", "id", hashed.alias("items")).checkpoint()
    largest_similar = F.floor(F.size("items") * 100 / percent)
    each = sets.where(~_one_apart(largest_similar, percent)).select("group", "id", F.explode("items").alias("item"))
    counts = each.groupBy("group", "item").agg(F.count(F.lit(1)).alias("n"))
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "item")))["item"]
    ranked = each.join(counts, ["group", "item"]).groupBy("group", "id").agg(rarest_first.alias("items")).checkpoint()
    keyed = ranked.select("group", "id", F.explode(_keys(percent)).alias("key"))
    first = keyed.groupBy("group", "key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = keyed.join(first, ["group", "key"]).checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        a = ranked.withColumnsRenamed({"id": "src", "items": "_a"})
        b = ranked.withColumnsRenamed({"id": "dst", "items": "_b"})
        common = F.size(F.array_intersect("_a", "_b"))
        enough = 100 * common >= percent * (F.size("_a") + F.size("_b") - common)
        return pairs.distinct().join(a, ["group", "src"]).join(b, ["group", "dst"]).where(enough).select("group", "src", "dst")

    stars = similar(found.where("id <> first").select("group", F.col("id").alias("src"), F.col("first").alias("dst"))).checkpoint()
    joined = stars.select("group", F.col("src").alias("id"), F.col("dst").alias("first"))
    apart = found.where("id <> first").join(joined, ["group", "id", "first"], "left_anti").select("group", "key", F.col("id").alias("src"))
    others = found.where("id <> first").select("group", "key", F.col("id").alias("dst"))
    pairs = apart.join(others, ["group", "key"]).where("src <> dst").select("group", F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return _short_links(sets, percent).unionByName(stars).unionByName(similar(pairs))

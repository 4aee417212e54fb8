"""Stories: articles of a day that carry nearly the same names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions import names as N
from mentionflow.operators import mentions as M
from mentionflow.operators.graph import connected_components
from mentionflow.operators.similar_sets import similar_sets
from mentionflow.plans.daily import records


def daily_stories(spark: SparkSession, base: str, percent: int = 80) -> DataFrame:
    """Each day's articles grouped into stories, so that syndicated copies count once.

    Two articles belong together if the names they share are at least `percent` of those in either, or if others
    connect them. A story is known by its smallest record id. Articles with the same names are put together before
    any are compared.
    """
    usable = M.usable_records(records(spark, base)).select(
        "gkgrecordid", F.to_date("date").alias("day"), "source_common_name", N.distinct_nonempty_topics("all_names").alias("names")
    )
    # Names are only compared from here on, which their hashes do in less space.
    hashed = F.transform("names", lambda name: F.xxhash64(name))
    articles = usable.groupBy("day", "gkgrecordid").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(hashed)))).alias("names"), F.collect_set("source_common_name").alias("publishers")
    ).where(F.size("names") > 0)
    set_id = F.xxhash64("day", "names")
    articles = articles.select("day", "gkgrecordid", "publishers", "names", set_id.alias("set")).checkpoint()
    sets = articles.groupBy("day", "set").agg(F.first("names").alias("items"))
    links = similar_sets(sets.withColumnsRenamed({"day": "group", "set": "id"}), percent).select("src", "dst").checkpoint()
    labels = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    grouped = articles.drop("names").join(labels.withColumnRenamed("node", "set"), "set", "left")
    grouped = grouped.select("day", F.coalesce("label", "set").alias("_story"), "gkgrecordid", "publishers")
    sizes = grouped.groupBy("day", "_story").agg(F.min("gkgrecordid").alias("story"), F.count(F.lit(1)).alias("articles"))
    publishers = grouped.select("day", "_story", F.explode("publishers").alias("p")).groupBy("day", "_story").agg(F.count_distinct("p").alias("publishers"))
    return sizes.join(publishers, ["day", "_story"], "left").select("day", "story", "articles", F.coalesce("publishers", F.lit(0)).alias("publishers"))

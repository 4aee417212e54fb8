"""Co-mention jobs: which names appear together in the same records.

A record's topics are its distinct non-empty record-tokeniser topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions import names as N
from mentionflow.operators import graph as G
from mentionflow.operators import mentions as M
from mentionflow.operators import sketches as SK
from mentionflow.plans.daily import records


def record_topic_sets(spark: SparkSession, base: str) -> DataFrame:
    """(day, topics) per usable record: sorted distinct non-empty topics."""
    usable = M.usable_records(records(spark, base))
    return usable.select(F.to_date("date").alias("day"), N.distinct_nonempty_topics("all_names").alias("topics"))


def daily_top_comentions(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per day, the ten pairs of names found together in the most records.

    Pairs are drawn only among each day's most frequent names while that is
    provably enough for an exact answer; see `top_pairs_per_group`.
    """
    top = G.top_pairs_per_group(record_topic_sets(spark, base), "day", k)
    return top.select("day", "name_a", "name_b", "n", F.col("pos").cast("int"))


DAILY_TOP_COMENTIONS_SQL = """
WITH r AS (
  SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day,
         list_sort(list_distinct(list_filter(
           list_transform(string_split(all_names, ';'), lambda e: regexp_replace(e, ',[0-9]+', '', 'g')),
           lambda t: t <> ''))) AS t
  FROM gkg_records WHERE date IS NOT NULL AND all_names IS NOT NULL),
e AS (SELECT day, t, unnest(generate_series(1, len(t))) AS i FROM r),
p AS (SELECT day, t[i] AS name_a, unnest(t[i + 1:]) AS name_b FROM e),
c AS (SELECT day, name_a, name_b, count(*) AS n FROM p GROUP BY 1, 2, 3)
SELECT day, name_a, name_b, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, name_a, name_b) AS pos FROM c)
WHERE pos <= 10
"""


def comention_lift(spark: SparkSession, base: str, min_records: int = 5, k: int = 50) -> DataFrame:
    """The k pairs of names most over-represented together, by lift.

    Lift is the pair's record count over the count expected if the two names
    were independent: n_ab * N / (n_a * n_b), where N counts records naming at
    least one topic. Pairs found in fewer than `min_records` records are left
    out because their lift is dominated by noise. Pair and name counts are
    partial-aggregated before their shuffles; the global top k is a
    per-partition top k merged once, not a full sort.
    """
    sets = record_topic_sets(spark, base).select("topics").where(F.size("topics") > 0)
    total = sets.select(F.count(F.lit(1)).cast("double")).scalar()
    names = sets.select(F.explode("topics").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n_name"))
    pairs = (
        G.record_pairs(sets)
        .groupBy("name_a", "name_b")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_records)
    )
    a = names.select(F.col("name").alias("name_a"), F.col("n_name").alias("n_a"))
    b = names.select(F.col("name").alias("name_b"), F.col("n_name").alias("n_b"))
    scored = pairs.join(a, "name_a").join(b, "name_b").withColumn(
        "lift", F.col("n").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    top = scored.orderBy(F.desc("lift"), F.desc("n"), "name_a", "name_b").limit(k)
    return top.select("name_a", "name_b", "n", "n_a", "n_b", "lift")


COMENTION_LIFT_SQL = """
WITH r AS (
  SELECT list_sort(list_distinct(list_filter(
           list_transform(string_split(all_names, ';'), lambda e: regexp_replace(e, ',[0-9]+', '', 'g')),
           lambda t: t <> ''))) AS t
  FROM gkg_records WHERE date IS NOT NULL AND all_names IS NOT NULL),
s AS (SELECT t FROM r WHERE len(t) > 0),
total AS (SELECT CAST(count(*) AS DOUBLE) AS n_all FROM s),
names AS (SELECT name, count(*) AS n_name FROM (SELECT unnest(t) AS name FROM s) GROUP BY 1),
e AS (SELECT t, unnest(generate_series(1, len(t))) AS i FROM s),
p AS (SELECT t[i] AS name_a, unnest(t[i + 1:]) AS name_b FROM e),
c AS (SELECT name_a, name_b, count(*) AS n FROM p GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT c.name_a, c.name_b, c.n, a.n_name AS n_a, b.n_name AS n_b,
       CAST(c.n AS DOUBLE) * total.n_all / (CAST(a.n_name AS DOUBLE) * b.n_name) AS lift
FROM c JOIN names a ON a.name = c.name_a JOIN names b ON b.name = c.name_b, total
ORDER BY lift DESC, n DESC, name_a, name_b
LIMIT 50
"""


def topic_nodes(sets: DataFrame) -> DataFrame:
    return sets.select(F.explode("topics").alias("node")).distinct()


def comention_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected clusters of the co-mention graph, named by their smallest topic."""
    sets = record_topic_sets(spark, base).select("topics")
    labels = G.connected_components(topic_nodes(sets), G.star_edges(sets))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("topic"), F.col("label").alias("component"), "size"
    )


def comention_rank(spark: SparkSession, base: str, tol: float = 1e-12) -> DataFrame:
    """Stationary PageRank of every topic in the weighted co-mention graph."""
    ranks = G.comention_ranks(record_topic_sets(spark, base).select("topics"), tol=tol)
    return ranks.select(F.col("node").alias("topic"), "rank")


def approx_top_topics(spark: SparkSession, base: str, share: float = 0.0095) -> DataFrame:
    """Topics holding about 1% or more of all mentions, found in bounded memory."""
    m = M.record_mentions(records(spark, base))
    return SK.heavy_hitters(m, "topic", share).select(F.col("item").alias("topic"), F.col("n").alias("n_est"))


APPROX_TOP_TOPICS_SQL = """
WITH m AS (SELECT regexp_replace(unnest(string_split(all_names, ';')), ',[0-9]+', '', 'g') AS topic
           FROM gkg_records WHERE date IS NOT NULL AND all_names IS NOT NULL),
c AS (SELECT topic, count(*) AS n FROM m GROUP BY topic)
SELECT topic, n AS n_est FROM c WHERE n >= 0.0095 * (SELECT count(*) FROM m)
"""

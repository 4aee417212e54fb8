"""Batch rankings of the names that typed article records mention.

The flagship job is `daily_top_topics`: per UTC day, the ten most-mentioned
topics under the record tokeniser. The other jobs here reuse the same
mentions for other groupings (hour, segment, publisher, whole input), for
ranks with ties, and for per-day volume and sketch summaries.

Plan shape of the daily ranking: a two-column Parquet scan with pushed null
filters, a partial and a final hash aggregate on (day, topic), and a
`WindowGroupLimit` on each side of the shuffle on day, so that a day's
vocabulary never travels, only its candidates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.functions import names as N
from mentionflow.functions import pairs as P
from mentionflow.functions import times as TM
from mentionflow.operators import mentions as M
from mentionflow.operators import ranking as R
from mentionflow.sources.tables import read_table

# Shared DuckDB fragment: record-tokeniser mentions of gkg_records.
_MENTIONS_SQL = """
mentions AS (
  SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day,
         date AT TIME ZONE 'UTC' AS ts,
         regexp_replace(unnest(string_split(all_names, ';')), ',[0-9]+', '', 'g') AS topic
  FROM gkg_records
  WHERE date IS NOT NULL AND all_names IS NOT NULL
)"""


def records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gkg_records")


# --- per-day counts and rankings -------------------------------------------------


def topic_counts_per_day(recs: DataFrame, dialect: str = "dataset") -> DataFrame:
    """Mentions per (day, topic)."""
    return R.count_by(M.record_mentions(recs, dialect), ["day", "topic"])


def top_topics_per_day(recs: DataFrame, k: int = 10) -> DataFrame:
    counts = topic_counts_per_day(recs)
    return R.top_k_per_group(counts, ["day"], k).select(
        "day", "topic", "n", F.col("pos").cast("int")
    )


def daily_top_topics(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten most-mentioned topics of every day, ties broken by topic."""
    return top_topics_per_day(records(spark, base), k)


DAILY_TOP_TOPICS_SQL = f"""
WITH {_MENTIONS_SQL},
counts AS (SELECT day, topic, count(*) AS n FROM mentions GROUP BY day, topic)
SELECT day, topic, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, topic) AS pos FROM counts)
WHERE pos <= 10
"""


def daily_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Mentions per day and topic, the shared intermediate of the daily rankings."""
    return topic_counts_per_day(records(spark, base))


DAILY_TOPIC_COUNTS_SQL = f"""
WITH {_MENTIONS_SQL}
SELECT day, topic, count(*) AS n FROM mentions GROUP BY day, topic
"""


def nest_top_list(top: DataFrame, group: str = "day", k: int = 10) -> DataFrame:
    """One row per group with its kept (topic, n) pairs in rank order.

    The list is built after the top-k cut, so it holds at most k pairs, and
    ordering it inside the row is cheap.
    """
    return top.groupBy(group).agg(P.top_pairs(F.collect_list(P.pair("topic", "n")), k).alias("top"))


def daily_top_topics_nested(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The daily top ten as one row per day holding the ordered (topic, n) list."""
    return nest_top_list(daily_top_topics(spark, base, k), k=k)


DAILY_TOP_TOPICS_NESTED_SQL = f"""
SELECT day, list({{'topic': topic, 'n': n}} ORDER BY pos) AS top
FROM ({DAILY_TOP_TOPICS_SQL}) GROUP BY day
"""


def render_reports(top: DataFrame) -> DataFrame:
    """Each day's top list as `(topic,count)` lines joined by newlines."""
    line = F.concat(F.lit("("), F.col("topic"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    ordered = F.sort_array(F.collect_list(F.struct("pos", line.alias("line"))))
    return top.groupBy("day").agg(
        F.array_join(F.transform(ordered, lambda e: e["line"]), "\n").alias("report")
    )


def write_reports(reports: DataFrame, path: str) -> None:
    """Write one text file per day folder (`day=...`), from the executors."""
    reports.write.mode("overwrite").partitionBy("day").text(path)


def daily_top_report(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Text report of each day's top ten."""
    return render_reports(daily_top_topics(spark, base, k))


DAILY_TOP_REPORT_SQL = f"""
WITH top AS ({DAILY_TOP_TOPICS_SQL})
SELECT day, string_agg('(' || topic || ',' || CAST(n AS VARCHAR) || ')', chr(10) ORDER BY pos) AS report
FROM top GROUP BY day
"""


def rank_daily_topics(spark: SparkSession, base: str) -> DataFrame:
    """Every topic of every day with its count and competition rank."""
    counts = topic_counts_per_day(records(spark, base))
    return R.competition_rank(counts, ["day"]).select("day", "topic", "n", "rank")


RANK_DAILY_TOPICS_SQL = f"""
WITH {_MENTIONS_SQL},
counts AS (SELECT day, topic, count(*) AS n FROM mentions GROUP BY day, topic)
SELECT day, topic, n, CAST(rank() OVER (PARTITION BY day ORDER BY n DESC) AS INTEGER) AS rank FROM counts
"""


def daily_top_topics_ranked(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Daily top ten with ties at the cut, digits and commas removed, exact stop topic dropped."""
    counts = topic_counts_per_day(records(spark, base), dialect="rank")
    return R.top_k_with_ties(counts, ["day"], k).select(
        "day", "topic", "n", F.col("rank").cast("int")
    )


DAILY_TOP_TOPICS_RANKED_SQL = """
WITH m AS (
  SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day,
         regexp_replace(regexp_replace(unnest(string_split(all_names, ';')), ',[0-9]+', '', 'g'),
                        '[,0-9]', '', 'g') AS topic
  FROM gkg_records WHERE date IS NOT NULL AND all_names IS NOT NULL),
counts AS (SELECT day, topic, count(*) AS n FROM m WHERE topic <> 'Type ParentCategory' GROUP BY day, topic)
SELECT day, topic, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY day ORDER BY n DESC) AS rank FROM counts)
WHERE rank <= 10
"""


def mention_total(spark: SparkSession, base: str) -> DataFrame:
    """Usable records and their mentions; always exactly one row."""
    usable = M.usable_records(records(spark, base))
    return usable.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.size(N.split_entries("all_names"))), F.lit(0)).cast("bigint").alias("mentions"),
    )


MENTION_TOTAL_SQL = """
SELECT count(*) AS records, CAST(coalesce(sum(len(string_split(all_names, ';'))), 0) AS BIGINT) AS mentions
FROM gkg_records WHERE date IS NOT NULL AND all_names IS NOT NULL
"""


def extract_mentions(spark: SparkSession, base: str) -> DataFrame:
    """One row per mention with record id, day and list position."""
    return M.indexed_record_mentions(records(spark, base)).select(
        "gkgrecordid", "day", F.col("idx").cast("int"), "topic"
    )


EXTRACT_MENTIONS_SQL = """
SELECT gkgrecordid, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(generate_subscripts(string_split(all_names, ';'), 1) - 1 AS INTEGER) AS idx,
       regexp_replace(unnest(string_split(all_names, ';')), ',[0-9]+', '', 'g') AS topic
FROM gkg_records WHERE date IS NOT NULL AND all_names IS NOT NULL
"""


def dialect_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Records whose name list the four tokenisers turn into different lists."""
    recs = records(spark, base).where(F.col("all_names").isNotNull())
    lists = recs.select(
        "gkgrecordid",
        "all_names",
        *[N.topics("all_names", d).alias(d) for d in N.DIALECTS],
    )
    agree = (
        (F.col("dataset") == F.col("rdd"))
        & (F.col("rdd") == F.col("rank"))
        & (F.col("rank") == F.col("stream"))
    )
    return lists.where(~agree)


DIALECT_DISAGREEMENTS_SQL = """
WITH l AS (
  SELECT gkgrecordid, all_names,
    list_transform(string_split(all_names, ';'), lambda e: regexp_replace(e, ',[0-9]+', '', 'g')) AS dataset,
    list_filter(
      list_transform(
        CASE WHEN regexp_replace(all_names, ';+$', '') = '' AND all_names <> '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(all_names, ';+$', ''), ';') END,
        lambda e: split_part(e, ',', 1)),
      lambda t: NOT contains(t, 'Type ParentCategory')) AS rdd,
    list_filter(
      list_transform(string_split(all_names, ';'),
                     lambda e: regexp_replace(regexp_replace(e, ',[0-9]+', '', 'g'), '[,0-9]', '', 'g')),
      lambda t: t <> 'Type ParentCategory') AS rank,
    list_filter(string_split_regex(all_names, ',[0-9;]+'), lambda p: p <> '') AS stream
  FROM gkg_records WHERE all_names IS NOT NULL)
SELECT * FROM l WHERE NOT (dataset = rdd AND rdd = rank AND rank = stream)
"""


# --- other groupings ---------------------------------------------------------------


def hourly_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Mentions per UTC clock hour and topic."""
    m = M.record_mentions(records(spark, base)).withColumn("hour_start", F.date_trunc("hour", "date"))
    return R.count_by(m, ["hour_start", "topic"])


HOURLY_TOPIC_COUNTS_SQL = f"""
WITH {_MENTIONS_SQL}
SELECT date_trunc('hour', ts) AS hour_start, topic, count(*) AS n FROM mentions GROUP BY 1, 2
"""


def segment_top_topics(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten most-mentioned topics of every fifteen-minute segment."""
    m = M.record_mentions(records(spark, base)).withColumn("segment_start", TM.floor_minutes("date"))
    counts = R.count_by(m, ["segment_start", "topic"])
    return R.top_k_per_group(counts, ["segment_start"], k).select(
        "segment_start", "topic", "n", F.col("pos").cast("int")
    )


SEGMENT_TOP_TOPICS_SQL = f"""
WITH {_MENTIONS_SQL},
counts AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS segment_start, topic, count(*) AS n
           FROM mentions GROUP BY 1, 2)
SELECT segment_start, topic, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_start ORDER BY n DESC, topic) AS pos FROM counts)
WHERE pos <= 10
"""


def overall_top_topics(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The 100 most-mentioned topics over the whole input."""
    counts = R.count_by(M.record_mentions(records(spark, base)), ["topic"])
    return R.top_k(counts, k, [F.col("n").desc(), F.col("topic").asc()]).select(
        "topic", "n", F.col("pos").cast("int")
    )


OVERALL_TOP_TOPICS_SQL = f"""
WITH {_MENTIONS_SQL},
counts AS (SELECT topic, count(*) AS n FROM mentions GROUP BY topic)
SELECT topic, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, topic) AS pos FROM counts) WHERE pos <= 100
"""

DEFAULT_AS_OF = dt.datetime(2023, 10, 9, 10, 7, 0)


def recent_top_topics(
    spark: SparkSession,
    base: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    window_minutes: int = 60,
    k: int = 100,
) -> DataFrame:
    """Batch trending: leading topics of the segments just before `as_of` (UTC).

    The period bounds are literals, so the date filter reaches the Parquet
    scan and skips row groups outside the window.
    """
    end = floor_to_segment(as_of)
    start = end - dt.timedelta(minutes=window_minutes)
    recs = records(spark, base).where(
        (F.col("date") >= TM.utc_moment(start)) & (F.col("date") < TM.utc_moment(end))
    )
    counts = R.count_by(M.record_mentions(recs), ["topic"])
    return R.top_k(counts, k, [F.col("n").desc(), F.col("topic").asc()]).select(
        "topic", "n", F.col("pos").cast("int")
    )


def floor_to_segment(ts: dt.datetime, minutes: int = TM.SEGMENT_MINUTES) -> dt.datetime:
    """Floor a naive UTC datetime to a multiple of `minutes` since the epoch."""
    epoch = dt.datetime(1970, 1, 1)
    step = dt.timedelta(minutes=minutes)
    return epoch + ((ts - epoch) // step) * step


RECENT_TOP_TOPICS_SQL = """
WITH m AS (
  SELECT regexp_replace(unnest(string_split(all_names, ';')), ',[0-9]+', '', 'g') AS topic
  FROM gkg_records
  WHERE all_names IS NOT NULL
    AND date AT TIME ZONE 'UTC' >= TIMESTAMP '2023-10-09 09:00:00'
    AND date AT TIME ZONE 'UTC' < TIMESTAMP '2023-10-09 10:00:00'),
counts AS (SELECT topic, count(*) AS n FROM m GROUP BY topic)
SELECT topic, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, topic) AS pos FROM counts) WHERE pos <= 100
"""


def publisher_top_topics(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten most-mentioned topics of each publisher over the whole input.

    One publisher carries about a tenth of all records; the partial aggregate
    and the map-side group limit keep that publisher's work spread over all
    tasks until only its candidates remain.
    """
    recs = records(spark, base).where(
        F.col("source_common_name").isNotNull() & F.col("all_names").isNotNull()
    )
    m = recs.select(
        F.col("source_common_name").alias("publisher"),
        F.explode(N.record_topics("all_names")).alias("topic"),
    )
    counts = R.count_by(m, ["publisher", "topic"])
    return R.top_k_per_group(counts, ["publisher"], k).select(
        "publisher", "topic", "n", F.col("pos").cast("int")
    )


PUBLISHER_TOP_TOPICS_SQL = """
WITH m AS (
  SELECT source_common_name AS publisher,
         regexp_replace(unnest(string_split(all_names, ';')), ',[0-9]+', '', 'g') AS topic
  FROM gkg_records WHERE source_common_name IS NOT NULL AND all_names IS NOT NULL),
counts AS (SELECT publisher, topic, count(*) AS n FROM m GROUP BY 1, 2)
SELECT publisher, topic, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (PARTITION BY publisher ORDER BY n DESC, topic) AS pos FROM counts)
WHERE pos <= 10
"""


# --- per-day and per-topic summaries -------------------------------------------------


def daily_volume_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per day: records, records with names, mentions and distinct topics.

    One scan: every record yields its topics plus one marker row (a null
    topic, never a real one) carrying whether it has names. A first
    aggregate by (day, topic) counts mentions per topic and records per
    marker; a second rolls those rows up per day, where the non-null topic
    groups are the distinct topics. Both aggregates combine map-side, so
    neither the markers nor a day's vocabulary gather in one task.
    """
    recs = records(spark, base).where(F.col("date").isNotNull())
    rows = recs.select(
        F.to_date("date").alias("day"),
        F.col("all_names").isNotNull().cast("long").alias("_named"),
        F.explode(
            F.concat(F.coalesce(N.record_topics("all_names"), F.array()), F.array(F.lit(None).cast("string")))
        ).alias("topic"),
    )
    per_topic = rows.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("_n"), F.sum("_named").alias("_named"))
    marker = F.col("topic").isNull()
    return per_topic.groupBy("day").agg(
        F.sum(F.when(marker, F.col("_n"))).cast("bigint").alias("records"),
        F.sum(F.when(marker, F.col("_named"))).cast("bigint").alias("named_records"),
        F.coalesce(F.sum(F.when(~marker, F.col("_n"))), F.lit(0)).cast("bigint").alias("mentions"),
        F.count("topic").cast("bigint").alias("distinct_topics"),
    )


DAILY_VOLUME_STATS_SQL = """
WITH r AS (SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, all_names FROM gkg_records WHERE date IS NOT NULL),
v AS (SELECT day, count(*) AS records, count(all_names) AS named_records,
             CAST(coalesce(sum(len(string_split(all_names, ';'))), 0) AS BIGINT) AS mentions
      FROM r GROUP BY day),
d AS (SELECT day, count(DISTINCT regexp_replace(t, ',[0-9]+', '', 'g')) AS distinct_topics
      FROM (SELECT day, unnest(string_split(all_names, ';')) AS t FROM r WHERE all_names IS NOT NULL)
      GROUP BY day)
SELECT v.day, records, named_records, mentions, CAST(coalesce(distinct_topics, 0) AS BIGINT) AS distinct_topics
FROM v LEFT JOIN d USING (day)
"""


def topic_day_over_day(spark: SparkSession, base: str) -> DataFrame:
    """Each topic's mentions on a day beside those of the calendar day before.

    One row per (day, topic) mentioned that day: n, prev_n (0 when the topic
    was not mentioned the day before) and change = n - prev_n, the input of
    "rising today" lists. The daily counts are shuffled once by topic, and
    a topic's rows are one per day it appears, so even the busiest topic
    keeps a small window.
    """
    counts = topic_counts_per_day(records(spark, base))
    by_day = Window.partitionBy("topic").orderBy("day")
    before = F.lag(F.struct("day", "n")).over(by_day)
    prev_n = F.when(before["day"] == F.date_sub("day", 1), before["n"]).otherwise(F.lit(0)).cast("bigint")
    return counts.select("day", "topic", "n", prev_n.alias("prev_n")).withColumn(
        "change", F.col("n") - F.col("prev_n")
    )


TOPIC_DAY_OVER_DAY_SQL = f"""
WITH {_MENTIONS_SQL},
c AS (SELECT day, topic, count(*) AS n FROM mentions GROUP BY day, topic)
SELECT t.day, t.topic, t.n, coalesce(y.n, 0) AS prev_n, t.n - coalesce(y.n, 0) AS change
FROM c t LEFT JOIN c y ON y.topic = t.topic AND y.day = t.day - 1
"""


def publisher_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Records per publisher and day, with the days a publisher sent nothing.

    For every publisher (non-null source_common_name) and every day from its
    first to its last dated record, records = its rows that day (repeats
    count), 0 on a silent day. A run of zeros inside a usually busy
    publisher's span points to a source outage. Counts are aggregated
    map-side first, so the publisher holding a tenth of all rows sends one
    row per day and task; the calendar has one row per publisher-day.
    """
    recs = records(spark, base).where(F.col("date").isNotNull() & F.col("source_common_name").isNotNull())
    counts = R.count_by(
        recs.select(F.col("source_common_name").alias("publisher"), F.to_date("date").alias("day")),
        ["publisher", "day"],
        n="records",
    )
    spans = counts.groupBy("publisher").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = spans.select("publisher", F.explode(F.sequence("_first", "_last")).alias("day"))
    return calendar.join(counts, ["publisher", "day"], "left").select(
        "publisher", "day", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


PUBLISHER_DAILY_VOLUME_SQL = """
WITH c AS (
  SELECT source_common_name AS publisher, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records
  FROM gkg_records WHERE date IS NOT NULL AND source_common_name IS NOT NULL GROUP BY 1, 2),
cal AS (
  SELECT publisher, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM c GROUP BY publisher)
SELECT cal.publisher, cal.day, coalesce(c.records, 0) AS records
FROM cal LEFT JOIN c ON c.publisher = cal.publisher AND c.day = cal.day
"""


def topic_lifespans(spark: SparkSession, base: str) -> DataFrame:
    """For every topic: first and last day mentioned, days mentioned, total mentions."""
    counts = topic_counts_per_day(records(spark, base))
    return counts.groupBy("topic").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("n").cast("bigint").alias("n"),
    )


TOPIC_LIFESPANS_SQL = f"""
WITH {_MENTIONS_SQL},
counts AS (SELECT day, topic, count(*) AS n FROM mentions GROUP BY day, topic)
SELECT topic, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(n) AS BIGINT) AS n
FROM counts GROUP BY topic
"""


def translated_share_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day: records and the share of them from translated sources (`-T` ids)."""
    recs = records(spark, base).where(F.col("date").isNotNull())
    per_day = recs.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("gkgrecordid").contains("-T"), True)).alias("translated"),
    )
    return per_day.withColumn("share", F.col("translated") / F.col("records"))


TRANSLATED_SHARE_DAILY_SQL = """
SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE contains(gkgrecordid, '-T')) AS translated,
       (count(*) FILTER (WHERE contains(gkgrecordid, '-T')))::DOUBLE / count(*) AS share
FROM gkg_records WHERE date IS NOT NULL GROUP BY 1
"""


def approx_daily_count_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per day, approximate 50th, 90th and 99th percentiles of per-topic counts.

    `percentile_approx` keeps a bounded summary per group; with the default
    accuracy its rank error is 1/10000 of the day's topics.
    """
    counts = topic_counts_per_day(records(spark, base))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy("day").agg(q.alias("q")).select(
        "day",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def daily_distinct_topics_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct topics per day with a HyperLogLog++ sketch."""
    m = M.record_mentions(records(spark, base))
    return m.groupBy("day").agg(F.approx_count_distinct("topic", rsd).alias("distinct_topics"))


# --- hourly trends -----------------------------------------------------------------


def hourly_bursts(spark: SparkSession, base: str, min_n: int = 10, factor: float = 3.0) -> DataFrame:
    """Hours in which a topic is mentioned far more often than over its previous day.

    baseline = the topic's mentions over the 24 hours before, divided by 24.
    The window runs over a topic's hourly counts, which are bounded by the
    number of hours in the input, however hot the topic is.
    """
    hourly = hourly_topic_counts(spark, base).withColumn("_h", F.unix_seconds("hour_start"))
    w = Window.partitionBy("topic").orderBy("_h").rangeBetween(-24 * 3600, -3600)
    with_base = hourly.withColumn("baseline", F.coalesce(F.sum("n").over(w), F.lit(0)) / F.lit(24.0))
    return with_base.where((F.col("n") >= min_n) & (F.col("n") > factor * F.col("baseline"))).select(
        "hour_start", "topic", "n", "baseline"
    )


HOURLY_BURSTS_SQL = f"""
WITH {_MENTIONS_SQL},
h AS (SELECT date_trunc('hour', ts) AS hour_start, topic, count(*) AS n FROM mentions GROUP BY 1, 2),
b AS (SELECT a.hour_start, a.topic, a.n,
             coalesce((SELECT sum(p.n) FROM h p WHERE p.topic = a.topic
                        AND p.hour_start BETWEEN a.hour_start - INTERVAL 24 HOUR
                                             AND a.hour_start - INTERVAL 1 HOUR), 0) / 24.0 AS baseline
      FROM h a)
SELECT hour_start, topic, n, baseline FROM b WHERE n >= 10 AND n > 3 * baseline
"""


def name_trend_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line over each active topic's last 24 hourly counts, extended one hour.

    Zero hours contribute nothing to the sums, so only the topic's non-zero
    hours are aggregated: with i = 0..23, b = (sum(i*y) - 11.5*sum(y)) / 1150
    and a = sum(y)/24 - 11.5*b.
    """
    recs = records(spark, base)
    # Every record with a date and a name list has at least one mention, so
    # the last hour is found from the two columns without exploding the lists.
    last = M.usable_records(recs).select(F.max(F.date_trunc("hour", "date"))).scalar()
    first = last - F.expr("INTERVAL 23 HOURS")
    m = M.record_mentions(recs.where(F.col("date") >= first))
    hourly = R.count_by(m.withColumn("hour_start", F.date_trunc("hour", "date")), ["hour_start", "topic"])
    recent = hourly.withColumn(
        "i", ((F.unix_seconds("hour_start") - F.unix_seconds(first)) / 3600).cast("double")
    )
    sums = recent.groupBy("topic").agg(
        F.sum(F.col("n").cast("double")).alias("sy"),
        F.sum(F.col("i") * F.col("n")).alias("siy"),
    )
    slope = (F.col("siy") - 11.5 * F.col("sy")) / F.lit(1150.0)
    intercept = F.col("sy") / 24.0 - 11.5 * F.col("slope")
    return sums.withColumn("slope", slope).select(
        "topic", "slope", F.greatest(F.lit(0.0), intercept + 24.0 * F.col("slope")).alias("forecast")
    )


NAME_TREND_FORECAST_SQL = f"""
WITH {_MENTIONS_SQL},
h AS (SELECT date_trunc('hour', ts) AS hour_start, topic, count(*) AS n FROM mentions GROUP BY 1, 2),
lim AS (SELECT max(hour_start) - INTERVAL 23 HOUR AS first FROM h),
r AS (SELECT topic, n::DOUBLE AS y, (epoch(hour_start) - epoch(first)) / 3600.0 AS i FROM h, lim
      WHERE hour_start >= first),
s AS (SELECT topic, sum(y) AS sy, sum(i * y) AS siy FROM r GROUP BY topic)
SELECT topic, (siy - 11.5 * sy) / 1150.0 AS slope,
       greatest(0.0, sy / 24.0 - 11.5 * ((siy - 11.5 * sy) / 1150.0) + 24.0 * ((siy - 11.5 * sy) / 1150.0)) AS forecast
FROM s
"""


# --- record ids and record quality ---------------------------------------------------


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Records dated before the segment their id names, with how many minutes late."""
    recs = records(spark, base).select(
        "gkgrecordid", "date", TM.segment_start_of_id("gkgrecordid").alias("segment_start")
    )
    late = recs.where(F.col("date").isNotNull() & (F.col("date") < F.col("segment_start")))
    return late.withColumn("late_minutes", TM.whole_minutes_between("segment_start", "date"))


LATE_RECORDS_SQL = """
WITH r AS (
  SELECT gkgrecordid, date AT TIME ZONE 'UTC' AS date,
         CASE WHEN regexp_full_match(substr(gkgrecordid, 1, 12), '[0-9]{12}')
              THEN try_strptime(substr(gkgrecordid, 1, 12), '%Y%m%d%H%M') END AS segment_start
  FROM gkg_records)
SELECT gkgrecordid, date, segment_start,
       CAST(floor((epoch_us(segment_start) - epoch_us(date)) / 60000000.0) AS BIGINT) AS late_minutes
FROM r WHERE date IS NOT NULL AND segment_start IS NOT NULL AND date < segment_start
"""


def parse_record_ids(spark: SparkSession, base: str) -> DataFrame:
    """Split each record id into segment stamp and serial, and read its segment minute."""
    recs = records(spark, base).select("gkgrecordid")
    parts = F.split("gkgrecordid", "-", -1)
    number = r"^[+-]?[0-9]+\z"
    stamp = F.get(parts, 0).try_cast("bigint")
    serial = F.get(parts, 1).try_cast("bigint")
    ok = (
        (F.size(parts) == 2)
        & F.get(parts, 0).rlike(number)
        & F.get(parts, 1).rlike(number)
        & stamp.isNotNull()
        & serial.isNotNull()
    )
    return recs.select(
        "gkgrecordid",
        F.when(ok, stamp).otherwise(F.lit(0).cast("bigint")).alias("stamp"),
        F.when(ok, serial).otherwise(F.lit(0).cast("bigint")).alias("serial"),
        TM.segment_start_of_id("gkgrecordid").alias("segment_start"),
    )


PARSE_RECORD_IDS_SQL = """
WITH p AS (SELECT gkgrecordid, string_split(gkgrecordid, '-') AS parts FROM gkg_records),
q AS (
  SELECT gkgrecordid, parts,
         coalesce(len(parts) = 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+')
                  AND regexp_full_match(parts[2], '[+-]?[0-9]+')
                  AND try_cast(parts[1] AS BIGINT) IS NOT NULL
                  AND try_cast(parts[2] AS BIGINT) IS NOT NULL, false) AS ok
  FROM p)
SELECT gkgrecordid,
       CASE WHEN ok THEN CAST(parts[1] AS BIGINT) ELSE 0 END AS stamp,
       CASE WHEN ok THEN CAST(parts[2] AS BIGINT) ELSE 0 END AS serial,
       CASE WHEN regexp_full_match(substr(gkgrecordid, 1, 12), '[0-9]{12}')
            THEN try_strptime(substr(gkgrecordid, 1, 12), '%Y%m%d%H%M') END AS segment_start
FROM q
"""


def preview_records(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first `n` records by record id, for a quick look at a loaded period."""
    recs = records(spark, base).select("gkgrecordid", "date", "source_common_name", "all_names")
    return recs.orderBy("gkgrecordid").limit(n)


def duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    """Record ids delivered more than once, with copies and distinct variants.

    Rows are compared by a 256-bit digest of all their columns, so that only ids and digests move.
    """
    recs = records(spark, base)
    columns = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in recs.dtypes]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
    variants = recs.groupBy("gkgrecordid", digest.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = variants.groupBy("gkgrecordid").agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_id.where(F.col("copies") > 1)


DUPLICATE_RECORDS_SQL = """
WITH ids AS (SELECT gkgrecordid, count(*) AS copies FROM gkg_records GROUP BY 1 HAVING count(*) > 1),
v AS (SELECT gkgrecordid, count(*) AS variants FROM (SELECT DISTINCT * FROM gkg_records) GROUP BY 1)
SELECT gkgrecordid, copies, variants FROM ids JOIN v USING (gkgrecordid)
"""

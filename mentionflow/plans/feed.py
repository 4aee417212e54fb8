"""Batch jobs over the record stream as logged by the message broker.

Mentions come from the stream tokeniser. The trailing-hour count gives each
mention its name's count over the hour ending at that mention, computed per
(name, hour) so that no name, however hot, is held by one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.functions import times as TM
from mentionflow.operators import mentions as M
from mentionflow.operators import ranking as R
from mentionflow.operators.sequence import running_max_before
from mentionflow.sources.tables import read_table

HOUR_US = 3_600_000_000
# Resume key when nothing has been published yet.
DEFAULT_LAST_KEY = "20150218230000-0"


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages")


def mentions(spark: SparkSession, base: str) -> DataFrame:
    """(partition, offset, key, name, ts) per mention of each record message."""
    return M.message_mentions(feed(spark, base)).withColumnRenamed("timestamp", "ts").select(
        "partition", "offset", "key", "name", "ts"
    )


_MENTIONS_SQL = """
f AS (SELECT partition, "offset", key, "timestamp" AT TIME ZONE 'UTC' AS ts,
             string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
      FROM feed_messages WHERE value IS NOT NULL),
m AS (SELECT partition, "offset", key, ts,
             unnest(list_filter(string_split_regex(f[24], ',[0-9;]+'), lambda p: p <> '')) AS name
      FROM f WHERE len(f) >= 24)"""

STREAM_MENTIONS_SQL = f"WITH {_MENTIONS_SQL} SELECT partition, \"offset\", key, name, ts FROM m"


def trailing_counts(m: DataFrame, name: str = "name", ts: str = "ts", length_us: int = HOUR_US) -> DataFrame:
    """Adds n = mentions of the same name with time in (ts - length, ts].

    Work is split by (name, time bucket of one window length). A mention at t
    in bucket b counts the mentions of bucket b up to t, plus those of bucket
    b - 1 later than t - length. The latter are found by copying every
    mention one bucket forward, shifted by one length ("markers"): the
    markers of bucket b with shifted time > t are exactly those mentions.
    Running sums over the merged rows of one (name, bucket) give both counts.
    """
    us = F.unix_micros(F.col(ts))
    base = m.withColumn("_t", us).withColumn("_b", F.floor(F.col("_t") / F.lit(length_us)).cast("bigint"))
    actual = base.withColumn("_real", F.lit(1)).withColumn("_mark", F.lit(0))
    markers = base.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in m.schema.fields if f.name != name],
        F.col(name),
        (F.col("_t") + F.lit(length_us)).alias("_t"),
        (F.col("_b") + 1).alias("_b"),
        F.lit(0).alias("_real"),
        F.lit(1).alias("_mark"),
    ).select(*actual.columns)
    both = actual.unionByName(markers)
    upto = Window.partitionBy(name, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(name, "_b")
    counted = both.select(
        "*",
        F.sum("_real").over(upto).alias("_a"),
        F.sum("_mark").over(upto).alias("_k"),
        F.sum("_mark").over(whole).alias("_ktot"),
    )
    return counted.where(F.col("_real") == 1).withColumn(
        "n", (F.col("_a") + F.col("_ktot") - F.col("_k")).cast("bigint")
    ).drop("_t", "_b", "_real", "_mark", "_a", "_k", "_ktot")


def trailing_hour_count(spark: SparkSession, base: str) -> DataFrame:
    """Every mention with its name's count over the hour ending at that mention."""
    return trailing_counts(mentions(spark, base)).select("partition", "offset", "name", "ts", "n")


TRAILING_HOUR_COUNT_SQL = f"""
WITH {_MENTIONS_SQL}
SELECT partition, "offset", name, ts,
       count(*) OVER (PARTITION BY name ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS n
FROM m
"""


def peak_hour_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every name's highest one-hour count and the earliest time it was reached."""
    counts = trailing_counts(mentions(spark, base))
    best = F.max(F.struct(F.col("n"), (-F.unix_micros("ts")).alias("_neg")))
    return counts.groupBy("name").agg(best.alias("_p")).select(
        "name", F.col("_p.n").alias("peak"), F.timestamp_micros(-F.col("_p._neg")).alias("peak_at")
    )


PEAK_HOUR_COUNTS_SQL = f"""
WITH {_MENTIONS_SQL},
c AS (SELECT name, ts, count(*) OVER (PARTITION BY name ORDER BY epoch_us(ts)
                                      RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS n FROM m)
SELECT name, max(n) AS peak, arg_min(ts, (-n, ts)) AS peak_at FROM c GROUP BY name
"""


def window_counts(m: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Mentions per (sliding window, name); windows start at multiples of `slide`."""
    w = F.window("ts", length, slide)
    return m.groupBy(w.alias("w"), "name").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "name", "n"
    )


_WINDOW_COUNTS_SQL = """
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL (15 * k) MINUTE AS window_start, name
      FROM m, (SELECT unnest([0, 1, 2, 3]) AS k)),
wc AS (SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, name, count(*) AS n FROM w GROUP BY 1, 2, 3)"""

SLIDING_WINDOW_COUNTS_SQL = f"WITH {_MENTIONS_SQL}, {_WINDOW_COUNTS_SQL} SELECT * FROM wc"


def window_top_names(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten leading names of every one-hour window sliding by fifteen minutes."""
    counts = window_counts(mentions(spark, base))
    return R.top_k_per_group(counts, ["window_start", "window_end"], k, item="name").select(
        "window_start", "window_end", "name", "n", F.col("pos").cast("int")
    )


WINDOW_TOP_NAMES_SQL = f"""
WITH {_MENTIONS_SQL}, {_WINDOW_COUNTS_SQL}
SELECT window_start, window_end, name, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, name) AS pos FROM wc) WHERE pos <= 10
"""


def last_record_key(spark: SparkSession, base: str) -> DataFrame:
    """Key of the newest message of each partition, to resume publishing.

    With no messages at all, one row with a null partition and the default
    resume key.
    """
    msgs = feed(spark, base)
    per_partition = msgs.groupBy("partition").agg(F.max_by("key", "offset").alias("last_key"))
    empty = msgs.select(F.count(F.lit(1))).scalar() == 0
    fallback = spark.range(1).where(empty).select(
        F.lit(None).cast("int").alias("partition"), F.lit(DEFAULT_LAST_KEY).alias("last_key")
    )
    return per_partition.unionByName(fallback)


LAST_RECORD_KEY_SQL = """
SELECT partition, arg_max(key, "offset") AS last_key FROM feed_messages GROUP BY partition
UNION ALL
SELECT NULL::INTEGER, '20150218230000-0' WHERE NOT EXISTS (SELECT 1 FROM feed_messages)
"""


def late_messages(spark: SparkSession, base: str, lateness_minutes: int = 60) -> DataFrame:
    """Messages an hour or more behind the newest event time already seen in their partition.

    The running maximum is computed in blocks of offsets, so a partition that
    carries the whole stream is still spread over many tasks.
    """
    msgs = feed(spark, base).select("partition", "offset", "key", "timestamp")
    high = running_max_before(msgs, ["partition"], "offset", "timestamp", "high")
    late = high.where(F.col("timestamp") <= F.col("high") - F.make_dt_interval(mins=F.lit(lateness_minutes)))
    lag = F.floor((F.unix_micros("high") - F.unix_micros("timestamp")) / F.lit(1_000_000)).cast("bigint")
    return late.select("partition", "offset", "key", "timestamp", "high", lag.alias("lag_seconds"))


LATE_MESSAGES_SQL = """
WITH h AS (SELECT partition, "offset", key, "timestamp" AT TIME ZONE 'UTC' AS ts,
                  max("timestamp" AT TIME ZONE 'UTC') OVER (PARTITION BY partition ORDER BY "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM feed_messages)
SELECT partition, "offset", key, ts AS "timestamp", high,
       CAST(floor((epoch_us(high) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM h WHERE ts <= high - INTERVAL 1 HOUR
"""

DEFAULT_AS_OF = dt.datetime(2023, 10, 16, 0, 0, 45)


def message_time_fields(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Segment bounds and age at `as_of` (UTC) of every record message."""
    msgs = feed(spark, base)
    return msgs.select(
        "partition",
        "offset",
        TM.floor_minutes("timestamp").alias("segment_start"),
        TM.next_boundary("timestamp").alias("next_segment"),
        TM.age_seconds("timestamp", TM.utc_moment(as_of)).alias("age_seconds"),
    )


MESSAGE_TIME_FIELDS_SQL = """
SELECT partition, "offset", time_bucket(INTERVAL 15 MINUTE, "timestamp" AT TIME ZONE 'UTC') AS segment_start,
       time_bucket(INTERVAL 15 MINUTE, "timestamp" AT TIME ZONE 'UTC') + INTERVAL 15 MINUTE AS next_segment,
       CAST(trunc((epoch_us(TIMESTAMP '2023-10-16 00:00:00') - epoch_us("timestamp" AT TIME ZONE 'UTC'))
                  / 1000000.0) AS BIGINT) AS age_seconds
FROM feed_messages
"""


def mention_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each mention's identity key `millis-name`, and the time read back from it."""
    m = mentions(spark, base)
    key = F.concat(TM.floor_millis("ts").cast("string"), F.lit("-"), F.col("name"))
    return m.select("partition", "offset", "name", key.alias("mention_key")).withColumn(
        "key_millis", F.substring_index("mention_key", "-", 1).cast("bigint")
    )


MENTION_KEYS_SQL = f"""
WITH {_MENTIONS_SQL}
SELECT partition, "offset", name, CAST(epoch_ms(ts) AS VARCHAR) || '-' || name AS mention_key,
       epoch_ms(ts) AS key_millis FROM m
"""

"""Spells of attention: the unbroken stretches of time in which a name stays in the news."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow.plans.streams import mention_stream
from mentionflow.session import new_work_dir
from mentionflow.streaming import io

SPELLS = "name string, first_at timestamp, last_at timestamp, n bigint"
GAP = dt.timedelta(hours=1)
EPOCH = dt.datetime(1970, 1, 1)


def _day(moment: dt.datetime) -> str:
    return moment.strftime("%Y%m%d")


def merge_spells(spells: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Join spells of a name that are at most `gap` apart; `fresh` is the largest of the joined ones."""
    by_start = Window.partitionBy("name").orderBy("first_at", "last_at")
    reach = F.max("last_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_at") <= reach + F.lit(gap), 0).otherwise(1)
    numbered = spells.withColumn("_begins", begins).withColumn("_spell", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("name", "_spell").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"), F.max("fresh").alias("fresh"),
        F.collect_set("day").alias("days"),
    ).drop("_spell")


def hourly_spells(mentions: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """The mentions (name, ts) of each name and hour as one spell, so that a frequent name has few rows before they meet."""
    width = int(gap.total_seconds() * 1_000_000)
    timed = mentions.where("ts is not null").withColumn("_part", F.floor(F.unix_micros("ts") / width))
    return timed.groupBy("name", "_part").agg(F.min("ts").alias("first_at"), F.max("ts").alias("last_at"), F.count(F.lit(1)).alias("n")).drop("_part")


def track_spells(mentions: DataFrame, work: str, gap: dt.timedelta = GAP, every: str | None = None) -> StreamingQuery:
    """Keep a table of all spells up to date with a stream of mentions (name, ts), late ones included.

    The table `spells` is stored by the day a spell ended. A batch reads the days that its oldest mention can
    still touch, and writes those in which a spell changed. `published` has, for each batch, the spells that
    are over: those that ended for good as time moved on, and those that late mentions changed. With `every`,
    an interval, the query runs until it is stopped. Started again with the same `work`, it resumes.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{work}/spells"
        fresh = hourly_spells(batch, gap).persist()
        oldest, newest = fresh.agg(F.unix_micros(F.min("first_at")), F.unix_micros(F.max("last_at"))).first()
        if newest is None:
            return
        before = io.read_note(spark, path, batch_id).get("newest", oldest)
        now = max(newest, before)
        first = EPOCH + dt.timedelta(microseconds=min(oldest, before)) - gap
        day = F.date_format("last_at", "yyyyMMdd")
        stored = io.read_partitions(spark, path, SPELLS, lambda value: value >= _day(first), batch_id)
        both = stored.withColumns({"fresh": F.lit(False), "day": day}).unionByName(fresh.withColumns({"fresh": F.lit(True), "day": day}))
        io.write_version(merge_spells(both, gap).withColumn("day", day), f"{work}/merged", batch_id)
        merged = io.read_version(spark, f"{work}/merged", batch_id, f"{SPELLS}, fresh boolean, days array<string>, day string")
        changed = {row[0] for row in merged.where("fresh").select(F.explode("days")).distinct().collect()}
        spells = merged.where(F.col("day").isin(*changed)).select("name", "first_at", "last_at", "n", "day")
        io.write_partitions(spells, path, batch_id, "day", lambda value: value not in changed, {"newest": now})
        over = F.col("last_at") < F.timestamp_micros(F.lit(now)) - F.lit(gap)
        open_before = F.col("last_at") >= F.timestamp_micros(F.lit(before)) - F.lit(gap)
        io.write_version(merged.where(over & (F.col("fresh") | open_before)).select("name", "first_at", "last_at", "n"), f"{work}/published", batch_id)
        fresh.unpersist()

    query = io.foreach_batch(mentions, step, f"{work}/_checkpoint", every=every)
    if not every:
        io.run_available(query)
    return query


def attention_spells(spark: SparkSession, base: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every stretch in which a name was mentioned at least once an hour, with its start, end and mentions."""
    work = work or new_work_dir(spark, "attention_spells")
    track_spells(mention_stream(spark, base, max_files_per_trigger).select("name", "ts"), work)
    return io.read_partitions(spark, f"{work}/spells", SPELLS)


ATTENTION_SPELLS_SQL = """
WITH f AS (SELECT "timestamp" AS ts, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f FROM feed_messages WHERE value IS NOT NULL),
m AS (SELECT ts, unnest(list_filter(string_split_regex(f[24], ',[0-9;]+'), lambda p: p <> '')) AS name FROM f WHERE len(f) >= 24),
g AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY name ORDER BY ts) + INTERVAL 1 HOUR, true) AS begins FROM m),
s AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY name ORDER BY ts) AS spell FROM g)
SELECT name, min(ts) AS first_at, max(ts) AS last_at, count(*) AS n FROM s GROUP BY name, spell
"""

"""The rolling one-hour counter: a count per name that rises when a mention arrives and falls, without new
input for that name, when the mention leaves the window.

Event time moves with the data. In a batch, the window ends at the newest mention of all earlier batches,
so mentions that were already an hour behind it are late and don't count. After the last batch, or before
a pause, `let_time_pass` moves the window up to the newest mention of all.

Counts are kept on two levels, as tables that the next batch reads:

- `live` holds the mentions of the current window by name and exact time, stored in slices of a few
  minutes. A batch rewrites only the slices that it adds to, and slices leave the table as a whole.
- `snapshot` holds each name's count, and how much of it will leave the window in the next step.

Both sums are built on all executors before anything is brought together by name, so no task receives all
mentions of a frequent name. A repeated batch starts from the same earlier versions and writes the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow.functions import times as TM
from mentionflow.streaming import io

COUNTS = "name string, n bigint"
TOTALS = "name string, before bigint, n bigint, leaving bigint"
LIVE = "name string, ts timestamp, n bigint"
SLICE_MINUTES = 5
HOUR = dt.timedelta(hours=1)

#: Called with the session and the number of each step once its counts are stored.
Follower = Callable[[SparkSession, int], None]


def _moment(micros: int):
    return F.timestamp_micros(F.lit(micros))


def _slice(ts):
    return F.date_format(TM.floor_minutes(ts, SLICE_MINUTES), "yyyyMMddHHmm")


def _take_in(work: str, step: int, mentions: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Store a batch's mentions. Returns what comes (name, come) and what leaves in the next step (name, leaving)."""
    spark, live = mentions.sparkSession, f"{work}/live"
    before = io.read_note(spark, live, step).get("newest")  # microseconds of the newest mention so far
    in_time = F.col("ts").isNotNull() if before is None else F.col("ts") > _moment(before - width)
    n = F.col("n") if "n" in mentions.columns else F.lit(1)
    fresh = mentions.where(in_time).groupBy("name", "ts").agg(F.sum(n).cast("bigint").alias("n")).persist()
    latest = fresh.where("n > 0").agg(F.unix_micros(F.max("ts"))).first()[0]
    newest = max((t for t in (before, latest) if t is not None), default=None)
    come = fresh.groupBy("name").agg(F.sum("n").alias("come"))
    if newest is None:
        return come, come.select("name", F.col("come").alias("leaving"))
    edge = _moment(newest - width)
    stored = io.read_partitions(spark, live, LIVE, before=step)
    if before is not None:
        stored = stored.where(F.col("ts") > _moment(before - width))
    stays = fresh.where(F.col("ts") > edge).withColumn("_slice", _slice("ts"))
    touched = {row[0] for row in stays.select("_slice").distinct().collect()}  # the slices of one window at most
    same_slices = io.read_partitions(spark, live, LIVE, touched, step).withColumn("_slice", _slice("ts"))
    merged = stays.unionByName(same_slices).groupBy("name", "ts", "_slice").agg(F.sum("n").alias("n"))
    oldest = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=newest - width, minutes=-SLICE_MINUTES)
    io.write_partitions(merged, live, step, "_slice", lambda value: value > oldest.strftime("%Y%m%d%H%M"), {"newest": newest})
    leaving = fresh.unionByName(stored).where(F.col("ts") <= edge).groupBy("name").agg(F.sum("n").alias("leaving"))
    return come, leaving


def _count(spark: SparkSession, work: str, step: int, mentions: DataFrame | None, width: int) -> None:
    nothing = spark.createDataFrame([], COUNTS)
    come, leaving = (nothing.withColumnRenamed("n", "come"), nothing.withColumnRenamed("n", "leaving"))
    if mentions is not None:
        come, leaving = _take_in(work, step, mentions, width)
    totals = io.read_previous(spark, f"{work}/snapshot", step, TOTALS).where("n <> 0").select("name", F.col("n").alias("before"), F.col("leaving").alias("_left"))
    joined = totals.join(come, "name", "full_outer").join(leaving, "name", "full_outer").na.fill(0)
    n = (F.col("before") - F.col("_left") + F.col("come")).alias("n")
    io.write_version(joined.select("name", "before", n, "leaving"), f"{work}/snapshot", step)
    counted = io.read_version(spark, f"{work}/snapshot", step, TOTALS)
    io.write_version(counted.where("n <> before").select("name", "n"), f"{work}/changelog", step)


def let_time_pass(spark: SparkSession, work: str, follow: Follower | None = None) -> None:
    """Take out the mentions that the newest one of all has pushed out of the window.

    The next batch would do so as well, so this may be left out, or interrupted, without harm.
    """
    last = io.newest_version(spark, f"{work}/snapshot")
    if last is None or last % 2:
        return
    _count(spark, work, last + 1, None, 0)
    if follow:
        follow(spark, last + 1)


def count_mentions(mentions: DataFrame, work: str, follow: Follower | None = None, window: dt.timedelta = HOUR,
                   every: str | None = None) -> StreamingQuery:
    """Count each name's mentions over the last `window` of event time, for any stream of (name, ts).

    A column `n`, if there is one, says how many mentions a row stands for; it is negative for mentions taken
    back, which don't set back the event time that they had brought. Under `work`, every step
    leaves the changed counts in `changelog` (0 for a name whose last mention has left) and all counts in
    `snapshot`, and then calls `follow`. Steps have even numbers, and odd ones where only time passed.

    The query ends when the input is used up; this call waits for that. With `every`, an interval such
    as "10 seconds", it returns at once and the query runs until it is stopped. Started again with the
    same `work`, it resumes after the last finished batch.
    """
    width = int(window.total_seconds() * 1_000_000)

    def step(batch: DataFrame, batch_id: int) -> None:
        _count(batch.sparkSession, work, 2 * batch_id, batch, width)
        if follow:
            follow(batch.sparkSession, 2 * batch_id)

    query = io.foreach_batch(mentions, step, f"{work}/_checkpoint", every=every)
    if not every:
        io.run_available(query)
        let_time_pass(mentions.sparkSession, work, follow)
    return query


def current_counts(spark: SparkSession, work: str) -> DataFrame:
    """(name, n) as of the last step, for all names with a mention in the window."""
    return io.read_latest(spark, f"{work}/snapshot", TOTALS).where("n <> 0").select("name", "n")

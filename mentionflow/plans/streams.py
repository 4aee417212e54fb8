"""Streaming jobs over the record stream, the count changelog, arriving
records and landing zip files.

Each job function starts its stream with an `availableNow` trigger, waits
until the input is drained, and returns the job's result as stored. The
counter can also run until it is stopped, on any stream (`count_messages`). Outputs are written per micro-batch under a fresh work folder
inside the checkpoint root (or under `work`, to resume an earlier run).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow.operators import histogram as H
from mentionflow.operators import mentions as M
from mentionflow.operators import ranking as R
from mentionflow.plans.changelog import per_second_latest
from mentionflow.plans.feed import window_counts
from mentionflow.schema import RECORD_COLUMNS
from mentionflow.session import new_work_dir
from mentionflow.streaming import io
from mentionflow.streaming.rolling import COUNTS, TOTALS, count_mentions, current_counts

HIST = "name string, n bigint"
BOARD = "name string, n bigint, pos int"
LATEST = "name string, n bigint, seq bigint"

#: Takes the changed counts (name, n) of a step, and the step's number.
Publisher = Callable[[DataFrame, int], None]


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    return work or new_work_dir(spark, job)


def mention_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(partition, offset, key, name, ts) per mention of the record stream."""
    msgs = io.stream_table(spark, base, "feed_messages", max_files_per_trigger)
    return M.message_mentions(msgs).withColumnRenamed("timestamp", "ts")


# --- stateless tokenising -------------------------------------------------------------


def stream_mentions(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stateless step: each record message turned into its mentions, into a file sink."""
    work = _work(spark, "stream_mentions", work)
    m = mention_stream(spark, base).select("partition", "offset", "key", "name", "ts")
    q = (
        m.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/mentions")
    )
    io.run_available(q)
    return m.sparkSession.read.schema(m.schema).parquet(f"{work}/mentions")


# --- rolling counter, changelog, board --------------------------------------------------


def _publish_board(work: str, k: int, publish: Publisher | None):
    """What follows a step of the counter: publish the changed counts, then renew the board of the leading names."""

    def follow(spark: SparkSession, step: int) -> None:
        if publish:
            publish(io.read_version(spark, f"{work}/changelog", step, COUNTS), step)
        counts = io.read_version(spark, f"{work}/snapshot", step, TOTALS).where("n <> 0").select("name", "n")
        old_board = io.read_previous(spark, f"{work}/board", step, BOARD)
        io.write_version(H.board(counts, k), f"{work}/board", step)
        new_board = io.read_version(spark, f"{work}/board", step, BOARD)
        io.write_version(H.board_changes(old_board, new_board), f"{work}/board_changes", step)

    return follow


def count_messages(messages: DataFrame, work: str, k: int = 100, publish: Publisher | None = None, every: str | None = None) -> StreamingQuery:
    """Run the rolling one-hour counter and its board over any stream of record messages (value, timestamp).

    The stream may come from a message log (`sources.kafka.read_record_topic`), from files or from another
    job. A column `n` says how many times a message counts, once by default. `publish` gets the changed
    counts of every step, for example to write them to the count topic.

    Under the work folder: `changelog` (every changed count, 0 on expiry), `snapshot` (the current counts,
    where a new reader starts), `board` (the exact top `k`) and `board_changes` (upserts, 0 for an evicted
    name), each by step. With `every`, an interval, the query runs until it is stopped; else this waits until
    the input is used up. Started again with the same work folder, it resumes where it was.
    """
    keep = ["timestamp", *(["n"] if "n" in messages.columns else [])]
    mentions = M.message_mentions(messages, keep=keep).withColumnRenamed("timestamp", "ts")
    return count_mentions(mentions, work, _publish_board(work, k, publish), every=every)


def run_rolling_counter(spark: SparkSession, base: str, work: str | None = None, k: int = 100,
                        max_files_per_trigger: int | None = None) -> str:
    """Run the rolling one-hour counter over the stored record stream; returns the work folder."""
    work = _work(spark, "rolling_counter", work)
    count_messages(io.stream_table(spark, base, "feed_messages", max_files_per_trigger), work, k)
    return work


def fold_changelog(log: DataFrame) -> DataFrame:
    """Final counts from a batch-versioned changelog: each name's last update, zeros dropped."""
    return H.current_counts(log, seq=io.BATCH)


def rolling_hour_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per-name mentions in the last hour of event time, as the rolling counter ends."""
    return current_counts(spark, run_rolling_counter(spark, base, work))


def rolling_count_changelog(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Every (name, n) update the rolling counter published, with its step."""
    work = run_rolling_counter(spark, base, work)
    return io.read_all_versions(spark, f"{work}/changelog", HIST)


def trending_last_hour(spark: SparkSession, base: str, work: str | None = None, k: int = 100) -> DataFrame:
    """Live board of the `k` names mentioned most in the last hour, as published last."""
    work = run_rolling_counter(spark, base, work, k)
    return io.read_latest(spark, f"{work}/board", BOARD)


def board_change_stream(spark: SparkSession, base: str, work: str | None = None, k: int = 100) -> DataFrame:
    """The sequence of board upserts and evictions (count 0), by step."""
    work = run_rolling_counter(spark, base, work, k)
    return io.read_all_versions(spark, f"{work}/board_changes", HIST)


def approx_trending_names(spark: SparkSession, base: str, share: float = 0.0095, work: str | None = None) -> DataFrame:
    """Names holding at least about 1% of the last hour's mentions, with their counts.

    The threshold lies inside the allowed band (at least 0.9% and all of 1%),
    and the counts are the rolling counter's exact ones.
    """
    counts = rolling_hour_counts(spark, base, work)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select("name", F.col("n").alias("est"))


# --- late data audit ------------------------------------------------------------------------


LATE_AUDIT = "partition int, offset bigint, name string, ts timestamp, watermark timestamp, admitted boolean"
CLOCK = "max_ts timestamp"


def _audit_lateness(work: str, delay_minutes: int):
    def audit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = io.read_previous(spark, f"{work}/clock", batch_id, CLOCK)
        # One value: the largest event time of the earlier batches.
        seen_before = clock.select(F.max("max_ts")).first()[0]
        wm = F.lit(seen_before).cast("timestamp") - F.make_dt_interval(mins=F.lit(delay_minutes))
        rows = batch.select("partition", "offset", "name", "ts").withColumn("watermark", wm)
        tagged = rows.withColumn("admitted", F.col("watermark").isNull() | (F.col("ts") > F.col("watermark")))
        io.write_version(tagged.select("partition", "offset", "name", "ts", "watermark", "admitted"),
                         f"{work}/audit", batch_id)
        seen = batch.select(F.max("ts").alias("max_ts")).unionByName(clock).agg(F.max("max_ts").alias("max_ts"))
        io.write_version(seen, f"{work}/clock", batch_id)

    return audit


def stream_late_data(spark: SparkSession, base: str, work: str | None = None, delay_minutes: int = 60,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Which mentions the counter admits or drops as late, micro-batch by micro-batch.

    The watermark of a batch is the largest event time of all earlier batches
    minus the window length, as the rolling counter's watermark is.
    """
    work = _work(spark, "stream_late_data", work)
    m = mention_stream(spark, base, max_files_per_trigger)
    io.run_available(io.foreach_batch(m, _audit_lateness(work, delay_minutes), f"{work}/_checkpoint"))
    return io.read_all_versions(spark, f"{work}/audit", LATE_AUDIT)


# --- window histograms ----------------------------------------------------------------------

WINDOW_COUNTS = "window_start timestamp, window_end timestamp, name string, n bigint"
HOUR_COUNTS = "hour_start timestamp, name string, n bigint"
HOUR_BOARD = "hour_start timestamp, name string, n bigint, pos int"


def _write_partials(work: str, build):
    def write(batch: DataFrame, batch_id: int) -> None:
        io.write_version(build(batch), f"{work}/partials", batch_id)

    return write


def sliding_window_counts(spark: SparkSession, base: str, work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Names per one-hour window sliding every fifteen minutes; no mention is dropped as late.

    Each micro-batch appends its own window counts, keyed by batch id; the
    histogram is their sum. Nothing is held in state, so late mentions of any
    age still count.
    """
    work = _work(spark, "sliding_window_counts", work)
    m = mention_stream(spark, base, max_files_per_trigger)
    io.run_available(io.foreach_batch(m, _write_partials(work, window_counts), f"{work}/_checkpoint"))
    parts = io.read_all_versions(spark, f"{work}/partials", WINDOW_COUNTS)
    return parts.groupBy("window_start", "window_end", "name").agg(F.sum("n").cast("bigint").alias("n"))


def _hourly_boards(work: str, k: int, close_hours: int):
    table = f"{work}/hours"
    hour = F.coalesce(F.date_format("hour_start", "yyyyMMddHH"), F.lit("none"))

    def last_closed(newest: int) -> str:
        """The last hour that is closed once event time has come to `newest`, in microseconds."""
        return f"{dt.datetime(1970, 1, 1) + dt.timedelta(hours=-1 - close_hours, microseconds=newest):%Y%m%d%H}"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "name").agg(
            F.count(F.lit(1)).alias("n"), F.unix_micros(F.max("ts")).alias("newest")
        ).persist()
        arrived = dict(fresh.groupBy(hour.alias("hour")).agg(F.max("newest")).collect())
        before = io.read_note(spark, table, batch_id).get("newest")
        newest = max((x for x in (before, *arrived.values()) if x is not None), default=None)
        stored = io.read_partitions(spark, table, HOUR_COUNTS, set(arrived), before=batch_id)
        totals = fresh.drop("newest").unionByName(stored).groupBy("hour_start", "name").agg(F.sum("n").cast("bigint").alias("n"))
        io.write_partitions(totals.withColumn("_hour", hour), table, batch_id, "_hour", note={"newest": newest})
        fresh.unpersist()
        if newest is None:
            return
        closed, closed_before = last_closed(newest), "" if before is None else last_closed(before)
        # Hours that closed with this batch, and closed ones for which it brought more mentions.
        due = io.read_partitions(
            spark, table, HOUR_COUNTS, lambda value: value <= closed and (value > closed_before or value in arrived), before=batch_id + 1
        )
        boards = R.top_k_per_group(due, ["hour_start"], k, item="name")
        io.write_version(boards.select("hour_start", "name", "n", F.col("pos").cast("int")),
                         f"{work}/published", batch_id)

    return publish


def stream_hourly_top_topics(spark: SparkSession, base: str, work: str | None = None, k: int = 10,
                             close_hours: int = 6, max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ten names of each event-time hour, over the whole stream.

    Running totals are stored by hour, and a batch rewrites only the hours it
    has mentions for. An hour's board is published once event time has passed
    the hour's end by `close_hours`, and published again whenever a later
    batch brings it more mentions. The result is the board over all batches;
    late messages are never dropped.
    """
    work = _work(spark, "stream_hourly_top_topics", work)
    m = mention_stream(spark, base, max_files_per_trigger)
    io.run_available(io.foreach_batch(m, _hourly_boards(work, k, close_hours), f"{work}/_checkpoint"))
    totals = io.read_partitions(spark, f"{work}/hours", HOUR_COUNTS)
    return R.top_k_per_group(totals, ["hour_start"], k, item="name").select(
        "hour_start", "name", "n", F.col("pos").cast("int")
    )


STREAM_HOURLY_TOP_TOPICS_SQL = """
WITH f AS (SELECT "timestamp" AT TIME ZONE 'UTC' AS ts, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
           FROM feed_messages WHERE value IS NOT NULL),
m AS (SELECT ts, unnest(list_filter(string_split_regex(f[24], ',[0-9;]+'), lambda p: p <> '')) AS name
      FROM f WHERE len(f) >= 24),
c AS (SELECT date_trunc('hour', ts) AS hour_start, name, count(*) AS n FROM m GROUP BY 1, 2)
SELECT hour_start, name, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, name) AS pos FROM c) WHERE pos <= 10
"""


# --- de-duplication -------------------------------------------------------------------------------


def stream_dedup_messages(spark: SparkSession, base: str, work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """One message per distinct (key, value), passed on as the first copy arrives.

    The seen pairs live in the de-duplication state and survive restarts
    through the checkpoint; the file sink commits each batch exactly once.
    A value is a whole segment line, so the state keeps the key and the
    value's SHA-256 rather than the line: 32 bytes per message whatever the
    line length (two different lines share a digest with odds of about
    2^-128). A null value has a null digest and stays apart from an empty one.
    """
    work = _work(spark, "stream_dedup_messages", work)
    msgs = io.stream_table(spark, base, "feed_messages", max_files_per_trigger)
    keyed = msgs.withColumn("_digest", F.sha2(F.col("value"), 256))
    firsts = keyed.dropDuplicates(["key", "_digest"]).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
    q = (
        firsts.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/messages")
    )
    io.run_available(q)
    return spark.read.schema(firsts.schema).parquet(f"{work}/messages")


# --- count changelog streams --------------------------------------------------------------------


def _snapshot_step(work: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = io.read_previous(spark, f"{work}/snapshot", batch_id, LATEST)
        merged = H.latest_updates(batch.select("name", "n", "seq").unionByName(previous))
        io.write_version(merged, f"{work}/snapshot", batch_id)

    return step


def histogram_snapshot(spark: SparkSession, base: str, work: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The current histogram folded from the count changelog, saved after every batch.

    Each version keeps every name's latest update, zeros included, so an
    out-of-order older update can never resurrect a removed name; readers see
    the non-zero names of the newest version.
    """
    work = _work(spark, "histogram_snapshot", work)
    log = io.stream_table(spark, base, "count_changelog", max_files_per_trigger)
    io.run_available(io.foreach_batch(log, _snapshot_step(work), f"{work}/_checkpoint"))
    return read_histogram(spark, f"{work}/snapshot")


def read_histogram(spark: SparkSession, path: str) -> DataFrame:
    """A new reader's starting point: the newest saved histogram."""
    return io.read_latest(spark, path, LATEST).where(F.col("n") != 0).select("name", "n")


HISTOGRAM_SNAPSHOT_SQL = """
SELECT name, n FROM (SELECT name, arg_max(n, seq) AS n FROM count_changelog GROUP BY name) WHERE n <> 0
"""

SECOND_UPDATES = "second_start timestamp, name string, n bigint, seq bigint"


def coalesce_updates_per_second(spark: SparkSession, base: str, work: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Each name's last count update within every second, as pushed to viewers.

    Batches append their own per-second latest updates; a second split across
    batches is resolved at read time by the largest seq.
    """
    work = _work(spark, "coalesce_updates_per_second", work)
    log = io.stream_table(spark, base, "count_changelog", max_files_per_trigger)
    io.run_available(io.foreach_batch(log, _write_partials(work, per_second_latest), f"{work}/_checkpoint"))
    parts = io.read_all_versions(spark, f"{work}/partials", SECOND_UPDATES)
    last = F.max_by(F.struct("n", "seq"), "seq")
    return parts.groupBy("second_start", "name").agg(last.alias("_u")).select(
        "second_start", "name", "_u.n", "_u.seq"
    )


# --- upserts into stored tables ---------------------------------------------------------------

DAY_COUNTS = "day date, topic string, n bigint"


def _touched(batch: DataFrame, part: str) -> set[str]:
    """The partition values a batch writes to: a few days, one small row each."""
    return {r[0] for r in batch.select(part).distinct().collect()}


def _add_counts(work: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = R.count_by(M.record_mentions(batch), ["day", "topic"]).persist()
        days = _touched(fresh.select(F.date_format("day", "yyyyMMdd").alias("_day")), "_day")
        previous = io.read_partitions(spark, f"{work}/table", DAY_COUNTS, days, before=batch_id)
        merged = (
            fresh.unionByName(previous)
            .groupBy("day", "topic").agg(F.sum("n").cast("bigint").alias("n"))
            .withColumn("_day", F.date_format("day", "yyyyMMdd"))
        )
        io.write_partitions(merged, f"{work}/table", batch_id, "_day")
        fresh.unpersist()

    return step


def daily_counts_upsert(spark: SparkSession, base: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table of per-day topic counts, kept current by merging arriving records.

    The table is stored by day. Batch N rewrites only the days it has
    mentions for: each such day as stored before batch N plus the batch's
    counts, written under version N. The table is every day's newest
    version, so a batch costs the days it touches, not the whole table; a
    retried batch rewrites the same version from the same inputs, and a
    restart resumes after the last one.
    """
    work = _work(spark, "daily_counts_upsert", work)
    recs = io.stream_table(spark, base, "gkg_records", max_files_per_trigger)
    io.run_available(io.foreach_batch(recs, _add_counts(work), f"{work}/_checkpoint"))
    return io.read_partitions(spark, f"{work}/table", DAY_COUNTS)


def _id_day(record_id: str = "gkgrecordid"):
    head = F.substring(F.col(record_id), 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), head).otherwise(F.lit("other"))


def _merge_by_id(work: str, schema: str):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = fresh = batch.select(*RECORD_COLUMNS)
        # The first batch, often by far the largest, has nothing to be merged with and is read only once.
        if io.newest_version(spark, f"{work}/table", before=batch_id) is not None:
            days = _touched(fresh.persist().select(_id_day().alias("_day")), "_day")
            rows = fresh.unionByName(io.read_partitions(spark, f"{work}/table", schema, days, before=batch_id))
        # The largest whole row per id: associative, so any batching gives the same table.
        chosen = rows.groupBy("gkgrecordid").agg(F.max(F.struct(*RECORD_COLUMNS)).alias("_r")).select("_r.*")
        io.write_partitions(chosen.withColumn("_day", _id_day()), f"{work}/table", batch_id, "_day")
        fresh.unpersist()

    return step


def merge_records(spark: SparkSession, base: str, work: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert arriving records into a table keyed by record id, one row per id.

    The table is stored by the segment day the id names (its first eight
    characters when they are digits, else one shared `other` partition), so
    a redelivered record always lands in the same partition as its first
    copy. Batch N rewrites only the partitions its ids fall in, from their
    rows stored before batch N; the rest of the table is not read.
    """
    work = _work(spark, "merge_records", work)
    recs = io.stream_table(spark, base, "gkg_records", max_files_per_trigger)
    schema = recs.select(*RECORD_COLUMNS).schema.simpleString()[len("struct<"):-1].replace(":", " ")
    io.run_available(io.foreach_batch(recs, _merge_by_id(work, schema), f"{work}/_checkpoint"))
    return io.read_partitions(spark, f"{work}/table", schema)


# --- batch statements of the streaming results, for checking -----------------------------------

_STREAM_MENTIONS_SQL = """
f AS (SELECT "timestamp" AT TIME ZONE 'UTC' AS ts, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
      FROM feed_messages WHERE value IS NOT NULL),
m AS (SELECT ts, unnest(list_filter(string_split_regex(f[24], ',[0-9;]+'), lambda p: p <> '')) AS name
      FROM f WHERE len(f) >= 24),
last_hour AS (SELECT name, count(*) AS n FROM m, (SELECT max(ts) AS t FROM m) AS top
              WHERE ts > t - INTERVAL 1 HOUR AND ts <= t GROUP BY name)"""

ROLLING_HOUR_COUNTS_SQL = f"WITH {_STREAM_MENTIONS_SQL} SELECT name, n FROM last_hour"

TRENDING_LAST_HOUR_SQL = f"""
WITH {_STREAM_MENTIONS_SQL}
SELECT name, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, name) AS pos FROM last_hour) WHERE pos <= 100
"""

APPROX_TRENDING_NAMES_SQL = f"""
WITH {_STREAM_MENTIONS_SQL}
SELECT name, n AS est FROM last_hour WHERE n >= 0.0095 * (SELECT sum(n) FROM last_hour)
"""

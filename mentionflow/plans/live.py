"""The live service: zipped segments land in a folder, their lines become a record stream, and names are
counted and ranked by the last hour of it.

Each part is a stream with its own checkpoint, and they are connected through folders of files or through
topics of a message log. Every job ends when its input is used up, or runs until it is stopped if it is
given an interval.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mentionflow.functions import fields as FF
from mentionflow.functions import times as TM
from mentionflow.plans.streams import BOARD, count_messages
from mentionflow.session import new_work_dir
from mentionflow.sources import kafka as K
from mentionflow.sources import zips as Z
from mentionflow.sources.tables import read_table
from mentionflow.streaming import io
from mentionflow.streaming.rolling import current_counts

# --- the count topic --------------------------------------------------------------------

PAYLOAD = "key binary, value binary"


def publish_hour_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The count topic after the whole record stream: each name's last message, without names at zero.

    The counter sends every changed count to the topic, as 8 bytes. Here the topic is a folder; with
    `topic_writer(count_payloads, ...)` as the publisher it is a Kafka topic.
    """
    work = work or new_work_dir(spark, "hour_counts")
    publish = lambda counts, step: io.write_version(K.count_payloads(counts), f"{work}/topic", step)
    count_messages(io.stream_table(spark, base, "feed_messages"), work, publish=publish)
    last = io.read_all_versions(spark, f"{work}/topic", PAYLOAD).groupBy("key").agg(F.max_by("value", io.BATCH).alias("value"))
    return last.where(F.hex("value") != "0" * 16)


_MENTIONS_SQL = """
f AS (SELECT topic, partition, "offset", "timestamp" AT TIME ZONE 'UTC' AS ts, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f
      FROM feed_messages WHERE value IS NOT NULL),
m AS (SELECT topic, partition, "offset", ts, unnest(list_filter(string_split_regex(f[24], ',[0-9;]+'), lambda p: p <> '')) AS name
      FROM f WHERE len(f) >= 24)"""

PUBLISH_HOUR_COUNTS_SQL = f"""
WITH {_MENTIONS_SQL}
SELECT encode(name) AS key, from_hex(lpad(to_hex(count(*)), 16, '0')) AS value
FROM m WHERE ts > (SELECT max(ts) FROM m) - INTERVAL 1 HOUR GROUP BY name
"""

# --- recovery after a stop --------------------------------------------------------------

BUCKET = 1 << 16


def middle_offsets(messages: DataFrame) -> DataFrame:
    """The lower median offset of each topic and partition: (topic, partition, middle).

    Offsets are counted in ranges first, so that only one range of each partition is sorted.
    """
    log = ["topic", "partition"]
    ranges = messages.groupBy(*log, F.floor(F.col("offset") / BUCKET).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(*log).orderBy("_range"))
    wanted = F.ceil(F.sum("_n").over(Window.partitionBy(*log)) / 2)
    places = ranges.withColumns({"_place": wanted - so_far + F.col("_n"), "_left": so_far - wanted})
    chosen = places.where((F.col("_place") > 0) & (F.col("_left") >= 0)).select(*log, "_range", "_place")
    inside = messages.withColumn("_range", F.floor(F.col("offset") / BUCKET)).join(chosen, [*log, "_range"])
    row = F.row_number().over(Window.partitionBy(*log).orderBy("offset"))
    return inside.withColumn("_row", row).where(F.col("_row") == F.col("_place")).select(*log, F.col("offset").alias("middle"))


def stream_restart_equivalence(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The hour counts when the counter stops halfway through the record stream, and after it has resumed.

    The first half of each partition's messages is released to a folder and counted. Then the counter stops,
    the rest is released, and a second run resumes from the checkpoint. Names with a count after either run
    are returned; `n` is what an uninterrupted run would give.
    """
    work = work or new_work_dir(spark, "restart")
    messages = read_table(spark, base, "feed_messages").select("topic", "partition", "offset", "value", "timestamp")
    halves = messages.join(middle_offsets(messages), ["topic", "partition"])
    schema = "topic string, partition int, offset bigint, value string, timestamp timestamp"
    counts = []
    for run, half in enumerate((F.col("offset") <= F.col("middle"), F.col("offset") > F.col("middle"))):
        io.release(halves.where(half).select(messages.columns), f"{work}/log", run)
        count_messages(io.stream_released(spark, f"{work}/log", schema), f"{work}/counter")
        counts.append(current_counts(spark, f"{work}/counter"))
    both = counts[0].withColumnRenamed("n", "n_at_stop").join(counts[1], "name", "full_outer")
    return both.select("name", F.coalesce("n_at_stop", F.lit(0)).alias("n_at_stop"), F.coalesce("n", F.lit(0)).alias("n"))


STREAM_RESTART_EQUIVALENCE_SQL = f"""
WITH {_MENTIONS_SQL},
middle AS (SELECT topic, partition, quantile_disc("offset", 0.5) AS middle FROM feed_messages GROUP BY ALL),
early AS (SELECT m.* FROM m JOIN middle USING (topic, partition) WHERE "offset" <= middle),
a AS (SELECT name, count(*) AS n FROM early WHERE ts > (SELECT max(ts) FROM early) - INTERVAL 1 HOUR GROUP BY name),
b AS (SELECT name, count(*) AS n FROM m WHERE ts > (SELECT max(ts) FROM m) - INTERVAL 1 HOUR GROUP BY name)
SELECT name, coalesce(a.n, 0) AS n_at_stop, coalesce(b.n, 0) AS n FROM a FULL JOIN b USING (name)
"""

# --- landing zip files ------------------------------------------------------------------

LINES = "segment string, line_no int, key string, line string, ts timestamp, n bigint"
TAKEN = "segment string, copy struct<modification_time: timestamp, path: string>, batch int"


def event_time_lines(lines: DataFrame) -> DataFrame:
    """Adds key and spread event time to numbered lines of whole segments.

    Lines are numbered 0..N-1 by the unzip step, so i is the line number and
    only N and the first line are aggregated per segment.
    """
    per_segment = lines.groupBy("segment").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("line", "line_no").alias("_first")
    )
    step_ms = F.floor(F.lit(900000) / F.col("_n"))
    start_ms = F.unix_millis(TM.segment_start_of_id("_first"))
    return lines.join(per_segment, "segment").select(
        "segment",
        "line_no",
        FF.record_key("line").alias("key"),
        "line",
        F.timestamp_millis(start_ms + F.col("line_no") * step_ms).alias("ts"),
    )


def ingest(files: DataFrame, work: str, publish: Callable[[DataFrame, int], None] | None = None, every: str | None = None) -> StreamingQuery:
    """Turn a stream of zipped segments (path, modification_time, content) into a record stream.

    Of several copies of a segment, the earliest counts (then the smallest path), in whatever order they land.
    A batch's lines go to `lines` under the work folder, in the order of segment names, with n = 1. Should an
    earlier copy land after a later one, its lines are added and the others' come again with n = -1, so that sums
    over n are right. `taken` lists the copy in use of each segment. `publish` gets the lines of each batch that
    are new, for example `topic_writer(record_payloads, ...)` for a topic of records keyed by their id.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = io.read_previous(spark, f"{work}/taken", batch_id, TAKEN)
        landed = Z.copies(batch).groupBy("segment").agg(F.min("copy").alias("_landed"))
        known = before.join(landed, "segment", "full_outer")
        newer = F.col("copy").isNull() | (F.col("_landed") < F.col("copy"))
        taken = known.select(
            "segment",
            F.when(newer, F.col("_landed")).otherwise(F.col("copy")).alias("copy"),
            F.when(newer, F.lit(batch_id)).otherwise(F.col("batch")).alias("batch"),
            F.when(newer, F.col("batch")).alias("_replaced"),
        )
        io.write_version(taken, f"{work}/taken", batch_id)
        taken = io.read_version(spark, f"{work}/taken", batch_id, f"{TAKEN}, _replaced int")
        chosen = Z.pick_files(batch, taken.where(F.col("batch") == batch_id).select("copy.path"))
        lines = Z.unzip_first_entries(chosen).withColumn("segment", Z.file_name("path"))
        lines = event_time_lines(lines.select("segment", "line_no", "line")).withColumn("n", F.lit(1).cast("bigint"))
        replaced = taken.where("batch = %d and _replaced is not null" % batch_id).select("segment", "_replaced")
        for old in [row[0] for row in replaced.select("_replaced").distinct().collect()]:  # hardly ever any
            gone = io.read_version(spark, f"{work}/lines", old, LINES).where("n > 0")
            gone = gone.join(replaced.where(F.col("_replaced") == old), "segment", "left_semi")
            lines = lines.unionByName(gone.withColumn("n", -F.col("n")))
        io.release(lines.repartitionByRange("segment", "line_no").sortWithinPartitions("segment", "line_no"), f"{work}/lines", batch_id)
        if publish:
            publish(io.read_version(spark, f"{work}/lines", batch_id, LINES).where("n > 0"), batch_id)

    query = io.foreach_batch(files, step, f"{work}/_checkpoint", every=every)
    if not every:
        io.run_available(query)
    return query


def ingested_lines(spark: SparkSession, work: str) -> DataFrame:
    """All lines of the segments taken in so far, each segment once."""
    taken = io.read_latest(spark, f"{work}/taken", TAKEN)
    lines = spark.read.schema(f"{LINES}, {io.BATCH} int").option("basePath", f"{work}/lines").parquet(io.version_path(f"{work}/lines", "*"))
    chosen = taken.select("segment", F.col("batch").alias(io.BATCH))
    return lines.where("n > 0").join(chosen, ["segment", io.BATCH], "left_semi").select("segment", "line_no", "key", "line", "ts")


def ingest_segments(spark: SparkSession, base: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed zipped segments as a keyed, event-timed record stream, each segment once."""
    work = work or new_work_dir(spark, "ingest_segments")
    ingest(io.stream_table(spark, base, "segment_zips", max_files_per_trigger), work)
    return ingested_lines(spark, work)


def run_live_board(files: DataFrame, work: str, k: int = 100, publish_lines=None, publish_counts=None,
                   every: str | None = None) -> list[StreamingQuery]:
    """The whole service on a stream of zipped segments: ingest, count the last hour, rank the leading names.

    The counter reads the lines that `ingest` releases. With `every`, an interval, both go on until they
    are stopped; else each ends when its input is used up. Started again with the same work folder, both resume.
    The board is under `board` in the counter's folder, its changes under `board_changes`.
    """
    first = ingest(files, f"{work}/ingest", publish_lines, every)
    lines = io.stream_released(files.sparkSession, f"{work}/ingest/lines", LINES)
    messages = lines.select(F.col("line").alias("value"), F.col("ts").alias("timestamp"), "n")
    return [first, count_messages(messages, f"{work}/counter", k, publish_counts, every)]


def live_board_from_zips(spark: SparkSession, base: str, work: str | None = None, k: int = 100) -> DataFrame:
    """The names mentioned most in the last hour of all landed segments."""
    work = work or new_work_dir(spark, "live_board")
    run_live_board(io.stream_table(spark, base, "segment_zips"), work, k)
    return io.read_latest(spark, f"{work}/counter/board", BOARD)


LIVE_BOARD_SQL = """
WITH f AS (SELECT ts, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM ingested_lines WHERE ts IS NOT NULL),
m AS (SELECT ts, unnest(list_filter(string_split_regex(f[24], ',[0-9;]+'), lambda p: p <> '')) AS name FROM f WHERE len(f) >= 24),
c AS (SELECT name, count(*) AS n FROM m WHERE ts > (SELECT max(ts) FROM m) - INTERVAL 1 HOUR GROUP BY name)
SELECT name, n, CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS pos FROM c ORDER BY pos LIMIT 100
"""

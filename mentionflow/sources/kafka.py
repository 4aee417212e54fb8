"""Message-log connectors for the record stream and the count topic.

The record topic carries one segment line per message, keyed by record id,
with its event time in a header; the count topic carries (name, count)
updates as a UTF-8 key and an 8-byte big-endian value. The option builders
need Spark's Kafka connector on the classpath; the projections work on any
frame with Kafka's columns, so they are shared with file-based replays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions import codec as C
from mentionflow.functions import fields as FF

EVENT_TIME_HEADER = "event_time"


def read_record_topic(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """The record stream as (key, value, topic, partition, offset, timestamp)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .load()
    )
    return record_messages(raw)


def record_messages(raw: DataFrame) -> DataFrame:
    """Kafka rows as record messages: string key and value; event time from the
    header when present, else the broker timestamp."""
    cols = raw.columns
    ts = F.col("timestamp")
    if "headers" in cols:
        header = F.filter("headers", lambda h: h["key"] == EVENT_TIME_HEADER)
        from_header = F.timestamp_millis(C.bytes_to_long(F.get(header, 0)["value"]))
        ts = F.coalesce(from_header, ts)
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        ts.alias("timestamp"),
    )


def record_payloads(lines: DataFrame, line_col: str = "line", ts_col: str = "ts") -> DataFrame:
    """Kafka sink rows for segment lines: key = record id, value = line, event time as a header."""
    header = F.struct(F.lit(EVENT_TIME_HEADER).alias("key"), C.long_to_bytes(F.unix_millis(ts_col)).alias("value"))
    return lines.select(
        FF.record_key(line_col).alias("key"), F.col(line_col).alias("value"), F.array(header).alias("headers")
    )


def topic_writer(payloads: Callable[[DataFrame], DataFrame], fmt: str = "kafka", **options: str) -> Callable[[DataFrame, int], None]:
    """A function that sends rows to a topic, as `payloads` encodes them.

    Takes the rows of a batch and its number. For Kafka, `options` name the servers and the topic, such as
    `**{"kafka.bootstrap.servers": "host:9092", "topic": "counts"}`. A folder of files (fmt="parquet",
    path=...) serves as a topic as well.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        payloads(rows).write.format(fmt).options(**options).mode("append").save()

    return write


def count_payloads(counts: DataFrame) -> DataFrame:
    """Sink rows for (name, n): UTF-8 key and 8-byte big-endian value."""
    return counts.select(C.utf8_bytes("name").alias("key"), C.long_to_bytes("n").alias("value"))


def read_count_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The count topic, from the latest position on first start (later starts resume
    from the query's checkpoint)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest")
        .load()
    )
    return decode_count_messages(raw.withColumnRenamed("offset", "seq"))


def decode_count_messages(messages: DataFrame) -> DataFrame:
    """(name, n) from count-topic messages, other columns kept."""
    return messages.withColumn("name", C.utf8_text("key")).withColumn("n", C.bytes_to_long("value"))

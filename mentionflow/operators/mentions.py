"""Turning records, raw lines and stream messages into one row per mention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions import fields as FF
from mentionflow.functions import names as N
from mentionflow.schema import DATE_FIELD, NAMES_FIELD


def usable_records(records: DataFrame) -> DataFrame:
    """Records with both a date and a name list.

    The null tests are on raw columns, so they reach the Parquet scan as
    pushed filters.
    """
    return records.where(F.col("date").isNotNull() & F.col("all_names").isNotNull())


def record_mentions(records: DataFrame, dialect: str = "dataset", keep=()) -> DataFrame:
    """(day, topic) per list entry of each usable record; repeats are kept.

    `keep` names extra record columns to carry along (for example a publisher).
    """
    return usable_records(records).select(
        *keep,
        F.to_date("date").alias("day"),
        F.col("date"),
        F.explode(N.topics("all_names", dialect)).alias("topic"),
    )


def indexed_record_mentions(records: DataFrame) -> DataFrame:
    """One row per list entry with its 0-based position, for reuse downstream."""
    return usable_records(records).select(
        "gkgrecordid",
        F.to_date("date").alias("day"),
        F.posexplode(N.record_topics("all_names")).alias("idx", "topic"),
    )


def line_mentions(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(day, topic) per name of each raw line, with the raw-line tokeniser.

    Lines keep at least 24 fields after trailing empty fields are dropped. The
    day is the first eight characters of the date field, as text.
    """
    split = lines.select(FF.split_fields(line_col).alias("f"))
    return split.where(F.size("f") >= NAMES_FIELD + 1).select(
        F.substring(FF.field("f", DATE_FIELD), 1, 8).alias("day"),
        F.explode(N.raw_topics(FF.field("f", NAMES_FIELD))).alias("topic"),
    )


def message_mentions(messages: DataFrame, value_col: str = "value", keep=None) -> DataFrame:
    """One row per name of each record message, with the stream tokeniser.

    Works on batch and streaming frames alike. Messages with a null value or
    fewer than 24 fields yield nothing.
    """
    keep = ["partition", "offset", "key", "timestamp"] if keep is None else list(keep)
    split = messages.where(F.col(value_col).isNotNull()).select(
        *keep, FF.split_fields(value_col).alias("f")
    )
    return split.where(F.size("f") >= NAMES_FIELD + 1).select(
        *keep, F.explode(N.stream_names(FF.field("f", NAMES_FIELD))).alias("name")
    )

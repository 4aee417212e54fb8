"""Encodings of counts and updates for the count topic and chart clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(text) -> Column:
    return F.encode(_col(text), "UTF-8")


def utf8_text(data) -> Column:
    return F.decode(_col(data), "UTF-8")


def long_to_bytes(n) -> Column:
    """A long as exactly 8 bytes, big-endian two's complement.

    `hex` of a negative long already has 16 digits; others are left-padded.
    """
    return F.unhex(F.lpad(F.hex(_col(n)), 16, "0"))


def bytes_to_long(data) -> Column:
    """8 big-endian bytes back to a signed long."""
    return F.conv(F.hex(_col(data)), 16, -10).cast("bigint")


def json_string(text) -> Column:
    """A string as a JSON string literal with standard escaping."""
    wrapped = F.to_json(F.struct(_col(text).alias("s")))
    # to_json gives {"s":<literal>}; keep the literal, which may hold any character.
    return F.substring(wrapped, F.lit(6), F.length(wrapped) - 6)


def update_object(name, n) -> Column:
    """`{"name": NAME, "count": N}` with one space after each colon."""
    return F.concat(
        F.lit('{"name": '), json_string(name), F.lit(', "count": '), _col(n).cast("string"), F.lit("}")
    )


def encode_update_messages(updates: DataFrame, group: str = "second_start") -> DataFrame:
    """One payload per group: its objects sorted by name, joined by `,` and a newline.

    A group's objects are collected after coalescing, so a message holds one
    object per name that changed in that second.
    """
    objects = updates.select(group, "name", update_object("name", "n").alias("_o"))
    ordered = F.sort_array(F.collect_list(F.struct("name", "_o")))
    return objects.groupBy(group).agg(
        F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda e: e["_o"]), ",\n"), F.lit("]")).alias("payload")
    )

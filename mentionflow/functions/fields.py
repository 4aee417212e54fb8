"""Splitting raw segment lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mentionflow.schema import MIN_FIELDS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line) -> Column:
    """Tab-separated fields with trailing empty fields dropped.

    `\\z` anchors at the very end, so a trailing carriage return stays in the
    last field (a `$` would also match before it). An empty line, or one of
    only tabs, gives a single empty field.
    """
    return F.split(F.regexp_replace(_col(line), r"\t+\z", ""), "\t", -1)


def field_count(line) -> Column:
    return F.size(split_fields(line))


def has_name_field(line) -> Column:
    """True for lines that reach the names field (at least 24 fields)."""
    return field_count(line) >= MIN_FIELDS


def field(fields, index: int) -> Column:
    """Field `index` (0-based) of a split line, null when absent."""
    return F.get(_col(fields), index)


def record_key(line) -> Column:
    """The record id: a line's text before its first tab (the whole line if none)."""
    return F.substring_index(_col(line), "\t", 1)

"""Tokenisers that turn a packed name list into topics.

A name list is packed as `name,offset;name,offset`. Four tokenisers are in
use, and they disagree on dirty input, so each is kept as a named dialect:

- `dataset` (records): split at every `;` keeping empty entries, then delete
  every `,` followed by digits together with the digits.
- `rdd` (raw lines): split at `;` dropping trailing empty entries, keep each
  entry's text before its first `,`, drop entries containing the stop topic.
- `rank`: the `dataset` topics with every `,` and digit deleted, dropping
  entries equal to the stop topic.
- `stream`: split wherever a `,` is followed by a run of digits or `;`, then
  drop every empty piece.

None of them trims, folds case or normalises Unicode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's category marker, treated as a stop topic by two dialects.
STOP_TOPIC = "Type ParentCategory"

DIALECTS = ("dataset", "rdd", "rank", "stream")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_entries(names) -> Column:
    """Split at every `;`, keeping empty entries; `''` gives one empty entry."""
    return F.split(_col(names), ";", -1)


def strip_offsets(entry) -> Column:
    """Delete every `,` followed by one or more ASCII digits, with the digits."""
    return F.regexp_replace(_col(entry), ",[0-9]+", "")


def strip_digits(entry) -> Column:
    """Delete every remaining `,` and ASCII digit."""
    return F.regexp_replace(_col(entry), "[,0-9]", "")


def record_topics(names) -> Column:
    """`dataset` dialect: one topic per `;` entry, offsets stripped."""
    return F.transform(split_entries(names), strip_offsets)


def split_entries_dropping_trailing(names) -> Column:
    """Split at `;` dropping trailing empty entries.

    An all-`;` text gives no entries, while an empty text gives one empty entry.
    """
    c = _col(names)
    trimmed = F.regexp_replace(c, r";+\z", "")
    return F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ";", -1)
    )


def raw_topics(names) -> Column:
    """`rdd` dialect: text before the first `,`, stop topic substring dropped."""
    before_comma = F.transform(
        split_entries_dropping_trailing(names), lambda e: F.substring_index(e, ",", 1)
    )
    return F.filter(before_comma, lambda t: ~t.contains(STOP_TOPIC))


def ranked_topics(names) -> Column:
    """`rank` dialect: `dataset` topics without commas and digits, stop topic dropped."""
    bare = F.transform(record_topics(names), strip_digits)
    return F.filter(bare, lambda t: t != STOP_TOPIC)


def stream_names(names) -> Column:
    """`stream` dialect: split at `,` plus a run of digits or `;`, empties dropped."""
    return F.filter(F.split(_col(names), ",[0-9;]+", -1), lambda p: p != "")


def topics(names, dialect: str = "dataset") -> Column:
    """Topic list of a name list under the chosen dialect."""
    if dialect == "dataset":
        return record_topics(names)
    if dialect == "rdd":
        return raw_topics(names)
    if dialect == "rank":
        return ranked_topics(names)
    if dialect == "stream":
        return stream_names(names)
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")


def distinct_nonempty_topics(names) -> Column:
    """Sorted distinct non-empty `dataset` topics of one record, for pair building."""
    return F.array_sort(F.array_distinct(F.filter(record_topics(names), lambda t: t != "")))

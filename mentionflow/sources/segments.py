"""Segment files: headerless tab-separated text, one record per line.

A field opening with `"` ends at the next `"`. The quotes aren't part of it, and neither is text that
follows them before the next tab. Without a second `"`, the field takes the rest of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions import times as TM
from mentionflow.functions.globs import glob_to_regex
from mentionflow.schema import RECORD_COLUMNS
from mentionflow.session import use_utc

#: One field with the tab after it: quoted, opened by a quote but not closed, or plain.
FIELD = r'(?:"[^"]*(?:"[^\t]*|\z)|[^\t]*)(?:\t|\z)'


def quoted_fields(line: Column) -> Column:
    """The fields of a line, with quotes taken into account; empty ones may follow the last."""
    pieces = F.regexp_extract_all(line, F.lit(FIELD), F.lit(0))
    inner = lambda piece: F.when(piece.startswith('"'), F.regexp_extract(piece, '^"([^"]*)', 1)).otherwise(F.rtrim(piece, F.lit("\t")))
    return F.when(line.startswith('"') | line.contains('\t"'), F.transform(pieces, inner)).otherwise(F.split(line, "\t", -1))


def typed_lines(lines: DataFrame, line_col: str = "line", keep=("segment", "line_no")) -> DataFrame:
    """The 27 typed record columns of every line; null where a field is missing, empty or doesn't fit its type.

    Dates have exactly 14 digits, collection codes 32 bits, and everything else is the text unchanged. A
    trailing carriage return isn't part of a line, and fields past the 27th are ignored.
    """
    fields = quoted_fields(F.regexp_replace(F.col(line_col), r"\r\z", ""))
    columns = []
    for place, name in enumerate(RECORD_COLUMNS):
        value = F.nullif(F.get("_fields", F.lit(place)), F.lit(""))
        if name == "date":
            value = TM.parse_stamp(value)
        elif name == "source_collection_identifier":
            value = F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast("int"))
        columns.append(value.alias(name))
    return lines.select(*keep, fields.alias("_fields")).select(*keep, *columns)


def parse_lines(lines: DataFrame, line_col: str = "line", keep=("segment", "line_no")) -> DataFrame:
    """Typed records from a column of segment lines. Malformed rows keep nulls; empty lines yield nothing."""
    return typed_lines(lines.where(~F.col(line_col).isin("", "\r")), line_col, keep)


def read_segment_lines(spark: SparkSession, paths, pattern: str = "*") -> DataFrame:
    """(segment, line_no, line) of segment files given as paths, folders or globs.

    Only files whose name matches `pattern` are opened. Line numbers put a file's lines in order, with gaps.
    """
    use_utc(spark)
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(paths)
    # A task reads no more bytes, and so no more lines, than lie between the starts of two blocks of a file.
    line_no = F.col("_metadata.file_block_start") + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return text.select(F.col("_metadata.file_name").alias("segment"), line_no.alias("line_no"), F.col("value").alias("line"))


def read_segment_files(spark: SparkSession, paths, pattern: str = "*") -> DataFrame:
    """Typed records from segment files given as paths, folders or globs, with the file each came from.

    The schema is fixed, never inferred.
    """
    return parse_lines(read_segment_lines(spark, paths, pattern))


def select_by_glob(df: DataFrame, pattern: str, name_col: str = "segment") -> DataFrame:
    """Rows whose file name matches the whole glob pattern."""
    return df.where(F.col(name_col).rlike(glob_to_regex(pattern)))

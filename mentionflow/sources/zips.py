"""Zipped segment files read straight from their bytes.

The archive listing comes from the `binaryFile` source (or any table with a
path and a binary content column). Only each archive's first entry is read;
it is decoded as UTF-8 with invalid bytes dropped and split into numbered
lines at `\\n`, `\\r\\n` or a lone `\\r`.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.session import use_utc

# Python workers receive these functions by value, so they need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = "path string, entry string, line_no int, line string"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_TERMINATOR = re.compile("\r\n|\r|\n")


def first_entry_lines(content: bytes) -> tuple[str | None, list[str]]:
    """Name and lines of an archive's first entry (archive order)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        infos = archive.infolist()
        if not infos:
            return None, []
        first = infos[0]
        text = archive.read(first).decode("utf-8", errors="ignore")
    if not text:
        return first.filename, []
    lines = _TERMINATOR.split(text)
    if text.endswith(("\n", "\r")):
        lines.pop()
    return first.filename, lines


def _unzip_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            entry, lines = first_entry_lines(bytes(content))
            if lines:
                yield pd.DataFrame(
                    {
                        "path": path,
                        "entry": entry,
                        "line_no": pd.array(range(len(lines)), dtype="int32"),
                        "line": lines,
                    }
                )


def unzip_first_entries(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per line of each archive's first entry: path, entry, line_no, line.

    Each archive is unpacked inside the task that reads it; nothing is
    written to storage first.
    """
    pairs = files.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
    return pairs.mapInPandas(_unzip_batches, LINES_SCHEMA)


def stream_zip_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the zip files landing in a folder: path, modification_time, length, content."""
    use_utc(spark)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.zip")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("recursiveFileLookup", "true").load(folder).withColumnRenamed("modificationTime", "modification_time")


def file_name(path_col: str = "path"):
    """Last part of a path."""
    return F.substring_index(F.col(path_col), "/", -1)


#: Paths, of about 100 bytes each, that may go to every task.
FEW_PATHS = 100_000


def pick_files(files: DataFrame, paths: DataFrame) -> DataFrame:
    """The files named in `paths`, with its other columns.

    Paths go to the files while there are few of them, so that the archives stay where they are.
    """
    few = paths.limit(FEW_PATHS + 1).count() <= FEW_PATHS
    return files.join(F.broadcast(paths) if few else paths, "path")


def copies(files: DataFrame) -> DataFrame:
    """(segment, copy) of each archive: its file name, and its modification time and path."""
    return files.select(file_name("path").alias("segment"), F.struct("modification_time", "path").alias("copy"))


def earliest_copies(files: DataFrame) -> DataFrame:
    """One archive per file name: the earliest modification time, then the smallest path."""
    chosen = copies(files).groupBy("segment").agg(F.min("copy").alias("copy"))
    return pick_files(files, chosen.select("copy.path"))

"""Jobs over raw segment files: the daily top ten of a period, and loading them into a typed archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions import fields as FF
from mentionflow.plans.daily import top_topics_per_day
from mentionflow.schema import MIN_FIELDS, RECORD_COLUMNS, RECORD_SCHEMA
from mentionflow.session import new_work_dir
from mentionflow.sources import segments as S
from mentionflow.sources.tables import read_table
from mentionflow.streaming import io


def archive_top_topics(spark: SparkSession, base: str, pattern: str = "*", k: int = 10) -> DataFrame:
    """The ten most-mentioned topics of every day in segment files.

    `base` is a file, a folder or a glob such as `/data/201502*`; of a folder's files, only those whose name
    matches `pattern` are opened.
    """
    return top_topics_per_day(S.read_segment_files(spark, base, pattern), k)


# --- the typed archive ------------------------------------------------------------------

IDS = "gkgrecordid string, segment string, line_no bigint"
REJECTED = "segment string, line_no bigint, line string, outcome string"
RECORDS = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA)


def _stamp_day(name: str) -> Column:
    """The day that a record id or a segment name starts with, as a folder name."""
    day = F.substring(name, 1, 8)
    return F.when(day.rlike("^[0-9]{8}$"), day).otherwise(F.lit("other"))


def _add(rows: DataFrame, path: str, schema: str, keys: list[str], part: Column) -> None:
    """Add the rows whose keys a stored table lacks. Only partitions that get new rows are written."""
    spark = rows.sparkSession
    days = {row[0] for row in rows.select(part).distinct().collect()}
    stored = io.read_partitions(spark, path, schema, days)
    new = rows.join(stored.select(keys), keys, "left_anti").withColumn("_day", part).persist()
    touched = {row[0] for row in new.select("_day").distinct().collect()}
    if touched:
        same_days = io.read_partitions(spark, path, schema, touched).withColumn("_day", part)
        version = io.newest_version(spark, path)
        io.write_partitions(new.unionByName(same_days), path, 0 if version is None else version + 1, "_day")
    new.unpersist()


def load_lines(lines: DataFrame, target: str) -> DataFrame:
    """Load segment lines (segment, line_no, line) into the archive at `target`, and account for every line.

    Returns segment, line_no, gkgrecordid, day and outcome: `short` (too few fields for a name list), `no_id`,
    `bad_date`, `repeated` (another line has the same id and counts) or `stored`. Of lines with the same id,
    the first counts, by segment, then line_no; one that an earlier load has stored stays.

    The archive has three tables: `records` by the day of their date, however late they arrived; `quarantine`
    with the text of short, no_id and bad_date lines; and `ids`, which line each id was taken from. Loading the
    same lines again changes none of them, nor does loading them again after a load that broke off.
    """
    spark = lines.sparkSession
    typed = S.typed_lines(lines, keep=("segment", "line_no", "line"))
    reason = (
        F.when(FF.field_count("line") < MIN_FIELDS, "short")
        .when(F.col("gkgrecordid").isNull(), "no_id")
        .when(F.col("date").isNull(), "bad_date")
    )
    typed = typed.withColumns({"outcome": reason, "day": F.to_date("date")})
    usable, rejected = typed.where("outcome is null"), typed.where("outcome is not null")
    places = usable.groupBy("gkgrecordid").agg(F.min(F.struct("segment", "line_no")).alias("_first"))
    days = {row[0] for row in places.select(_stamp_day("gkgrecordid")).distinct().collect()}
    known = io.read_partitions(spark, f"{target}/ids", IDS, days)
    new = places.join(known.select("gkgrecordid"), "gkgrecordid", "left_anti").select("gkgrecordid", "_first.*")
    chosen = usable.join(new, ["gkgrecordid", "segment", "line_no"], "left_semi").select(RECORD_COLUMNS)
    _add(chosen, f"{target}/records", RECORDS, ["gkgrecordid"], F.date_format("date", "yyyyMMdd"))
    _add(rejected.select("segment", "line_no", "line", "outcome"), f"{target}/quarantine", REJECTED, ["segment", "line_no"], _stamp_day("segment"))
    _add(new, f"{target}/ids", IDS, ["gkgrecordid"], _stamp_day("gkgrecordid"))  # last, as it says what is stored
    taken = io.read_partitions(spark, f"{target}/ids", IDS, days).withColumnsRenamed({"segment": "_segment", "line_no": "_line_no"})
    stored = (F.col("segment") == F.col("_segment")) & (F.col("line_no") == F.col("_line_no"))
    columns = ["segment", "line_no", "gkgrecordid", "day", "outcome"]
    accounted = usable.select(columns[:4]).join(taken, "gkgrecordid").withColumn("outcome", F.when(stored, "stored").otherwise("repeated"))
    return accounted.select(columns).unionByName(rejected.select(columns))


def read_archive(spark: SparkSession, target: str, days: set[str] | None = None) -> DataFrame:
    """The records of an archive, optionally of some days only (`yyyyMMdd`)."""
    return io.read_partitions(spark, f"{target}/records", RECORDS, days)


def load_archive(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load all segment lines into a typed archive by day, each record once, and tell what became of every line."""
    return load_lines(read_table(spark, base, "gkg_lines"), target or new_work_dir(spark, "archive"))

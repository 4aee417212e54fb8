"""Jobs over raw segment lines, zipped segments and the feed's file manifest.

Segment files are the feed's fifteen-minute deliveries. These jobs read them
as raw lines (the raw-line tokeniser), as typed records, or straight from
their zip archives, check their quality, and reconcile what landed against
what the manifest lists and what a fetch at a given moment expects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.functions import fields as FF
from mentionflow.functions import times as TM
from mentionflow.operators import mentions as M
from mentionflow.operators import ranking as R
from mentionflow.operators.sequence import positions_within
from mentionflow.plans.daily import floor_to_segment
from mentionflow.schema import DATE_FIELD, MIN_FIELDS, NAMES_FIELD
from mentionflow.sources import segments as S
from mentionflow.sources import zips as Z
from mentionflow.sources.tables import read_table



def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gkg_lines")


# --- rankings from raw lines --------------------------------------------------------


def top_topics_from_lines(raw_lines: DataFrame, k: int = 10, line_col: str = "line") -> DataFrame:
    counts = R.count_by(M.line_mentions(raw_lines, line_col), ["day", "topic"])
    return R.top_k_per_group(counts, ["day"], k).select("day", "topic", "n", F.col("pos").cast("int"))


def daily_top_topics_raw(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Daily top ten from raw segment lines, raw-line tokeniser and stop topic."""
    return top_topics_from_lines(lines(spark, base), k)


_RAW_MENTIONS_SQL = """
f AS (SELECT string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM {src}),
m AS (
  SELECT substr(f[2], 1, 8) AS day,
         unnest(list_filter(list_transform(
           CASE WHEN regexp_replace(f[24], ';+$', '') = '' AND f[24] <> '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(f[24], ';+$', ''), ';') END,
           lambda e: split_part(e, ',', 1)), lambda t: NOT contains(t, 'Type ParentCategory'))) AS topic
  FROM f WHERE len(f) >= 24)"""

DAILY_TOP_TOPICS_RAW_SQL = f"""
WITH {_RAW_MENTIONS_SQL.format(src='gkg_lines')},
counts AS (SELECT day, topic, count(*) AS n FROM m GROUP BY day, topic)
SELECT day, topic, n, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, topic) AS pos FROM counts)
WHERE pos <= 10
"""


# --- typed scan and quality -------------------------------------------------------------


def scan_gkg_tsv(spark: SparkSession, base: str) -> DataFrame:
    """Typed read of segment lines into the 27-column record schema."""
    return S.parse_lines(lines(spark, base))


def with_field_counts(raw_lines: DataFrame, line_col: str = "line") -> DataFrame:
    return raw_lines.withColumn("fields", FF.field_count(line_col).cast("int"))


def malformed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines too short to carry a name list, with their field counts."""
    counted = with_field_counts(lines(spark, base))
    return counted.where(F.col("fields") < MIN_FIELDS).select("segment", "line_no", "line", "fields")


MALFORMED_LINES_SQL = """
SELECT segment, line_no, line,
       CAST(len(string_split(regexp_replace(line, '\\t+$', ''), chr(9))) AS INTEGER) AS fields
FROM gkg_lines WHERE len(string_split(regexp_replace(line, '\\t+$', ''), chr(9))) < 24
"""


def write_with_quarantine(raw_lines: DataFrame, path: str) -> None:
    """Write usable lines to `path/good` and too-short lines to `path/quarantine`."""
    counted = with_field_counts(raw_lines)
    counted.where(F.col("fields") >= MIN_FIELDS).drop("fields").write.mode("overwrite").parquet(f"{path}/good")
    counted.where(F.col("fields") < MIN_FIELDS).write.mode("overwrite").parquet(f"{path}/quarantine")


def segment_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per segment: lines, empty, too short, badly dated, nameless and repeated lines.

    Lines are checked where they are read. Only a digest of each text and the
    outcome are shuffled, which count the repeats within a segment.
    """
    f = FF.split_fields("line")
    short = F.size(f) < MIN_FIELDS
    flags = {
        "empty": F.col("line") == "",
        "short": short,
        "bad_date": ~short & TM.parse_stamp(FF.field(f, DATE_FIELD)).isNull(),
        "empty_name": ~short & (FF.field(f, NAMES_FIELD) == ""),
    }
    digests = lines(spark, base).select("segment", F.unhex(F.sha2("line", 256)).alias("text"), *(flag.alias(name) for name, flag in flags.items()))
    checks = digests.groupBy("segment", "text", *flags).agg(F.count(F.lit(1)).alias("c"))

    def total(flag):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("c"))), F.lit(0)).cast("bigint")

    return checks.groupBy("segment").agg(
        F.sum("c").cast("bigint").alias("lines"),
        total("empty").alias("empty_lines"),
        total("short").alias("short_lines"),
        total("bad_date").alias("bad_dates"),
        total("empty_name").alias("empty_names"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
    )


SEGMENT_QUALITY_REPORT_SQL = """
WITH s AS (SELECT segment, line, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM gkg_lines),
c AS (SELECT segment, line, len(f) < 24 AS short,
             NOT (len(f) < 24) AND NOT coalesce(regexp_full_match(f[2], '[0-9]{14}')
                 AND try_strptime(f[2], '%Y%m%d%H%M%S') IS NOT NULL, false) AS bad_date,
             NOT (len(f) < 24) AND f[24] = '' AS empty_name FROM s)
SELECT segment, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE short) AS short_lines, count(*) FILTER (WHERE bad_date) AS bad_dates,
       count(*) FILTER (WHERE empty_name) AS empty_names, count(*) - count(DISTINCT line) AS repeated_lines
FROM c GROUP BY segment
"""


# --- period selection -------------------------------------------------------------------


def select_period_lines(spark: SparkSession, base: str, pattern: str = "20231003*") -> DataFrame:
    """Lines of the segment files whose name matches a glob (a day, month or year)."""
    return S.select_by_glob(lines(spark, base), pattern).select("segment", "line_no", "line")


SELECT_PERIOD_LINES_SQL = "SELECT segment, line_no, line FROM gkg_lines WHERE segment GLOB '20231003*'"


def manifest(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "segment_manifest")


def listed_record_segments(mf: DataFrame) -> DataFrame:
    """(file_name, first_pos) of every record segment the manifest lists."""
    names = mf.select(
        "pos",
        F.explode(F.regexp_extract_all("url", F.lit(r"/v2/gkg/([0-9]{14}\.gkg\.csv)"), F.lit(1))).alias("file_name"),
    )
    return names.groupBy("file_name").agg(F.min("pos").alias("first_pos"))


def first_segments_lines(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Lines of the first `n` record segments in manifest order, as a sample run.

    The chosen names are at most `n`, so they are broadcast to the line scan.
    """
    first = listed_record_segments(manifest(spark, base)).orderBy("first_pos").limit(n)
    return lines(spark, base).join(
        F.broadcast(first.select(F.col("file_name").alias("segment"))), "segment", "left_semi"
    ).select("segment", "line_no", "line")


FIRST_SEGMENTS_LINES_SQL = """
WITH names AS (
  SELECT regexp_extract(url, '/v2/gkg/([0-9]{14})\\.gkg\\.csv', 1) || '.gkg.csv' AS segment, min(pos) AS p
  FROM segment_manifest WHERE regexp_matches(url, '/v2/gkg/[0-9]{14}\\.gkg\\.csv') GROUP BY 1),
first AS (SELECT segment FROM names ORDER BY p LIMIT 5)
SELECT segment, line_no, line FROM gkg_lines WHERE segment IN (SELECT segment FROM first)
"""

DEFAULT_AS_OF = dt.datetime(2023, 10, 9, 10, 7, 0)


def expected_segments(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Segment starts every fifteen minutes in [start, end), generated on the executors."""
    step = dt.timedelta(minutes=TM.SEGMENT_MINUTES)
    count = max(0, -((start - end) // step))
    starts = spark.range(count).select(
        (TM.utc_moment(start) + F.make_dt_interval(mins=F.col("id") * TM.SEGMENT_MINUTES)).alias("segment_start")
    )
    return starts.withColumn("file_name", TM.segment_file_name("segment_start"))


def recent_segments(
    spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, window_minutes: int = 60
) -> DataFrame:
    """Segments a fetch at `as_of` expects, whether listed, and how many lines arrived.

    The expected names come from the arguments, so the line scan filters on
    them as literals and reads only those segments.
    """
    f = floor_to_segment(as_of)
    start = f - dt.timedelta(minutes=window_minutes)
    expected = expected_segments(spark, start, f)
    step = dt.timedelta(minutes=TM.SEGMENT_MINUTES)
    names = []
    t = start
    while t < f:
        names.append(t.strftime("%Y%m%d%H%M%S") + ".gkg.csv")
        t += step
    listed = listed_record_segments(manifest(spark, base)).where(F.col("file_name").isin(names))
    arrived = (
        lines(spark, base)
        .where(F.col("segment").isin(names))
        .groupBy(F.col("segment").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        expected.join(listed.withColumn("listed", F.lit(True)), "file_name", "left")
        .join(arrived, "file_name", "left")
        .select(
            "segment_start",
            "file_name",
            F.coalesce("listed", F.lit(False)).alias("listed"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        )
    )


RECENT_SEGMENTS_SQL = """
WITH e AS (SELECT unnest(generate_series(TIMESTAMP '2023-10-09 09:00:00', TIMESTAMP '2023-10-09 09:45:00',
                                         INTERVAL 15 MINUTE)) AS segment_start),
e2 AS (SELECT segment_start, strftime(segment_start, '%Y%m%d%H%M%S') || '.gkg.csv' AS file_name FROM e)
SELECT segment_start, file_name,
       EXISTS (SELECT 1 FROM segment_manifest WHERE contains(url, '/v2/gkg/' || file_name)) AS listed,
       (SELECT count(*) FROM gkg_lines WHERE segment = file_name) AS lines
FROM e2
"""

DEFAULT_START = dt.datetime(2023, 10, 2)
DEFAULT_END = dt.datetime(2023, 10, 16)


def missing_segments(
    spark: SparkSession, base: str, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END
) -> DataFrame:
    """Fifteen-minute segments of [start, end) that the manifest does not list."""
    expected = expected_segments(spark, start, end)
    listed = listed_record_segments(manifest(spark, base)).select("file_name")
    return expected.join(listed, "file_name", "left_anti").select("segment_start", "file_name")


MISSING_SEGMENTS_SQL = """
WITH e AS (SELECT unnest(generate_series(TIMESTAMP '2023-10-02 00:00:00', TIMESTAMP '2023-10-16 00:00:00',
                                         INTERVAL 15 MINUTE)) AS segment_start)
SELECT segment_start, strftime(segment_start, '%Y%m%d%H%M%S') || '.gkg.csv' AS file_name FROM e
WHERE segment_start < TIMESTAMP '2023-10-16 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM segment_manifest
                  WHERE contains(url, '/v2/gkg/' || strftime(segment_start, '%Y%m%d%H%M%S') || '.gkg.csv'))
"""


def zips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "segment_zips")


def undelivered_segments(spark: SparkSession, base: str) -> DataFrame:
    """Record segment zips the manifest lists that have not landed.

    Only the path column of the archive listing is read.
    """
    mf = manifest(spark, base).where(F.col("url").rlike(r"/v2/gkg/[0-9]{14}\.gkg\.csv\.zip"))
    listed = mf.select(
        Z.file_name("url").alias("file_name"),
        TM.parse_stamp(F.regexp_extract("url", r"/v2/gkg/([0-9]{14})\.gkg\.csv\.zip", 1)).alias("segment_start"),
        "pos",
    ).groupBy("file_name").agg(F.min("segment_start").alias("segment_start"), F.min("pos").alias("first_pos"))
    delivered = zips(spark, base).select(Z.file_name("path").alias("file_name"))
    return listed.join(delivered, "file_name", "left_anti")


UNDELIVERED_SEGMENTS_SQL = """
WITH l AS (
  SELECT regexp_extract(url, '[^/]*$') AS file_name,
         strptime(regexp_extract(url, '/v2/gkg/([0-9]{14})\\.gkg\\.csv\\.zip', 1), '%Y%m%d%H%M%S') AS segment_start,
         pos
  FROM segment_manifest WHERE regexp_matches(url, '/v2/gkg/[0-9]{14}\\.gkg\\.csv\\.zip'))
SELECT file_name, min(segment_start) AS segment_start, min(pos) AS first_pos FROM l
WHERE file_name NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM segment_zips)
GROUP BY file_name
"""


def segment_landing_delay(spark: SparkSession, base: str) -> DataFrame:
    """Minutes between each landed segment zip's start and its arrival, to watch feed lag.

    One row per archive in the listing: file_name, segment_start (from the
    `yyyyMMddHHmmss` file name; null for other names), landed_at (its
    modification time), delay_minutes, and copy = 1 for the first archive of
    that file name to land, 2 for a redelivery, and so on. Only the path and
    time columns are read; the archive bytes never leave the scan.
    """
    listing = zips(spark, base).select(Z.file_name("path").alias("file_name"), "path", "modification_time")
    start = TM.parse_stamp(F.regexp_extract("file_name", r"^([0-9]{14})\.gkg\.csv\.zip$", 1))
    arrival = Window.partitionBy("file_name").orderBy("modification_time", "path")
    return listing.select(
        "file_name",
        "path",
        start.alias("segment_start"),
        F.col("modification_time").alias("landed_at"),
        ((F.unix_micros("modification_time") - F.unix_micros(start)) / F.lit(60_000_000.0)).alias("delay_minutes"),
        F.row_number().over(arrival).alias("copy"),
    )


SEGMENT_LANDING_DELAY_SQL = """
WITH z AS (SELECT regexp_extract(path, '[^/]*$') AS file_name, path, modification_time FROM segment_zips),
s AS (SELECT *, CASE WHEN regexp_matches(file_name, '^[0-9]{14}\\.gkg\\.csv\\.zip$')
                     THEN try_strptime(substr(file_name, 1, 14), '%Y%m%d%H%M%S') END AS segment_start FROM z)
SELECT file_name, path, segment_start, modification_time AS landed_at,
       (epoch_us(modification_time) - epoch_us(segment_start)) / 60000000.0 AS delay_minutes,
       row_number() OVER (PARTITION BY file_name ORDER BY modification_time, path) AS copy
FROM s
"""


def segment_file_names(spark: SparkSession, base: str) -> DataFrame:
    """Each manifest entry's file kind, segment stamp, start time and file name."""
    mf = manifest(spark, base)
    name = Z.file_name("url")
    stamp = F.regexp_extract(name, r"(?<![0-9])([0-9]{14})\.", 1)
    kind = (
        F.when(F.col("url").contains("/v2/gkg/"), "gkg")
        .when(F.col("url").contains("/v2/mentions/"), "mentions")
        .when(F.col("url").contains("/v2/events/"), "export")
    )
    return mf.select(
        "pos",
        kind.alias("kind"),
        F.when(stamp != "", stamp).alias("stamp"),
        TM.parse_stamp(F.when(stamp != "", stamp)).alias("segment_start"),
        name.alias("file_name"),
    )


SEGMENT_FILE_NAMES_SQL = """
WITH s AS (SELECT pos, url, regexp_extract(url, '[^/]*$') AS file_name FROM segment_manifest),
t AS (SELECT *, nullif(regexp_extract(file_name, '(?:^|[^0-9])([0-9]{14})\\.', 1), '') AS stamp FROM s)
SELECT pos,
       CASE WHEN contains(url, '/v2/gkg/') THEN 'gkg' WHEN contains(url, '/v2/mentions/') THEN 'mentions'
            WHEN contains(url, '/v2/events/') THEN 'export' END AS kind,
       stamp, try_strptime(stamp, '%Y%m%d%H%M%S') AS segment_start, file_name
FROM t
"""


# --- event time for segment lines -------------------------------------------------------


def spread_over_segment(raw_lines: DataFrame, group: str = "segment", order: str = "line_no",
                        line_col: str = "line") -> DataFrame:
    """Adds ts = start + i * (900000 div N) ms to each line of a segment.

    i is the line's 0-based position by `order`, N the segment's line count,
    and start the first line's first 12 characters read as a UTC minute (null
    for the whole segment when invalid). Positions are computed in blocks, so
    no segment is ever held by one task.
    """
    positioned = positions_within(raw_lines, [group], order, pos="_i", total="_n", first=(line_col, "_first"))
    start = TM.segment_start_of_id("_first")
    step_ms = F.floor(F.lit(900000) / F.col("_n"))
    return positioned.withColumn(
        "ts", F.timestamp_millis(F.unix_millis(start) + F.col("_i") * step_ms)
    ).drop("_i", "_n", "_first")


def spread_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic event time of every segment line, spread over its fifteen minutes."""
    return spread_over_segment(lines(spark, base)).select("segment", "line_no", "ts")


SPREAD_EVENT_TIME_SQL = """
WITH p AS (SELECT segment, line_no, line,
                  row_number() OVER (PARTITION BY segment ORDER BY line_no) - 1 AS i,
                  count(*) OVER (PARTITION BY segment) AS n,
                  first_value(line) OVER (PARTITION BY segment ORDER BY line_no) AS first FROM gkg_lines),
s AS (SELECT *, CASE WHEN regexp_full_match(substr(first, 1, 12), '[0-9]{12}')
                     THEN try_strptime(substr(first, 1, 12), '%Y%m%d%H%M') END AS start FROM p)
SELECT segment, line_no, make_timestamp(epoch_us(start) + (i * (900000 // n)) * 1000) AS ts FROM s
"""


# --- zipped segments --------------------------------------------------------------------------


def zip_segment_lines(spark: SparkSession, base: str) -> DataFrame:
    """Numbered lines of each archive's first entry."""
    return Z.unzip_first_entries(zips(spark, base))


def zip_daily_top_topics(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Daily top ten straight from zipped segments, one copy per file name."""
    chosen = Z.earliest_copies(zips(spark, base))
    return top_topics_from_lines(Z.unzip_first_entries(chosen), k)

"""Segment files, zips, time arithmetic and the typed scan."""

import datetime as dt
import io
import os
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from mentionflow.functions import times as TM
from mentionflow.functions.globs import glob_to_regex
from mentionflow.plans import daily, segments
from mentionflow.plans.live import event_time_lines
from mentionflow.schema import RECORD_COLUMNS
from mentionflow.sources import segments as S
from mentionflow.sources import zips as Z
from tests.conftest import data_root


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def test_first_entry_drops_invalid_bytes(spark):
    content = _zip([("20150218230000.gkg.csv", b"A\xffB"), ("other.txt", b"ignored")])
    df = spark.createDataFrame([("p/x.zip", bytearray(content))], "path string, content binary")
    rows = Z.unzip_first_entries(df).collect()
    assert [(r.entry, r.line_no, r.line) for r in rows] == [("20150218230000.gkg.csv", 0, "AB")]


def test_line_terminators(spark):
    content = _zip([("s.gkg.csv", b"a\r\nb\rc\n\nd\n")])
    df = spark.createDataFrame([("p/s.zip", bytearray(content))], "path string, content binary")
    assert [r.line for r in Z.unzip_first_entries(df).orderBy("line_no").collect()] == ["a", "b", "c", "", "d"]
    empty = spark.createDataFrame([("p/e.zip", bytearray(_zip([("e.gkg.csv", b"")])))], "path string, content binary")
    assert Z.unzip_first_entries(empty).count() == 0


def test_interval_bounds(spark):
    times = [dt.datetime(2024, 1, 1, 10, 14, 59), dt.datetime(2024, 1, 1, 10, 15), dt.datetime(2024, 1, 1, 23, 50)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [r[0] for r in df.select(TM.next_boundary("ts")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 15), dt.datetime(2024, 1, 1, 10, 30), dt.datetime(2024, 1, 2, 0, 0)]


def test_age_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 9, 0, 0, 500000),)], "ts timestamp")
    now = F.lit(dt.datetime(2024, 1, 1, 10, 0, 45))
    assert df.select(TM.age_seconds("ts", now)).first()[0] == 3599
    later = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0, 500000),)], "ts timestamp")
    assert later.select(TM.age_seconds("ts", now)).first()[0] == 0


def test_spread_event_time_steps(spark):
    lines = [("s", i, "20150218230000-0\tx" if i == 0 else f"l{i}") for i in range(7)]
    df = spark.createDataFrame(lines, "segment string, line_no int, line string")
    ts = [r.ts for r in event_time_lines(df).orderBy("line_no").collect()]
    assert ts[1] - ts[0] == dt.timedelta(milliseconds=128571)
    assert ts[-1] == dt.datetime(2015, 2, 18, 23, 12, 51, 426000)
    blocked = segments.spread_over_segment(df.withColumn("line_no", F.col("line_no").cast("bigint")))
    assert [r.ts for r in blocked.orderBy("line_no").collect()] == ts


def test_glob_patterns():
    import re

    rx = glob_to_regex("20150[1-6]*.gkg.csv").replace(r"\z", "$")
    assert re.match(rx, "20150312000000.gkg.csv")
    assert not re.match(rx, "20150712000000.gkg.csv")
    assert re.match(glob_to_regex("2015021?23*").replace(r"\z", "$"), "20150218230000.gkg.csv")


def test_expected_and_missing_segments(spark):
    start = daily.floor_to_segment(dt.datetime(2024, 1, 1, 10, 7)) - dt.timedelta(minutes=60)
    expected = segments.expected_segments(spark, start, daily.floor_to_segment(dt.datetime(2024, 1, 1, 10, 7)))
    assert [r.file_name for r in expected.orderBy("segment_start").collect()] == [
        "20240101090000.gkg.csv",
        "20240101091500.gkg.csv",
        "20240101093000.gkg.csv",
        "20240101094500.gkg.csv",
    ]


def test_parse_record_ids(spark):
    base = os.path.join(data_root(), "odd")
    rows = {r.gkgrecordid: r for r in daily.parse_record_ids(spark, base).collect()}
    for rid, r in rows.items():
        parts = rid.split("-")
        ok = len(parts) == 2 and all(p.lstrip("+-").isdigit() and p[:1] in "+-0123456789" for p in parts)
        if ok:
            assert (r.stamp, r.serial) == (int(parts[0]), int(parts[1]))
        else:
            assert (r.stamp, r.serial) == (0, 0)


def _parse_line(line):
    """Plain-Python statement of the typed scan's rules, for comparison."""
    line = line[:-1] if line.endswith("\r") else line
    fields, i = [], 0
    while i <= len(line) and len(fields) < 27:
        if line[i : i + 1] == '"':
            j = line.find('"', i + 1)
            if j < 0:
                fields.append(line[i + 1 :])
                break
            end = line.find("\t", j)
            end = len(line) if end < 0 else end
            fields.append(line[i + 1 : j] + line[j + 1 : end])
            i = end + 1
        else:
            end = line.find("\t", i)
            end = len(line) if end < 0 else end
            fields.append(line[i:end])
            i = end + 1
    fields = [f if f != "" else None for f in fields] + [None] * 27
    return fields[:27]


def test_typed_scan_against_plain_rules(spark):
    base = os.path.join(data_root(), "odd")
    got = {(r.segment, r.line_no): r for r in segments.scan_gkg_tsv(spark, base).collect()}
    lines = pd.read_parquet(os.path.join(base, "gkg_lines.parquet"))
    expected_keys = set()
    for seg, no, line in zip(lines.segment, lines.line_no, lines.line):
        if line.rstrip("\r") == "" and line in ("", "\r"):
            continue
        expected_keys.add((seg, no))
        want = _parse_line(line)
        row = got[(seg, no)]
        for c in ("gkgrecordid", "source_common_name", "all_names", "extras", "quotations"):
            assert row[c] == want[RECORD_COLUMNS.index(c)], (c, line)
        d = want[1]
        if d is not None and len(d) == 14 and d.isdigit():
            try:
                parsed = dt.datetime.strptime(d, "%Y%m%d%H%M%S")
            except ValueError:
                parsed = None
        else:
            parsed = None
        assert row.date == parsed, line
    assert set(got) == expected_keys


def test_quotes_in_fields(spark):
    rows = {
        'a\t\t"b\tc"\td': ["a", None, None, "d"],  # the third field must be a number
        '"a"b\tx\t7\t"a""b"\tz': ["a", None, 7, "a", "z"],
        'a"b"\t20240101000000\t8\t"rest\tof "\tthe "line': ["a\"b\"", dt.datetime(2024, 1, 1), 8, "rest\tof ", 'the "line'],
        '""\t"20240101000000"\t"9"\t"open\tto the end\r': [None, dt.datetime(2024, 1, 1), 9, "open\tto the end", None],
        "\r": None,
    }
    table = spark.createDataFrame([(str(k), k, line) for k, line in enumerate(rows)], "segment string, line_no long, line string")
    found = [list(r)[2:7] for r in S.parse_lines(table).orderBy("line_no").collect()]
    assert found == [(want + [None] * 5)[:5] for want in rows.values() if want]


def test_segment_files_round_trip(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    lines = pd.read_parquet(os.path.join(base, "gkg_lines.parquet")).sort_values(["segment", "line_no"])
    folder = tmp_path / "segments"
    folder.mkdir()
    for seg, group in lines.groupby("segment"):
        (folder / seg).write_bytes(("\n".join(group.line) + "\n").encode("utf-8"))
    from_files = S.read_segment_files(spark, str(folder))
    from_table = segments.scan_gkg_tsv(spark, base)
    cols = ["segment", "gkgrecordid", "date", "all_names"]
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    a = sorted((key(r) for r in from_files.select(*cols).collect()))
    b = sorted((key(r) for r in from_table.select(*cols).collect()))
    assert a == b
    numbered = S.read_segment_lines(spark, str(folder)).orderBy("segment", "line_no").collect()
    assert [(r.segment, r.line) for r in numbered] == list(zip(lines.segment, lines.line))
    day = S.read_segment_lines(spark, str(folder), "2023100[2-3]*")
    assert day.count() == lines.segment.str.match(r"2023100[23]").sum()

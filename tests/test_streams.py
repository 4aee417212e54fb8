"""Streaming jobs: the rolling counter fixture, stream against batch, batching
and restarts."""

import datetime as dt
import os
import pandas as pd

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mentionflow.plans import daily, feed, live, streams
from mentionflow.schema import RECORD_COLUMNS
from mentionflow.session import new_work_dir
from mentionflow.streaming import io
from mentionflow.streaming.rolling import COUNTS, count_mentions
from tests.conftest import data_root
from tests.oracle import duck, rows_of_duck, rows_of_spark

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _write_batches(folder, batches):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        table = pa.table(
            {
                "name": pa.array([r[0] for r in rows], pa.string()),
                "ts": pa.array([T0 + dt.timedelta(minutes=r[1]) for r in rows], pa.timestamp("us", tz="UTC")),
            }
        )
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        # The file stream takes new files in modification-time order; files
        # written within one millisecond would tie, so space them a second apart.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _run_counter(spark, folder, work):
    src = io.stream_folder(spark, folder, "name string, ts timestamp", max_files_per_trigger=1)
    count_mentions(src, work)
    steps = io.committed_versions(spark, f"{work}/changelog")
    return [sorted(map(tuple, io.read_version(spark, f"{work}/changelog", v, COUNTS).collect())) for v in steps]


def test_rolling_counter_fixture(spark, tmp_path):
    batches = [
        [("A", 0), ("A", 0), ("B", 10)],
        [("A", 30)],
        [("B", 70)],
        [("Z", 200)],
        [("Z", 201)],
        [("A", 5)],
    ]
    _write_batches(str(tmp_path / "in"), batches)
    emitted = [e for e in _run_counter(spark, str(tmp_path / "in"), new_work_dir(spark, "fixture")) if e]
    assert emitted == [[("A", 2), ("B", 1)], [("A", 3)], [("B", 2)], [("A", 1), ("B", 1), ("Z", 1)], [("A", 0), ("B", 0), ("Z", 2)]]
    per_name = {}
    for batch in emitted:
        for name, n in batch:
            per_name.setdefault(name, []).append(n)
    assert per_name == {"A": [2, 3, 1, 0], "B": [1, 2, 1, 0], "Z": [1, 2]}
    assert all(len({name for name, _ in batch}) == len(batch) for batch in emitted)


def _split_feed(folder, base, parts, shuffle=False):
    table = pq.read_table(os.path.join(base, "feed_messages.parquet"))
    order = list(range(table.num_rows))
    if shuffle:
        order = order[::2] + order[1::2]
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.feed_messages.parquet"))
    return folder


MESSAGES = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def _count_files(spark, folder, work, max_files_per_trigger=None):
    streams.count_messages(io.stream_folder(spark, folder, MESSAGES, max_files_per_trigger), work)
    return work


def _batch_answer(base):
    return rows_of_duck(duck(base), streams.ROLLING_HOUR_COUNTS_SQL)


def test_rolling_counts_equal_batch_for_any_batching(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.01")
    want = _batch_answer(base)
    for parts, shuffle in [(1, False), (4, False), (3, True)]:
        folder = _split_feed(str(tmp_path / f"feed{parts}{shuffle}"), base, parts, shuffle)
        work = new_work_dir(spark, "batching")
        counts = io.read_all_versions(spark, f"{_count_files(spark, folder, work, 1)}/changelog", streams.HIST)
        assert rows_of_spark(streams.fold_changelog(counts)) == want


def test_rolling_counts_survive_a_restart(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.01")
    want = _batch_answer(base)
    folder = str(tmp_path / "feed")
    table = pq.read_table(os.path.join(base, "feed_messages.parquet"))
    os.makedirs(folder)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.feed_messages.parquet"))
    work = new_work_dir(spark, "restart")
    _count_files(spark, folder, work)
    pq.write_table(table.slice(half), os.path.join(folder, "part-1.feed_messages.parquet"))
    _count_files(spark, folder, work)
    log = io.read_all_versions(spark, f"{work}/changelog", streams.HIST)
    assert rows_of_spark(streams.fold_changelog(log)) == want
    board = io.read_latest(spark, f"{work}/board", streams.BOARD)
    assert board.count() == min(100, len(want))
    # Replaying the changes onto an empty board gives the final board.
    changes = io.read_all_versions(spark, f"{work}/board_changes", streams.HIST)
    final = {}
    for r in changes.orderBy(io.BATCH).collect():
        if r.n == 0:
            final.pop(r.name, None)
        else:
            final[r.name] = r.n
    assert final == {r.name: r.n for r in board.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_dedup_keeps_one_message_per_pair(spark, folder):
    base = os.path.join(data_root(), folder)
    got = streams.stream_dedup_messages(spark, base)
    want = duck(base).sql(
        "SELECT count(*) FROM (SELECT DISTINCT key, value FROM feed_messages)"
    ).fetchall()[0][0]
    assert got.count() == want
    assert got.select("key", "value").distinct().count() == want
    sent = spark.read.parquet(os.path.join(base, "feed_messages.parquet")).select(*got.columns)
    assert got.exceptAll(sent).count() == 0


def test_merge_records_one_whole_row_per_id(spark):
    base = os.path.join(data_root(), "odd")
    merged = streams.merge_records(spark, base)
    table = spark.read.parquet(os.path.join(base, "gkg_records.parquet"))
    assert merged.count() == table.select("gkgrecordid").distinct().count()
    assert merged.subtract(table.select(*merged.columns)).count() == 0


def test_ingest_skips_redelivered_segments(spark):
    base = os.path.join(data_root(), "sf0.01")
    lines = live.ingest_segments(spark, base)
    zips = spark.read.parquet(os.path.join(base, "segment_zips.parquet"))
    names = zips.select(F.substring_index("path", "/", -1).alias("n")).distinct().count()
    assert lines.select("segment").distinct().count() <= names
    assert lines.groupBy("segment", "line_no").count().where("count > 1").count() == 0
    first = lines.where("line_no = 0").first()
    assert first.ts is not None and first.key == first.line.split("\t")[0]


def _as_folder(base, table, folder, parts):
    """The table in `folder` as a folder of part files with ascending times."""
    rows = pq.read_table(os.path.join(base, f"{table}.parquet"))
    path = os.path.join(folder, f"{table}.parquet")
    os.makedirs(path)
    step = -(-rows.num_rows // parts)
    for i in range(parts):
        name = os.path.join(path, f"part-{i}.parquet")
        pq.write_table(rows.slice(i * step, step), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


def test_tables_of_part_files_are_streamed_whole(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    folder = _as_folder(base, "feed_messages", tmp_path, 4)
    for job in (streams.sliding_window_counts, streams.stream_hourly_top_topics):
        rows = job(spark, base).collect()
        assert rows and sorted(map(tuple, job(spark, folder, max_files_per_trigger=1).collect())) == sorted(map(tuple, rows))


def test_late_data_audit_uses_earlier_batches(spark, tmp_path):
    folder = _as_folder(os.path.join(data_root(), "sf0.01"), "feed_messages", tmp_path, 4)
    audit = streams.stream_late_data(spark, folder, max_files_per_trigger=1).toPandas()
    newest = audit.groupby("batch_id")["ts"].max().cummax().shift()
    for batch, rows in audit.groupby("batch_id"):
        limit = newest[batch] - pd.Timedelta(hours=1)
        assert (rows["admitted"] == (rows["ts"] > limit)).all() if batch else rows["admitted"].all()
    assert not audit["admitted"].all()


def test_hour_boards_are_published_on_closing_and_revised(spark, tmp_path):
    def hour(h):
        return dt.datetime(2023, 10, 2, h, 30)

    batches = [[(hour(1), "a"), (hour(2), "b")], [(hour(8), "c")], [(hour(9), "c")], [(hour(1), "a"), (hour(1), "d")]]
    publish = streams._hourly_boards(str(tmp_path), 10, 6)
    boards = []
    for k, rows in enumerate(batches):
        publish(spark.createDataFrame(rows, "ts timestamp, name string"), k)
        board = io.read_version(spark, f"{tmp_path}/published", k, streams.HOUR_BOARD).collect()
        boards.append(sorted((r.hour_start.hour, r.name, r.n, r.pos) for r in board))
    assert boards == [[], [(1, "a", 1, 1)], [(2, "b", 1, 1)], [(1, "a", 2, 1), (1, "d", 1, 2)]]


def _in_batches(df, parts):
    """Split rows into `parts` batches in a fixed order."""
    w = Window.orderBy(F.monotonically_increasing_id())
    numbered = df.withColumn("_i", F.row_number().over(w) % parts)
    return [numbered.where(F.col("_i") == i).drop("_i") for i in range(parts)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_upserts_are_the_same_for_any_batching_and_retries(spark, folder):
    base = os.path.join(data_root(), folder)
    recs = spark.read.parquet(os.path.join(base, "gkg_records.parquet")).select(*RECORD_COLUMNS)
    schema = recs.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    work = new_work_dir(spark, "upserts")
    merge = streams._merge_by_id(f"{work}/records", schema)
    add = streams._add_counts(f"{work}/counts")
    batches = _in_batches(recs, 4)
    for i, b in enumerate(batches):
        merge(b, i)
        add(b, i)
    # A retried batch is written again from the versions before it.
    merge(batches[2], 2)
    add(batches[2], 2)

    table = io.read_partitions(spark, f"{work}/records/table", schema)
    assert table.count() == recs.select("gkgrecordid").distinct().count()
    assert table.select("gkgrecordid").distinct().count() == table.count()
    assert table.exceptAll(recs).count() == 0
    counts = io.read_partitions(spark, f"{work}/counts/table", streams.DAY_COUNTS)
    assert rows_of_spark(counts) == rows_of_duck(duck(base), daily.DAILY_TOPIC_COUNTS_SQL)


def test_first_batch_is_stored_without_looking_for_days(spark, monkeypatch):
    def batch(*rows):
        known = spark.createDataFrame(rows, "gkgrecordid string, all_names string")
        return known.select(*[F.col(c) if c in known.columns else F.lit(None).cast("string").alias(c) for c in RECORD_COLUMNS])

    looked, touched = [], streams._touched
    monkeypatch.setattr(streams, "_touched", lambda frame, part: looked.append(touched(frame, part)) or looked[-1])
    work, schema = new_work_dir(spark, "first_batch"), ", ".join(f"{c} string" for c in RECORD_COLUMNS)
    merge = streams._merge_by_id(work, schema)
    first = batch(("20231002-1", None), ("20231002-1", "A"), ("20231003-1", "B"), ("", "C"), ("", "C"))
    merge(first, 0)
    merge(first, 0)
    assert looked == []
    merge(batch(("20231002-1", "Z"), ("20231002-2", None), ("x", "D")), 1)
    assert looked == [{"20231002", "other"}]
    table = {(r.gkgrecordid, r.all_names) for r in io.read_partitions(spark, f"{work}/table", schema).collect()}
    assert table == {("20231002-1", "Z"), ("20231002-2", None), ("20231003-1", "B"), ("", "C"), ("x", "D")}


def test_last_record_key_falls_back_on_an_empty_stream(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    empty = spark.read.parquet(os.path.join(base, "feed_messages.parquet")).limit(0)
    empty.write.parquet(str(tmp_path / "feed_messages.parquet"))
    rows = [tuple(r) for r in feed.last_record_key(spark, str(tmp_path)).collect()]
    assert rows == [(None, feed.DEFAULT_LAST_KEY)]
    got = {r.partition: r.last_key for r in feed.last_record_key(spark, base).collect()}
    assert None not in got and len(got) > 0

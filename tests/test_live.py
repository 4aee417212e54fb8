"""The live service: ingest of landing zips, the count topic, restarts and the board."""

import datetime as dt
import io as stdio
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from mentionflow.plans import live, streams
from mentionflow.session import new_work_dir
from mentionflow.sources import kafka as K
from mentionflow.sources import zips as Z
from mentionflow.streaming import io
from mentionflow.streaming.rolling import current_counts
from tests.conftest import data_root
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, headers array<struct<key: string, value: binary>>"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (live.publish_hour_counts, live.PUBLISH_HOUR_COUNTS_SQL),
    (live.stream_restart_equivalence, live.STREAM_RESTART_EQUIVALENCE_SQL),
])
def test_jobs_match_their_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), base, sql)


def test_resumed_run_reads_no_message_again(spark):
    work = new_work_dir(spark, "restart")
    base = os.path.join(data_root(), "sf0.01")
    live.stream_restart_equivalence(spark, base, work)
    log = spark.read.parquet(f"{work}/log/batch_id=*")
    assert log.count() == spark.read.parquet(f"{base}/feed_messages.parquet").count()
    # Each half was one batch, and each batch one even step of the counter.
    assert [v for v in io.committed_versions(spark, f"{work}/counter/changelog") if v % 2 == 0] == [0, 2]


def test_middle_offsets_with_gaps(spark, monkeypatch):
    monkeypatch.setattr(live, "BUCKET", 8)
    rng = random.Random(3)
    rows = [("t", p, o) for p in range(4) for o in rng.sample(range(100), 5 + p)]
    found = {r.partition: r.middle for r in live.middle_offsets(spark.createDataFrame(rows, "topic string, partition int, offset bigint")).collect()}
    for p in range(4):
        offsets = sorted(o for _, q, o in rows if q == p)
        assert found[p] == offsets[(len(offsets) - 1) // 2]


def record(names, minute):
    """A made-up record line."""
    return "\t".join([f"20240101{minute // 60:02d}{minute % 60:02d}00-0", "20240101000000", *[""] * 21, names, "x"])


def test_topics_with_the_columns_of_kafka(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(record("A,1;B,2", 0), start), (record("A,1", 30), start + dt.timedelta(minutes=30)), (record("C,3", 70), start + dt.timedelta(minutes=70))]
    lines = spark.createDataFrame(rows, "line string, ts timestamp")
    sent = K.record_payloads(lines).select(F.encode("key", "utf-8").alias("key"), F.encode("value", "utf-8").alias("value"), "headers")
    late = F.lit(start + dt.timedelta(days=9))  # when the broker got them, which doesn't count
    messages = sent.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), late.alias("timestamp"), "headers")
    messages.write.parquet(str(tmp_path / "in"))
    stream = K.record_messages(io.stream_folder(spark, str(tmp_path / "in"), RECORD))
    publish = K.topic_writer(K.count_payloads, "parquet", path=str(tmp_path / "counts"))
    streams.count_messages(stream, new_work_dir(spark, "kafka"), publish=publish)
    counts = K.decode_count_messages(spark.read.parquet(str(tmp_path / "counts"))).select("name", "n").collect()
    assert sorted(map(tuple, counts)) == [("A", 1), ("A", 2), ("B", 0), ("B", 1), ("C", 1)]


def test_counter_runs_until_it_is_stopped(spark, tmp_path):
    schema = "value string, timestamp timestamp"
    land = lambda names, minute: spark.createDataFrame([(record(names, minute), dt.datetime(2024, 1, 1, 0, minute))], schema).write.mode("append").parquet(str(tmp_path / "in"))
    land("A,1", 1)
    work = new_work_dir(spark, "endless")
    query = streams.count_messages(io.stream_folder(spark, str(tmp_path / "in"), schema), work, every="1 second")
    query.processAllAvailable()
    land("A,1;B,1", 2)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert sorted(map(tuple, current_counts(spark, work).collect())) == [("A", 2), ("B", 1)]


def _archive(path, lines, mtime):
    buffer = stdio.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("any.csv", "\n".join(lines))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(buffer.getvalue())
    os.utime(path, (mtime, mtime))


def test_board_is_the_same_for_any_landing_order_and_restart(spark, tmp_path):
    segments = {f"202401010{h}{m:02d}00": [record(f"N{h},1;M{m % 4},2;All,3", 60 * h + m)] * (2 + h) for h in (1, 2) for m in (0, 15, 30, 45)}
    for stamp, lines in segments.items():
        segments[stamp] = [line.replace("2024010100", stamp[:10], 1) for line in lines]
    copies = [(f"a/{stamp}.gkg.csv.zip", lines, 1_700_000_000) for stamp, lines in segments.items()]
    # A later copy of a segment, with other lines, which must not count wherever it lands.
    copies.append(("z/20240101023000.gkg.csv.zip", [record("Wrong,1", 150)] * 3, 1_700_009_000))
    boards = []
    for seed in range(3):
        work, folder = new_work_dir(spark, "board"), tmp_path / str(seed)
        random.Random(seed).shuffle(copies)
        if seed == 2:
            copies.sort(reverse=True)  # the later copy lands first
        for half in (copies[:4], copies[4:]):  # a stop and a restart in between
            for name, lines, mtime in half:
                _archive(folder / name, lines, mtime)
            live.run_live_board(Z.stream_zip_files(spark, str(folder), 2), work)
        boards.append([tuple(r) for r in io.read_latest(spark, f"{work}/counter/board", streams.BOARD).orderBy("pos").collect()])
        lines = live.ingested_lines(spark, f"{work}/ingest")
        assert sorted((r.segment[:14], r.line) for r in lines.collect()) == sorted((s, line) for s, ls in segments.items() for line in ls)
    assert boards[0] == boards[1] == boards[2]
    assert boards[0][0] == ("All", 16, 1) and "Wrong" not in {name for name, _, _ in boards[0]}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_board_of_the_given_zips(spark, folder):
    base = os.path.join(data_root(), folder)
    lines = live.ingest_segments(spark, base)
    con = duck(base)
    frame = lines.withColumn("ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSS")).toPandas()
    con.register("_lines", frame)
    con.execute("CREATE VIEW ingested_lines AS SELECT * REPLACE (CAST(ts AS TIMESTAMP) AS ts) FROM _lines")
    assert rows_of_spark(live.live_board_from_zips(spark, base)) == rows_of_duck(con, live.LIVE_BOARD_SQL)

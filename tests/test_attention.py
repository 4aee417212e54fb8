"""Spells of attention for any batching, with late mentions that extend and join them."""

import datetime as dt
import os
import random

import pytest

from mentionflow.plans import attention
from mentionflow.session import new_work_dir
from mentionflow.streaming import io
from tests.conftest import data_root
from tests.oracle import assert_same

T0 = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_spells_match_their_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same(attention.attention_spells(spark, base), base, attention.ATTENTION_SPELLS_SQL)


def by_brute_force(rows):
    out = []
    for name in {name for name, _ in rows}:
        times = sorted(t for n, t in rows if n == name)
        starts = [k for k, t in enumerate(times) if not k or t - times[k - 1] > dt.timedelta(hours=1)]
        out += [(name, times[a], times[b - 1], b - a) for a, b in zip(starts, starts[1:] + [len(times)])]
    return sorted(out)


def test_any_batching_and_restart_gives_the_same_spells(spark, tmp_path):
    rng = random.Random(5)
    rows = [(rng.choice("AAAB"), T0 + dt.timedelta(minutes=rng.choice([rng.randrange(200), rng.randrange(9000)]))) for _ in range(160)]
    rows += [("C", T0), ("C", T0 + dt.timedelta(hours=1)), ("C", T0 + dt.timedelta(hours=2, microseconds=1))]
    schema = "name string, ts timestamp"
    rng.shuffle(rows)
    work = new_work_dir(spark, "spells")
    for k in range(0, len(rows), 45):
        spark.createDataFrame(rows[k : k + 45], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        attention.track_spells(io.stream_folder(spark, str(tmp_path / "in"), schema), work)
    assert sorted(map(tuple, io.read_partitions(spark, f"{work}/spells", attention.SPELLS).collect())) == by_brute_force(rows)
    # The last message about each finished spell that still exists is right.
    last = {}
    for r in io.read_all_versions(spark, f"{work}/published", attention.SPELLS).orderBy(io.BATCH).collect():
        last[r.name, r.first_at] = tuple(r)[:4]
    newest = max(t for _, t in rows)
    over = [s for s in by_brute_force(rows) if s[2] < newest - dt.timedelta(hours=1)]
    assert over and all(last[s[:2]] == s for s in over)


def test_late_mention_joins_two_spells(spark, tmp_path):
    batches = [[("A", 0), ("A", 90), ("Z", 1000)], [("A", 50)]]
    work = new_work_dir(spark, "spells")
    for rows in batches:
        timed = [(name, T0 + dt.timedelta(minutes=m)) for name, m in rows]
        spark.createDataFrame(timed, "name string, ts timestamp").write.mode("append").parquet(str(tmp_path))
        attention.track_spells(io.stream_folder(spark, str(tmp_path), "name string, ts timestamp"), work)
    told = [[(r.name, r.n) for r in io.read_version(spark, f"{work}/published", k, attention.SPELLS).collect()] for k in (0, 1)]
    assert told == [[("A", 1), ("A", 1)], [("A", 3)]]

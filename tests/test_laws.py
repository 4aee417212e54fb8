"""Jobs without a single fixed answer, checked by their error bounds and laws.

The exact side of each check comes from DuckDB over the same tables or from
a brute-force Python reading of the input.
"""

import io
import json
import math
import os
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from mentionflow.plans import changelog, daily, segments, streams
from tests.conftest import data_root
from tests.oracle import duck, rows_of_duck

FOLDERS = ["sf0.01", "odd"]

_DAY_COUNTS_SQL = f"""
WITH {daily._MENTIONS_SQL}
SELECT day, topic, count(*) AS n FROM mentions GROUP BY day, topic
"""


def _counts_per_day(base):
    per_day = defaultdict(list)
    for day, _, n in duck(base).sql(_DAY_COUNTS_SQL).fetchall():
        per_day[day].append(n)
    return {d: sorted(v) for d, v in per_day.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_band(spark, folder):
    base = os.path.join(data_root(), folder)
    exact = _counts_per_day(base)
    got = {r.day: r for r in daily.approx_daily_count_quantiles(spark, base).collect()}
    assert set(got) == set(exact)
    for day, ns in exact.items():
        m = len(ns)
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, x in enumerate(ns) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m, (day, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_topics_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    exact = {d: len(ns) for d, ns in _counts_per_day(base).items()}
    got = {r.day: r.distinct_topics for r in daily.daily_distinct_topics_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_takes_the_smallest_ids(spark, folder):
    base = os.path.join(data_root(), folder)
    got = daily.preview_records(spark, base).collect()
    want_ids = [r[0] for r in duck(base).sql("SELECT gkgrecordid FROM gkg_records ORDER BY gkgrecordid LIMIT 5").fetchall()]
    assert sorted(r.gkgrecordid for r in got) == want_ids
    stored = set(
        duck(base).sql("SELECT gkgrecordid, date, source_common_name, all_names FROM gkg_records").fetchall()
    )
    stored = {(i, d.replace(tzinfo=None) if d else None, s, a) for i, d, s, a in stored}
    for r in got:
        assert (r.gkgrecordid, r.date, r.source_common_name, r.all_names) in stored


def _first_entry_lines(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        infos = z.infolist()
        if not infos:
            return []
        text = z.read(infos[0]).decode("utf-8", errors="ignore")
    if text == "":
        return []
    parts = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    return parts[:-1] if text.endswith(("\n", "\r")) else parts


@pytest.mark.parametrize("folder", FOLDERS)
def test_zip_top_ten_equals_raw_top_ten_of_unpacked_lines(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(base, "segment_zips.parquet")).to_pylist()
    earliest = {}
    for r in sorted(rows, key=lambda r: (r["modification_time"], r["path"])):
        earliest.setdefault(r["path"].rsplit("/", 1)[-1], r)
    lines = [
        (name.removesuffix(".zip"), i, line)
        for name, r in earliest.items()
        for i, line in enumerate(_first_entry_lines(r["content"]))
    ]
    con = duck(base)
    con.execute("CREATE TABLE unpacked (segment VARCHAR, line_no BIGINT, line VARCHAR)")
    if lines:
        con.executemany("INSERT INTO unpacked VALUES (?, ?, ?)", lines)
    con.execute("CREATE OR REPLACE VIEW gkg_lines AS SELECT * FROM unpacked")
    want = rows_of_duck(con, segments.DAILY_TOP_TOPICS_RAW_SQL)
    got = sorted((tuple(r) for r in segments.zip_daily_top_topics(spark, base).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_update_json_decodes_to_the_seconds_updates(spark, folder):
    base = os.path.join(data_root(), folder)
    want = defaultdict(list)
    for second, name, n, _ in duck(base).sql(changelog.COALESCE_UPDATES_PER_SECOND_SQL).fetchall():
        want[second.replace(tzinfo=None)].append((name, n))
    got = {r.second_start: r.payload for r in changelog.updates_to_json(spark, base).collect()}
    assert set(got) == set(want)
    for second, payload in got.items():
        pairs = sorted(want[second])
        assert [(o["name"], o["count"]) for o in json.loads(payload)] == pairs
        assert payload == "[" + ",\n".join(
            json.dumps({"name": name, "count": n}, ensure_ascii=False) for name, n in pairs
        ) + "]"


def test_changelog_and_board_changes_replay_to_the_final_state(spark):
    base = os.path.join(data_root(), "sf0.01")
    work = streams.run_rolling_counter(spark, base)
    log = streams.rolling_count_changelog(spark, base, work).collect()
    changes = streams.board_change_stream(spark, base, work).collect()
    board = streams.trending_last_hour(spark, base, work).collect()

    hist = {}
    for r in sorted(log, key=lambda r: r.batch_id):
        if r.n == 0:
            hist.pop(r.name, None)
        else:
            hist[r.name] = r.n
    want = {name: n for name, n in rows_of_duck(duck(base), streams.ROLLING_HOUR_COUNTS_SQL)}
    assert hist == want
    assert all(r.n >= 0 for r in log)

    shown = {}
    for r in sorted(changes, key=lambda r: r.batch_id):
        if r.n == 0:
            shown.pop(r.name, None)
        else:
            shown[r.name] = r.n
    assert shown == {r.name: r.n for r in board}
    top = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert sorted((r.name, r.n) for r in board) == sorted(top)

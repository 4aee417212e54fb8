"""Top-k cuts, ties, ranks and parallel positions."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from mentionflow.functions import pairs as P
from mentionflow.operators import histogram as H
from mentionflow.operators import ranking as R
from mentionflow.operators.selection import kth_smallest, lower_median_distinct
from mentionflow.plans import daily

COUNTS = dict(A=12, B=11, C=10, D=9, E=8, F=7, G=6, H=5, I=2, J=2, K=2, L=1)


def _day_counts(spark):
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([(day, t, n) for t, n in COUNTS.items()], "day date, topic string, n bigint")


def test_top_k_breaks_ties_by_topic(spark):
    rows = R.top_k_per_group(_day_counts(spark), ["day"], 10).orderBy("pos").collect()
    assert [r.topic for r in rows] == list("ABCDEFGHIJ")
    assert [r.pos for r in rows] == list(range(1, 11))


def test_top_k_with_ties_keeps_the_cut(spark):
    rows = R.top_k_with_ties(_day_counts(spark), ["day"], 10).collect()
    assert sorted(r.topic for r in rows) == list("ABCDEFGHIJK")
    assert {r.topic: r.rank for r in rows}["K"] == 9


def test_competition_rank_matches_window_rank(spark):
    counts = _day_counts(spark)
    ranks = {r.topic: r.rank for r in R.competition_rank(counts, ["day"]).collect()}
    assert ranks["A"] == 1 and ranks["I"] == ranks["K"] == 9 and ranks["L"] == 12


def test_global_positions_are_a_permutation(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"))
    pos = R.global_positions(df, [F.col("v").desc()], partitions=7)
    rows = pos.collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    assert all(r.pos == 5000 - r.v for r in rows)


def test_kth_smallest_refines_brackets(spark):
    df = spark.range(300_000).select(((F.col("id") * 104729) % 300_007).alias("v"))
    values = sorted(r.v for r in df.collect())
    for k in (1, 1234, 150_000, 299_999):
        assert kth_smallest(df, "v", k, small=1000) == values[k - 1]


def test_lower_median_of_distinct(spark):
    df = spark.createDataFrame([(s,) for s in [5, 1, 3, 3, 9, 7]], "seq bigint")
    assert lower_median_distinct(df, "seq") == 5
    df2 = spark.createDataFrame([(s,) for s in [1, 2, 3]], "seq bigint")
    assert lower_median_distinct(df2, "seq") == 2


def test_leaderboard_changes_fixture(spark):
    # Updates A=5, B=3, C=3, C=4, A=0 with a board of two.
    updates = [(1, "A", 5), (2, "B", 3), (3, "C", 3), (4, "C", 4), (5, "A", 0)]
    log = spark.createDataFrame(updates, "seq bigint, name string, n bigint")

    def board_at(seq):
        return H.board(H.current_counts(log.where(F.col("seq") <= seq)), 2)

    assert [(r.name, r.n) for r in board_at(5).orderBy("pos").collect()] == [("C", 4), ("B", 3)]
    changes = {r.name: r.n for r in H.board_changes(board_at(4), board_at(5)).collect()}
    assert changes == {"A": 0, "B": 3}
    assert {r.name: r.n for r in H.board_changes(board_at(3), board_at(4)).collect()} == {"B": 0, "C": 4}


def test_latest_counts_ignore_arrival_order(spark):
    log = spark.createDataFrame([(6, "X", 0), (5, "X", 3), (5, "X", 3), (2, "Y", 1)], "seq bigint, name string, n bigint")
    assert {r.name: r.n for r in H.current_counts(log).collect()} == {"Y": 1}


def test_top_pairs_orders_by_count_then_topic(spark):
    # Ties at the cut, an empty topic, a repeated topic, and lists shorter than k.
    lists = [
        (1, [("b", 3), ("a", 3), ("", 5), ("c", 1), ("a", 2)]),
        (2, [("x", 1)]),
        (3, []),
    ]
    df = spark.createDataFrame(lists, "g int, pairs array<struct<topic: string, n: bigint>>")
    got = {r.g: [(p.topic, p.n) for p in r.top] for r in df.select("g", P.top_pairs("pairs", 3).alias("top")).collect()}
    want = {g: sorted(ps, key=lambda p: (-p[1], p[0]))[:3] for g, ps in lists}
    assert got == want
    assert got[1] == [("", 5), ("a", 3), ("b", 3)]


def test_day_over_day_uses_the_calendar_day_before(spark, tmp_path):
    # Made-up records: A on days 1, 2 and 4 (a gap on day 3), B only on day 2,
    # a repeated row, a record with no name list and one without a date.
    def at(day, hour=12):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    rows = [
        ("r1", at(1), "A,10;A,20"),
        ("r2", at(2, 0), "A,5;B,7"),
        ("r2", at(2, 0), "A,5;B,7"),
        ("r3", at(2, 23), "A,1"),
        ("r4", at(4), "A,3"),
        ("r5", at(4), None),
        ("r6", None, "B,1"),
    ]
    table = pa.table(
        {
            "gkgrecordid": pa.array([r[0] for r in rows], pa.string()),
            "date": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
            "all_names": pa.array([r[2] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, str(tmp_path / "gkg_records.parquet"))
    got = {(r.day.day, r.topic): (r.n, r.prev_n, r.change) for r in daily.topic_day_over_day(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "A"): (2, 0, 2),
        (2, "A"): (3, 2, 1),
        (2, "B"): (2, 0, 2),
        (4, "A"): (1, 0, 1),
    }

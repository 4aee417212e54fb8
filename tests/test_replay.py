"""The bounded replace-the-minimum board against a direct replay."""

import os
import random

import pyarrow.parquet as pq

from mentionflow.operators.replay import replay_bounded_board
from tests.conftest import data_root

SCHEMA = "seq bigint, name string, n bigint"


def brute_force_board(rows, k):
    """Straight replay: one pass in seq order, minimum found by a full scan."""
    board = {}
    for _, name, n in sorted({r[0]: r for r in rows}.values()):
        if name in board:
            board[name] = n
        elif len(board) < k:
            board[name] = n
        else:
            low = min(board.items(), key=lambda e: (e[1], e[0]))
            if n > low[1]:
                del board[low[0]]
                board[name] = n
    return sorted(board.items())


def _run(spark, rows, k, chunk_rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted((r.name, r.n) for r in replay_bounded_board(spark, df, k, chunk_rows=chunk_rows).collect())


def test_small_board_rules(spark):
    rows = [
        (1, "a", 5),
        (2, "b", 3),
        (3, "c", 0),  # joins at zero while the board has room
        (4, "d", 1),  # full: beats the minimum c=0
        (5, "e", 1),  # ties the minimum d=1 and is ignored
        (6, "a", 0),  # a name on the board keeps its place at zero
        (7, "f", 2),  # replaces a=0
        (7, "f", 2),  # a copy of the same update
    ]
    assert _run(spark, rows, 3, 2) == [("b", 3), ("d", 1), ("f", 2)] == brute_force_board(rows, 3)


def test_minimum_ties_go_to_smallest_code_point(spark):
    # "Z" < "a" < "é" by code point.
    rows = [(1, "é", 4), (2, "a", 4), (3, "Z", 4), (4, "q", 5)]
    assert _run(spark, rows, 3, 100) == [("a", 4), ("q", 5), ("é", 4)]


def test_random_changelog_across_chunks(spark):
    rng = random.Random(7)
    names = [f"n{i}" for i in range(40)]
    rows = []
    for seq in rng.sample(range(10_000), 3000):
        rows.append((seq, rng.choice(names), rng.randint(0, 30)))
    rows += rng.sample(rows, 200)  # redelivered copies
    expected = brute_force_board(rows, 10)
    assert _run(spark, rows, 10, 97) == expected
    assert _run(spark, rows, 10, 1_000_000) == expected


def test_changelog_table_matches_direct_replay(spark):
    path = os.path.join(data_root(), "sf0.01", "count_changelog.parquet")
    t = pq.read_table(path, columns=["seq", "name", "n"]).to_pydict()
    rows = list(zip(t["seq"], t["name"], t["n"]))
    df = spark.read.parquet(path)
    got = sorted((r.name, r.n) for r in replay_bounded_board(spark, df, 100, chunk_rows=500).collect())
    assert got == brute_force_board(rows, 100)
    assert len(got) <= 100

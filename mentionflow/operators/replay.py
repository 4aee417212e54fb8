"""Replay of the bounded top-k board that replaces its minimum.

A live board that holds at most `k` names and, when full, swaps its smallest
entry for a larger newcomer, depends on the order of every update, so it is
not a fold Spark can split by key. The replay keeps that order without
putting the whole changelog into one task or the driver:

1. the changelog, one row per distinct position, is range-partitioned by
   position into chunks of a bounded size and written once to a table in the
   shared checkpoint folder, so a lost executor only costs a retry;
2. the chunks are then visited in position order, one small job each; a job
   reads only its chunk (partition pruning), sorts it inside one task and
   runs the board over it, starting from the board the previous chunk left.

Only the board itself, at most `k` rows, travels between jobs.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.session import new_work_dir

BOARD_SCHEMA = "name string, n bigint"
DEFAULT_CHUNK_ROWS = 4_000_000


class BoundedBoard:
    """The board itself: name -> count, plus a lazily cleaned min-heap.

    The minimum entry is the smallest count, ties to the smallest name by
    code point, which is Python's own string order.
    """

    def __init__(self, k: int, entries=()):
        self.k = k
        self.counts: dict[str, int] = dict(entries)
        self._rebuild()

    def _rebuild(self) -> None:
        self.heap = [(n, name) for name, n in self.counts.items()]
        heapq.heapify(self.heap)

    def _minimum(self):
        heap, counts = self.heap, self.counts
        while heap:
            n, name = heap[0]
            if counts.get(name) == n:
                return n, name
            heapq.heappop(heap)
        return None

    def update(self, name: str, n: int) -> None:
        counts = self.counts
        if name in counts:
            counts[name] = n
            heapq.heappush(self.heap, (n, name))
            if len(self.heap) > 8 * self.k + 64:
                self._rebuild()
        elif len(counts) < self.k:
            counts[name] = n
            heapq.heappush(self.heap, (n, name))
        else:
            low_n, low_name = self._minimum()
            if n > low_n:
                heapq.heappop(self.heap)
                del counts[low_name]
                counts[name] = n
                heapq.heappush(self.heap, (n, name))

    def entries(self) -> list[tuple[str, int]]:
        return list(self.counts.items())


def _run_chunk(start: list[tuple[str, int]], k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        board = BoundedBoard(k, start)
        seen = False
        for batch in batches:
            seen = seen or len(batch) > 0
            for name, n in zip(batch["name"].tolist(), batch["n"].tolist()):
                board.update(name, int(n))
        if seen:
            entries = board.entries()
            yield pd.DataFrame({"name": [e[0] for e in entries], "n": [e[1] for e in entries]})

    return run


def replay_bounded_board(
    spark: SparkSession, changelog: DataFrame, k: int = 100, seq: str = "seq", chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """The final board of the bounded replace-the-minimum board.

    `changelog` holds (seq, name, n); rows sharing a `seq` are copies of one
    update and count once. Updates run in ascending `seq`: a name on the board
    takes the new count (0 included); a new name joins while the board has
    fewer than `k` entries; otherwise it replaces the minimum entry only if
    its count is larger. Returns (name, n), at most `k` rows.
    """
    updates = changelog.select(F.col(seq).alias("seq"), "name", "n").dropDuplicates(["seq"])
    total = updates.count()
    chunks = max(1, math.ceil(total / chunk_rows))
    path = f"{new_work_dir(spark, 'bounded-board')}/updates"
    (
        updates.repartitionByRange(chunks, "seq")
        .withColumn("chunk", F.spark_partition_id())
        .write.partitionBy("chunk")
        .parquet(path)
    )
    table = spark.read.parquet(path)
    present = sorted(r.chunk for r in table.select("chunk").distinct().collect())
    board: list[tuple[str, int]] = []
    for chunk in present:
        part = table.where(F.col("chunk") == chunk).coalesce(1).sortWithinPartitions("seq").select("name", "n")
        rows = part.mapInPandas(_run_chunk(board, k), BOARD_SCHEMA).collect()
        if rows:
            board = [(r.name, r.n) for r in rows]
    return spark.createDataFrame(board, BOARD_SCHEMA)

"""Exact search for the vectors with the highest inner product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.session import new_work_dir
from mentionflow.sources.tables import read_table

#: Vectors in a block.
BLOCK = 64
#: Numbers in the queries that go to every task at once (8 bytes each); more queries take further passes.
GROUP_NUMBERS = 2_000_000
#: A vector's numbers become whole multiples of 1 / SCALE.
SCALE = 256

#: Stands for "no vector yet"; real scores are above it.
NONE = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def whole_numbers(batch: pa.RecordBatch, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled, rounded down numbers of the usable vectors, shorter ones filled up with zeros."""
    lists = batch.column("embedding")
    usable = lists.is_valid().to_numpy(zero_copy_only=False)
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    bounds = np.append(0, np.cumsum(sizes))
    wrong = np.append(0, np.cumsum(~np.isfinite(values)))
    usable &= wrong[bounds[1:]] == wrong[bounds[:-1]]
    table = np.zeros((len(sizes), int(sizes.max(initial=0))))
    row = np.repeat(np.arange(len(sizes)), sizes)
    with np.errstate(over="ignore", invalid="ignore"):
        table[row, np.arange(len(values)) - bounds[row]] = np.nan_to_num(np.floor(values * scale))
    return batch.column("vec_id").to_numpy()[usable], table[usable]


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products as 64-bit numbers; larger ones become the largest there is."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(queries) @ exact(vectors).T, int(NONE) + 1, int(HIGHEST)).astype(np.int64)


class Best:
    """The k best vectors of every query so far, the best first; of equal scores, the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.queries, self.query_ids = queries, ids
        self.scores = np.full((len(ids), k), NONE)
        self.ids = np.full((len(ids), k), HIGHEST)

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries in `rows` with all vectors of a block."""
        scores = inner_products(self.queries[rows], vectors)
        scores[self.query_ids[rows, None] == ids] = NONE
        good = (scores >= self.scores[rows, -1:]).any(1)
        rows, k = rows[good], self.scores.shape[1]
        scores = np.concatenate([self.scores[rows], scores[good]], 1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], 1)
        order = np.lexsort((~scores, ids))  # an id that occurs repeatedly counts once, with its highest score
        scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = NONE
        order = np.lexsort((ids, ~scores))[:, :k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search blocks of consecutive vectors, for each query in the order of what they can reach at most.

        The largest and smallest number that a block has at each position bound its scores. Once the bound
        falls below a query's k-th score, the query is done with all blocks that are left.
        """
        starts = np.arange(0, len(ids), BLOCK)
        width = min(self.queries.shape[1], vectors.shape[1])
        if not len(starts) or not len(self.query_ids):
            return
        most, least = np.maximum.reduceat(vectors, starts)[:, :width], np.minimum.reduceat(vectors, starts)[:, :width]
        queries = self.queries[:, :width]
        with np.errstate(over="ignore", invalid="ignore"):
            bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
            # Exact up to 2^53. Beyond, rounding and overflow must not cut anything off.
            bounds = np.nan_to_num(bounds + np.abs(bounds) * 1e-9, nan=np.inf, posinf=np.inf)
        order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, 1)
        low, step = 0, 1
        while low < len(starts):
            open_rows, places = np.nonzero(bounds[:, low : low + step] >= self.scores[:, -1:])
            if not len(open_rows):
                break
            blocks = order[open_rows, low + places]
            by_block = np.argsort(blocks, kind="stable")
            for rows in np.split(by_block, np.flatnonzero(np.diff(blocks[by_block])) + 1):
                start = starts[blocks[rows[0]]]
                self.add(open_rows[rows], ids[start : start + BLOCK], vectors[start : start + BLOCK])
            low, step = low + step, 2 * step


def _search_all(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, scale: float) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*shared.value, k)
        for batch in batches:
            best.search(*whole_numbers(batch, scale))
        found = best.scores != NONE
        columns = [np.repeat(best.query_ids, found.sum(1)), best.ids[found], best.scores[found]]
        yield pa.RecordBatch.from_arrays([pa.array(values) for values in columns], ["query_id", "vec_id", "score"])

    found = vectors.mapInArrow(search, "query_id long, vec_id long, score long")
    scores = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = SCALE) -> DataFrame:
    """For each query, the k vectors with the highest inner product: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id (a whole number) and embedding (a list of numbers), and other columns don't
    matter. Each number x counts as floor(scale * x). A query is never its own result, ties go to smaller
    ids, and an id that occurs several times is one vector with its highest score. Vectors that are null or
    hold nulls, infinities or NaN are left out, as are rows without an id; a shorter vector is filled up
    with zeros. Fewer than k results come back if there are no more vectors.

    All vectors are compared with the queries where they lie. The queries travel instead, in groups of
    bounded size, each in a pass of its own.
    """
    vectors, queries = (t.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null") for t in (vectors, queries))
    spark, path = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-search")
    numbers = queries.agg(F.sum(F.greatest(F.size("embedding"), F.lit(1)))).first()[0] or 0
    groups = 1 + numbers // GROUP_NUMBERS
    for group in range(groups):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        batch = chosen.to_batches()[0] if len(chosen) else pa.RecordBatch.from_pylist([], chosen.schema)
        _search_all(vectors, *whole_numbers(batch, scale), k, scale).write.parquet(f"{path}/pass={group}")
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(f"{path}/pass=*")


def nearest_vectors(spark: SparkSession, base: str, every: int = 50) -> DataFrame:
    """The five highest inner products of every 50th vector by id with all others."""
    vectors = read_table(spark, base, "embeddings")
    return highest_products(vectors, vectors.where(F.col("vec_id") % every == 0))

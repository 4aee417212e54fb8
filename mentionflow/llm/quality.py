"""Document quality scores learnt from preference pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.storage import stored
from mentionflow.llm.words import BLANKS, mix, small_batches, split_words, text_bytes
from mentionflow.operators.selection import kth_smallest
from mentionflow.sources.tables import read_table

#: Strengths are compared between this many bins; within one, the mean counts.
BINS = 64
#: The weight of the squared weights beside the mean loss of the pairs.
PENALTY = 1e-3
#: The score at which a document counts as good.
CUT = 0.3

BYTE_CLASSES = {
    "symbols": b"#*$%&|<>{}[]^~\\=+@_",
    "pipes": b"|",
    "shouts": b"!",
    "capitals": bytes(range(0x41, 0x5B)),
    "digits": bytes(range(0x30, 0x3A)),
    "stops": b".,;:?",
    "newlines": b"\n",
}
FEATURES = [*BYTE_CLASSES, "word_length", "log_words", "distinct_words", "same_as_previous", "repeated_runs"]


def text_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text: rates of characters, and how varied its words are.

    An empty or null text has zeros.
    """
    data, bounds = text_bytes(column)
    words = split_words(column, BLANKS)
    counts = np.diff(words.bounds)
    per_word = 1 / np.maximum(counts, 1)
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(column), len(FEATURES)))
    for k, members in enumerate(BYTE_CLASSES.values()):
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        if len(filled):
            out[filled, k] = np.add.reduceat(table[data], bounds[:-1][filled], dtype=np.int64)
    out[:, : len(BYTE_CLASSES)] = np.minimum(out[:, : len(BYTE_CLASSES)] * per_word[:, None], 8)
    owner = np.repeat(np.arange(len(column)), counts)

    bits = np.uint64(64 - max(1, int(len(column)).bit_length()))

    def distinct(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        keys = np.sort((texts.astype(np.uint64) << bits) | (hashes >> (np.uint64(64) - bits)))
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        return np.bincount((keys[first] >> bits).astype(np.int64), minlength=len(column))

    pair = np.flatnonzero(owner[1:] == owner[:-1])
    runs = mix(words.hashes[pair] * np.uint64(3) + words.hashes[pair + 1])
    k = len(BYTE_CLASSES)
    out[:, k] = np.minimum(np.diff(bounds) * per_word, 50)
    out[:, k + 1] = np.log1p(counts)
    out[:, k + 2] = distinct(words.hashes, owner) * per_word
    out[:, k + 3] = np.bincount(owner[pair][words.hashes[pair] == words.hashes[pair + 1]], minlength=len(column)) * per_word
    out[:, k + 4] = 1 - (distinct(runs, owner[pair]) + 1) / np.maximum(counts, 1)
    out[counts == 0] = 0
    return out


@dataclass(frozen=True)
class Ranking:
    """Weights of a Bradley-Terry model over standardised features, and the cut of its scores."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.centre) / self.spread, -6, 6)
        return np.hstack([z, z * z])

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.inputs(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the learnt cut becomes CUT."""
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.cut + np.log(CUT / (1 - CUT)), -500, 500)))


def feature_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("features").flatten()).reshape(-1, len(FEATURES))


def total(labelled: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `measure(features, good)` over all batches of labelled documents, added up on the executors."""
    nothing = measure(np.zeros((0, len(FEATURES))), np.zeros(0, int))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = nothing.copy()
        for batch in batches:
            out += measure(feature_rows(batch), np.asarray(batch.column("quality")).astype(int))
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["sums"])

    sums = labelled.mapInArrow(add_up, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums).reshape(nothing.shape))
    return sums.treeAggregate(nothing, np.add, np.add)


def class_sums(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """For bad and for good documents: their number, and the sums of their features and of the squares."""
    values = np.hstack([np.ones((len(good), 1)), features, features**2])
    return np.array([values[good == k].sum(0) for k in (0, 1)])


def bin_sums(ranking: Ranking, middle: float, features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """For bad and good documents of each bin of strengths: the sums of products of their inputs, a constant 1 among them."""
    x = np.hstack([np.ones((len(good), 1)), ranking.inputs(features)])
    place = np.minimum((np.tanh((x[:, 1:] @ ranking.weights - middle) / 8) + 1) / 2 * BINS, BINS - 1).astype(int) + BINS * good
    out = np.zeros((2 * BINS, x.shape[1], x.shape[1]))
    for k in np.unique(place):
        part = x[place == k]
        out[k] = part.T @ part
    return out


def pair_loss(sums: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all pairs of a good and a bad document, with its slope and curvature in the weights."""
    worse, better = (part[part[:, 0, 0] > 0] for part in (sums[:BINS], sums[BINS:]))
    n, m = better[:, 0, 0], worse[:, 0, 0]
    x, y = better[:, 0, 1:], worse[:, 0, 1:]
    gap = (x @ weights / n)[:, None] - (y @ weights / m)[None, :]
    pairs = n.sum() * m.sum()
    miss = np.exp(-np.logaddexp(0, gap))
    bend = miss * (1 - miss)
    loss = n @ np.logaddexp(0, -gap) @ m / pairs + PENALTY / 2 * weights @ weights
    slope = ((miss.T @ n) @ y - (miss @ m) @ x) / pairs + PENALTY * weights
    cross = x.T @ bend @ y
    squares = np.tensordot(bend @ m, better[:, 1:, 1:], 1) + np.tensordot(n @ bend, worse[:, 1:, 1:], 1)
    return loss, slope, (squares - cross - cross.T) / pairs + PENALTY * np.eye(len(weights))


def fit_ranking(labelled: DataFrame, rounds: int = 40) -> Ranking:
    """Learn strengths from all pairs of a good and a bad document among `labelled` (features, quality).

    The chance that one is preferred is logistic in the difference of strengths. Newton's method finds the
    weights; each round reads all documents once, and only sums reach the driver. The cut lies where as many
    documents are below it as are labelled bad. With labels of one kind only, every document is scored
    alike, on that kind's side of the cut.
    """
    sums = total(labelled, class_sums)
    (worse, better), width = sums[:, 0], len(FEATURES)
    mean, squares = np.split(sums[:, 1:].sum(0) / max(worse + better, 1), 2)
    spread = np.maximum(np.sqrt(np.maximum(squares - mean**2, 0)), 1e-6)
    weights = np.zeros(2 * width)
    if not worse or not better:
        return Ranking(mean, spread, weights, 1.0 if worse else -1.0)
    step, lowest, centre = np.zeros(2 * width), np.inf, np.zeros(2 * width)
    for _ in range(rounds):
        trial = Ranking(mean, spread, weights + step, 0.0)
        sums = total(labelled, partial(bin_sums, trial, float(centre @ trial.weights)))
        centre = sums[:, 0, 1:].sum(0) / (worse + better)
        loss, slope, curvature = pair_loss(sums, trial.weights)
        if loss > lowest + 1e-4:
            step = step / 2
            continue
        weights, lowest = trial.weights, loss
        step = -np.linalg.solve(curvature, slope)
        if -slope @ step < 1e-7:
            break
    ranking = Ranking(mean, spread, weights, 0.0)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(ranking.strength(feature_rows(batch)))], ["strength"])

    ordered = labelled.mapInArrow(strengths, "strength double")
    cut = np.mean([kth_smallest(ordered, "strength", int(worse) + k) for k in (0, 1)])
    return Ranking(mean, spread, weights, float(cut))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality and compare it with the cut.

    `labels` has (doc_id, quality), 1 for good and 0 for bad; rows with nulls or unknown ids are
    ignored, and so are labels of documents held out for tests, those whose CRC-32 of the id as text
    is divisible by 5. Returns (doc_id, held_out, score, predicted), a row for each row of `docs`.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = text_features(batch.column("text"))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    described = stored(docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, features array<double>"), "features")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = labels.select("doc_id", "quality").dropna().where(~held_out)
    labelled = known.where("quality in (0, 1)").join(described, "doc_id").select("features", F.col("quality").cast("int").alias("quality"))
    ranking = fit_ranking(stored(labelled, "labelled-features"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ranking.score(feature_rows(batch)))], ["doc_id", "score"])

    scored = described.mapInArrow(rate, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def rate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    return quality_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels"))

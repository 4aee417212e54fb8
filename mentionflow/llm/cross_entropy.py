"""Scores documents by how much better a target model predicts them than a background model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.storage import stored
from mentionflow.llm.words import BLANKS, mix, small_batches, split_words
from mentionflow.sources.tables import read_table

#: The word that closes every text and comes before its first.
END = np.uint64(0)
#: How many observations the lower-order estimate counts for.
PRIOR = 20.0
#: Documents whose distinct words and pairs are counted together before they are sent.
BLOCK_DOCS = 2000
#: Words of text whose counts one task adds up.
RANGE_WORDS = 1 << 21


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers of up to 64 bits, compressed. Bytes of equal weight lie together, so small numbers take little room."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


@dataclass
class Block:
    """Some documents' words as numbers in a list of distinct words, one text after another, with END after each text that has any."""

    doc_ids: pa.Array
    is_target: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_row(cls, rows: pa.RecordBatch | pa.Table, k: int) -> Block:
        ids, sizes = (rows.column(c)[k].values for c in ("doc_ids", "sizes"))
        is_target = np.zeros(len(ids), bool)
        if "targets" in rows.schema.names:
            is_target[rows.column("targets")[k].as_py() or []] = True
        words, tokens = (unpack(rows.column(c)[k].as_py()) for c in ("words", "tokens"))
        return cls(ids, is_target, sizes.to_numpy(), words, tokens.astype(np.int64))

    @cached_property
    def lengths(self) -> np.ndarray:
        """Words and end of each text that has words."""
        return self.sizes[self.sizes > 0] + 1

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of neighbours, as the numbers of both words, and the pair that each token ends."""
        before = np.roll(self.tokens, 1)  # the end of one text stands before the next, and the last before the first
        codes, at = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        return codes // max(1, len(self.words)), codes % max(1, len(self.words)), at

    @cached_property
    def keys(self) -> np.ndarray:
        """A hash for each distinct word, then for each distinct pair."""
        first, second, _ = self.pairs
        return np.concatenate([mix(self.words + np.uint64(1)), mix(mix(self.words[first]) * np.uint64(3) + self.words[second])])

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each key occurs in all documents of the block and in its target documents."""
        chosen = np.repeat(self.is_target[self.sizes > 0], self.lengths)
        n, (first, _, at) = len(self.words), self.pairs
        count = lambda keep: np.concatenate([np.bincount(self.tokens[keep], minlength=n), np.bincount(at[keep], minlength=len(first))])
        return count(slice(None)), count(chosen)

    def losses(self, counts: np.ndarray, totals: list[int]) -> np.ndarray:
        """The background's and the target's mean loss in nats per token of each text that has words.

        `counts` has both models' counts of each key in the corpus, `totals` those of all tokens.
        """
        n, (first, second, at) = len(self.words), self.pairs
        out, word = np.zeros((2, len(self.lengths))), 0.0
        for k, prior in enumerate((0.0, PRIOR) if len(self.lengths) else ()):
            word = (counts[k, :n] + prior * word) / (totals[k] + prior)
            pair = (counts[k, n:] + PRIOR * word[second]) / (counts[k, first] + PRIOR)
            out[k] = np.add.reduceat(-np.log(pair)[at], np.cumsum(self.lengths) - self.lengths) / self.lengths
        return out


def text_blocks(docs: DataFrame) -> DataFrame:
    """(doc_ids, sizes, words, tokens, block): the documents in blocks of BLOCK_DOCS at most, and a number for each block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BLOCK_DOCS):
            found = split_words(batch.column("text"), BLANKS)
            sizes = np.diff(found.bounds)
            words, tokens, times = np.unique(np.insert(found.hashes, found.bounds[1:][sizes > 0], END), return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")  # frequent words get small numbers, which take less room
            lists = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), x) for x in (batch.column("doc_id"), pa.array(sizes))]
            packed = [pa.array([pack(x)]) for x in (words[order], np.argsort(order)[tokens])]
            yield pa.RecordBatch.from_arrays([*lists, *packed], ["doc_ids", "sizes", "words", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.select("doc_id", "text").mapInArrow(read, f"doc_ids array<{kind}>, sizes array<bigint>, words binary, tokens binary")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def with_targets(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """The blocks with `targets`, the places of target documents in each. Only ids are moved to find them, not texts."""
    places = blocks.select("block", F.posexplode("doc_ids").alias("at", "doc_id"))
    found = places.join(targets.select("doc_id"), "doc_id", "left_semi").groupBy("block").agg(F.collect_list("at").alias("targets"))
    return blocks.join(stored(found, "targets"), "block", "left")


def token_totals(blocks: DataFrame) -> list[int]:
    """Words and ends of all texts, and of those of target documents."""
    none, length = F.lit(0).cast("long"), lambda size: F.when(size > 0, size + 1).otherwise(0)
    every = F.aggregate("sizes", none, lambda total, size: total + length(size))
    some = F.aggregate("targets", none, lambda total, at: total + length(F.get("sizes", at)))
    return [total or 0 for total in blocks.agg(F.sum(every), F.sum(some)).first()]


def corpus_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """(block, part, background, target): the corpus's counts of each block's keys, in ascending order of the keys.

    Keys are dealt to tasks by ranges. A block sends each of its keys once, however often it occurs
    there, so a very common word or pair doesn't gather in one place. Of ascending keys, only the steps are sent.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, number in enumerate(batch.column("block")):
                block = Block.of_row(batch, k)
                order = np.argsort(block.keys)
                keys = block.keys[order]
                part = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.diff(part, prepend=-1))
                cut = lambda values: np.split(values, first[1:]) if len(first) else []
                steps = [pack(np.diff(x, prepend=np.uint64(0))) for x in cut(keys)]
                packed = [steps, *([pack(x) for x in cut(count[order])] for count in block.counts())]
                columns = [pa.repeat(number, len(first)), pa.array(part[first]), *(pa.array(x, pa.binary()) for x in packed)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "part", "steps", "background", "target"])

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(x), dtype=np.uint64) for x in table["steps"].to_pylist()]
        cuts = np.cumsum([len(x) for x in keys])[:-1]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = []
        for model in ("background", "target"):
            count = np.bincount(at, np.concatenate([unpack(x) for x in table[model].to_pylist()]), len(distinct))
            sums.append(pa.array([pack(x) for x in np.split(count[at], cuts)], pa.binary()))
        return pa.table({"block": table["block"], "part": table["part"], "background": sums[0], "target": sums[1]})

    sent = blocks.mapInArrow(send, "block long, part long, steps binary, background binary, target binary")
    return sent.groupBy("part").applyInArrow(add_up, "block long, part long, background binary, target binary")


def cross_entropy_difference(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Score every document against the documents named in `targets` (doc_id).

    Two models of word pairs with the same vocabulary are counted, one over the target documents and
    one over all. Words are what white space separates, without case. Pairs fall back on single words
    where they were seen too rarely, and the target's words on the background's.

    Returns doc_id, n_tokens (words), the mean loss in nats per word by each model (`target_loss`,
    `background_loss`) and their difference `score`: the lower, the more a document resembles the
    targets. The end of a text counts as a word in the means. Texts without words, or null, have null
    losses. Rows with the same doc_id are scored one by one.

    The counts of words and pairs grow with the corpus and stay distributed: each block of documents
    asks for those of its own.
    """
    blocks = stored(text_blocks(docs), "blocks")
    marked = with_targets(blocks, targets)
    totals = token_totals(marked)
    counts = corpus_counts(marked, 1 + totals[0] // RANGE_WORDS)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        block, answers = Block.of_row(left, 0), right.sort_by("part")
        filled, found = block.sizes > 0, np.zeros((2, len(block.keys)))
        if filled.any():
            found[:, np.argsort(block.keys)] = [np.concatenate([unpack(x) for x in answers[model].to_pylist()]) for model in ("background", "target")]
        losses = np.zeros((2, len(filled)))
        losses[:, filled] = block.losses(found, totals)
        background, target = (pa.array(x, mask=~filled) for x in losses)
        return pa.table({"doc_id": block.doc_ids, "n_tokens": block.sizes, "target_loss": target, "background_loss": background})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Cross-entropy difference of all documents, with those labelled good as the target."""
    good = read_table(spark, base, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, base, "documents"), good)

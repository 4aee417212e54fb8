"""Finds benchmark passages in documents with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.storage import stored
from mentionflow.llm.words import PUNCTUATION, small_batches, split_words
from mentionflow.sources.tables import read_table

WINDOW = 13
#: Words in one shard of the index, unless a single document has more.
SHARD_WORDS = 1 << 20
#: Benchmark items that are looked up at once, which bounds what each task receives.
BLOCK_ITEMS = 20_000


def positional_index(docs: DataFrame) -> DataFrame:
    """An inverted index of all words, in shards of whole documents.

    Each row is a shard: its documents (`doc_ids`) and where their words begin (`bounds`, one entry
    more), the hashes of its words in order (`terms`), and for the k-th of them the ascending word
    positions `positions[ends[k - 1]:ends[k]]`. Null texts have no words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text"), PUNCTUATION)
            low = 0
            while low < len(batch):
                high = int(np.searchsorted(words.bounds, words.bounds[low] + SHARD_WORDS, "right")) - 1
                high = min(max(high, low + 1), len(batch))
                hashes = words.hashes[words.bounds[low] : words.bounds[high]]
                order = np.argsort(hashes, kind="stable").astype(np.int32)
                ordered = hashes[order]
                ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, len(ordered)).astype(np.int32)[: len(ordered)]
                row = [
                    batch.column("doc_id")[low:high].to_pylist(),
                    words.bounds[low : high + 1] - words.bounds[low],
                    ordered[ends - 1].view(np.int64),
                    ends,
                    order,
                ]
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.list_(t)) for x, t in zip(row, types)], names)
                low = high

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_ids", "bounds", "terms", "ends", "positions"]
    types = [pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    schema = f"doc_ids array<{kind}>, bounds array<bigint>, terms array<bigint>, ends array<int>, positions array<int>"
    return docs.select("doc_id", "text").mapInArrow(index, schema)


def windows_of(texts: list[str | None], width: int) -> list[tuple[int, np.ndarray]]:
    """Runs of `width` words of each text with the text's number; a shorter text that has words is one run."""
    words = split_words(pa.array(texts, pa.string()), PUNCTUATION)
    out = []
    for k, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
        out += [(k, words.hashes[i : min(i + width, b)]) for i in range(a, max(a + 1, b - width + 1)) if b > a]
    return out


def match(lists: list[np.ndarray], within: int | None = None, bounds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last word positions of matches of a phrase, given each of its words' ascending positions.

    Starts from the rarest word and drops candidates with each further list. Exact phrases have every
    word at its own distance from the first. With `within`, all words lie at most so many words from
    the rarest one, in any order, and in the same text; `bounds` has where each text's words begin.
    """
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    at = lists[order[0]].astype(np.int64) - (order[0] if within is None else 0)
    first, last = at, at + len(lists) - 1 if within is None else at
    for k in order[1:]:
        if not len(at):
            break
        have = lists[k]
        place = np.searchsorted(have, at + k if within is None else at)
        after = have[np.minimum(place, len(have) - 1)].astype(np.int64)
        if within is None:
            keep = after == at + k
        else:
            before = have[np.maximum(place - 1, 0)].astype(np.int64)
            text = np.searchsorted(bounds, at, "right")
            ahead = np.where((after >= at) & (after < bounds[text]), after - at, within + 1)
            behind = np.where((before <= at) & (before >= bounds[text - 1]), at - before, within + 1)
            nearest = np.where(ahead < behind, after, before)
            keep = np.minimum(ahead, behind) <= within
            first, last = np.minimum(first, nearest), np.maximum(last, nearest)
        at, first, last = at[keep], first[keep], last[keep]
    return first, last


def find_phrases(index: DataFrame, items: DataFrame, width: int = WINDOW, within: int | None = None) -> DataFrame:
    """Look up every run of `width` words of each item in the index.

    `items` has (item_id, text). Returns a row for each indexed document: doc_id, n_words, `hits`, the
    positions of its words that lie in a match, and `items`, the ids of matched items as ascending
    text. An item without id marks words but is not listed. Items are taken in blocks of bounded
    size, each of which goes to all shards of the index.
    """
    rows = items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator()
    blocks, block = [], []
    for row in rows:
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            blocks.append(block)
            block = []
    blocks += [block] if block or not blocks else []
    index = index.withColumn("shard", F.monotonically_increasing_id())
    if len(blocks) > 1:
        index = stored(index, "index")
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()

    def search(block: list[tuple]) -> DataFrame:
        runs = windows_of([text for _, text in block], width)
        vocabulary = np.unique(np.concatenate([run for _, run in runs])) if runs else np.empty(0, np.uint64)
        phrases = [(item, np.searchsorted(vocabulary, run)) for item, run in runs]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(len(batch)):
                    bounds, terms, ends, positions = (batch.column(c)[k].values.to_numpy() for c in ("bounds", "terms", "ends", "positions"))
                    terms = terms.view(np.uint64)
                    found = np.minimum(np.searchsorted(terms, vocabulary), max(0, len(terms) - 1))
                    there = terms[found] == vocabulary if len(terms) else np.zeros(len(vocabulary), bool)
                    marks, named = np.zeros(bounds[-1] + 1, np.int32), [set() for _ in bounds[1:]]
                    for item, words in phrases:
                        if not there[words].all():
                            continue
                        lists = [positions[ends[t - 1] if t else 0 : ends[t]] for t in found[words]]
                        first, last = match(lists, within, bounds)
                        text = np.searchsorted(bounds, first, "right") - 1
                        whole = (first >= 0) & (last < bounds[np.minimum(text + 1, len(bounds) - 1)])
                        np.add.at(marks, first[whole], 1)
                        np.add.at(marks, last[whole] + 1, -1)
                        for t in set(text[whole].tolist()):
                            named[t].add(block[item][0])
                    hit = np.flatnonzero(np.cumsum(marks[:-1]))
                    cuts = np.searchsorted(hit, bounds)
                    hits = hit - np.repeat(bounds[:-1], np.diff(cuts))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_ids")[k].values,
                            pa.array(np.diff(bounds)),
                            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hits, pa.int32())),
                            pa.array([sorted(x - {None}) for x in named], pa.list_(pa.string())),
                            pa.array([batch.column("shard")[k].as_py()] * len(named), pa.int64()),
                            pa.array(range(len(named)), pa.int32()),
                        ],
                        ["doc_id", "n_words", "hits", "items", "shard", "place"],
                    )

        return index.mapInArrow(scan, f"doc_id {kind}, n_words long, hits array<int>, items array<string>, shard long, place int")

    found = [search(block) for block in blocks]
    if len(found) == 1:
        return found[0].drop("shard", "place")
    merged = reduce(DataFrame.unionAll, found).groupBy("shard", "place")  # not by doc_id, which may be repeated
    parts = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items")}
    merged = merged.agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), parts["hits"], parts["items"])
    return merged.drop("shard", "place")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    Words are compared without case and punctuation, in runs of 13, or whole items if shorter. A
    document is contaminated if a twentieth of its words or more lie in such runs. Returns doc_id,
    n_words, n_hit, n_items, `items_sha256` over the comma-joined ids of the items found, and
    contaminated, for each row of `docs`, also if several have the same id; null texts have no words.
    """
    found = find_phrases(positional_index(docs), benchmark)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def find_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))

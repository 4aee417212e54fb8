"""Groups documents with nearly the same word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.storage import stored
from mentionflow.llm.words import BLANKS, mix, release_memory, shingle_hashes, small_batches, split_words
from mentionflow.operators.graph import connected_components
from mentionflow.sources.tables import read_table

#: Words in a shingle, unless a caller asks for another number.
SHINGLE = 4
#: Texts link when so many percent of the shingles that either has are in both, unless a caller asks for another share.
PERCENT = 85
#: Shingles that a task sends at once, and that one counts at once.
PORTION = 1_000_000
RANGE = 300_000
#: Sets with more than MANY copies are counted once, up to so many sets. This only saves work.
MANY, MANY_SETS = 8, 100_000
#: A shingle is rare if so many sets have it at most.
RARE = 16
#: Sets of at most so many shingles have pairs of frequent ones as keys.
SMALL = 120
#: Sets compared with each other in one task are at most about twice as many, and have twice as many shingles.
BLOCK_SETS, BLOCK_SHINGLES = 800, 300_000
#: Candidate sets, of three numbers each, that may go to every task instead of moving all texts to them.
BROADCAST_SETS = 500_000
#: Pairs of sets with a common shingle that are counted at once.
PAIRS = 500_000
#: Bits of a shingle's hash; the others number the texts of a batch.
TOKEN_BITS = np.uint64(48)
TOKEN = (np.uint64(1) << TOKEN_BITS) - np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as ascending 48-bit hashes, and the bounds of each text's."""
    runs = shingle_hashes(split_words(column, BLANKS), width)
    owner = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(runs.bounds))
    keys = np.sort((owner << TOKEN_BITS) | (runs.hashes >> np.uint64(16)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys & TOKEN, np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << TOKEN_BITS)


def digests(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set as a whole."""
    sums = np.append(np.uint64(0), np.cumsum(mix(tokens + np.uint64(1)), dtype=np.uint64))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a set of each size shares at least with any set that it is linked with."""
    return -(-sizes * percent // 100)


def _send_shingles(width: int, ranges: int, firsts: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals the shingles of many texts at a time to ranges of hashes.

    Each is sent as its hash and the number of its text in the portion. A row of its own lists the texts' sets.
    `firsts` names the document that counts for some sets.
    """
    often = np.array(sorted(firsts), np.int64)

    def portion(values: list[np.ndarray], sets: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        values, sets, sizes = np.sort(np.concatenate(values)), np.concatenate(sets), np.concatenate(sizes)
        name = int(mix(np.bitwise_xor.reduce(sets.view(np.uint64), keepdims=True)).view(np.int64)[0])
        cuts = np.searchsorted(values, np.array([(k << 64) // ranges for k in range(ranges)], np.uint64))
        cuts = np.append(cuts, len(values))
        used = np.flatnonzero(np.diff(cuts))
        lists = lambda array, kind: pa.ListArray.from_arrays(pa.array([0] * len(used) + [0, len(array)], pa.int32()), pa.array(array, kind))
        tokens = pa.ListArray.from_arrays(pa.array([*cuts[used], len(values), len(values)], pa.int32()), pa.array(values.view(np.int64)))
        columns = [pa.array([*used, name % ranges], pa.int64()), pa.array([name] * (len(used) + 1)), tokens, lists(sets, pa.int64()), lists(sizes, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["range", "portion", "tokens", "sets", "sizes"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, sets, sizes, texts, held = [], [], [], 0, 0
        for batch in small_batches(batches):
            tokens, bounds = shingle_sets(batch.column("text"), width)
            if texts + len(batch) > 1 << 16 or held > PORTION:
                yield portion(values, sets, sizes)
                values, sets, sizes, texts, held = [], [], [], 0, 0
            names, lengths = digests(tokens, bounds), np.diff(bounds)
            repeated = np.zeros(len(batch), bool)
            for k in np.flatnonzero(np.isin(names, often)):
                repeated[k] = batch.column("doc_id")[int(k)].as_py() != firsts[int(names[k])]
            place = np.repeat(np.arange(texts, texts + len(batch), dtype=np.uint64), lengths)
            values.append(((tokens << np.uint64(16)) | place)[~np.repeat(repeated, lengths)])
            sets.append(names)
            sizes.append(np.where(repeated, 0, lengths))
            texts, held = texts + len(batch), held + len(tokens)
        if texts:
            yield portion(values, sets, sizes)

    return send


def _count_shingles(table: pa.Table) -> pa.Table:
    """The shingles of a range that several sets have, with their number. Rows that list sets pass unchanged."""
    lists = table["tokens"].combine_chunks()
    bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    values = lists.flatten().to_numpy().view(np.uint64)
    _, place, counts = np.unique(values >> np.uint64(16), return_inverse=True, return_counts=True)
    shared = counts[place] > 1
    cuts = pa.array(np.append(0, np.cumsum(shared))[bounds], pa.int32())
    tokens = pa.ListArray.from_arrays(cuts, pa.array(values[shared].view(np.int64)))
    return pa.table({"portion": table["portion"], "tokens": tokens, "counts": pa.ListArray.from_arrays(cuts, pa.array(counts[place][shared])), "sets": table["sets"], "sizes": table["sizes"]})


def _choose_keys(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Keys of a portion's sets, of which any two linked sets have one in common.

    Linked sets share most shingles, so they share one of the first few in any order, and two if these are one
    more. The rarest come first. Those that few sets have are keys by themselves, and frequent ones are in pairs.
    Larger sets would have too many pairs, so all of their first shingles are keys by themselves. Sets with
    enough shingles of their own have no keys.
    """

    def choose(table: pa.Table) -> pa.Table:
        values, counts, sets, sizes = (table[c].combine_chunks().flatten().to_numpy() for c in ("tokens", "counts", "sets", "sizes"))
        values = values.view(np.uint64)
        text, token = (values & np.uint64(0xFFFF)).astype(np.int64), values >> np.uint64(16)
        order = np.lexsort((token, counts, text))
        text, token, counts = text[order], token[order], counts[order]
        shared = np.bincount(text, minlength=len(sizes))
        place = np.arange(len(text)) - np.repeat(np.cumsum(shared) - shared, shared) + (sizes - shared)[text]
        first = (sizes - needed(sizes, percent) + 1)[text]
        large, rare = sizes[text] >= SMALL * percent // 100, counts <= RARE
        alone = (rare & (place <= first)) | (large & (place < first))
        keys, owners = [mix(token[alone])], [text[alone]]
        paired = ~rare & (place <= first) & (sizes[text] <= SMALL)
        text, token = text[paired], token[paired]
        cuts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.empty(0, np.int64)
        for low, high in zip(cuts, np.append(cuts[1:], len(text))):
            a, b = np.triu_indices(high - low, 1)
            tokens = np.sort(token[low:high])
            keys.append(mix(mix(tokens[a]) + tokens[b]))
            owners.append(np.full(len(a), text[low]))
        return pa.table({"key": np.concatenate(keys).view(np.int64), "set_id": sets[np.concatenate(owners)]})

    return choose


def candidate_edges(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """(src, dst): sets that have a key in common, each joined to the smallest one with that key."""
    shingles = described.agg(F.sum("n_shingles")).first()[0] or 0
    copied = described.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY)
    firsts = {row.set_id: row.doc_id for row in copied.orderBy(F.desc("n"), "set_id").limit(MANY_SETS).collect()}
    kinds = "portion long, tokens array<bigint>, {}sets array<bigint>, sizes array<bigint>"
    sent = docs.mapInArrow(_send_shingles(width, 1 + shingles // RANGE, firsts), "range long, " + kinds.format(""))
    counted = sent.groupBy("range").applyInArrow(_count_shingles, kinds.format("counts array<bigint>, "))
    keys = stored(counted.groupBy("portion").applyInArrow(_choose_keys(percent), "key long, set_id long"), "keys")
    smallest = keys.groupBy("key").agg(F.min("set_id").alias("dst"), F.max("set_id").alias("_last")).where("dst <> _last")
    return keys.join(smallest, "key").where("set_id <> dst").select(F.col("set_id").alias("src"), "dst").distinct()


def verified_links(sizes: np.ndarray, tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is linked with directly or through others, by exact comparison."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), [len(t) for t in tokens])
    _, column, members = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    owner, starts = owner[order], np.append(0, np.cumsum(members))
    common = np.zeros((n, n), np.float32)
    for count in range(2, 17):  # shingles of few sets: count their pairs
        first, (a, b) = starts[:-1][members == count], np.triu_indices(count, 1)
        for low in range(0, len(first), PAIRS // len(a)):
            rows = owner[first[low : low + PAIRS // len(a), None] + np.arange(count)]
            pairs, times = np.unique(rows[:, a] * n + rows[:, b], return_counts=True)
            common.ravel()[pairs] += times
    common += common.T
    many = np.flatnonzero(members > 16)
    for low in range(0, len(many), 2048):  # shingles of many sets: multiply membership tables
        table = np.zeros((n, 2048), np.float32)
        for k, c in enumerate(many[low : low + 2048]):
            table[owner[starts[c] : starts[c + 1]], k] = 1
        common += table @ table.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    first = np.full(n, -1)
    for k in range(n):
        if first[k] < 0:
            reached = np.zeros(n, bool)
            front = np.array([k])
            while len(front):
                reached[front] = True
                front = np.flatnonzero(linked[front].any(0) & ~reached)
            first[reached] = k
    return first


def linked_sets(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """(src, dst): exact links that connect the sets of each candidate group.

    `groups` has (doc_id, set_id, n_shingles, candidates). Large groups are cut into blocks, and every two blocks
    are compared in a task of their own.
    """
    blocks = groups.groupBy("candidates").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    wanted = groups.drop("n_shingles")
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if groups.count() <= BROADCAST_SETS else wanted, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens, bounds = shingle_sets(batch.column("text"), width)
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("candidates"), sets], ["set_id", "candidates", "tokens"])

    def compare(table: pa.Table) -> pa.Table:
        ids, tokens = table["set_id"].to_numpy(), [x.values.to_numpy() for x in table["tokens"]]
        first = verified_links(np.array([len(t) for t in tokens]), tokens, percent)
        other = first != np.arange(len(ids))
        release_memory()
        return pa.table({"src": ids[other], "dst": ids[first[other]]})

    sets = texts.select("set_id", "candidates", "text").mapInArrow(read, "set_id long, candidates long, tokens array<bigint>")
    own = F.pmod("set_id", "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != own) | (F.col("blocks") == 1))
    pairs = sets.join(blocks, "candidates").withColumn("other", F.explode(others))
    pairs = pairs.select("set_id", "tokens", "candidates", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"))
    return pairs.groupBy("candidates", "low", "high").applyInArrow(compare, "src long, dst long")


def near_copies(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to.

    Texts are compared by their distinct runs of `width` words, without case, and linked when at least
    `percent` of the runs that either has are in both. Returns doc_id, n_shingles, how many such runs a
    text has, and component_id, the smallest doc_id that links lead to. A text without words, or null,
    is linked with nothing.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens, bounds = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(digests(tokens, bounds))], ["doc_id", "n_shingles", "set_id"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = stored(docs.mapInArrow(describe, f"doc_id {kind}, n_shingles long, set_id long"), "sets")
    edges = stored(candidate_edges(docs, described, width, percent), "edges")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    candidates = connected_components(ends, edges).withColumnsRenamed({"node": "set_id", "label": "candidates"})
    firsts = described.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    groups = stored(firsts.join(candidates, "set_id").select("doc_id", "set_id", "n_shingles", "candidates"), "groups")
    links = stored(linked_sets(docs, groups, width, percent), "links")
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    joined = firsts.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = joined.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = joined.join(smallest, "label").select("set_id", "component_id")
    alone = F.col("n_shingles") == 0
    return described.join(components, "set_id", "left").select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def group_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_table(spark, base, "documents"))

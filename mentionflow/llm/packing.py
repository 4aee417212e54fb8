"""Packs token sequences of fixed capacity by minimum bin slack."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.llm.encoding import default_tokenizer, encoder
from mentionflow.llm.storage import stored
from mentionflow.sources.tables import read_table

CAPACITY = 2048
#: Pieces of one length are numbered in this many groups, as one length may hold a third of them.
GROUPS = 512


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths, with how often each is taken, whose sum comes closest to `room` from below.

    Subset sums are the bits of an integer. Longer pieces are tried first, which leaves short ones
    for later bins.
    """
    sums, steps = 1, []
    mask = (2 << room) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length], room // length)
        take = 1
        while left and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & mask
            left -= take
            take *= 2
        if sums >> room & 1:
            break
    at, out = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            out[length] = out.get(length, 0) + take
    return out


def bin_patterns(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Bins to fill, as (lengths with how often each is in the bin, number of such bins).

    Each bin takes the longest piece left and the fullest combination of others. As long as all its
    lengths last, the next bin would be the same, so that the work depends on the number of
    lengths, at most `capacity`, and not on the number of pieces.
    """
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        pattern = fullest({x: n for x, n in counts.items() if n and x <= capacity - longest}, capacity - longest)
        counts[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(counts[x] // n for x, n in pattern.items())
        for x, n in pattern.items():
            counts[x] -= n * times
            if not counts[x]:
                del counts[x]
        yield pattern, times


def slot_table(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, by their number within the length.

    Rows (length, first number, pieces of that length in a bin, first bin, offset in the bin), in order.
    """
    used, rows, bins = dict.fromkeys(counts, 0), [], 0
    for pattern, times in bin_patterns(counts, capacity):
        offset = 0
        for length in sorted(pattern, reverse=True):
            rows.append((length, used[length], pattern[length], bins, offset))
            used[length] += pattern[length] * times
            offset += length * pattern[length]
        bins += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece in a sequence of at most `capacity` tokens, using few sequences.

    Takes columns `doc_id`, `piece` and `length` (1 to `capacity`), which together tell apart pieces;
    rows that are equal in all three are interchangeable. Returns all columns of `pieces` with
    `sequence_id` and `offset`, which replace columns of those names. Only the histogram of lengths,
    at most `capacity` rows, reaches the driver.
    """
    group, number = "_group", "_number"
    inner = {c: c if c in ("doc_id", "piece", "length") else f"_column{k}" for k, c in enumerate(pieces.columns) if c not in ("sequence_id", "offset")}
    pieces = pieces.select(*(F.col(f"`{c}`").alias(name) for c, name in inner.items()))
    pieces = stored(pieces.withColumn(group, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS))), "pieces")
    sizes = pieces.groupBy("length", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    slots = slot_table(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        size, rank = length.to_numpy(np.int64), position.to_numpy(np.int64)
        keys = (slots[:, 0] << 48) + slots[:, 1]
        row = slots[np.searchsorted(keys, (size << 48) + rank, "right") - 1]
        bins, slot = np.divmod(rank - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 3] + bins, "offset": row[:, 4] + slot * size})

    within = Window.partitionBy("length", group).orderBy("doc_id", "piece")
    numbered = pieces.withColumn(number, F.row_number().over(within) - 1).join(starts, ["length", group])
    placed = numbered.withColumn("_place", place("length", F.col("_first") + F.col(number)))
    return placed.select(*(F.col(name).alias(c) for c, name in inner.items()), "_place.*")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Encode whole documents, end each with `end_id` and cut those longer than `capacity`.

    Returns (doc_id, piece, start, length, ids), where ids are little-endian unsigned 32-bit integers.
    Of a cut document, the first piece takes the remainder and all others are full. An empty or null
    text is one piece that holds the end only.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py()).astype("<u4").tobytes() + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n, capacity), n] if n > capacity else [0, n]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                if len(rows) >= 2000:
                    yield _record(rows, batch)
                    rows = []
            yield _record(rows, batch)

    def _record(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 5
        types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def packed_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack documents and give each piece the CRC-32 of its ids instead of the ids themselves."""
    pieces = token_pieces(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)


def training_sequences(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack documents and return each piece with its token ids (`ids`, little-endian unsigned 32-bit) and their CRC-32.

    Rows of a sequence follow one another by offset, in one partition: their `ids` joined are the sequence.
    """
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))
    return pack(pieces).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in as few training sequences of 2,048 tokens as minimum bin slack finds."""
    return packed_digests(read_table(spark, base, "documents"), default_tokenizer())

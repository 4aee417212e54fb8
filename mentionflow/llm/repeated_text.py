"""Removes long stretches of text that occur more than once in a corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.anchors import anchors
from mentionflow.llm.storage import stored
from mentionflow.llm.suffixes import repeated_stretches
from mentionflow.llm.words import mix, powers, prefix_sums, small_batches, text_bytes, window_hashes
from mentionflow.sources.tables import read_table

LENGTH = 200
#: What a stretch may have of a word that begins before it or ends after it. Longer ones are taken for text without blanks.
PART_OF_WORD = re.compile(rb"\S{1,40}(?=\s)|")
#: Up to the end of a sentence or line, with the white space after it.
SENTENCE = re.compile(rb"(?:[^.!?\r\n]|[.!?](?!\s))*+(?:[.!?]\s*+|[\r\n]\s*+|(?<=.)\Z)", re.DOTALL)
SHORT = 40
#: Documents whose anchors one task compares, and contexts that one task sorts.
RANGE_DOCS = 4000
SHARD_CONTEXTS = 4000
#: An anchor with more different contexts than this in one batch is spread over all ranges.
BATCH_CONTEXTS = 64
#: An anchor with more different contexts than this has its stretches counted instead of sorted in one task.
ANCHOR_CONTEXTS = 50_000


def _lists(cuts: np.ndarray, values: np.ndarray, kind: pa.DataType = pa.int64()) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def anchor_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of stretches with their anchors, as lists by range of the anchor's hash.

    A run is sent as (anchor, context, doc_id, first, last), where `context` is a hash of all bytes that
    its stretches cover. Of runs that are equal within a batch only one is sent; the others are known
    to be repeated and pass through as (known, known_first, known_last). An anchor with very many
    contexts is spread by context, with one run left in its own range to show that it exists.
    """
    ranges = 1 + docs.count() // RANGE_DOCS

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, bounds = text_bytes(batch.column("text"))
            found = []
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + (1 << 19), "right")) - 1)
                part, starts = data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
                first, last, at, anchor = anchors(part, starts, length)
                sums = prefix_sums(part)
                whole = (sums[last + length] - sums[first]) * powers(len(part) + 1)[1][first]
                context = mix(whole + mix((last - first).astype(np.uint64) * np.uint64(65536) + (at - first).astype(np.uint64)))
                text = np.searchsorted(starts, first, "right") - 1
                found.append((anchor, context, low + text, first - starts[text], last - starts[text]))
                low = high
            if not found:
                continue
            anchor, context, text, first, last = (np.concatenate(x) for x in zip(*found))
            doc = batch.column("doc_id").to_numpy()[text]
            order = np.lexsort((context, anchor))
            anchor, context, doc, first, last = (x[order] for x in (anchor, context, doc, first, last))
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
            copies = np.diff(np.append(np.flatnonzero(new), len(new)))
            again = np.repeat(copies > 1, copies)
            known = [doc[again], first[again], last[again]]
            rows = [anchor[new], context[new], doc[new], first[new], last[new], copies > 1]
            _, which, contexts = np.unique(rows[0], return_inverse=True, return_counts=True)
            spread = contexts[which] > BATCH_CONTEXTS
            place = lambda hashes: ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            own, goal = place(rows[0]), place(np.where(spread, rows[1], rows[0]))
            guests = np.flatnonzero(np.append(True, which[1:] != which[:-1])[: len(which)] & (own != goal))
            rows, goal = [np.append(x, x[guests]) for x in (*rows, spread)], np.append(goal, own[guests])
            order = np.argsort(goal, kind="stable")
            cuts = np.searchsorted(goal[order], np.arange(ranges + 1, dtype=np.uint64))
            shares = np.linspace(0, len(known[0]), ranges + 1).astype(np.int64)
            columns = [pa.array(range(ranges), pa.int64())]
            columns += [_lists(cuts, x[order].view(np.int64) if x.dtype == np.uint64 else x[order]) for x in rows[:5]]
            columns += [_lists(cuts, x[order], pa.bool_()) for x in rows[5:]]
            columns += [_lists(shares, x) for x in known]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["range", "anchor", "context", "doc", "first", "last", "copied", "spread", "known", "known_first", "known_last"]
    kinds = ["bigint"] + ["array<bigint>"] * 5 + ["array<boolean>"] * 2 + ["array<bigint>"] * 3
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(send, ", ".join(map(" ".join, zip(names, kinds))))


def _compare(table: pa.Table) -> pa.Table:
    """Runs that occur again as a whole, with a null anchor, and those that may in part, with their anchor."""
    anchor, context, doc, first, last, copied, spread, *known = (
        table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in table.column_names[1:]
    )
    order = np.lexsort((context, anchor))
    anchor, context, doc, first, last, copied, spread = (x[order] for x in (anchor, context, doc, first, last, copied, spread))
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
    group = np.cumsum(new) - 1
    whole = (np.bincount(group) > 1)[group] | (np.bincount(group, weights=copied) > 0)[group] if len(group) else new
    _, which, contexts = np.unique(anchor[new], return_inverse=True, return_counts=True)
    partly = new & ((contexts[which][group] > 1) | spread) if len(group) else new
    answer = whole & ~copied
    nothing = np.zeros(answer.sum() + len(known[0]), bool)
    return pa.table({
        "doc_id": np.concatenate([doc[answer], known[0], doc[partly]]),
        "first": np.concatenate([first[answer], known[1], first[partly]]),
        "last": np.concatenate([last[answer], known[2], last[partly]]),
        "anchor": pa.array(np.append(nothing.astype(np.int64), anchor[partly]), mask=np.append(~nothing, np.zeros(partly.sum(), bool))),
    })


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, first, last): places where `length` bytes start that also start elsewhere in the corpus.

    Equal stretches have equal anchors. Runs of them with equal surroundings are found by hashes; the
    rest are taken with their text to shards by anchor, where suffix arrays find what they share.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = stored(anchor_ranges(docs, length).groupBy("range").applyInArrow(_compare, "doc_id long, first long, last long, anchor long"), "runs")
    wanted = runs.where("anchor is not null").distinct().groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                text = text.encode()
                rows += [(doc_id, run["first"], run["anchor"], text[run["first"] : run["last"] + length]) for run in runs]
            columns = zip(*rows) if rows else [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "first", "anchor", "bytes"])

    contexts = stored(docs.join(wanted, "doc_id").mapInArrow(cut, "doc_id long, first long, anchor long, bytes binary"), "contexts")
    many = contexts.groupBy("anchor").count().where(F.col("count") > ANCHOR_CONTEXTS).select("anchor")
    shards = 1 + contexts.count() // SHARD_CONTEXTS

    def share(table: pa.Table) -> pa.Table:
        found = repeated_stretches(table["bytes"].to_pylist(), length)
        sizes = [len(x) for x in found]
        starts = np.concatenate(found) if found else np.empty(0, np.int64)
        doc, first = (np.repeat(table[c].to_numpy(), sizes) for c in ("doc_id", "first"))
        at = first + starts
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1])
        return pa.table({"doc_id": doc[new], "first": at[new], "last": at[np.append(new[1:], True)[: len(new)]]})

    spans = "doc_id long, first long, last long"
    sorted_parts = contexts.join(many, "anchor", "left_anti").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(share, spans)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, first, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "bytes"))):
                hashes = window_hashes(np.frombuffer(text, np.uint8), length)
                columns = [pa.array([doc_id] * len(hashes), pa.int64()), pa.array(first + np.arange(len(hashes))), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "hash"])

    single = contexts.join(many, "anchor", "left_semi").mapInArrow(stretches, "doc_id long, first long, hash long")
    again = single.groupBy("hash").count().where("count > 1").select("hash")
    counted = single.join(again, "hash", "left_semi").select("doc_id", "first", F.col("first").alias("last"))
    return runs.where("anchor is null").select("doc_id", "first", "last").union(sorted_parts).union(counted)


def kept_bytes(text: str | None, spans: list[dict], length: int = LENGTH) -> tuple[bytes, int, int]:
    """What is left of a text's bytes without the given stretches, how many bytes go, and in how many runs."""
    data = (text or "").encode()
    kept, at, removed, runs, end = [], 0, 0, 0, -1
    for first, last in sorted((span["first"], span["last"] + length) for span in spans or ()):
        if first > end:
            runs += 1
            kept.append(data[at:first])
        removed += max(0, last - max(first, end))
        at = end = max(end, last)
    return b"".join([*kept, data[at:]]), removed, runs


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without its repeated stretches: doc_id, n_bytes, n_removed, n_spans and `kept`, the remaining bytes.

    A byte is removed if it lies in `length` bytes of the text that also start elsewhere, in this or
    another document. All copies go, none is left. `n_spans` counts unbroken runs of removed bytes. A
    null text is empty. Removal may cut a character in two.
    """
    spans = repeated_starts(docs, length).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [kept_bytes(text.as_py(), spans.as_py(), length) for text, spans in zip(batch.column("text"), batch.column("spans"))]
            kept, removed, runs = zip(*rows) if rows else ((), (), ())
            sizes = [len(k) + n for k, n in zip(kept, removed)]
            columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def inside_word(data: bytes, at: int) -> bool:
    return 0 < at < len(data) and not data[at - 1 : at].isspace() and not data[at : at + 1].isspace()


def repeated_sentences(data: bytes, spans: list[dict], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """Repeated stretches of a text in whole words, cut into sentences: (hash, start, end).

    Short sentences are hashed with the one before, so that they only equal each other after the same words.
    """
    runs: list[list[int]] = []
    for first, last in sorted((span["first"], span["last"] + length) for span in spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    found = []
    for start, end in runs:
        if inside_word(data, start):
            start += len(PART_OF_WORD.match(data, start, end)[0])
        if inside_word(data, end):
            end -= len(PART_OF_WORD.match(data[start:end][::-1])[0])
        start = end - len(data[start:end].lstrip())
        while start < end and data[start] & 0xC0 == 0x80:
            start += 1
        while end < len(data) and end > start and data[end] & 0xC0 == 0x80:
            end -= 1
        before = b""
        for sentence in filter(None, SENTENCE.findall(data[start:end])):
            words = sentence.strip()
            found.append((xxhash.xxh3_64_intdigest(words if len(words) >= SHORT else before + b" " + words) - (1 << 63), start, start + len(sentence)))
            before, start = words, start + len(sentence)
    return found


def keep_first_copies(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, without stretches of text that were in an earlier place of the corpus.

    Repeated stretches are those of `remove_repeated_text`, but in whole words, and of their equal
    sentences the one in the document with the smallest id stays. So no sentence leaves the corpus,
    but documents do of which nothing is left. All columns are kept; rows with the same id should have
    the same text.
    """
    spans = repeated_starts(docs, length).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(F.struct("first", "last")).alias("_spans"))
    spans = stored(spans, "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(batch.column("_doc"), batch.column("text"), batch.column("_spans")):
                columns = zip(*repeated_sentences((text.as_py() or "").encode(), places.as_py(), length))
                hashes, starts, ends = (pa.array(x, pa.int64()) for x in (list(columns) or [()] * 3))
                yield pa.RecordBatch.from_arrays([hashes, pa.array([doc.as_py()] * len(hashes), pa.int64()), starts, ends], ["hash", "_doc", "start", "end"])

    same = F.col("doc_id").cast("long") == F.col("_doc")
    texts = docs.select("doc_id", "text").join(spans, same).select("_doc", "text", "_spans")
    lines = stored(texts.mapInArrow(cut, "hash long, _doc long, start long, end long").distinct(), "lines")
    first = lines.groupBy("hash").agg(F.min(F.struct("_doc", "start")).alias("at")).select("at.*")
    kept = first.groupBy("_doc").agg(F.collect_set("start").alias("_kept"))
    places = lines.groupBy("_doc").agg(F.collect_list(F.struct("start", "end")).alias("_lines")).join(kept, "_doc", "left")
    places = places.select("_doc", F.expr("array_sort(filter(_lines, x -> not coalesce(array_contains(_kept, x.start), false)))").alias("_lines"))
    places = stored(places.where("size(_lines) > 0"), "places")

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, gone: pd.Series) -> pd.Series:
        def rest(text: str, places: list[dict]) -> str:
            data, at, out = text.encode(), 0, []
            for place in places:
                out.append(data[at : place["start"]])
                at = place["end"]
            return b"".join([*out, data[at:]]).decode()

        return pd.Series([text if places is None else rest(text, places) for text, places in zip(texts, gone)], dtype=object)

    shorten = shorten.asNondeterministic()  # runs once, although a filter follows
    others = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.col("doc_id").cast("long").alias("_key"), F.struct(*others).alias("_row")).join(places, F.col("_key") == F.col("_doc"), "left")
    text = F.when(F.col("_lines").isNull(), F.col("_row.text")).otherwise(shorten("_row.text", "_lines")).alias("text")
    rest = rows.select(F.col("_lines").isNotNull().alias("_cut"), *(text if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
    return rest.where(~F.col("_cut") | F.col("text").rlike(r"\S")).select(docs.columns)


def find_repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is repeated text, with a digest of what remains."""
    found = remove_repeated_text(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

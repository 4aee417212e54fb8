"""Finds stretches of text that repeat themselves word by word, and cuts each to its first period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.llm.words import BASE, BLANKS, CHUNK, mix, powers, prefix_sums, text_bytes

#: A stretch counts as a run from so many words and so many repeats of its period on.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Bytes of text searched at once; only a longer single text exceeds it.
PORTION = 4 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def text_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about PORTION bytes of text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column("text"))
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + PORTION, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end."""
    inner = np.ones(256, bool)
    inner[list(BLANKS)] = False
    word, cut = np.zeros(len(data) + 2, bool), np.zeros(len(data) + 1, bool)
    word[1:-1] = inner[data]
    cut[bounds] = True
    here = word[1:-1]
    return np.flatnonzero(here & (cut[:-1] | ~word[:-2])), np.flatnonzero(here & (cut[1:] | ~word[2:])) + 1


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word as written."""
    out = np.empty(len(begins), np.uint64)
    low = 0
    while low < len(begins):
        start = begins[low]
        high = max(low + 1, int(np.searchsorted(ends, start + CHUNK, "right")))
        part = data[start : ends[high - 1]]
        sums, at = prefix_sums(part), begins[low:high] - start
        out[low:high] = mix((sums[ends[low:high] - start] - sums[at]) * powers(len(part))[1][at])
        low = high
    return out


def agreement(words: np.ndarray, first: int, second: int, step: int) -> int:
    """How many words from two places on agree, going forwards (step 1) or backwards (step -1); first < second."""
    room = len(words) - second if step > 0 else first + 1
    done, size = 0, 32
    while done < room:
        size = min(2 * size, room - done)
        if step > 0:
            same = words[first + done : first + done + size] == words[second + done : second + done + size]
        else:
            same = (words[first - done - size + 1 : first - done + 1] == words[second - done - size + 1 : second - done + 1])[::-1]
        if not same.all():
            return done + int(same.argmin())
        done += size
    return done


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word hashes, by start, then period.

    Words are appended to the sequence one after another. Whenever a block of 2^k words is complete, a
    catcher is set on it and the block before. It compares these with the latest words as long as those
    lie more than 2^k and at most 2^(k+1) words further on, so that each appended word is compared once
    for each k. Equality is a square, some words said twice in a row, at the distance compared. Every run
    holds such a square, which is then followed to both sides; squares of one run merge. The comparisons
    of all appended words are made at once for each k. `longest` bounds the length of a run.
    """
    found = [np.empty((0, 3), np.int64)]
    same = np.zeros(len(words) + 1, np.int8)
    same[1:-1] = words[1:] == words[:-1]
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)  # before the first and at the last word of equal neighbours
    length = edges[:, 1] - edges[:, 0] + 1
    ones = np.stack([edges[:, 0], length, np.ones(len(edges), np.int64)], 1)
    found.append(ones[length >= max(LEAST_WORDS, LEAST_REPEATS)])
    block, windows = 1, words
    while block * LEAST_REPEATS < longest and len(windows) > block:
        windows = mix(windows[:-block] * np.uint64(BASE) + windows[block:])  # hashes of 2 * block words
        latest = windows[block + 1 :]
        hits = np.flatnonzero(latest == np.repeat(windows[::block], block)[: len(latest)])
        first = hits // block * block
        found.append(_merge_squares(words, first, hits + block + 1 - first, 2 * block, np.concatenate(found)))
        block *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _merge_squares(words: np.ndarray, first: np.ndarray, period: np.ndarray, width: int, known: np.ndarray) -> np.ndarray:
    """The runs that squares of `period + width` words belong to, without those of the known shorter periods."""
    if len(known):
        known = known[np.argsort(known[:, 0], kind="stable")]
        reach = np.append(-1, np.maximum.accumulate(known[:, 0] + known[:, 1]))
        new = reach[np.searchsorted(known[:, 0], first, "right")] < first + period + width
        first, period = first[new], period[new]
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    out, k = [], 0
    while k < len(first):
        a, p = int(first[k]), int(period[k])
        start = a - agreement(words, a - 1, a + p - 1, -1)
        end = a + p + width + agreement(words, a + width, a + p + width, 1)
        if end - start >= max(LEAST_WORDS, LEAST_REPEATS * p):
            out.append((start, end - start, p))
        last = k + int(np.searchsorted(period[k:], p, "right"))
        k += max(1, int(np.searchsorted(first[k:last], end - p - width, "right")))
    return np.array(out, np.int64).reshape(-1, 3)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_portions(batches):
        data, bounds = text_bytes(batch.column("text"))
        begins, ends = word_places(data, bounds)
        firsts = np.searchsorted(begins, bounds)  # each text's first word
        counts, texts = np.diff(firsts), len(batch)
        owner = np.repeat(np.arange(texts), counts)
        # One sequence of all words, with a mark of its own after each text, which no run can cross.
        sequence = np.empty(len(begins) + texts, np.uint64)
        sequence[np.arange(len(begins)) + owner] = word_hashes(data, begins, ends)
        sequence[firsts[1:] + np.arange(texts)] = mix(np.arange(texts, dtype=np.uint64) + np.uint64(1 << 63))
        runs = find_runs(sequence, int(counts.max(initial=0)))
        place = np.searchsorted(firsts[1:] + np.arange(texts), runs[:, 0], "right")
        starts = runs[:, 0] - place
        repeats = np.zeros(len(begins) + 1, np.int64)
        np.add.at(repeats, starts + runs[:, 2], 1)
        np.add.at(repeats, starts + runs[:, 1], -1)
        kept = np.cumsum(repeats[:-1]) == 0
        begins, ends, owner = begins[kept], ends[kept], owner[kept]
        followed = np.append(owner[1:] == owner[:-1], np.zeros(min(1, len(owner)), bool))
        # Bytes of the kept words and the blank after each but a text's last.
        change = np.zeros(len(data) + 2, np.int8)
        change[begins] += 1
        change[ends + followed] -= 1
        out = data.copy()
        out[ends[followed]] = 0x20
        out = out[np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)]
        sizes = np.bincount(owner, ends - begins + followed, texts).astype(np.int64)
        offsets = np.append(0, np.cumsum(sizes))
        collapsed = pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())
        columns = [pa.array(values) for values in (starts - firsts[place], runs[:, 1], runs[:, 2])]
        rows = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(place, np.arange(texts + 1)), pa.int32()), rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, collapsed], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs, and its text with every run cut to its first period.

    Words are separated by ASCII white space. A run is a stretch of at least LEAST_WORDS words that
    repeats its smallest period LEAST_REPEATS times or more, and that no neighbouring word extends.
    Returns doc_id, runs (start in words, length, period; by start, then period) and collapsed, the
    remaining words with one blank between them. A null text is empty: no runs, nothing left. Repeated
    rows give a row each. Other columns are ignored, whatever their names.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_collapse, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one repeated most often, and digests of all runs and of what is left.

    Of runs repeated equally often, the first counts, then the one with the shorter period.
    """
    more = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]  # exact comparison of two fractions
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda x, y: F.when(more(y, x), y).otherwise(x))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listing = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listing, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Repeats within texts against a search of all periods."""

import hashlib
import random
import re

import numpy as np
import pytest

from mentionflow.llm import periodic_runs


def all_runs(words):
    """(start, length, period) of every run, found by trying every period."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for k in range(p, len(words) + 1):
            if k == len(words) or words[k] != words[k - p]:
                if k - start >= max(6, 4 * p) and not any(s <= start and k <= s + n and p % q == 0 for s, n, q in found):
                    found.append((start, k - start, p))
                start = k - p + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words)
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "a\n" * 400, "é ü " * 4, "x y " * 3 + "x", "A a " * 9, "w" * 70_000 + " b" * 7]
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.choice("ab") for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 33]))]
            words += (part * rng.choice([1, 2, 4, 5, 9]))[rng.randrange(3) :]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    return texts


@pytest.mark.parametrize("portion", [periodic_runs.PORTION, 300])
def test_runs_match_search_of_all_periods(spark, monkeypatch, portion):
    monkeypatch.setattr(periodic_runs, "PORTION", portion)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()}
    assert found == {k: expected(t) for k, t in enumerate(texts)}


def test_long_repeats_of_one_word_stay_quick():
    words = np.full(300_000, 7, np.uint64)
    assert periodic_runs.find_runs(words, len(words)).tolist() == [[0, 300_000, 1]]


def test_report(spark):
    texts = ["p q p q p q p q  z z z z z z z z", "b b b b b b c c c c c c", "none", None]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    rows = sorted(periodic_runs.run_report(docs).collect())
    assert rows[0] == rows[1]  # a repeated row
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0]) == (0, 2, 8, 8, 1, 8000, sha("0,8,2\n8,8,1\n"), sha("p q z"))
    assert tuple(rows[2]) == (1, 2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("b c"))
    assert tuple(rows[3]) == (2, 0, None, None, None, None, sha(""), sha("none"))
    assert tuple(rows[4]) == (3, 0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.run_report(docs.limit(0)).count() == 0

"""Near copies and repeated text against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import pytest

from mentionflow.llm import near_copies as near_copies_module
from mentionflow.llm import repeated_text
from mentionflow.llm.near_copies import near_copies
from mentionflow.llm.suffixes import suffix_array

import numpy as np

DOCS = "doc_id long, text string, set_id string, kept int"


def components(rows, width, percent):
    """Smallest linked id by comparing every two sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("options, portion", [({}, 1_000_000), ({"width": 5, "percent": 80}, 900)])
def test_near_copies_match_comparison_of_all_pairs(spark, monkeypatch, options, portion):
    limits = {"PORTION": portion, "RANGE": portion} | ({"RARE": 2, "SMALL": 14} if portion < 1000 else {})
    for name, value in limits.items():
        monkeypatch.setattr(near_copies_module, name, value)
    rng = random.Random(3)
    words, rows = [f"w{k}" for k in range(300)], []
    for _ in range(24):
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 3, 5, 8, 12, 30, 90]))]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[(at := rng.randrange(len(copy))) : at + rng.randrange(2)] = [rng.choice(words)]
            rows.append((len(rows), " ".join(copy)))
    rows += [(8000 + k, rows[5][1]) for k in range(30)]  # many copies
    rows += [(9000, None), (9001, ""), (9002, " \t"), (9003, "One two THREE four"), (9004, "one two three four")]
    found = near_copies(spark.createDataFrame([(*row, "x", 1) for row in rows], DOCS), **options).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, **{"width": 4, "percent": 85} | options)


def without_repeats(rows, length):
    texts = {i: (text or "").encode() for i, text in rows}
    starts = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if starts[text[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(byte for byte, flag in zip(text, gone) if not flag)
        out[i] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    return out


@pytest.mark.parametrize("batch_contexts, anchor_contexts", [(64, 50_000), (2, 3)])
def test_repeated_text_matches_search_of_all_stretches(spark, monkeypatch, batch_contexts, anchor_contexts):
    monkeypatch.setattr(repeated_text, "BATCH_CONTEXTS", batch_contexts)
    monkeypatch.setattr(repeated_text, "ANCHOR_CONTEXTS", anchor_contexts)
    rng = random.Random(5)
    parts = ["".join(rng.choice("abé ") for _ in range(rng.randrange(40, 400))) for _ in range(30)]
    rows = [(i, "".join(rng.choice(parts)[rng.randrange(30) :] for _ in range(rng.randrange(5)))) for i in range(120)]
    rows += [(900, None), (901, ""), (902, "a" * 1000), (903, "xy" * 90)]
    found = repeated_text.remove_repeated_text(spark.createDataFrame([(*row, "x", 1) for row in rows], DOCS)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == without_repeats(rows, 200)


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choice(b"abc") for _ in range(rng.randrange(40))) * rng.choice([1, 2, 3]) + b"\0"
        assert list(suffix_array(np.frombuffer(text, np.uint8))) == sorted(range(len(text)), key=lambda k: text[k:])


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_copies(none).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0


def test_one_copy_of_repeated_text_stays(spark):
    """All texts are made up for the test."""
    sentences = [f"Sentence {k} says é and {'so on ' * 5}{k}." for k in range(9)]
    passage = " ".join(sentences)
    texts = {
        1: f"First there {passage} Then more", 2: f"Second here {passage} Then less", 3: passage, 4: f"Own start\n{passage}\nYes.\nown end", 5: f"More\n{passage}\nYes.\nfive",
        6: None, 7: "", 8: "x" * 500, 9: "y" + "x" * 500 + "z", 10: "Yes.",
    }
    docs = spark.createDataFrame([(k, t, "a", k) for k, t in texts.items()], "doc_id long, text string, _lines string, start int")
    left = {r.doc_id: r for r in repeated_text.keep_first_copies(docs).collect()}
    assert left[1].text == texts[1] and left[5].text.split() == ["More", "five"] and 3 not in left
    assert [sum(sentence in (r.text or "") for r in left.values()) for sentence in sentences[1:]] == [1] * 8
    assert left[2].text.startswith("Second here") and left[2].text.endswith("less") and left[4].text.split() == "Own start Yes. own end".split()
    assert [left[k].text for k in (6, 7, 8, 10)] == [None, "", "x" * 500, "Yes."]
    assert all(r._lines == "a" and r.start == k for k, r in left.items())
    assert repeated_text.keep_first_copies(docs.limit(0)).count() == 0

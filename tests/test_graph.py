"""Co-mention graph jobs against plain-Python statements of their rules."""

import os
import re
from collections import Counter

import numpy as np
import pandas as pd

from mentionflow.operators.sketches import heavy_hitters
from mentionflow.plans import graph
from tests.conftest import data_root


def _topic_sets(base):
    recs = pd.read_parquet(os.path.join(base, "gkg_records.parquet"), columns=["date", "all_names"])
    recs = recs[recs.date.notna() & recs.all_names.notna()]
    out = []
    for names in recs.all_names:
        topics = {re.sub(r",[0-9]+", "", e) for e in names.split(";")} - {""}
        out.append(sorted(topics))
    return out


def test_components_match_union_find(spark):
    base = os.path.join(data_root(), "sf0.001")
    sets = _topic_sets(base)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in sets:
        for t in s:
            parent.setdefault(t, t)
        for t in s[1:]:
            a, b = find(s[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for t in parent:
        members.setdefault(find(t), []).append(t)
    want = {t: (min(ms), len(ms)) for ms in members.values() for t in ms}
    got = {r.topic: (r.component, r.size) for r in graph.comention_components(spark, base).collect()}
    assert got == want


def test_pagerank_matches_linear_solve(spark):
    base = os.path.join(data_root(), "sf0.001")
    sets = _topic_sets(base)
    nodes = sorted({t for s in sets for t in s})
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s in sets:
        for i, a in enumerate(s):
            for b in s[i + 1 :]:
                w[idx[a], idx[b]] += 1
                w[idx[b], idx[a]] += 1
    out = w.sum(axis=1)
    p = np.zeros((n, n))
    for b in range(n):
        if out[b] > 0:
            p[:, b] = w[b, :] / out[b]
        else:
            p[:, b] = 1.0 / n
    m = 0.85 * p + 0.15 / n
    vals, vecs = np.linalg.eig(m)
    v = np.real(vecs[:, np.argmin(np.abs(vals - 1))])
    v = v / v.sum()
    got = {r.topic: r.rank for r in graph.comention_rank(spark, base).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[t] - v[idx[t]]) for t in nodes) < 1e-10


def test_heavy_hitters_report_the_band(spark):
    base = os.path.join(data_root(), "sf0.01")
    recs = pd.read_parquet(os.path.join(base, "gkg_records.parquet"), columns=["date", "all_names"])
    recs = recs[recs.date.notna() & recs.all_names.notna()]
    counts = Counter(re.sub(r",[0-9]+", "", e) for names in recs.all_names for e in names.split(";"))
    total = sum(counts.values())
    got = {r.topic: r.n_est for r in graph.approx_top_topics(spark, base).collect()}
    for t, c in counts.items():
        if c > 0.01 * total:
            assert t in got
        if c < 0.009 * total:
            assert t not in got
    for t, est in got.items():
        assert counts[t] <= est <= counts[t] + 0.001 * total


def test_heavy_hitters_with_tasks_that_keep_no_counter(spark):
    schema = "part int, topic string"
    rows = [(0, "often")] * 60 + [(1, f"once {k}") for k in range(40)]
    parts = [spark.createDataFrame([r for r in rows if r[0] == p], schema).coalesce(1) for p in (0, 1, 2)]
    split = parts[0].unionAll(parts[1]).unionAll(parts[2])
    assert [tuple(r) for r in heavy_hitters(split, "topic", 0.5, error_share=0.1).collect()] == [("often", 60)]
    assert heavy_hitters(parts[2], "topic", 0.5).count() == 0


def _brute_top_pairs(rows, k):
    counts = Counter()
    for day, topics in rows:
        for i, a in enumerate(topics):
            for b in topics[i + 1 :]:
                counts[(day, a, b)] += 1
    out = []
    for day in sorted({d for d, _ in rows}):
        ranked = sorted(((-n, a, b) for (d, a, b), n in counts.items() if d == day))
        out += [(day, a, b, -neg, pos) for pos, (neg, a, b) in enumerate(ranked[:k], start=1)]
    return sorted(out)


def test_pruned_top_pairs_match_all_pairs(spark):
    import random

    from mentionflow.operators.graph import top_pairs_per_group

    rng = random.Random(11)
    vocab = [f"t{i:02d}" for i in range(60)]
    weights = [1.0 / (i + 1) for i in range(60)]
    rows = []
    for day in range(6):
        for _ in range(rng.randint(20, 120)):
            size = rng.randint(0, 12)
            rows.append((day, sorted(set(rng.choices(vocab, weights, k=size)))))
    rows += rng.sample(rows, 30)  # repeated rows count again
    rows.append((6, ["solo"]))  # a day with no pair at all
    rows += [(7, ["a", "b"]), (7, ["b", "c"])]  # a day with fewer pairs than k
    df = spark.createDataFrame(rows, "day int, topics array<string>")
    want = _brute_top_pairs(rows, 5)
    for levels in [(2,), (3, 8), (256,)]:
        got = sorted(tuple(r) for r in top_pairs_per_group(df, "day", 5, levels).collect())
        assert got == want, levels


def _lift_by_brute_force(sets, min_records, k):
    sets = [s for s in sets if s]
    names = Counter(t for s in sets for t in s)
    pairs = Counter((a, b) for s in sets for i, a in enumerate(s) for b in s[i + 1 :])
    rows = [
        (a, b, n, names[a], names[b], n * len(sets) / (names[a] * names[b]))
        for (a, b), n in pairs.items()
        if n >= min_records
    ]
    rows.sort(key=lambda r: (-r[5], -r[2], r[0], r[1]))
    return rows[:k]


def test_comention_lift_matches_brute_force(spark):
    # The odd tables carry null name lists, repeated names within a record and repeated records.
    for folder, min_records, k in [("odd", 5, 50), ("sf0.001", 1, 1_000_000)]:
        base = os.path.join(data_root(), folder)
        want = _lift_by_brute_force(_topic_sets(base), min_records, k)
        got = [tuple(r) for r in graph.comention_lift(spark, base, min_records=min_records, k=k).collect()]
        assert len(got) == len(want) > 0
        for g, w in zip(got, want):
            assert g[:5] == w[:5]
            assert abs(g[5] - w[5]) <= 1e-9 * w[5]

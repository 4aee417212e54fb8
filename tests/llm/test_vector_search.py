"""Vector search against a comparison of all pairs."""

import math
import random
from fractions import Fraction

import pytest

from mentionflow.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, score string, rank int"


def by_brute_force(rows, queries, k):
    def numbers(v):
        usable = v is not None and all(x is not None and math.isfinite(x) for x in v)
        return [math.floor(256 * Fraction(x)) for x in v] if usable else None

    found = []
    for q, a in queries:
        scores = {}
        for i, b in rows:
            if q is not None and i not in (None, q) and numbers(a) is not None and numbers(b) is not None:
                score = min(sum(x * y for x, y in zip(numbers(a), numbers(b))), 2**63 - 1)
                scores[i] = max(score, scores.get(i, score))
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k]
        found += [(q, rank, i, score) for rank, (i, score) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("block, numbers", [(64, 2_000_000), (4, 300)])
def test_search_matches_comparison_of_all_pairs(spark, monkeypatch, block, numbers):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "GROUP_NUMBERS", numbers)
    rng = random.Random(2)
    middles = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(middles)]) for i in range(-40, 400)]
    rows += [(1000 + i, [0.5] * 6) for i in range(30)]  # ties
    rows += [rows[60], rows[60], (2000, None), (2050, [1.0, None]), (2100, [math.nan] * 6), (2150, [math.inf]), (2200, []), (2250, [9.0]), (None, [9.0] * 6)]
    rng.shuffle(rows)
    queries = [r for r in rows if r[0] is not None and r[0] % 50 == 0]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(7)
    found = vector_search.highest_products(table, table.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, queries, 5)


def test_huge_numbers_stay_exact(spark):
    rows = [(0, [2.0**30, 1.0]), (1, [2.0**14, 3.0]), (2, [2.0**14, 2.0]), (3, [1e300, 0.0]), (4, [-1e300, 0.0]), (5, [1.7e308, -1.7e308]), (6, [-1.7e308, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.highest_products(table, table.where("vec_id = 0"), k=3)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, rows[:1], 3)


def test_small_tables(spark):
    one = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<double>")
    assert vector_search.highest_products(one, one).count() == 0
    assert vector_search.highest_products(one.limit(0), one).count() == 0
    assert vector_search.highest_products(one, one.limit(0)).count() == 0

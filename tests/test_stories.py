"""Similar name lists and stories against a comparison of all pairs."""

import os
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from mentionflow.operators.graph import connected_components
from mentionflow.operators.similar_sets import similar_sets
from mentionflow.plans import stories
from pyspark.sql import functions as F
from tests.conftest import data_root


def components(sets, percent=80):
    """The smallest id of everything connected with each set."""
    label = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_similar_sets_match_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(90)]
    distinct = set()
    for _ in range(40):
        items = rng.sample(words, rng.choice([3, 4, 5, 6, 9, 10, 19, 20, 23, 24, 25, 29, 30, 60]))
        for _ in range(9):
            copy = set(rng.sample(items, len(items) - rng.choice([0, 0, 1, 1, 2, 4]) * (len(items) > 4)))
            distinct.add(frozenset(copy | set(rng.sample(words, rng.choice([0, 1, 1, 3])))))
    sets = dict(enumerate(sorted(distinct, key=sorted)))
    table = spark.createDataFrame([(0, i, sorted(s)) for i, s in sets.items()], "group int, id long, items array<string>")
    links = similar_sets(table).select("src", "dst").checkpoint()
    found = {r.node: r.label for r in connected_components(table.select(F.col("id").alias("node")), links).collect()}
    assert found == components(sets)
    assert len(set(found.values())) < len(sets) / 2


@pytest.mark.parametrize("percent", [75, 80, 90, 100])
def test_short_sets_match_comparison_of_all_pairs(spark, percent):
    rng = random.Random(percent)
    distinct = {frozenset()}
    for size in range(1, 13):
        for _ in range(12):
            items = rng.sample(range(40), size)
            distinct |= {frozenset(items), frozenset(items[1:]), frozenset([*items[1:], rng.randrange(40)])}
    sets = dict(enumerate(sorted(distinct, key=sorted)))
    rows = [(group, 1000 * group + i, sorted(s)) for group in (0, 1) for i, s in sets.items()]
    table = spark.createDataFrame(rows, "group int, id long, items array<int>")
    links = similar_sets(table, percent).select("src", "dst").checkpoint()
    found = {r.node: r.label for r in connected_components(table.select(F.col("id").alias("node")), links).collect()}
    want = components(sets, percent)
    assert found == {1000 * group + i: 1000 * group + label for group in (0, 1) for i, label in want.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stories_match_comparison_of_all_pairs(spark, folder):
    base = os.path.join(data_root(), folder)
    names, publishers = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for row in pq.read_table(f"{base}/gkg_records.parquet", columns=["gkgrecordid", "date", "all_names", "source_common_name"]).to_pylist():
        if row["date"] is not None and row["all_names"] is not None:
            day = row["date"].date()
            names[day][row["gkgrecordid"]] |= {re.sub(",[0-9]+", "", entry) for entry in row["all_names"].split(";")} - {""}
            publishers[day, row["gkgrecordid"]] |= {row["source_common_name"]} - {None}
    want = []
    for day, sets in names.items():
        groups = defaultdict(list)
        for article, story in components({i: s for i, s in sets.items() if s}).items():
            groups[story].append(article)
        want += [(day, story, len(ids), len(set().union(*(publishers[day, i] for i in ids)))) for story, ids in groups.items()]
    assert sorted(map(tuple, stories.daily_stories(spark, base).collect())) == sorted(want)


def _written(spark, folder, rows):
    """A table of made-up records (id, day, publisher, names) under `folder`."""
    table = spark.createDataFrame(rows, "gkgrecordid string, date string, source_common_name string, all_names string")
    table.withColumn("date", F.to_timestamp("date")).write.parquet(f"{folder}/gkg_records.parquet")
    return str(folder)


def test_stories_of_repeated_and_incomplete_records(spark, tmp_path):
    rows = [
        ("1", "2023-10-02", "p", "A,1;B,2;C,3;D,4;A,5"), ("1", "2023-10-02", "q", "A,1;E,9"), ("1", "2023-10-02", "q", "A,1;E,9"),
        ("2", "2023-10-02", None, "E,1;D,2;C,3;B,4"), ("3", "2023-10-02", None, "e,1;D,2;C,3;B,4"),
        ("4", "2023-10-03", "p", "A,1;B,2;C,3;D,4"), ("5", "2023-10-03", "p", ";"), ("6", None, "p", "A,1"), ("7", "2023-10-03", "p", None),
    ]
    found = stories.daily_stories(spark, _written(spark, tmp_path, rows)).collect()
    assert sorted((r.day.day, r.story, r.articles, r.publishers) for r in found) == [(2, "1", 2, 2), (2, "3", 1, 0), (3, "4", 1, 1)]


def test_names_are_hashed_before_articles_are_compared(spark, tmp_path, monkeypatch):
    types = []
    monkeypatch.setattr(stories, "similar_sets", lambda sets, percent: types.append(dict(sets.dtypes)["items"]) or similar_sets(sets, percent))
    stories.daily_stories(spark, _written(spark, tmp_path, [("1", "2023-10-02", "p", "A,1;B,2")]))
    assert types == ["array<bigint>"]

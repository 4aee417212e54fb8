"""The conversation tree against a dictionary of all starts. All turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from mentionflow.llm import conversation_tree
from mentionflow.llm.radix_tree import Node, insert


def by_brute_force(convs):
    members, ends, chars = defaultdict(list), defaultdict(list), {}
    for c, turns in convs.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda node: [other for other in members if other[: len(node)] == node]
    children = {node: sum(len(other) == len(node) + 1 for other in below(node)) for node in members}
    rows = []
    for node, convs_here in members.items():
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below(node) if other)
        leaves = sum(children[other] == 0 for other in below(node))
        digest = sha256(",".join(map(str, sorted(ends[node]))).encode() if node in ends else b"").hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs_here), len(node), parent, len(convs_here), children[node], leaves, saved, digest))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("portion", [200_000, 40, 1])
def test_tree_matches_dictionary_of_starts(spark, monkeypatch, portion):
    monkeypatch.setattr(conversation_tree, "PORTION", portion)
    rng = random.Random(8)
    convs = {c: [("user", rng.choice(["hi", "hello", "é" * 9]))] for c in range(0, 120, 2)}
    for c in range(1, 240, 2):
        start = convs[rng.choice(list(convs))]
        convs[c] = start[: rng.randrange(len(start) + 1)] + [(rng.choice(["user", ""]), rng.choice("abcdefg")) for _ in range(rng.randrange(4))]
    convs |= {1000 + k: [("user", str(k))] for k in range(300)}  # many first turns
    convs |= {2000 + k: convs[0] * 3 for k in range(50)}  # many copies
    convs[3000] = [("user", "z")] * 700
    convs[3001] = []
    rows = [(c, None if k == 0 else k, role or None, text, 1) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 1))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key int")
    every = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = conversation_tree.conversation_tree(turns.repartition(5), every)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == by_brute_force(convs)


def test_empty_tables_and_repeated_rows(spark):
    turns = spark.createDataFrame([(7, 1, "user", None), (7, 1, "user", None)], "conv_id long, turn long, role string, text string")
    assert conversation_tree.conversation_tree(turns.limit(0)).count() == 0
    assert sorted((r.depth, r.n_convs) for r in conversation_tree.conversation_tree(turns).collect()) == [(0, 1), (1, 1), (2, 1)]


def test_radix_tree_keeps_all_keys_while_nodes_grow():
    rng = random.Random(1)
    keys = {bytes(rng.choices(range(256), k=rng.choice([0, 1, 2, 8]))): k for k in range(3000)}
    root = Node(b"")
    for key, value in keys.items():
        insert(root, key, value)
    found, todo = {}, [(b"", root)]
    while todo:
        start, node = todo.pop()
        if node.value is not None:
            found[start + node.path] = node.value
        todo += [(start + node.path, child) for child in node.children()]
    assert found == keys
    assert root.first_bytes is None and len(root.nodes) == 256

"""Joins conversations that start with the same turns into a tree, and tells what sharing these saves."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.llm.radix_tree import Node, insert
from mentionflow.llm.storage import stored

#: Bytes of a turn's id.
WIDTH = 8
#: Turns from which on a task starts a new tree, which bounds its memory.
PORTION = 200_000
#: Digest of no conversations.
NOBODY = sha256(b"").hexdigest()

FIGURES = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
NODE = f"conv_id bigint, depth bigint, parent_conv_id bigint, {FIGURES}, parent binary"
#: A way through a tree: its turns and their characters, and what the tree adds to each node passed, from the root on.
STEP = "struct<conv_id: bigint, n_convs: bigint, n_children: bigint, n_leaves: bigint, saved_tokens: bigint, ends_sha256: string>"
WAY = f"struct<key: binary, chars: array<int>, steps: array<{STEP}>>"


NODE_NAMES = [column.split()[0] for column in NODE.split(", ")]
NODE_TYPES = [pa.string() if name == "ends_sha256" else pa.binary() if name == "parent" else pa.int64() for name in NODE_NAMES]
STEP_NAMES = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
STEP_TYPE = pa.struct([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in STEP_NAMES])
WAY_TYPE = pa.struct([("key", pa.binary()), ("chars", pa.list_(pa.int32())), ("steps", pa.list_(STEP_TYPE))])


def turn_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, key and chars: the ids of a conversation's turns in order, and how many characters each has."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("id"), F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    lists = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    digits = F.transform("turns.id", lambda i: F.lpad(F.hex(i), 2 * WIDTH, "0"))
    return lists.select("conv_id", F.unhex(F.array_join(digits, "")).alias("key"), F.col("turns.chars").alias("chars"))


def starts(key: bytes) -> list[bytes]:
    """A digest of the first d turns of a key for every d, from 0 on."""
    seen, out = blake2b(digest_size=16), []
    for at in range(0, len(key) + WIDTH, WIDTH):
        out.append(seen.digest())
        seen.update(key[at : at + WIDTH])
    return out


class Ending:
    """The conversations that consist of exactly the same turns."""

    def __init__(self, conv_id: int, chars: np.ndarray):
        self.conv_id, self.chars, self.n = conv_id, chars, 1
        self.digest = sha256(str(conv_id).encode())

    def add(self, conv_id: int) -> None:
        self.n += 1
        self.digest.update(b",%d" % conv_id)


def measure_tree(endings: list[tuple[bytes, Ending]]) -> tuple[list[list], list[tuple]]:
    """The nodes of the tree of some conversations, given in the order of their keys, and two ways through it.

    Other trees may hold more of the nodes on the way to the first and to the last conversation. These
    nodes come as steps of the two ways instead. Their other children name them by a digest of their turns.
    """
    root = Node(b"")
    for key, ending in endings:
        insert(root, key, ending)
    order: list[tuple[Node, int, int]] = [(root, -1, 0)]
    for k, (node, _, depth) in enumerate(order):
        order += [(child, k, depth + len(node.path)) for child in node.children()]
    (first_key, first_ending), (last_key, last_ending) = endings[0], endings[-1]
    names = starts(first_key), starts(last_key)
    ways = [[(None, 0, 0, 0, 0, None)] * len(turns) for turns in names]
    rows: list[list] = []
    # Of each byte node: smallest conversation, number of conversations, leaves, savings and top nodes
    # below, any ending, and whether the first (1) or last (2) conversation is below.
    sums: list[list] = [[None, 0, 0, 0, [], None, 0] for _ in order]
    for k in range(len(order) - 1, -1, -1):
        (node, above, depth), (conv_id, n, leaves, saved, below, some, edge) = order[k], sums[k]
        end, here = depth + len(node.path), node.value
        if here is not None:
            conv_id, n, some = here.conv_id if conv_id is None else min(conv_id, here.conv_id), n + here.n, here
            edge |= (here is first_ending) | 2 * (here is last_ending)
        for turn in range(end // WIDTH, depth // WIDTH if node is not root else -1, -1):
            ends = here.digest.hexdigest() if here is not None and turn * WIDTH == end else None
            if edge:
                side = 0 if edge & 1 else 1
                for child in below:
                    child[-1] = names[side][turn]
                ways[side][turn] = (conv_id, n, len(below), leaves, saved, ends)
                leaves, saved, below = 0, 0, []
            else:
                for child in below:
                    child[2] = conv_id
                leaves, saved = leaves or 1, saved + (n - 1) * int(some.chars[turn - 1])
                below = [[conv_id, turn, None, n, len(below), leaves, saved, ends or NOBODY, None]]
                rows += below
        if node is not root:
            up = sums[above]
            up[0] = conv_id if up[0] is None else min(up[0], conv_id)
            up[1], up[2], up[3], up[5], up[6] = up[1] + n, up[2] + leaves, up[3] + saved, some, up[6] | edge
            up[4] += below
    return rows, [(first_key, first_ending.chars, ways[0]), (last_key, last_ending.chars, ways[1])]


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes and ways of the trees of all conversations, which come sorted by key and conv_id."""
    def measured() -> pa.RecordBatch:
        rows, ways = measure_tree(endings)
        columns = [pa.array([*values, None, None], kind) for values, kind in zip(zip(*rows), NODE_TYPES)] if rows else [pa.nulls(2, kind) for kind in NODE_TYPES]
        steps = [{"key": key, "chars": chars, "steps": [dict(zip(STEP_NAMES, step)) for step in steps]} for key, chars, steps in ways]
        return pa.RecordBatch.from_arrays([*columns, pa.array([None] * len(rows) + steps, WAY_TYPE)], [*NODE_NAMES, "way"])

    endings, turns = [], 0
    for batch in batches:
        chars, sizes = batch.column("chars").flatten().to_numpy(), batch.column("chars").value_lengths().to_numpy()
        bounds = np.append(0, np.cumsum(sizes)).tolist()
        for k, (key, conv_id) in enumerate(zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist())):
            if endings and endings[-1][0] == key:
                endings[-1][1].add(conv_id)
                continue
            if turns >= PORTION:
                yield measured()
                endings, turns = [], 0
            endings.append((key, Ending(conv_id, chars[bounds[k] : bounds[k + 1]].copy())))
            turns += 1 + len(key) // WIDTH
    if endings:
        yield measured()


def _join_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that several trees may share, from all ways sorted by key. Only one way is kept in memory."""
    names = [*NODE_NAMES, "name"]
    types = [*NODE_TYPES, pa.binary()]
    path: list[list] = []  # open nodes from the root on: conv_id, four figures, digest of endings, characters, name
    rows: list[tuple] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            conv_id, n, children, leaves, saved, ends, chars, name = path.pop()
            leaves, saved = leaves or 1, saved + (n - 1) * chars
            rows.append((conv_id, len(path), None, n, children, leaves, saved, ends or NOBODY, path[-1][-1] if path else None, name))
            if path:
                path[-1][2:5] = path[-1][2] + 1, path[-1][3] + leaves, path[-1][4] + saved

    def taken() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types)], names)

    before = b""
    for batch in batches:
        for key, chars, steps in zip(*(batch.column(c).to_pylist() for c in ("key", "chars", "steps"))):
            shared = 0
            while shared < min(len(before), len(key)) and before[shared : shared + WIDTH] == key[shared : shared + WIDTH]:
                shared += WIDTH
            close(1 + shared // WIDTH)
            for depth, (step, name) in enumerate(zip(steps, starts(key))):
                conv_id, *figures, ends = (step[c] for c in STEP_NAMES)
                if depth == len(path):
                    path.append([conv_id, *figures, ends, chars[depth - 1] if depth else 0, name])
                    continue
                node = path[depth]
                node[0] = min((c for c in (node[0], conv_id) if c is not None), default=None)
                node[1:5] = (a + b for a, b in zip(node[1:5], figures))
                node[5] = node[5] or ends
            before = key
        yield taken()
    close(0)
    yield taken()


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all conversations, in which those that start with the same turns share nodes.

    `turns` has conv_id (a whole number), turn, role and text; `conversations`, if given, lists all conv_ids,
    so that some may have no turns. Turns are put in order by `turn`, null first; equal ones in an order that
    only their content determines. A null role or text is empty. Rows without a conv_id are left out, and
    repeated rows are turns of their own. Other columns are ignored.

    A node stands for the conversations that start with the same `depth` turns; the root is for all. Returns
    per node: conv_id, the smallest of them; depth; parent_conv_id, the parent's conv_id (null for the root);
    n_convs, how many they are; n_children; n_leaves, the childless nodes below it, itself included;
    saved_tokens, the characters of turns that needn't be repeated if each node below it, itself included, is
    kept only once; ends_sha256, a digest of the conversations that end here, by id with commas between them.
    No conversations give no nodes.

    Turns are known by ids of 8 bytes, so that conversations are keys of a radix tree. Tasks take ranges of
    sorted keys, however many conversations start alike, and each builds the trees of its range. What two
    trees may both hold is joined afterwards; these are few nodes. The conversations that are the same from
    start to end pass through one task, as their digest needs them in order, but only as ids.
    """
    keys = turn_keys(turns, conversations).repartitionByRange("key").sortWithinPartitions("key", "conv_id")
    trees = stored(keys.mapInArrow(_grow, f"{NODE}, way {WAY}"), "conversation-trees")
    ways = trees.where("way is not null").select("way.*").repartition(1).sortWithinPartitions("key")
    shared = stored(ways.mapInArrow(_join_ways, f"{NODE}, name binary"), "shared-nodes")
    nodes = trees.where("way is null").drop("way")
    parents = shared.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("parent is not null").unionByName(shared.drop("name")).drop("parent_conv_id").join(parents, "parent", "left")
    return nodes.where("parent is null").unionByName(below).drop("parent")

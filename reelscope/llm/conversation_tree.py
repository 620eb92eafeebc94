"""The prefix tree of a collection of conversations: which beginnings they share, and what sharing them saves.

Conversations are ordered by the fingerprints of their turns, so that those with a common beginning stand
together, and cut into shards. Each shard writes its part of the tree as balanced parentheses: one opens
where a node's subtree starts and closes where it ends. Blocks of the running excess of open ones, with a
tree of their minima, find every closing parenthesis; counts up to both ends then give a node's
conversations, leaves and savings. Nodes on the path between two shards appear in both, and are added up.
"""

from __future__ import annotations

from hashlib import md5
from itertools import takewhile
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import cut_lineage

BLOCK = 64
TURNS_PER_SHARD = 1_000_000
NODE = "node string, parent string, depth long, conv_id long, n_convs long, n_children long, n_leaves long, repeated long, distinct long"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes, node``: each conversation's turns in order, as fingerprints and code points, and the node it ends at.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may add a ``conv_id`` without turns. A null
    ``turn`` comes first, equal ones are ordered by fingerprint, and null roles and texts are empty. Rows
    with a null ``conv_id`` belong to no conversation, repeated rows are turns of their own, and further columns
    aren't read. Only the fingerprints of a conversation's turns are gathered in one place, never its texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    fingerprint = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", fingerprint.alias("fingerprint"), F.length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    own = F.sort_array(F.collect_list("turn"))
    return (rows.groupBy("conv_id").agg(own.alias("own"))
            .select("conv_id", F.col("own.fingerprint").alias("path"), F.col("own.size").alias("sizes"),
                    F.md5(F.array_join("own.fingerprint", "").cast("binary")).alias("node")))


def shared_turns(a: list[str], b: list[str]) -> int:
    return sum(1 for _ in takewhile(bool, map(eq, a, b)))


class Parentheses:
    """A tree as balanced parentheses, written by depth first: 1 opens a node and -1 closes it."""

    def __init__(self, signs: np.ndarray):
        self.excess = np.cumsum(signs)
        padded = np.append(self.excess, np.full(-len(signs) % BLOCK, self.excess.max(initial=0) + 1))
        self.minima = [padded.reshape(-1, BLOCK).min(axis=1)]
        self.excess = padded
        while len(self.minima[-1]) > 1:
            level = self.minima[-1]
            self.minima.append(np.append(level, np.full(len(level) % 2, level.max())).reshape(-1, 2).min(axis=1))

    def _scan(self, at: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The first place from ``at`` to the end of its block with an excess of ``wanted``, or -1."""
        found, open_ = np.full(len(at), -1), np.arange(len(at))
        at = at.copy()
        while len(open_):
            hit = self.excess[at[open_]] == wanted[open_]
            found[open_[hit]] = at[open_[hit]]
            at[open_] += 1
            open_ = open_[~hit & (at[open_] % BLOCK > 0)]
        return found

    def close(self, opened: np.ndarray) -> np.ndarray:
        """Where the parentheses opened at ``opened`` close: the first later place with a smaller excess."""
        wanted = self.excess[opened] - 1
        found = self._scan(opened, wanted)
        far = np.flatnonzero(found < 0)
        block, level = opened[far] // BLOCK, np.full(len(far), -1)
        for height, minima in enumerate(self.minima):  # up, until the block to the right reaches low enough
            climbing = np.flatnonzero(level < 0)
            right = np.minimum(block[climbing] + 1, len(minima) - 1)
            hit = (block[climbing] % 2 == 0) & (right > block[climbing]) & (minima[right] <= wanted[far[climbing]])
            level[climbing[hit]], block[climbing[hit]] = height, right[hit]
            block[climbing[~hit]] //= 2
        for height in reversed(range(len(self.minima) - 1)):  # and down to its first block that does
            inside = np.flatnonzero(level > height)
            first = block[inside] * 2
            block[inside] = first + (self.minima[height][first] > wanted[far[inside]])
        found[far] = self._scan(block * BLOCK, wanted[far])
        return found


def least_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values[start:end]`` for each pair; no stretch may be empty."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    height = np.frexp(end - start)[1] - 1
    found = np.empty(len(start), values.dtype)
    for h, level in enumerate(levels):
        at = np.flatnonzero(height == h)
        found[at] = np.minimum(level[start[at]], level[end[at] - (1 << h)])
    return found


def shard_nodes(paths: list[list[str]], sizes: list[list[int]], copies: np.ndarray, conv_id: np.ndarray,
                before: list[str] | None, after: list[str] | None) -> dict[str, np.ndarray | list]:
    """This shard's part of every node that its paths pass. ``before`` and ``after`` are the neighbouring shards' nearest paths.

    ``paths`` are distinct and in order, with the number of ``copies`` and the smallest ``conv_id`` of each. A
    node that the shard before has passed too counts there, as a child, a leaf and a distinct text.
    """
    names, parents, depth, size, signs, ends_here = [md5().hexdigest()], [None], [0], [0], [1], []
    state, open_ = [md5()], [0]
    for last, path, chars in zip([[], *paths], paths, sizes):
        common = shared_turns(last, path)
        signs += [-1] * (len(last) - common) + [1] * (len(path) - common)
        del state[common + 1:], open_[common + 1:]
        for turn, n in zip(path[common:], chars[common:]):
            digest = state[-1].copy()
            digest.update(turn.encode())
            parents.append(names[open_[-1]])
            open_.append(len(names))
            names.append(digest.hexdigest())
            state.append(digest)
            depth.append(len(state) - 1)
            size.append(n)
        ends_here.append(open_[-1])
    signs = np.array(signs + [-1] * (len(paths[-1]) + 1))
    opened = np.flatnonzero(signs > 0)
    closed = Parentheses(signs).close(opened)
    n, end = len(opened), np.searchsorted(opened, closed)
    depth, size = np.array(depth), np.array(size)

    passed = np.zeros(n, bool)
    if before is not None:
        passed[:shared_turns(before, paths[0]) + 1] = True  # the first path opens the first nodes
    leaf = closed == opened + 1
    leaf[ends_here[-1]] &= after is None or shared_turns(paths[-1], after) < len(paths[-1])
    up_to = lambda counts: np.append(0, np.cumsum(counts))
    ending = np.zeros(n, np.int64)
    ending[ends_here] = copies
    convs, leaves, rows = up_to(ending), up_to(leaf), up_to(np.bincount(ends_here, minlength=n))
    n_convs = convs[end] - convs[:-1]
    repeated, distinct = up_to(n_convs * size), up_to(np.where(passed, 0, size))
    # A node's parent is the last one before it that is one turn shorter.
    order = np.lexsort([np.arange(n), depth])
    place = depth[order] * n + order
    new = np.flatnonzero(~passed & (depth > 0))
    parent = order[np.searchsorted(place, (depth[new] - 1) * n + new) - 1]
    return {"node": names, "parent": parents, "depth": depth, "conv_id": least_between(conv_id, rows[:-1], rows[end]),
            "n_convs": n_convs, "n_children": np.bincount(parent, minlength=n), "n_leaves": leaves[end] - leaves[:-1],
            "repeated": repeated[end] - repeated[:-1], "distinct": distinct[end] - distinct[:-1]}


def _shard_part(own: pa.Table, neighbours: pa.Table) -> pa.Table:
    paths = own.column("path").to_pylist()
    order = sorted(range(len(paths)), key=paths.__getitem__)
    sizes = own.column("sizes").to_pylist()
    near = neighbours.to_pylist()[0]
    found = shard_nodes([paths[i] for i in order], [sizes[i] for i in order], own.column("copies").to_numpy()[order],
                        own.column("conv_id").to_numpy()[order], near["before"], near["after"])
    return pa.table({name: pa.array(column, pa.string() if name in ("node", "parent") else pa.int64()) for name, column in found.items()})


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations of :func:`conversation_paths`, from the one without turns on.

    ``node`` names it and ``parent`` the beginning one turn shorter. ``conv_id`` is the smallest of its ``n_convs``
    conversations, ``depth`` its turns, ``n_children`` how many beginnings extend it by one turn, and ``n_leaves`` how
    many that extend it (or itself) end without being extended. ``saved_tokens`` adds up, over it and all that
    extend it, the code points of the last turn once for each conversation but the first. Equal conversations
    are counted before they are gathered. No conversations give no rows.
    """
    spark = paths.sparkSession
    distinct = (paths.groupBy("node").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                                          F.count(F.lit(1)).alias("copies"), F.min("conv_id").cast("long").alias("conv_id")))
    distinct = cut_lineage(distinct.drop("node"))
    turns = distinct.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // TURNS_PER_SHARD))
    dealt = cut_lineage(distinct.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()))
    in_order = Window.orderBy("shard")  # one row per shard
    neighbours = (dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
                  .select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))
    parts = dealt.groupBy("shard").cogroup(neighbours.groupBy("shard")).applyInArrow(_shard_part, NODE)
    counts = ["n_convs", "n_children", "n_leaves", "repeated", "distinct"]
    nodes = cut_lineage(parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                                  F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in counts)))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("repeated") - F.col("distinct")).alias("saved_tokens"))

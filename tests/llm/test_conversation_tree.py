"""Prefix tree of conversations: the same nodes as counting every beginning. All turns are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm.conversation_tree import Parentheses, conversation_paths, prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def plain_nodes(conversations):
    beginnings = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            beginnings.setdefault(tuple(turns[:d]), []).append(c)
    children = {b: [x for x in beginnings if len(x) == len(b) + 1 and x[:-1] == b] for b in beginnings}

    def below(b):
        return [b, *(x for child in children[b] for x in below(child))]

    return sorted((min(cs), len(b), min(beginnings[b[:-1]]) if b else -1, len(cs), len(children[b]),
                   sum(not children[x] for x in below(b)),
                   sum((len(beginnings[x]) - 1) * len(x[-1][1]) for x in below(b) if x)) for b, cs in beginnings.items())


def found_nodes(paths):
    return sorted(tuple(-1 if r[c] is None else r[c] for c in COLUMNS) for r in prefix_tree(paths).select(COLUMNS).collect())


def test_closing_parentheses():
    rng = random.Random(3)
    for length in (1, 5, 70, 3000):
        signs, depth = [], 0
        for _ in range(length):
            signs.append(1 if depth == 0 or rng.random() < 0.52 else -1)
            depth += signs[-1]
        signs += [-1] * depth
        stack, expected = [], {}
        for i, s in enumerate(signs):
            if s > 0:
                stack.append(i)
            else:
                expected[stack.pop()] = i
        opened = np.flatnonzero(np.array(signs) > 0)
        assert Parentheses(np.array(signs)).close(opened).tolist() == [expected[i] for i in opened]


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_same_nodes_as_counting_all_beginnings(spark, shards):
    rng = random.Random(shards)
    texts = [("user", "hé"), ("user", "ho"), ("bot", ""), ("bot", "well, well")]
    conversations = {c: rng.choices(texts, weights=[9, 1, 2, 1], k=rng.choice([0, 1, 3, 6])) for c in range(300)}
    conversations |= {c: [texts[0]] * 4 for c in range(300, 400)} | {500: texts * 40, 501: texts * 39}
    rows = [(c, d, *t) for c, turns in conversations.items() for d, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    known = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        assert found_nodes(conversation_paths(turns, known)) == plain_nodes(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x" * 100_000), (2, None, "", ""), (None, 0, "user", "lost"),
            (3, 1, "user", "a"), (3, 1, "user", "a"), (3, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("clash"))
    expected = {1: [("", ""), ("user", "x" * 100_000)], 2: [("", "")], 3: [("", ""), ("user", "a"), ("user", "a")]}
    paths = conversation_paths(turns)
    assert found_nodes(paths) == plain_nodes(expected)
    assert {r.conv_id: len(r.path) for r in paths.collect()} == {1: 2, 2: 1, 3: 3}
    assert found_nodes(conversation_paths(turns.limit(0))) == []

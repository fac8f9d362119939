"""The tree of shared conversation beginnings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from visitlens.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    leaves = {node: int(node not in children) for node in members}
    saved = {node: (len(own) - 1) * (len(node[-1][1].split()) if node else 0) for node, own in members.items()}
    for node in sorted(members, key=len, reverse=True):
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, own in members.items())


def rows(frame) -> list[tuple]:
    return sorted(tuple(r[c] for c in COLUMNS) for r in frame.collect())


@pytest.mark.parametrize("band, block, joined", [(16, 1024, 4096), (2, 3, 2)])
def test_totals_match_a_plain_tree(spark, monkeypatch, band, block, joined):
    monkeypatch.setattr(prefix_tree, "BAND", band)
    monkeypatch.setattr(prefix_tree, "BLOCK_TURNS", block)
    monkeypatch.setattr(prefix_tree, "JOINED_IDS", joined)
    rng = random.Random(4)
    # Made-up turns for the test: few different ones, so that many beginnings are shared.
    turns = [("user", "a b"), ("assistant", "c"), ("", ""), ("user", "long " * 3000)]
    talks = {i: rng.choices(turns, weights=(6, 2, 1, 1), k=rng.choice([0, 1, 2, 3, 5, 19])) for i in range(60)}
    talks |= {100 + i: talks[5] for i in range(40)}
    table = [(c, t, role or None, text or None, "own") for c, own in talks.items() for t, (role, text) in enumerate(own)]
    table.append((None, 1, "user", "of no conversation", "own"))
    names = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_tree.prefix_tree(spark.createDataFrame(table, SCHEMA).repartition(5), names)
    assert rows(found) == expected(talks)


def test_order_and_repeated_turns(spark):
    # Made-up turns for the test. NULL comes first; a repeated row is a turn of its own.
    table = [(1, 2, "b", "x y", ""), (1, None, "a", "z", ""), (1, 2, "b", "x y", ""), (2, 1, "a", "z", "")]
    talks = {1: [("a", "z"), ("b", "x y"), ("b", "x y")], 2: [("a", "z")]}
    assert rows(prefix_tree.prefix_tree(spark.createDataFrame(table, SCHEMA))) == expected(talks)
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0

"""The trie against a plain one made of tuples."""

import hashlib
import random
from collections import defaultdict

import pytest

from tablearn.llm import prefix_trie as pt


def plain_trie(conversations):
    """``conversations``: lists of (role, text) by id."""
    members, ending = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ending[tuple(turns)].append(c)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[x] for x in children[node]]
        words = len(node[-1][1].encode().split()) if node else 0
        out[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below),
                     sum(x[5] for x in below) or 1, (len(members[node]) - 1) * words + sum(x[6] for x in below),
                     hashlib.sha256(",".join(map(str, ending[node])).encode()).hexdigest())
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("seed, shard, block", [(1, 4096, 32_768), (2, 3, 10), (3, 1, 1), (4, 7, 5), (5, 2, 32_768)])
def test_matches_plain_trie(spark, monkeypatch, seed, shard, block):
    monkeypatch.setattr(pt, "SHARD_ROWS", shard)
    monkeypatch.setattr(pt, "BLOCK_IDS", block)
    rng = random.Random(seed)
    turn = lambda: (rng.choice("ab"), rng.choice(["", "yes", "no  way", "a\tb c"]))  # made-up chat turns
    chats = {i: [turn() for _ in range(rng.randrange(0, 6))] for i in rng.sample(range(-50, 3000), 80)}
    chats |= {5000 + i: [("a", "yes")] * 3 for i in range(40)} | {9000: [("a", "yes")] * 60}
    table = spark.createDataFrame([(i, t, "x") for i, t in chats.items()], "conv_id long, turns array<struct<role:string,text:string>>, ends string")
    assert sorted(map(tuple, pt.prefix_trie(table).collect()), key=str) == plain_trie(chats)


def test_gathered_turns(spark):
    rows = [(1, 1, "u", "b"), (1, None, None, "first"), (1, 1, "a", "z"), (1, 0, "u", None), (None, 0, "u", "x"), (2, 5, "u", "a"), (2, 5, "u", "a")]  # made-up chat turns
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, turns int")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in pt.gathered(table).collect()}
    assert got == {1: [("", "first"), ("u", ""), ("a", "z"), ("u", "b")], 2: [("u", "a"), ("u", "a")]}
    assert pt.prefix_trie(pt.gathered(table.limit(0))).count() == 0

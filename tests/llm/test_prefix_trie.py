"""Prefix trie against a trie of nested tuples."""

import random
from collections import defaultdict

import pytest

from tarmac.llm.prefix_trie import build

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]


def plain_trie(conversations):
    """The same nodes from {conv_id: [(role, text), ...]}, with the conversations that end at each."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        own = (len(members[node]) - 1) * len((node[-1][1]).encode()) if node else 0
        saved[node] = own + sum(saved[k] for k in below)
    ends = {n: sorted(c for c in m if len(conversations[c]) == len(n)) for n, m in members.items()}
    return {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], ends[n])
            for n, m in members.items()}


def _random_conversations(seed, count, longest):
    rng = random.Random(seed)
    out = {}
    for c in range(count):
        base = out[rng.randrange(c)] if c and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "hello", "x" * 50])) for _ in range(rng.randrange(longest))]
        out[c] = base[:rng.randrange(len(base) + 1)] + own
    return out


@pytest.mark.parametrize("band, longest, partitions", [(16, 5, 8), (2, 9, 8), (3, 40, 50)])
def test_equals_plain_trie(spark, band, longest, partitions):
    conversations = _random_conversations(band, 60, longest)
    conversations[99] = [("user", "hello")] * 300  # one conversation holds much of the table
    rows = [(c, None if i == 0 else i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string").repartition(5)
        trie = build(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"), band)
        got = trie.nodes.collect()
        ends = defaultdict(list)
        for r in trie.ends.collect():
            ends[r.depth, r.x, r.y].append(r.conv_id)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = plain_trie(conversations)
    assert len(got) == len(want)
    for r in got:
        assert (*[r[c] for c in COLUMNS[2:]], sorted(ends[r.depth, r.x, r.y])) == want[r.conv_id, r.depth]


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", ""), (1, 2, "user", ""), (2, 0, "", ""), (None, 1, "user", "lost"), (2, 1, "user", "b"), (2, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    nodes = build(turns).nodes.collect()
    assert sorted((r.depth, r.n_convs) for r in nodes)[:2] == [(0, 2), (1, 2)]
    assert max(r.depth for r in nodes) == 3
    assert build(turns.limit(0)).nodes.count() == 0
    bare = build(turns.limit(0), spark.createDataFrame([(7,), (5,), (7,)], "conv_id bigint")).nodes.collect()
    assert [tuple(r[c] for c in COLUMNS) for r in bare] == [(5, 0, None, 2, 0, 1, 0)]

"""The tree of shared conversation beginnings, against a plain version on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sluice.llm.prefix_tree import gather_turns, prefix_tree
from sluice.llm.radix_tree import Direct, Indexed, Listed, RadixTree

CHATS = "conv_id bigint, turns array<struct<role:string, text:string>>, depth string"


def plain_tree(chats):
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in chats:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    saved, leaves = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not below[node]
    return sorted(((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(below[node]),
                    leaves[node], saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                   for node, ids in members.items()), key=str)


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffles in several tasks, so that borders between tasks occur."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("block_keys", [1, 7, 20_000])
def test_equals_the_plain_version(spark, many_tasks, block_keys):
    rng = random.Random(block_keys)
    said = [(role, text) for role in ("user", "assistant", None) for text in ("hi", "é\U0001F600", "", None, "x" * 3000)]
    chats = [(i * 7_001, [said[0]] * (i % 3 > 0) + rng.choices(said, k=rng.randrange(6))) for i in range(300)]
    chats += [(5, None), (6, []), (7, [said[0]] * 400), (8, [said[0]] * 399), (-9, [said[1]]), *chats[:20]]
    rows = [(i, turns, "x") for i, turns in chats] + [(None, [said[0]], "x")]
    found = prefix_tree(spark.createDataFrame(rows, CHATS), block_keys).collect()
    assert sorted(map(tuple, found), key=str) == plain_tree(chats)


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], CHATS)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "later"), (1, None, "x", "first"), (1, 2, "a", "tie"), (1, 2, "a", None), (None, 1, "a", "b")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found] == [
        (1, [("x", "first"), ("a", None), ("a", "tie"), ("b", "later")])]


def test_radix_tree_layouts_grow_and_list_every_prefix_once():
    rng = random.Random(1)
    for values, layout in ((10, Listed), (40, Indexed), (200, Direct)):
        keys = {bytes(rng.randrange(values) for _ in range(2 * rng.randrange(1, 4))) for _ in range(4000)}
        tree = RadixTree(2)
        for key in rng.sample(sorted(keys), len(keys)):
            tree[key] = key
        assert type(tree.root.branches) is layout
        found = list(tree.prefixes())
        prefixes = [key[:length] for _, key, length, _ in found]
        assert prefixes == sorted({key[:n] for key in keys for n in range(0, len(key) + 1, 2)})
        assert all(value == (prefix if prefix in keys else None) for prefix, (_, _, _, value) in zip(prefixes, found))
        assert all(prefixes[parent] == prefix[:-2] for prefix, (parent, _, _, _) in zip(prefixes[1:], found[1:]))

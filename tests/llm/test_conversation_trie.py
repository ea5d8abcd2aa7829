"""The prefix trie of made-up chats against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lumenflow.llm.conversation_trie import prefix_trie, turn_paths

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth int"


def plain_trie(chats: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, nodes = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(conv) for conv in sorted(members[node]) if chats[conv] == node)
        nodes.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.fixture(scope="module")
def chats() -> dict[int, tuple]:
    """Made-up chats: many begin alike, some are equal, one is very long."""
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "é", "what is it?"]))
    opening = tuple(turn() for _ in range(4))
    found = {conv: opening[:rng.choice([1, 3, 4, 4])] + tuple(turn() for _ in range(rng.randrange(5))) for conv in range(120)}
    return found | {conv: opening for conv in range(500, 530)} | {900: opening * 60}


@pytest.mark.parametrize("container", [20_000, 5, 1])
def test_any_container_size_gives_the_same_nodes(spark, chats, container):
    rows = [(conv, None if i == 0 else i, role or None, text or None, "x", 1) for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]
    nodes = prefix_trie(turn_paths(spark.createDataFrame(rows, SCHEMA).repartition(3)), container).collect()
    assert len(nodes) == len(set(nodes)) and set(map(tuple, nodes)) == plain_trie(chats)


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(3, []), (2, None), (7, ["f" * 32 + "00000002"])], "conv_id long, path array<string>")
    root, = prefix_trie(paths).filter("depth = 0").collect()
    assert tuple(root) == (2, 0, None, 3, 1, 1, 0, hashlib.sha256(b"2,3").hexdigest())


def test_no_conversations(spark):
    assert prefix_trie(turn_paths(spark.createDataFrame([], SCHEMA))).collect() == []

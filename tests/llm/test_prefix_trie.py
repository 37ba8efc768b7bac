"""The conversation trie against a plain one. The turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from stationlake.llm.prefix_trie import NODE, conversation_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, words int"


def plain_trie(conversations):
    """conversations: {id: [(role, text), ...]}"""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len([w for w in node[-1][1].replace("\n", " ").split(" ") if w]) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items())


def made_up(n, seed=3):
    """Conversations with shared beginnings, one of which many copy, and odd ones."""
    rng = random.Random(seed)
    said = [("user", "hello there"), ("assistant", "how can I help"), ("user", "hello  there\nyou"), ("", ""), ("user", "a b c d")]
    out = {i * 3 - 7: [rng.choice(said) for _ in range(rng.randint(1, 6))] for i in range(n)}
    out |= {10_000 + i: said[:4] for i in range(n // 2)}
    out[99_999] = [("user", f"turn {i}") for i in range(300)]
    out[99_998] = out[99_999][:299]
    return out


@pytest.mark.parametrize("shard_size", [7, 1000])
def test_every_node_of_the_trie(spark, shard_size):
    conversations = made_up(150)
    rows = [(c, t, role or None, text or None, "x", 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 0, "user", "nobody's", "x", 0))
    turns = conversation_turns(spark.createDataFrame(rows, SCHEMA))
    # conversations without turns belong to the root
    turns = turns.unionByName(turns.selectExpr("conv_id + 200000 as conv_id", "slice(turns, 1, 0) as turns").where("conv_id < 200050 and conv_id > 200040"))
    conversations |= {c + 200_000: [] for c in conversations if 40 < c < 50}
    found = prefix_trie(turns, shard_size=shard_size)
    assert found.columns == NODE
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == plain_trie(conversations)


def test_order_of_turns_and_an_empty_table(spark):
    rows = [(1, 2, "a", "x"), (1, None, "a", "y"), (1, 2, "a", "x"), (2, 5, "a", "y"), (2, 6, "a", "x"), (2, 7, "a", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [(r["depth"], r["n_convs"]) for r in prefix_trie(conversation_turns(table)).orderBy("depth").collect()] == [(d, 2) for d in range(4)]
    assert prefix_trie(conversation_turns(table.limit(0))).count() == 0

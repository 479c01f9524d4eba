"""The prefix trie against a plain one, on conversations made up for the test."""

import random
from hashlib import sha256

import pytest

from pathpulse.llm.conversation_trie import prefix_trie


def plain(conversations):
    """Every node with its figures, from a dictionary of all beginnings."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].split())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], leaves[node], saved[node],
                   sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_equals_plain_trie(spark, partitions):
    rand = random.Random(partitions)
    conversations = {c: [(rand.choice(["user", ""]), rand.choice(["a b", "c", ""])) for _ in range(rand.randrange(6))]
                     for c in range(120)}
    same = [("user", "the same"), ("assistant", "words again")]  # a third of all conversations are copies of one
    conversations |= {c: same for c in range(200, 260)} | {300: same * 40, 301: same * 40 + [("user", "x")]}
    rows = [(c, t or None, role or None, text or None, "kept out") for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation", "")]
    rand.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(-1 if x is None else x for x in r) for r in prefix_trie(turns, ids, partitions).collect()]
    assert sorted(found) == plain(conversations)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

"""The trie of conversation openings against one built in plain Python.

All turns are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import pytest

from marquee.llm import prefix_trie


def trie_of(conversations):
    """Rows of the trie over {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, depth == len(turns)))
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1]) if node else 0)

    def least(node):
        return min(c for c, _ in members[node])

    def ends(node):
        return hashlib.sha256(",".join(str(c) for c in sorted(c for c, end in members[node] if end)).encode()).hexdigest()

    return sorted(
        (least(n), len(n), least(n[:-1]) if n else -1, len(m), children[n], leaves[n], saved[n], ends(n)) for n, m in members.items()
    )


@pytest.mark.parametrize("band", [2, 8])
def test_trie(spark, band, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_BITS", 2)
    monkeypatch.setattr(prefix_trie, "IDS", 3)
    chance = random.Random(band)
    conversations = {c: [(chance.choice("ua"), chance.choice(["", "é", "long"])) for _ in range(chance.randrange(5))] for c in range(60)}
    conversations |= {c: [("u", "same")] * 19 + [("a", str(c % 2))] for c in range(100, 120)}  # deep, many copies
    conversations[-5] = []
    rows = [(c, i - 3 if i else None, r or None, t or None, 7) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chunk int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids, band).na.fill(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == trie_of(conversations)


def test_rows_without_conversation(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(None, 1, "u", "a"), (1, 1, "u", "a"), (1, 1, "u", "a")], schema)
    assert sorted(r.depth for r in prefix_trie.prefix_trie(turns).collect()) == [0, 1, 2]
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0

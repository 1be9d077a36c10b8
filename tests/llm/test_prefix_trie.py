import hashlib
import random
from collections import defaultdict

import pytest

from panelcast.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, n bigint"


def tree_by_hand(conversations):
    """Nodes by their first turns, straight from the definition."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, below = defaultdict(int), defaultdict(lambda: [0, 0])
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        saved = (len(own) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            below[node[:depth]][0] += node not in children
            below[node[:depth]][1] += saved
    found = {}
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(own), len(node)] = parent, len(own), children[node], *below[node], hashlib.sha256(ends.encode()).hexdigest()
    return found


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_tree_matches_definition(spark, parts):
    draw = random.Random(parts)
    conversations = {c: [(draw.choice("ua"), " ".join("ab"[: draw.randrange(3)])) for _ in range(draw.choice([0, 1, 2, 3, 3, 4, 30]))] for c in range(-50, 350)}
    for c in range(100, 200):  # copies, and conversations that continue one another
        conversations[c] = conversations[99][: c % 40] if c % 2 else [("u", "the same start")] * (c % 7)
    rows = [(c, i - 3, *t, "x", 5) for c, turns in conversations.items() for i, t in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, parts=parts).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r[2:]) for r in found} == tree_by_hand(conversations)
    assert len(found) == len({(r["conv_id"], r["depth"]) for r in found})


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (2, 5, "", "first"), (2, 6, "user", ""), (None, 0, "user", "lost"), (2, 6, "user", "")]
    found = prefix_trie(spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA)).collect()
    expected = tree_by_hand({1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", ""), ("user", "")]})
    assert {(r["conv_id"], r["depth"]): tuple(r[2:]) for r in found} == expected
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

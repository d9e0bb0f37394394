"""The prefix trie against nodes counted one by one, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from eventloom.llm.prefix_trie import WIDTH, ZFastTrie, prefix_trie, turn_sequences

TURNS = "conv_id long, turn long, role string, text string, path string, n int"


def counted(conversations):
    """One tuple for each distinct beginning of the conversations, in the order of the trie's columns."""
    nodes = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    children = Counter(k[:-1] for k in nodes if k)
    leaves, saved = Counter(), Counter()
    for k, members in nodes.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += k not in children
            saved[k[:d]] += (len(members) - 1) * len(k[-1][1]) if k else 0
    ends = lambda k, members: ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(k))
    return Counter(
        (min(m), len(k), min(nodes[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k], hashlib.sha256(ends(k, m).encode()).hexdigest())
        for k, m in nodes.items()
    )


def conversations(rng):
    """Made-up turns: a hot beginning, exact copies, conversations that end inside others, nulls and long texts."""
    begin = [("user", "hello"), ("assistant", "é" * 900), (None, None)]
    found = {0: begin, 1: begin[:1], 2: begin[:2], 3: [(None, "")] * 40, 4: [("", None)] * 33, 5: [("a", "bc")], 6: [("ab", "c")]}
    for c in range(7, 160):
        copied = rng.choice(list(found.values()))
        found[c] = copied[: rng.randrange(1, 1 + len(copied))] + [("user", rng.choice("abc")) for _ in range(rng.randrange(4))]
    return found


@pytest.mark.parametrize("turns", [25, 200_000])
def test_nodes_are_the_distinct_beginnings(spark, turns):
    found = conversations(random.Random(4))
    rows = [(c, None if i == 0 else i, r, t, "x", 1) for c, turns_ in found.items() for i, (r, t) in enumerate(turns_)]
    rows += [(None, 1, "user", "left out", "x", 1)]
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    plain = {c: [(r or "", t or "") for r, t in turns_] for c, turns_ in found.items()}
    assert Counter(map(tuple, prefix_trie(turn_sequences(table), turns).collect())) == counted(plain)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = spark.createDataFrame([(3, []), (2, [])], "id long, turns array<struct<digest string, chars int>>")
    assert [tuple(r) for r in prefix_trie(rows).collect()] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())]


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(turn_sequences(spark.createDataFrame([], TURNS))).count() == 0


def test_exit_nodes_in_any_order_of_insertion():
    rng = random.Random(9)
    for _ in range(200):
        paths = list({b"".join(bytes([rng.randrange(2)]) * WIDTH for _ in range(rng.randrange(1, 40))) for _ in range(20)})
        trie = ZFastTrie()
        ends = {p: trie.insert(p, ()) for p in paths}
        assert len(set(ends.values())) == len(paths)
        for p, node in ends.items():
            assert trie.exit_node(p) == node == trie.insert(p, ()) and trie.path[node].startswith(p) and trie.depth[node] == len(p) // WIDTH

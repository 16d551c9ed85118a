"""The trie of conversations against one built turn by turn.  The chat turns are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from barsmith.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key string"


def brute_force(conversations):
    """Rows of all nodes from {conv_id: [(role, text), ...]}."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)

    def row(path, members):
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        return min(members), len(path), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()

    return sorted(row(p, m) for p, m in nodes.items())


@pytest.mark.parametrize("shard_turns", [1 << 17, 12])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, shard_turns):
    rng = random.Random(7)
    told = {c: [(rng.choice(["user", "é", ""]), rng.choice(["", "ab", "ñ", "x, y"])) for _ in range(rng.randrange(6))] for c in range(-3, 70)}
    told |= {c: [("user", "the same")] * 3 for c in range(100, 160)}  # many equal ones
    told[2**60 + 1] = [("user", "the same")] * 200
    rows = [(c, None if k == 0 else k, r or None, t or None, 1, "") for c, turns in told.items() for k, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", 1, ""))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*told, None, 5]], "conv_id long")
    got = trie.prefix_trie(turns, ids, shard_turns).collect()
    key = repr
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(told), key=key)


def test_empty_table_gives_no_rows(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_closing_parentheses():
    rng = np.random.default_rng(1)
    for n in [1, 2, 3, 10, 100]:
        bits, left = [1], n - 1
        while left or sum(bits) * 2 > len(bits):
            up = left and (sum(bits) * 2 - len(bits) == 1 or rng.random() < 0.5)
            bits.append(int(up))
            left -= bool(up)
        stack, pairs = [], {}
        for k, b in enumerate(bits):
            if b:
                stack.append(k)
            else:
                pairs[stack.pop()] = k
        opening = np.flatnonzero(bits)
        assert trie.closing(np.cumsum(np.where(np.array(bits) == 1, 1, -1)), opening).tolist() == [pairs[k] for k in opening]

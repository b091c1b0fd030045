"""The trie of conversations against one built in plain Python; all turns are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, size string, head string, id string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def nodes(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(str(c))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for s in sorted(members, key=len, reverse=True):
        leaves[s] = leaves[s] or 1
        saved[s] += (len(members[s]) - 1) * (len(s[-1][1]) if s else 0)
        if s:
            children[s[:-1]] += 1
            leaves[s[:-1]] += leaves[s]
            saved[s[:-1]] += saved[s]
    return sorted((members[s][0], len(s), members[s[:-1]][0] if s else -1, len(members[s]), children[s], leaves[s], saved[s],
                   hashlib.sha256(",".join(ends[s]).encode()).hexdigest()) for s in members)


@pytest.mark.parametrize("container", [1, 25, 100_000])
def test_nodes_match_a_plain_trie(spark, container):
    rng = np.random.default_rng(3)
    talks = {c: [(str(rng.choice(["user", "assistant", ""])), str(rng.choice(["hi", "é", "", "long text"]))) for _ in range(rng.integers(1, 6))] for c in range(60)}
    talks |= {100 + c: [("user", "same"), ("user", "same"), ("assistant", "é")] for c in range(40)}  # copies
    talks |= {200: [("user", "same")] * 300, 201: [("user", "same")] * 3 + [("", "")]}  # one long
    rows = [(c, None if t == 0 else t, r or None, x or None, "clash", "clash", "clash") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 1, "user", "of nobody", "", "", ""))
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    silent = spark.createDataFrame([(-3,), (500,), (500,), (7,), (None,)], "conv_id long")
    found = prefix_trie(table, silent, container)
    assert found.columns == COLUMNS
    got = sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())
    assert got == nodes(talks | {-3: [], 500: []})


def test_repeated_rows_and_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
    twice = spark.createDataFrame([(1, 0, "user", "a", "", "", "")] * 2, SCHEMA)
    assert sorted(r.depth for r in prefix_trie(twice).collect()) == [0, 1, 2]

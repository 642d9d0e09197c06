"""The trie's figures equal those of a tree built in memory."""

import hashlib
import random
import re

import pytest

from basketlens.llm import conversation_trie as trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            node = tuple(turns[:depth])
            members.setdefault(node, []).append(conv)
            if depth:
                children.setdefault(node[:-1], set()).add(node)
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, ())
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("cells", [trie.FEWEST_CELLS, 1 << 3])
def test_random_conversations(spark, monkeypatch, cells):
    monkeypatch.setattr(trie, "FEWEST_CELLS", cells)  # with 8 cells, most single prefixes look shared
    monkeypatch.setattr(trie, "MOST_CELLS", cells)
    pick = random.Random(5)
    # Made-up chat turns.
    said = lambda: (pick.choice(("user", "assistant", "")), pick.choice(("", "yes", "no no", "a\tb c", "é \xa0 x", " ")))
    talks = {c: [said() for _ in range(pick.randint(0, 6))] for c in range(-5, 150)}
    talks |= {c: [("user", "hello there")] * 5 for c in range(200, 260)}
    talks[300] = [("user", "same"), ("user", "same")] * 40
    talks[301] = talks[300][:-1] + [("user", "other words")]
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(talks)


def test_few_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    one = spark.createDataFrame([(7, 0, "user", "a b"), (7, 0, "user", "a b")], schema)
    assert {tuple(r) for r in trie.prefix_trie(one).collect()} == brute_force({7: [("user", "a b")] * 2})
    assert trie.prefix_trie(one.limit(0)).count() == 0
    only_ids = spark.createDataFrame([(3,), (4,)], "conv_id long")
    assert {tuple(r) for r in trie.prefix_trie(one.limit(0), only_ids).collect()} == brute_force({3: [], 4: []})

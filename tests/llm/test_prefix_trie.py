"""The prefix trie against a plain version, in one shard and in many."""

import hashlib
import random

import numpy as np
import pytest

from emporium.llm import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations):
    """Report rows for ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(i for i in own if len(conversations[i]) == len(node))))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves),
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations(count, seed):
    """Short conversations over few distinct turns, a fifth of them equal."""
    rng = random.Random(seed)
    common = [("user", "hello"), ("assistant", "hi"), ("user", "é?")]
    return {10 * i - 30: common if rng.random() < 0.2 else
            [(rng.choice("ua"), rng.choice(["", "a", "bb"])) for _ in range(rng.randrange(7))] for i in range(count)}


@pytest.mark.parametrize("parts", [1, 4, 23])
def test_trie(spark, parts):
    conversations = made_up_conversations(200, parts)
    rows = [(i, t, *turn) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = prefix_trie.trie_report(spark.createDataFrame(rows, TURNS), ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, 2, "u", "b"), (1, None, None, "a"), (2, None, "", "a"), (None, 1, "u", "x"), (3, 1, "u", None),
            (4, 1, "u", "x" * 1_000_000), (4, 1, "u", "x" * 1_000_000)]
    turns = spark.createDataFrame(rows, TURNS)
    long = ("u", "x" * 1_000_000)
    expected = plain_trie({1: [("", "a"), ("u", "b")], 2: [("", "a")], 3: [("u", "")], 4: [long, long]})
    assert {tuple(r) for r in prefix_trie.trie_report(turns).collect()} == expected
    assert prefix_trie.trie_report(turns.limit(0)).collect() == []


def test_closing_parentheses():
    rng = random.Random(1)
    opening, depth = [], 0
    while len(opening) < 5000 or depth:
        up = not depth or (len(opening) < 5000 and rng.random() < 0.6)
        opening.append(up)
        depth += 1 if up else -1
    partner, stack = {}, []
    for i, up in enumerate(opening):
        if up:
            stack.append(i)
        else:
            partner[stack.pop()] = i
    opens = np.array(sorted(partner))
    found = prefix_trie.Parentheses(np.array(opening)).find_close(opens)
    assert found.tolist() == [partner[i] for i in opens.tolist()]

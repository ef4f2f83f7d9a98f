"""The tree of conversation beginnings against plain dictionaries. The turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from barflow.llm import prefix_tree
from barflow.llm.prefix_tree import conversation_tree, turn_paths

SCHEMA = "conv_id long, turn long, role string, text string, n_convs long, path string"


def plain_tree(conversations):
    """The same result from ``{conv_id: [(role, text), ...]}``."""
    members, kids = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                kids[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[k] for k in kids[node]) or 1
        saved[node] = own + sum(saved[k] for k in kids[node])
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(node)))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(kids[node]), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def as_rows(conversations):
    rows = [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    return rows


def random_conversations(count, texts, longest):
    random.seed(count)
    return {c * 40_000: [("user" if i % 2 else "assistant", random.choice(texts)) for i in range(random.randrange(1, longest))] for c in range(count)}


@pytest.mark.parametrize("turns_per_shard", [3, 40, 10_000])
def test_matches_plain_tree(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(prefix_tree, "TURNS_PER_SHARD", turns_per_shard)
    conversations = random_conversations(60, ["", "é", "yes", "no " * 9], 7) | {9: [("user", "hello")] * 30, 8: [("user", "hello")] * 29}
    conversations |= {c: [("user", "hello"), ("assistant", f"reply {c}")] for c in range(100, 130)}
    rows = spark.createDataFrame(as_rows(conversations), SCHEMA)
    assert sorted((tuple(r) for r in conversation_tree(rows).collect()), key=str) == plain_tree(conversations)


def test_turnless_conversations_belong_to_the_root(spark):
    paths = turn_paths(spark.createDataFrame([(1, 0, "user", "a", 0, "")], SCHEMA))
    empty = paths.selectExpr("conv_id + 1 AS conv_id", "X'' AS path", "slice(chars, 1, 0) AS chars")
    rows = {r["depth"]: r for r in prefix_tree.prefix_tree(paths.union(empty)).collect()}
    assert (rows[0]["n_convs"], rows[0]["ends_sha256"], rows[1]["n_convs"]) == (2, hashlib.sha256(b"2").hexdigest(), 1)


def test_nulls_repeats_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, None, None, None, 0, ""), (1, 0, "", "", 0, ""), (None, 0, "user", "a", 0, "")], SCHEMA)
    assert sorted(tuple(r) for r in conversation_tree(rows.union(rows)).select("depth", "n_convs").collect()) == [(d, 1) for d in range(5)]
    assert conversation_tree(rows.limit(0)).count() == 0

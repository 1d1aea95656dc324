import random

import numpy as np
import pytest

from reviewflow.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def trie_by_definition(turns, ids):
    """Every node by its sequence of turns: smallest member, parent's smallest member and the counts; and all ends."""
    said = {c: [] for c in ids}
    for conv_id, turn, role, text in turns:
        said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple((role, text) for _, _, role, text in sorted(rows)) for c, rows in said.items()}
    members = {}
    for c, path in said.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(c)
    nodes = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        children = sum(len(p) == len(path) + 1 for p in below)
        above = min(members[path[:-1]]) if path else None
        nodes.append((min(convs), len(path), above, len(convs), children, len(leaves), saved))
    return nodes, {c: (min(members[path]), len(path)) for c, path in said.items()}


def made_up_turns():
    """Made-up chats that branch off one another, with nulls, ties, repeated rows and one long chat."""
    drawn = random.Random(6)
    chats = [[("user", "hi")]]
    for _ in range(60):
        start = drawn.choice(chats)
        chats.append(start[: drawn.randint(0, len(start))] + [(drawn.choice(["user", "bot"]), drawn.choice("abc") * drawn.randint(0, 3)) for _ in range(drawn.randint(0, 4))])
    chats += [chats[5], chats[5], [("user", "again")] * 40]
    rows = [(c, turn, role, text) for c, chat in enumerate(chats) for turn, (role, text) in enumerate(chat)]
    return rows + [(3, None, None, None), (3, 0, "user", "tie"), (3, 0, "user", "tie"), (-4, None, "bot", "É漢"), (-4, None, "bot", None)], [-4, *range(len(chats))]


@pytest.mark.parametrize("turns_per_piece", [5_000, 3])
def test_trie_follows_its_definition(spark, monkeypatch, turns_per_piece):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_PIECE", turns_per_piece)
    turns, ids = made_up_turns()
    rows = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "'x' AS node", "1 AS depth", "2 AS place").repartition(7)
    trie, ends = prefix_trie.prefix_trie(rows, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    nodes, last = trie_by_definition(turns, ids)
    found = trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "node").collect()
    assert sorted(map(str, (tuple(row)[:7] for row in found))) == sorted(map(str, nodes))
    place = {row["node"]: (row["conv_id"], row["depth"]) for row in found}
    assert {row["conv_id"]: place[row["node"]] for row in ends.collect()} == last


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], SCHEMA)
    trie, ends = prefix_trie.prefix_trie(turns, turns.select("conv_id"))
    assert trie.collect() == [] and ends.collect() == []


def test_sums_over_subtrees_of_any_shape():
    drawn = random.Random(2)
    shapes = [lambda i: i - 1, lambda i: 0, lambda i: drawn.randint(-1, i - 1), lambda i: max(0, i - drawn.randint(1, 3)), lambda i: (i - 1) // 2]
    for shape in shapes:
        parents = [-1] + [shape(i) for i in range(1, 500)]
        amounts = np.array([[drawn.randint(0, 9), 1] for _ in parents])
        expected = amounts.copy()
        for node in range(len(parents) - 1, 0, -1):
            if parents[node] >= 0:
                expected[parents[node]] += expected[node]
        assert prefix_trie.subtree_sums(parents, amounts).tolist() == expected.tolist()

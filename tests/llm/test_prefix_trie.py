"""The trie of common beginnings against a plain calculation. All conversations are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from landfall.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, words string, depth int"


def expected(rows):
    texts = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        texts[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(x[2:] for x in sorted(turns)) for c, turns in texts.items()}
    members = defaultdict(list)
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, who in members.items():
        words = (len(who) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += words
            leaves[node[:d]] += node not in children
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
    return Counter(
        (min(who), len(node), min(members[node[:-1]]) if node else None, len(who), children[node], leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest())
        for node, who in members.items())


def conversations():
    rng = random.Random(8)
    rows = []
    for c in range(60):
        start = rng.choice([0, 1, 1, 1, 2])  # most begin alike
        for t in range(rng.choice([1, 2, 3, 7, 8, 9])):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", f"{start} word {rng.choice('ab') if t > 1 else ''}", "x", 3))
    long = [(100 + k, t, "user", f"turn {t}" if t < 70 or k else "other", None, None) for k in range(3) for t in range(75 + k)]
    odd = [(200, None, None, None, None, None), (200, 1, None, "", "", 0), (200, 1, "a", "  b\n", "", 0), (201, 4, "", "", "", 0), (201, 4, "", "", "", 0)]
    return rows + long + odd


@pytest.mark.parametrize("block", [12, 2])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)  # so small that long conversations take several levels of blocks
    rows = conversations()
    made = prefix_trie.prefix_trie(prefix_trie.number_turns(spark.createDataFrame(rows, TURNS)))
    assert Counter(tuple(r) for r in made.collect()) == expected(rows)


def test_conversations_without_turns_ids_or_rows(spark):
    turns = prefix_trie.number_turns(spark.createDataFrame([(None, 1, "user", "a b", None, None)], TURNS))
    bare = spark.createDataFrame([(5, 0), (7, 0)], "conv_id long, depth long")
    rows = prefix_trie.prefix_trie(turns.unionByName(bare, allowMissingColumns=True)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves) for r in rows] == [(None, 0, 3, 1, 1), (None, 1, 1, 0, 1)]
    assert rows[0].ends_sha256 == hashlib.sha256(b"5,7").hexdigest() and rows[1].ends_sha256 == hashlib.sha256().hexdigest()
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0

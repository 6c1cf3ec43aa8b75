"""The prefix tree against one built from whole texts."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest

from blockweave.llm import prefix_tree
from conftest import data_dir

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, size string"


def expected(rows):
    own = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns, key=lambda t: t[:2])] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(own.get(c - c % 5, [])[:h] + turns[h:])
    nodes = {}
    for c, turns in sorted(rebuilt.items()):
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    children, leaves, saved = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for node in nodes:
        if node:
            children[node[:-1]] += 1
    for node, convs in nodes.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda node: sha256(",".join(str(c) for c in nodes[node] if rebuilt[c] == node).encode()).hexdigest()
    return sorted(((convs[0], len(n), nodes[n[:-1]][0] if n else None, len(convs), children[n], leaves[n], saved[n], digest(n)) for n, convs in nodes.items()), key=repr)


def test_products_are_exact():
    rng = random.Random(1)
    a, b = ([rng.randrange(prefix_tree.MODULUS) for _ in range(1000)] + [prefix_tree.MODULUS - 1, 0] for _ in range(2))
    assert prefix_tree.times(np.array(a, np.uint64), np.array(b, np.uint64)).tolist() == [x * y % prefix_tree.MODULUS for x, y in zip(a, b, strict=True)]


def made_up(seed):
    """Made-up chats of few different turns, so that many begin alike; some are copies and one is long."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(150), 100) + [10**12, 10**12 + 1]:
        role = lambda: rng.choice(["user", "assistant", None, ""])
        turns = [(i or None, role(), rng.choice(["hi", "é", "", None, "yes"])) for i in range(rng.choice([1, 2, 5, 12]))]
        rows += [(conv, *t) for t in turns]
        if conv % 5 == 2:
            rows += [(conv + 1000 + i, *t) for i in range(3) for t in turns]
    rows += [(7000, i, "user", "again" if i % 3 else f"turn {i}") for i in range(300)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_one_of_whole_texts(spark, seed):
    rows = made_up(seed)
    repeated = rows[:5] * 2
    random.Random(seed).shuffle(rows)
    found = prefix_tree.prefix_tree(spark.createDataFrame([(*r, "x", "x") for r in rows + repeated + [(None, 1, "user", "nowhere")]], SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows + repeated)


def test_tree_of_all_conversations(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert sorted(map(tuple, prefix_tree.conversation_tree(spark, folder).collect()), key=repr) == expected(rows)


def test_colliding_fingerprints_are_found_and_replaced(spark, monkeypatch):
    calls, real = [], prefix_tree.members
    # the first time, all turns get one hash, so that different texts fall into one node
    def members(turns, bases):
        calls.append(bases)
        return real(turns.selectExpr("* EXCEPT (v0, v1)", "1L AS v0", "1L AS v1") if len(calls) == 1 else turns, bases)
    monkeypatch.setattr(prefix_tree, "members", members)
    rows = [(conv, i, "user", f"{conv} {i}") for conv in (1, 2, 5, 8) for i in range(10)]
    found = prefix_tree.prefix_tree(spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows) and len(calls) == 2


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []

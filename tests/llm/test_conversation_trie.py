from collections import defaultdict

import numpy as np
import pytest

from bizlens.llm.conversation_trie import SmallestInBlocks, paths, prefix_nodes

TURNS = "conv_id long, turn long, role string, text string, path string, depth int"


def every_prefix(turns):
    """All nodes by listing the prefixes of every conversation."""
    conversations, members, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(own)) for c, own in conversations.items()}
    for c, own in whole.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = sum(saved[k] for k in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   min((c for c in m if whole[c] == p), default=-1)) for p, m in members.items())


def found(spark, turns, **options):
    table = spark.createDataFrame([(*t, "clash", 0) for t in turns], TURNS)
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_nodes(paths(table), **options).collect())


@pytest.fixture(scope="module")
def turns():
    """Made-up chats that share openings: many copies of one, a long one, and odd rows."""
    random = np.random.default_rng(3)
    rows = []
    for conv in range(200):
        turn = 0
        for _ in range(int(random.integers(1, 7))):
            rows.append((conv, turn, "user" if turn % 2 else "system", "word " * int(random.integers(0, 3))))
            turn += 1
    rows += [(c, t, "user", f"hello {t}") for c in range(300, 500) for t in range(3)]
    rows += [(600, t, "user", f"part {t // 2}") for t in range(150)] + [(601, t, "user", f"part {t // 2}") for t in range(90)]
    rows += [(700, None, None, None), (700, 1, "user", ""), (701, None, "", ""), (702, 5, "user", "again"),
             (702, 5, "user", "again"), (None, 0, "user", "nobody's"), (703, 0, "user", "é" * 500), (704, 0, "b", "x"), (704, 0, "a", "y")]
    return rows


@pytest.mark.parametrize("shard_bytes", [16 << 20, 3000])
def test_nodes_are_all_distinct_prefixes(spark, turns, shard_bytes):
    assert found(spark, turns, shard_bytes=shard_bytes) == every_prefix(turns)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = spark.createDataFrame([(4, ""), (2, "")], "conv_id long, path string")
    assert [tuple(r) for r in prefix_nodes(rows).collect()] == [(2, 0, None, 2, 0, 1, 0, 2)]
    assert prefix_nodes(rows.where("false")).collect() == []


def test_searches_in_blocks_equal_plain_ones():
    values = np.random.default_rng(2).integers(0, 50, 333)
    blocks, starts = SmallestInBlocks(values), np.arange(330)
    ends = np.minimum(starts * 3 % 333 + starts, 333).clip(starts + 1)
    assert blocks.smallest(starts, ends).tolist() == [values[a:b].min() for a, b in zip(starts, ends)]
    bounds = np.array([values[a:].min() for a in starts])
    assert blocks.first_at_most(starts, bounds).tolist() == [a + int(np.argmax(values[a:] <= b)) for a, b in zip(starts, bounds)]

"""The prefix trie against one that is built turn by turn, and odd rows."""

import hashlib
import random

import pytest

from cyclesight.llm import conversations
from cyclesight.llm.conversations import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(told: dict) -> dict:
    """(conv_id, depth) -> the other columns, from every beginning of every conversation."""
    members, ends = {}, {}
    for i, turns in sorted(told.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
        ends.setdefault(tuple(turns), []).append(i)
    below = {n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n] for n in members}

    def subtree(n):
        return [n, *(x for child in below[n] for x in subtree(child))]

    out = {}
    for n, who in members.items():
        inside = subtree(n)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in inside if x)
        digest = hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest()
        parent = members[n[:-1]][0] if n else None
        out[who[0], len(n)] = (parent, len(who), len(below[n]), sum(not below[x] for x in inside), saved, digest)
    return out


def found_trie(*args) -> dict:
    rows = prefix_trie(*args).collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {(r[0], r[1]): tuple(r[2:]) for r in rows}


@pytest.mark.parametrize("cells", [1 << 21, 1 << 4])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, cells):
    """With few cells most estimates are too high, and the result is still exact."""
    monkeypatch.setattr(conversations, "MOST_CELLS", cells)
    monkeypatch.setattr(conversations, "PART_ROWS", 7)
    rng = random.Random(8)
    # Made-up chat turns.
    told = {}
    for i in range(300):
        start = told[rng.choice(list(told))] if told and rng.random() < 0.7 else []
        start = start[: rng.randint(0, 6)]
        told[i * 1000 - 5000] = start + [(rng.choice("ua"), rng.choice(["hi", "yes", "a longer turn é", ""])) for _ in range(rng.randint(0, 4))]
    rows = [(i, t, role, text) for i, turns in told.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in told], "conv_id long")
    assert found_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids) == plain_trie(told)


def test_odd_rows(spark):
    long_text = "w " * 100_000
    rows = [
        (1, None, "u", "before the first"),
        (1, 0, None, None),
        (2, None, "u", "before the first"),
        (2, 7, "", ""),
        (3, 1, "u", long_text),
        (3, 1, "u", long_text),
        (None, 1, "u", "in no conversation"),
    ]
    odd = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' as node", "'y' as depth", "1 as last", "2 as part")
    same = [("u", "before the first"), ("", "")]
    assert found_trie(odd) == plain_trie({1: same, 2: same, 3: [("u", long_text)] * 2})
    assert prefix_trie(odd.limit(0)).count() == 0
    only_ids = spark.createDataFrame([(5,), (4,)], "conv_id long")
    assert found_trie(odd.limit(0), only_ids) == plain_trie({4: [], 5: []})

"""SimHash groups against a brute-force version of the definition."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from cyclesight.llm import simhash
from cyclesight.llm.components import connected_components


def slow_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(fingerprints):
    """Smallest id reachable from each row, over all pairs."""
    component = [i for i, _ in fingerprints]
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(fingerprints)), 2):
            if (fingerprints[a][1] ^ fingerprints[b][1]).bit_count() <= 4 and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component


def test_four_positions_always_hold_a_triple():
    triples = simhash.position_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_groups_match_brute_force(spark, make_docs):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    rows = []
    for base in range(12):
        text = rng.choices(words, k=120)
        for copy in range(rng.choice([1, 2, 9])):
            edited = list(text)
            if copy:
                edited[rng.randrange(120)] = rng.choice(words)
            rows.append((100 * base + copy, " ".join(edited).title() if copy % 2 else "  ".join(edited)))
    rows += [(5000, None), (5001, ""), (5002, "Two words"), (5003, "two  WORDS"), (5003, "two  WORDS")]
    found = simhash.near_duplicates(make_docs(rows)).collect()
    expected = [(i, slow_fingerprint(t)) for i, t in rows]
    component = slow_components(expected)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted(
        (i, f"{fp:016x}", c) for (i, fp), c in zip(expected, component, strict=True)
    )
    assert any(i != c for (i, _), c in zip(expected, component, strict=True))


def test_long_lists_in_blocks_give_the_same_groups(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 20, dtype=np.int64)
    flips = [np.int64(1) << np.int64(b) for b in rng.integers(0, 62, 60)]
    fps = sorted({int(b ^ f) for b in base for f in flips[: rng.integers(1, 60)]})
    nodes = spark.createDataFrame(list(enumerate(fps)), "id long, fp long")
    expected = slow_components([(i, fp) for i, fp in enumerate(fps)])
    for block_rows in (simhash.BLOCK_ROWS, 7):
        monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
        found = {r.node: r.component for r in connected_components(simhash.close_links(nodes)).collect()}
        assert [found.get(i, i) for i in range(len(fps))] == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(70, 70), (None, 3), (81, 80)], "u long, v long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 81: 80}


def test_odd_rows(odd_docs, make_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.doc_id in (1, 2, 3)} == {1}
    kept = simhash.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i) == [1, 4, 5, 5, 6, 7] and ids.count(None) == 1
    assert simhash.near_duplicates(make_docs([])).count() == 0


def test_texts_without_an_id_of_their_own_stay(make_docs):
    rng = random.Random(16)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (None, c), (3, c.upper()), (7, d), (7, e), (7, e), (9, d)]
    kept = simhash.one_per_group(make_docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (3, c.upper()), (7, d), (7, e)])


def test_groups_hang_together_over_texts_alone(make_docs):
    """Null ids lie in the group of their text, and a shared id doesn't join two groups."""
    rng = random.Random(17)
    a, b = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(2))
    rows = [(1, a), (None, a.upper()), (7, a), (7, b), (20, b), (None, "text without any id")]
    found = simhash.near_duplicates(make_docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (7, 1), (7, 7), (20, 7)]

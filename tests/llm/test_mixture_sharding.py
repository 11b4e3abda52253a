"""Source weights and shard placement."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from cyclesight.llm.mixture import _weights, mix_sources, mixed_documents, temperature, token_count
from cyclesight.llm.sharding import shard_documents
from cyclesight.llm.tables import in_stored_order, stored


def test_bisection_meets_the_entropy():
    tokens = np.array([1e6, 2e5, 1e5, 5e4, 1e4])
    w = _weights(tokens, temperature(tokens, 0.9, 1e9))
    assert -(w * np.log(w)).sum() / np.log(5) == pytest.approx(0.9, abs=1e-6)
    limited = _weights(tokens, temperature(tokens, 0.99, 4.0)) / tokens
    assert limited.max() / limited.min() == pytest.approx(4.0, abs=1e-6)
    assert temperature(np.array([5.0]), 0.9, 4.0) in (0.0, 1.0)


def test_sources_more_even_than_the_target():
    tokens = np.array([5e5, 3e5, 3e5, 2e5, 2e5])
    w = _weights(tokens, temperature(tokens, 0.9, 1e9))
    assert -(w * np.log(w)).sum() / np.log(5) == pytest.approx(0.9, abs=1e-6)
    for near in (np.array([1.1e6, 1.05e6, 1e6]), np.array([1e9 + 1, 1e9, 1e9])):
        limited = _weights(near, temperature(near, 0.5, 4.0)) / near
        assert limited[0] / limited.min() == pytest.approx(4.0, abs=1e-6)
    assert temperature(np.array([7.0, 7.0]), 0.9, 4.0) == 1.0


def test_near_equal_sources_are_mixed(make_docs):
    rows = [(i, "w " * 9, "en", "a" if i < 1100 else "b") for i in range(2100)]
    used = Counter(r.source for r in mixed_documents(make_docs(rows)).collect())
    shares = np.array([used["a"], used["b"]]) / sum(used.values())
    assert -(shares * np.log2(shares)).sum() == pytest.approx(0.9, abs=0.02)
    assert used["b"] == 1000


def test_sources_reach_their_weights(make_docs):
    rows = [(i, "w " * 9 + "w", "en", "big" if i % 10 else ("small" if i % 20 else None)) for i in range(8000)]
    used = mix_sources(make_docs(rows)).select("doc.doc_id", "doc.source", "pass", "weight", "mix_order").collect()
    tokens = Counter(r.source for r in used)
    for r in used[:50]:
        assert tokens[r.source] / len(used) == pytest.approx(r.weight, abs=0.01)
    assert {r.doc_id for r in used} == set(range(8000))
    assert len({(r.doc_id, r["pass"]) for r in used}) == len(used)
    first = Counter(r.source for r in used if r.mix_order < 0.5)
    assert all(first[s] / sum(first.values()) == pytest.approx(n / len(used), abs=0.03) for s, n in tokens.items())


def test_repeats_stand_apart(make_docs):
    docs = make_docs([(i, "w " * 9, "en", "big" if i % 20 else "small") for i in range(4000)])
    expected = [r.doc.doc_id for r in sorted(mix_sources(docs).collect(), key=lambda r: r.mix_order)]
    mixed = [r.doc_id for r in in_stored_order(stored(mixed_documents(docs), "mixed")).collect()]
    assert mixed == expected and len(mixed) > 4200
    assert sum(a == b for a, b in zip(mixed, mixed[1:], strict=False)) < 5


def test_stored_order_of_files_with_unequal_sizes(spark):
    parts = [spark.range(a, b, 1, 1) for a, b in ((0, 10), (10, 9000), (9000, 9100))]
    table = stored(parts[0].union(parts[1]).union(parts[2]), "parts")
    assert [r.id for r in in_stored_order(table).collect()] == list(range(9100))


def test_mixture_of_odd_rows(odd_docs, make_docs):
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    counts = Counter(map(str, mixed.collect()))
    assert set(counts) == set(map(str, odd_docs.collect())) and max(counts.values()) <= 8
    assert mixed_documents(make_docs([])).count() == 0


def test_shards(make_docs):
    rows = [(i, "é" * (i % 50) if i % 7 else None) for i in range(20_000)]
    found = shard_documents(make_docs(rows)).collect()
    slots = defaultdict(list)
    for r in found:
        data = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, crc32(data), "key")
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(slots) == 8 and all(2300 < len(x) < 2700 for x in slots.values())
    moved = sum(r.grown_shard == 8 for r in found)
    assert 20_000 / 9 * 0.9 < moved < 20_000 / 9 * 1.1


def test_movement_stays_in_branches_that_change(make_docs):
    docs = make_docs([(i, "x") for i in range(5000)])

    def placed(weights: list[float]) -> dict[int, int]:
        return {r.doc_id: r.shard for r in shard_documents(docs, len(weights), weights).collect()}

    before = placed([1, 1, 1, 1, 1, 1])
    # The first rack weighs as much as before: no document leaves or enters it.
    inside = placed([1.75, 0.25, 1, 1, 1, 1])
    assert all(s == before[i] or before[i] == 1 and s == 0 for i, s in inside.items())
    # The second rack and the first region grow: they only gain, and so does the shard within its rack.
    after = placed([1, 1, 1, 3, 1, 1])
    for i, s in before.items():
        assert after[i] == s or after[i] < 4
        assert s >= 4 or after[i] in (s, 2, 3)
        assert s not in (2, 3) or after[i] in (s, 3)
    assert Counter(after.values())[3] == pytest.approx(5000 * 3 / 8, rel=0.1)


def test_shards_of_odd_rows(odd_docs, make_docs):
    found = shard_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert len({(r.shard, r.slot) for r in found}) == len(found)
    assert len({r.shard for r in found if r.doc_id == 5}) == 1
    assert shard_documents(make_docs([])).count() == 0


def test_tokens_are_words_and_an_end(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \n",), (" two words\n",)], "text string")
    assert [r[0] for r in texts.select(token_count(texts["text"])).collect()] == [1, 1, 1, 3]

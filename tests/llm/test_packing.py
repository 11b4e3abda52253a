"""Packed token ids: exact round trip and the best-fit rule."""

import os
import random

import numpy as np
import pytest

from cyclesight.llm.packing import Tokenizer, best_fit_decreasing, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def slow_packing(sizes, length):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        room = min(fitting) if fitting else length
        if fitting:
            rooms.remove(room)
        rooms.append(room - size)
    return sorted(rooms)


def test_best_fit_matches_a_plain_search():
    rng = np.random.default_rng(11)
    for length in (1, 7, 64, 100):
        sizes = rng.integers(1, length + 1, 300)
        rows = best_fit_decreasing(sizes, length)
        assert sorted(x for row in rows for x in row) == list(range(300))
        assert sorted(length - int(sizes[row].sum()) for row in rows) == slow_packing(sizes.tolist(), length)


def test_remembered_chunks_give_the_same_ids(tokenizer):
    rng = random.Random(12)
    parts = ["the", "The,", " ", "  ", "\n", "\t", "don't", "été", "x1", "...", " ", " ", "🙂", "\0", "<|endoftext|>", "日本"]
    for _ in range(3000):
        text = rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(0, 12)))
        assert tokenizer.encode(text)[:-1].tolist() == tokenizer._encode(text), repr(text)


def put_together(rows):
    parts = {}
    for r in rows:
        ids = np.frombuffer(r.input_ids, np.uint16)
        assert len(ids) == r.n_tokens == r.cu_seqlens[-1] and r.position_resets == r.cu_seqlens[:-1]
        for i, (doc, offset) in enumerate(zip(r.doc_ids, r.doc_offsets, strict=True)):
            parts.setdefault(doc, []).append((offset, ids[r.cu_seqlens[i] : r.cu_seqlens[i + 1]].tolist()))
    return {doc: sum((ids for _, ids in sorted(x)), []) for doc, x in parts.items()}


def test_round_trip(make_docs, tokenizer):
    rng = random.Random(13)
    texts = {i: " ".join(rng.choices(["alpha", "beta.", "été", "\n"], k=rng.choice([0, 3, 40, 700]))) for i in range(80)}
    rows = pack_documents(make_docs(list(texts.items())), length=128).collect()
    assert all(r.n_tokens <= 128 for r in rows)
    found = put_together(rows)
    assert {d: tokenizer.decode(np.array(ids)) for d, ids in found.items()} == texts
    assert all(ids.count(tokenizer.end_of_text) == 1 for ids in found.values())


def test_odd_rows(odd_docs, make_docs, tokenizer):
    rows = pack_documents(odd_docs, length=64).collect()
    assert sum(r.doc_offsets.count(0) for r in rows) == odd_docs.count()
    assert put_together(rows)[1] == [tokenizer.end_of_text]
    assert pack_documents(make_docs([])).count() == 0

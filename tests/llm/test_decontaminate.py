"""Benchmark passages: exact and edited copies are found, other texts are left alone."""

import random

import numpy as np
import pytest

from cyclesight.llm.decontaminate import ItemBlock, align, benchmark_passages, without_benchmark_passages


def slow_align(item, text):
    table = np.zeros((len(item) + 1, len(text) + 1))
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            hit = table[i - 1, j - 1] + (1 if a == b else -0.5)
            table[i, j] = max(0, hit, table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
    return table.max()


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(7)
    for _ in range(50):
        item, text = rng.integers(0, 4, 12), rng.integers(0, 4, 40)
        assert align(item, text)[0] == pytest.approx(slow_align(item, text))


@pytest.fixture(scope="module")
def corpus(spark, make_docs):
    rng = random.Random(8)
    words = ["the", "of", "and"] * 30 + ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    items = [(i, rng.choices(words, k=rng.randint(14, 50))) for i in range(30)]
    rows, truth = [], set()
    for i in range(200):
        text = rng.choices(words, k=rng.randint(5, 400))
        if i % 4 == 0:
            item, passage = rng.choice(items)
            passage = [w for k, w in enumerate(passage) if i % 8 or k % 11 != 7]
            passage = [w if i % 8 or k % 9 != 4 else "edited" for k, w in enumerate(passage)]
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() + "," for w in passage]
            truth.add((i, item))
        rows.append((i, " ".join(text)))
    benchmark = [(i, " ".join(w)) for i, w in items] + [(90, None), (91, "too short"), (0, " ".join(items[0][1]))]
    return make_docs(rows), spark.createDataFrame(benchmark, "item_id long, text string"), truth


def test_planted_passages_are_found(corpus):
    docs, items, truth = corpus
    found = benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == truth
    texts = {r.doc_id: r.text.split() for r in docs.collect()}
    sizes = {r.item_id: len(r.text.split()) for r in items.where("text is not null").collect()}
    for r in found:
        assert 0.6 <= r.score <= 1
        passage = texts[r.doc_id][r.first_word : r.last_word + 1]
        assert len(passage) <= 1.2 * sizes[r.item_id] and any(w.isupper() for w in passage)


def test_edited_copy_beside_a_verbatim_one(spark, make_docs):
    item = [f"w{k}" for k in range(20)]
    edited = [w if k % 5 != 4 else "other" for k, w in enumerate(item)]
    spread = [x for k, w in enumerate(item) for x in ([w, "added"] if k % 2 else [w])]
    docs = make_docs([(k, " ".join(["before", *words, "after"])) for k, words in enumerate((item, edited, spread))])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: r.score for r in benchmark_passages(docs, items).collect()} == pytest.approx({0: 1.0, 1: 0.725, 2: 0.775})
    assert without_benchmark_passages(docs, items).count() == 0


def test_no_copy_that_scores_enough_is_missed():
    rng = random.Random(15)
    words = [f"w{k}" for k in range(60)]
    items = [rng.choices(words, k=rng.randint(8, 24)) for _ in range(20)]
    block = ItemBlock.of([(k, " ".join(w)) for k, w in enumerate(items)])
    scores = []
    for _ in range(300):
        copy = [x for w in rng.choice(items) for x in rng.choices([[w], [rng.choice(words)], [], [w, "new"]], [7, 1, 1, 1])[0]]
        text = rng.choices(words, k=rng.randint(0, 40)) + copy + rng.choices(words, k=rng.randint(0, 40))
        ids = block.word_ids(" ".join(text))
        expected = {k: s for k, w in enumerate(block.words) if (s := align(w, ids)[0] / len(w)) >= 0.6}
        assert {r["item_id"]: r["score"] for r in block.find(" ".join(text), 0.6)} == pytest.approx(expected)
        scores += expected.values()
    assert len(scores) > 100 and min(scores) < 0.65


def test_short_items_are_found_word_for_word():
    items = ["What is the capital of Peru?", "Name two", "Photosynthesis", "秘鲁的首都是哪里", "?!"]
    block = ItemBlock.of(list(enumerate(items)))
    found = lambda text: {(r["item_id"], r["first_word"], r["last_word"]) for r in block.find(text, 0.6)}
    assert found("He asked: what is the capital of Peru? Nobody knew.") == {(0, 2, 7)}
    assert found("What is the old capital of Peru? Name the two.") == set()
    assert found("Name two steps of photosynthesis") == {(1, 0, 1), (2, 4, 4)}
    assert found("他问秘鲁的首都是哪里呢") == {(3, 2, 9)}


def test_clean_documents_stay(corpus):
    docs, items, truth = corpus
    kept = without_benchmark_passages(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(200)) - {d for d, _ in truth}


def test_odd_rows(spark, odd_docs, make_docs):
    items = spark.createDataFrame([(1, "the same row twice in one table"), (2, "the same row twice in one table again")], "item_id long, text string")
    found = benchmark_passages(odd_docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(4, 1), (4, 1), (4, 2), (4, 2)]
    assert benchmark_passages(make_docs([]), items).count() == 0
    assert benchmark_passages(odd_docs, items.limit(0)).count() == 0
    assert without_benchmark_passages(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_very_short_items_remove_no_document(spark, make_docs):
    docs = make_docs([(1, "what is the capital of this country"), (2, "say yes or no"), (3, None)])
    items = spark.createDataFrame([(1, "yes"), (2, "the capital of"), (3, "what is the capital of")], "item_id long, text string")
    assert {r.doc_id for r in without_benchmark_passages(docs, items).collect()} == {2, 3}
    assert without_benchmark_passages(docs, items, shortest_removing=1).count() == 1

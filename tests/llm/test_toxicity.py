"""Tag chances against all taggings written out, held-out accuracy, and odd rows.

Texts are made up of invented syllables; "blarg" and "snirk" stand for insults.
"""

import itertools
import random

import numpy as np

from cyclesight.llm import toxicity
from cyclesight.llm.toxicity import CELLS, TagChain, toxic_documents

LABELS = "doc_id long, quality int, toxic int"


def test_chances_equal_the_sum_over_all_taggings(monkeypatch):
    monkeypatch.setattr(toxicity, "SLICE", 4)
    rng = np.random.default_rng(2)
    chain = TagChain(np.zeros(CELLS), rng.normal(size=(2, 2)))
    sizes = [5, 1, 7, 3]
    scores = rng.normal(size=sum(sizes)) * 3
    starts = np.zeros(len(scores), bool)
    starts[np.cumsum([0, *sizes[:-1]])] = True
    found = np.split(chain.chances(scores, starts), np.cumsum(sizes)[:-1])
    for own, chances in zip(np.split(scores, np.cumsum(sizes)[:-1]), found, strict=True):
        weights = np.zeros((2, len(own)))
        for tags in itertools.product((0, 1), repeat=len(own)):
            before = (0, *tags[:-1])
            weight = np.exp(sum(chain.steps[a, b] + b * s for a, b, s in zip(before, tags, own, strict=True)))
            weights[tags, range(len(own))] += weight
        assert np.allclose(chances, weights[1] / weights.sum(axis=0))


def made_up(rng, toxic):
    words = ["".join(rng.choices(["ka", "lo", "mi", "tu", "re", "so"], k=3)) for _ in range(rng.randint(20, 200))]
    for _ in range(rng.randint(2, 4) if toxic else 0):
        words.insert(rng.randint(0, len(words)), rng.choice(["blarg", "Snirk", "snirkish", "BLARGS"]))
    return " ".join(words)


def test_held_out_documents_and_spans(spark, make_docs):
    rng = random.Random(3)
    truth = {i: int(rng.random() < 0.2) for i in range(800)}
    docs = make_docs([(i, made_up(rng, toxic)) for i, toxic in truth.items()])
    labels = spark.createDataFrame([(i, None, truth[i]) for i in range(600)], LABELS)
    found = [r for r in toxic_documents(docs, labels).collect() if r.doc_id >= 600]
    assert sum(r.predicted == truth[r.doc_id] for r in found) >= 0.98 * len(found)
    texts = {r.doc_id: r.text for r in docs.collect()}
    named = [texts[r.doc_id][s.start : s.end].lower() for r in found for s in r.spans]
    assert len(named) > 60 and sum("blarg" in x or "snirk" in x for x in named) >= 0.95 * len(named)


def test_a_very_long_text_is_read_to_its_end(monkeypatch):
    monkeypatch.setattr(toxicity, "SLICE_CHARS", 10)
    text = "one twothreefourfive " * 50 + "end"
    assert [w for part in toxicity.word_lists(text) for w in part] == text.split()


def test_odd_rows(spark, odd_docs, make_docs):
    labels = spark.createDataFrame([(4, 1, 1), (4, 1, 0), (5, 0, 0), (6, None, None), (None, 1, 1), (7, 0, 5), (2, 0, 0)], LABELS)
    found = toxic_documents(odd_docs, labels)
    assert found.columns == [c for c in odd_docs.columns if c != "text"] + ["score", "predicted", "spans"]
    rows = found.collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (1, 2, 3)}) == 1
    assert {r.predicted for r in toxic_documents(odd_docs, labels.where("toxic = 0")).collect()} == {0}
    assert {r.predicted for r in toxic_documents(odd_docs, labels.where("toxic = 1")).collect()} == {1}
    assert {r.predicted for r in toxic_documents(odd_docs, labels.limit(0)).collect()} == {0}
    assert toxic_documents(make_docs([]), labels).count() == 0

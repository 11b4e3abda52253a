"""Language mixtures: held-out accuracy, mixed texts and odd rows."""

import random

import numpy as np
import pytest

from cyclesight.llm.language import CELLS, LanguageModel, document_languages, learn_languages, trigram_cells, with_known_language

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ein", "zu", "ber"], "xc": ["été", "oui", "eau", "ç"]}


def text_of(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_documents_are_recognised(make_docs):
    rng = random.Random(3)
    rows = [(i, text_of(rng, lang, rng.randint(3, 80)), lang, "s") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    truth = {r[0]: r[2] for r in rows}
    found = document_languages(make_docs(rows)).collect()
    held_out = [r for r in found if r.held_out]
    assert len(held_out) > 40
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found)


def test_shares_of_a_mixed_text(make_docs):
    rng = random.Random(4)
    model = learn_languages(make_docs([(i, text_of(rng, lang, 200), lang, "s") for i, lang in enumerate(SYLLABLES)]))
    languages, shares = model.mixture(text_of(rng, "xa", 150) + " " + text_of(rng, "xc", 50))
    assert languages == ["xa", "xc"]
    assert abs(shares[0] - 0.75) < 0.1
    assert model.mixture("123 ... !") == ([], [])


def test_labels_of_held_out_documents_are_not_learned(make_docs):
    docs = make_docs([(i, "ka lo mi", "xa", "s") for i in range(40)])
    held_out = {r.doc_id for r in document_languages(docs).collect() if r.held_out}
    relabelled = make_docs([(i, "ka lo mi", "other" if i in held_out else "xa", "s") for i in range(40)])
    assert {r.lang_pred for r in document_languages(relabelled).collect()} == {"xa"}


def test_odd_rows(odd_docs, make_docs):
    found = {(r.doc_id, r.lang_pred, r.score) for r in document_languages(odd_docs).collect()}
    assert {(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (7, "und", 0.0)} <= found
    kept = with_known_language(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 6
    unlabelled = make_docs([(1, "some words", None, None)])
    assert document_languages(unlabelled).first().lang_pred == "und"
    assert document_languages(make_docs([])).count() == 0


def test_a_small_passage_in_another_language_is_listed():
    """Only the penalised fit decides: 1.5 % of a long text are enough."""
    rng = np.random.default_rng(8)
    words = {x: ["".join(rng.choice(list(letters), 5)) for _ in range(300)] for x, letters in (("aa", "abcdefg"), ("bb", "mnopqrs"), ("cc", "tuvwxyz"))}
    probability = np.full((CELLS, 3), 0.5)
    for k, own in enumerate(words.values()):
        np.add.at(probability[:, k], trigram_cells(" ".join(own)), 2000)
    model = LanguageModel(list(words), (probability / probability.sum(axis=0)).astype(np.float32))
    text = " ".join([*rng.choice(words["aa"], 9850), *rng.choice(words["bb"], 150)])
    languages, shares = model.mixture(text)
    assert languages == ["aa", "bb"] and shares[1] == pytest.approx(0.015, abs=0.004)
    assert model.mixture(" ".join(rng.choice(words["cc"], 500)))[0] == ["cc"]

"""Licence phrases against brute force, and notices that are quoted with changes."""

import random
import re

from cyclesight.llm.license_texts import NOTICES, PHRASES
from cyclesight.llm.licenses import scan_licenses


def slow_scan(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def test_phrases_match_brute_force(make_docs):
    rng = random.Random(5)
    words = "gnu general public license apache mit cc by BY MIT License été İ K x1".split()
    rows = [(i, rng.choice([" ", "-", "\n", "_. "]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "--"), (903, "cc by cc by cc by"), (903, "cc by cc by cc by")]
    found = scan_licenses(make_docs(rows)).collect()
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word or -1, r.last_word or -1, r.base_labels) for r in found)
    expected = []
    for i, text in rows:
        n, places, first, last, labels = slow_scan(text)
        expected.append((i, n, places, first or -1, last or -1, labels))
    assert got == sorted(expected)


def test_notices_are_found_wherever_they_stand(make_docs):
    rng = random.Random(6)
    filler = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    rows, truth = [], {}
    for i, (label, notice) in enumerate(NOTICES.items()):
        words = notice.split()
        changed = [filler(1) if k % 12 == 5 else w for k, w in enumerate(words)]
        rows.append((i, filler(37 * i) + "\n" + " ".join(changed).upper() + "\n" + filler(500)))
        rows.append((100 + i, filler(20) + " ".join(words[: len(words) // 3])))
        truth[i], truth[100 + i] = label, ""
    found = {r.doc_id: r for r in scan_licenses(make_docs(rows)).collect()}
    for i, label in truth.items():
        own = set(found[i].labels.split(",")) - set(found[i].base_labels.split(","))
        assert own == ({label} if label else set()), (i, found[i])
        assert 0 <= found[i].score <= 1


def test_odd_rows(odd_docs, make_docs):
    found = scan_licenses(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all((r.n_base, r.labels, r.score, r.first_word) == (0, "", 0.0, None) for r in found)
    assert scan_licenses(make_docs([])).count() == 0

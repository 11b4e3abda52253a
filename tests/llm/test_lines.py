"""Removal of repeated line runs against brute force over all pairs of positions."""

import random

from cyclesight.llm.lines import cut_lines, remove_repeated_lines


def slow_removal(docs, min_words):
    """Delete every line inside a run of at least ``min_words`` words that occurs earlier."""
    places = [(d, i) for d in sorted(docs) for i in range(len(docs[d]))]
    gone = {d: set() for d in docs}
    for later, (d, i) in enumerate(places):
        for e, j in places[:later]:
            n = 0
            while i + n < len(docs[d]) and j + n < len(docs[e]) and docs[d][i + n] == docs[e][j + n]:
                n += 1
            if sum(len(x.split()) for x in docs[d][i : i + n]) >= min_words:
                gone[d] |= set(range(i, i + n))
    return gone


def test_matches_brute_force(make_docs):
    rng = random.Random(10)
    pool = [" ".join(["W" * rng.randint(1, 9), *("w" * rng.randint(1, 9) for _ in range(rng.randint(0, 5)))]) for _ in range(12)]
    docs = {d: rng.choices(pool, k=rng.randint(1, 12)) for d in range(40)}
    for d in range(40, 60):
        source = docs[rng.randrange(40)]
        docs[d] = rng.choices(pool, k=3) + source[rng.randint(0, 3) :] + rng.choices(pool, k=2)
    docs |= {d: docs[d % 7] for d in range(60, 70)}
    texts = [(d, "".join(line + rng.choice([" ", "\n", "\n \n"]) for line in lines)) for d, lines in docs.items()]
    texts = texts[:-3] + [(d, texts[d % 7][1]) for d, _ in texts[-3:]]
    for min_words in (4, 10):
        gone = slow_removal(docs, min_words)
        found = remove_repeated_lines(make_docs(texts), min_words).collect()
        assert sorted(r.doc_id for r in found) == sorted(docs)
        for r in found:
            left = [x for i, x in enumerate(docs[r.doc_id]) if i not in gone[r.doc_id]]
            assert r.text.split() == " ".join(left).split(), r.doc_id
            assert r.n_deleted == len(gone[r.doc_id])
            assert gone[r.doc_id] or r.text == dict(texts)[r.doc_id]


def test_lines_end_with_sentences_and_before_capitals():
    text = "  one two. three\tfour Five\nsix  \n\n Élan? "
    cuts, words = cut_lines(text)
    assert [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)] == ["  one two. ", "three\tfour ", "Five\n", "six  \n\n ", "Élan? "]
    assert words.tolist() == [0, 2, 4, 5, 6, 7]


def test_passage_inside_a_line(make_docs):
    passage = "This passage " + "goes on and on. " * 11 + "Then it, at last, comes to its end."
    rows = [(1, f"a document that holds {passage} and goes on"), (2, f"Another. It has {passage}\nand more")]
    found = {r.doc_id: r.text for r in remove_repeated_lines(make_docs(rows)).collect()}
    assert found == {1: rows[0][1], 2: "Another. It has and more"}


def test_shared_passage_stays_once(make_docs):
    passage = "\n".join(" ".join(f"word{i}{j}" for j in range(20)) for i in range(3))
    rows = [(i, f"own start {i}\n{passage}\nown end {i}") for i in range(5)] + [(9, "own start 1\nshort lines stay\nown end 1")]
    found = {r.doc_id: r.text for r in remove_repeated_lines(make_docs(rows)).collect()}
    assert found[0] == rows[0][1] and found[9] == rows[5][1]
    assert all(found[i] == f"own start {i}\nown end {i}" for i in range(1, 5))


def test_odd_rows(odd_docs, make_docs):
    found = remove_repeated_lines(odd_docs)
    assert found.count() == odd_docs.count()
    assert sorted(map(str, found.select("doc_id", "text").collect())) == sorted(map(str, odd_docs.select("doc_id", "text").collect()))
    assert remove_repeated_lines(make_docs([])).count() == 0

"""Toxic spans and document scores by a linear-chain conditional random field.

Every word is tagged toxic or clean (Lafferty, McCallum and Pereira, 2001). A word's own
evidence comes from its whole form and its beginnings, so that inflected and compound forms
count; the tags of neighbours support each other. Forward-backward gives each word's chance of
being toxic, and a document's score follows from their sum.

Labels tell which documents are toxic, not which words. A toxic label is read as "at least one
word is toxic", a clean one as "none is", and the tags of a toxic document's words are
estimated along with the model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that the model is fitted on, drawn by the hash of their ids.
SAMPLE = 1500
#: Longest text, in characters, that the fit draws.
SAMPLE_CHARS = 20_000
STEPS = 60
#: Beginnings of a word that count as evidence, in characters.
BEGINNINGS = (3, 4, 5, 6, 7)
CELLS = 1 << 18
#: Words that are worked on together; bounds the memory of very long texts.
SLICE = 1 << 18
SLICE_CHARS = 1 << 20
KNOWN_WORDS = 1 << 19

WORD = re.compile(r"[^\W\d_]+")
FOUND = "struct<score: double, spans: array<struct<start: int, end: int, chance: double>>>"


def word_lists(text: str) -> Iterator[list[str]]:
    """The words of a text, a stretch of it at a time."""
    start = 0
    while start < len(text):
        end = min(start + SLICE_CHARS, len(text))
        while end < len(text) and text[end].isalpha():
            end += 1
        yield WORD.findall(text, start, end)
        start = end


def word_cells(word: str) -> list[int]:
    """Cells of the features of one lower-cased word; a word that is too short for one repeats its whole form."""
    code = word.encode("utf-16-le")  # two bytes a character
    whole = crc32(code, 1) % CELLS
    return [whole, *(crc32(code[: 2 * n]) % CELLS if len(code) >= 2 * n else whole for n in BEGINNINGS)]


def _running(first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """``first`` times the product of the 2 x 2 matrices up to each step, scaled to sum 1.

    ``steps`` has a row for each of a matrix's four numbers. The chain is cut into about as many
    pieces as each has steps. All pieces advance together, and then each is entered with what
    the one before it ends with.
    """
    n = steps.shape[1]
    width = isqrt(n) + 1
    padded = np.concatenate((steps, np.broadcast_to(np.eye(2).reshape(4, 1), (4, -n % width))), axis=1)
    a, b, c, d = np.ascontiguousarray(padded.reshape(4, -1, width).transpose(0, 2, 1))
    for i in range(1, width):
        p, q, r, s = a[i - 1], b[i - 1], c[i - 1], d[i - 1]
        w, x, y, z = p * a[i] + q * c[i], p * b[i] + q * d[i], r * a[i] + s * c[i], r * b[i] + s * d[i]
        scale = 1 / (w + x + y + z)
        a[i], b[i], c[i], d[i] = w * scale, x * scale, y * scale, z * scale
    entered = np.empty((2, a.shape[1]))
    left, right = first.tolist()
    for i, (p, q, r, s) in enumerate(zip(a[-1].tolist(), b[-1].tolist(), c[-1].tolist(), d[-1].tolist(), strict=True)):
        entered[:, i] = left, right
        left, right = left * p + right * r, left * q + right * s
        left, right = left / (left + right), right / (left + right)
    clean, toxic = entered[0] * a + entered[1] * c, entered[0] * b + entered[1] * d
    toxic = (toxic / (clean + toxic)).T.ravel()[:n]
    return np.stack((1 - toxic, toxic))


@dataclass
class TagChain:
    """The field: evidence per feature cell, and log weights of the steps between tags (0 clean, 1 toxic)."""

    evidence: np.ndarray
    steps: np.ndarray
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(4))
    known: dict[str, float] = field(default_factory=dict, repr=False)
    table: list[float] = field(default_factory=list, repr=False)

    def word_scores(self, text: str) -> np.ndarray:
        """Evidence of each word of a text."""
        parts = [np.empty(0)]
        for words in word_lists(text):
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            new = set(words).difference(self.known)
            if new:
                self.table = self.table or self.evidence.tolist()
                self.known.update((word, sum(map(self.table.__getitem__, word_cells(word.lower())))) for word in new)
            parts.append(np.fromiter(map(self.known.__getitem__, words), np.float64, len(words)))
        return np.concatenate(parts)

    def matrices(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Weight of each tag after each tag before, a column for each word. At the start of a
        text the tag before counts as clean."""
        weight, step = np.exp(scores.clip(-30, 30)), np.exp(self.steps).ravel()
        out = np.stack((np.full(len(scores), step[0]), step[1] * weight, np.full(len(scores), step[2]), step[3] * weight))
        out[2:, starts] = out[:2, starts]
        return out

    def passes(self, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward weights of both tags at each word; texts follow each other in one chain."""
        ahead, behind = np.empty((2, len(scores))), np.empty((2, len(scores)))
        cuts = range(0, len(scores), SLICE)
        last = np.array([1.0, 0.0])
        for at in cuts:
            part = slice(at, at + SLICE)
            ahead[:, part] = _running(last, self.matrices(scores[part], starts[part]))
            last = ahead[:, part][:, -1]
        last = np.array([0.5, 0.5])
        for at in reversed(cuts):
            part = slice(at, at + SLICE)
            back = self.matrices(scores[part], starts[part])[[0, 2, 1, 3], ::-1]
            run = np.concatenate((last[:, None], _running(last, back)), axis=1)[:, ::-1]
            behind[:, part], last = run[:, 1:], run[:, 0]
        return ahead, behind

    def chances(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Chance that each word is toxic."""
        ahead, behind = self.passes(scores, starts)
        clean, toxic = ahead * behind
        return toxic / (clean + toxic)

    def document_score(self, facts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(facts @ self.calibration).clip(-50, 50)))

    def read(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Facts and word chances of each text, worked out for many short texts at once."""
        waiting, words = [], 0
        for i, text in enumerate(texts):
            waiting.append(self.word_scores(text))
            words += len(waiting[-1])
            if words >= SLICE or i == len(texts) - 1:
                sizes = np.array([len(x) for x in waiting])
                starts = np.zeros(words, bool)
                starts[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
                chances = self.chances(np.concatenate(waiting), starts)
                for own in np.split(chances, np.cumsum(sizes)[:-1]):
                    yield document_facts(own), own
                waiting, words = [], 0


def document_facts(chances: np.ndarray) -> np.ndarray:
    """What a document's score rests on: expected toxic words, all words, and the clearest word."""
    return np.array([1.0, np.log(chances.sum() + 0.01), np.log(len(chances) + 1), chances.max(initial=0.0)])


def _fit_chain(texts: list[str], toxic: np.ndarray) -> TagChain:
    """Raise the likelihood of the document labels by gradient steps of adapted length (Adam)."""
    words: dict[str, int] = {}
    lists = [[words.setdefault(w.lower(), len(words)) for part in word_lists(t) for w in part] for t in texts]
    kept = [i for i, x in enumerate(lists) if x]
    chain = TagChain(np.zeros(CELLS), np.array([[0.0, -4.0], [0.0, -4.0]]))
    if not kept:
        return chain
    sizes = np.array([len(lists[i]) for i in kept])
    first = np.cumsum(sizes) - sizes
    token, label = np.concatenate([lists[i] for i in kept]), toxic[kept]
    starts = np.zeros(len(token), bool)
    starts[first] = True
    cells = np.array([word_cells(w) for w in words])
    parameters = [chain.evidence, chain.steps]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, STEPS + 1):
        scores = chain.evidence[cells].sum(axis=1)[token]
        ahead, behind = chain.passes(scores, starts)
        clean, chance = ahead * behind
        chance = chance / (clean + chance)
        steps = chain.matrices(scores, starts)
        before = np.concatenate((ahead[:, :1], ahead[:, :-1]), axis=1)
        before[0, starts], before[1, starts] = 1, 0
        pairs = steps * before[[0, 0, 1, 1]] * behind[[0, 1, 0, 1]]
        pairs /= pairs.sum(axis=0)
        # Chance that a text has no toxic word: of staying clean at each word in turn.
        stay, leave = steps[:2] * behind
        clean = np.exp(-np.add.reduceat(np.log1p(leave / stay), first))
        some = np.maximum(1 - clean, 1e-9)
        # How far the tags expected under the label differ from those expected without it.
        factor = np.repeat(np.where(label, 1 / some - 1, -1), sizes)
        stays = np.repeat(np.where(label, clean / some, -1), sizes)
        gradient = np.bincount(cells.ravel(), np.repeat(np.bincount(token, chance * factor, len(words)), cells.shape[1]), CELLS)
        moves = (pairs @ factor).reshape(2, 2)
        moves[0, 0] -= stays.sum()
        wanted = [gradient - 0.3 * chain.evidence, moves - 0.3 * chain.steps]
        for p, g, m, s in zip(parameters, wanted, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return chain


def _calibrate(facts: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    at = np.zeros(facts.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(facts @ at).clip(-50, 50)))
        curve = (facts * (weight * chance * (1 - chance))[:, None]).T @ facts + 0.1 * np.eye(len(at))
        at = at + np.linalg.solve(curve, facts.T @ (weight * (toxic - chance)) - 0.1 * at)
    return at


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> TagChain:
    """Fit the field on up to ``SAMPLE`` documents of each class.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``toxic`` (1 or 0; other values don't count). A document with both is toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    drawn = [known.where(F.col("toxic") == x).orderBy(order, "doc_id").limit(SAMPLE) for x in (0, 1)]
    # At most two times SAMPLE ids. The exact copies of a text count once.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text") <= SAMPLE_CHARS)
    sample = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "text"]).drop_duplicates("text")
    if sample.toxic.nunique() < 2:
        chain = TagChain(np.zeros(CELLS), np.zeros((2, 2)))
        chain.calibration[0] = 5.0 if share.get(1) and not share.get(0) else -5.0
        return chain
    toxic = sample.toxic.to_numpy() == 1
    fit = np.arange(len(sample)) % 4 > 0
    # The quarter that the chain never saw tells how far its chances can be trusted.
    fitted = _fit_chain(sample.text[fit].tolist(), toxic[fit])
    facts = np.array([x for x, _ in fitted.read(sample.text[~fit].tolist())])
    weight = np.where(toxic, share.get(1, 0) / toxic.sum(), share.get(0, 0) / (~toxic).sum())[~fit]
    fitted.calibration = _calibrate(facts, toxic[~fit].astype(float), weight / weight.mean())
    return TagChain(fitted.evidence, fitted.steps, fitted.calibration)


def _spans(text: str, chances: np.ndarray) -> list[dict]:
    """Runs of neighbouring words that are likelier toxic than clean, with their largest chance."""
    if not (chances > 0.5).any():
        return []
    out: list[dict] = []
    previous = -2
    for i, (word, chance) in enumerate(zip(WORD.finditer(text), chances.tolist(), strict=True)):
        if chance > 0.5:
            if previous == i - 1:
                out[-1]["end"], out[-1]["chance"] = word.end(), max(out[-1]["chance"], chance)
            else:
                out.append({"start": word.start(), "end": word.end(), "chance": chance})
            previous = i
    return out


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document for toxicity, learning from the labels given.

    Returns the columns of ``docs`` except ``text``, then ``score`` (0 to 1), ``predicted`` (1 from the
    threshold on) and ``spans``: character offsets of toxic runs of words and their chance. One row per input row. A
    null text counts as empty, and a text without words gets the score of having no toxic one. Where
    the labels hold one class only, that class is predicted everywhere; without labels it is 0.
    """
    chain = learn_toxicity(docs, labels)

    @F.arrow_udf(FOUND)
    def judge(texts: pa.Array) -> pa.Array:
        plain = [x or "" for x in texts.to_pylist()]
        facts, spans = [], []
        for text, (fact, chances) in zip(plain, chain.read(plain), strict=True):
            facts.append(fact)
            spans.append(_spans(text, chances))
        score = chain.document_score(np.array(facts).reshape(-1, 4))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(score), pa.array(spans, kind)], ["score", "spans"])

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "score", "predicted", "spans", "judged")]
    judged = docs.select(*others, judge(F.col("text").cast("string")).alias("judged"))
    kept = [F.col(f"`{c}`") for c in judged.columns[:-1]]
    return judged.select(*kept, "judged.score", (F.col("judged.score") >= threshold).cast("int").alias("predicted"), "judged.spans")
